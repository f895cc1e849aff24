"""Pure DataFrame transformations; no reads or writes."""
