"""Type-2 customer history from daily customer extracts.

A version holds one customer's 18 values, ``start_date`` (the extract day at
midnight) and ``end_date`` (NULL while open). Values compare exactly and
null-safely: two NULLs are equal, NULL differs from 0 and from ''. Within one
extract identical rows count once, and a customer with two different rows is
set aside for that day. A customer absent from an extract is unchanged.

Two ways to the same history:

* :func:`history_from_feed` builds it from the whole feed at once. The open
  version always carries the values of the customer's latest applied row,
  so a version starts exactly where a customer's row differs from its
  previous applied row; ``lag``/``lead`` over each customer's rows, ordered
  by day, find the starts and ends. A customer has at most one row per day,
  so no window partition grows beyond the number of extract days.
* :func:`apply_extract` merges one extract into a stored history, as the
  daily refresh does. Closed versions pass through untouched; only open
  versions meet the extract, in a join on the customer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "c_customer_sk"
TRACKED = (
    "c_customer_id", "c_salutation", "c_first_name", "c_last_name", "c_preferred_cust_flag",
    "c_birth_day", "c_birth_month", "c_birth_year", "c_birth_country", "c_login", "c_email_address",
    "c_current_cdemo_sk", "c_current_hdemo_sk", "c_current_addr_sk", "c_first_sales_date_sk",
    "c_first_shipto_date_sk", "c_last_review_date_sk",
)
CUSTOMER_COLUMNS = (KEY, *TRACKED)
HISTORY_COLUMNS = (*CUSTOMER_COLUMNS, "start_date", "end_date")


def _values() -> F.Column:
    return F.struct(*[F.col(c) for c in TRACKED])


def daily_rows(feed: DataFrame) -> DataFrame:
    """Each distinct customer row of each extract day, with ``day_rows``.

    Identical repeats collapse in ``distinct`` (combined map-side), and
    ``day_rows`` counts the distinct rows the customer has that day: more
    than one means a conflict. The count is a window over the customer key
    with a frame of the same day, so the history window that follows reuses
    this partitioning instead of shuffling again.
    """
    same_day = Window.partitionBy(KEY).orderBy("extract_date").rangeBetween(Window.currentRow, Window.currentRow)
    return feed.select(*CUSTOMER_COLUMNS, "extract_date").distinct().withColumn(
        "day_rows", F.count(F.lit(1)).over(same_day))


def clean_rows(feed: DataFrame) -> DataFrame:
    """Each customer's single row per extract day; conflicting days drop out."""
    return daily_rows(feed).filter(F.col("day_rows") == 1).drop("day_rows")


def conflicting_rows(feed: DataFrame) -> DataFrame:
    """Distinct rows of customers with differing rows in one extract."""
    return daily_rows(feed).filter(F.col("day_rows") > 1)


def history_from_feed(feed: DataFrame) -> DataFrame:
    """The history after applying every extract of ``feed`` in date order."""
    rows = clean_rows(feed).withColumn("v", _values())
    by_day = Window.partitionBy(KEY).orderBy("extract_date")
    starts = rows.withColumn("prev", F.lag("v").over(by_day)).filter(
        F.col("prev").isNull() | ~F.col("v").eqNullSafe(F.col("prev")))
    start_ts = F.col("extract_date").cast("timestamp_ntz")
    versions = starts.withColumn("start_date", start_ts).withColumn(
        "end_date", F.lead("start_date").over(by_day))
    return versions.select(*HISTORY_COLUMNS)


def apply_extract(history: DataFrame, extract: DataFrame, extract_date) -> DataFrame:
    """Merge one day's extract into ``history`` and return the new history.

    ``extract`` holds feed rows of that day (an ``extract_date`` column is
    ignored). Open versions that differ are closed at the day's midnight and
    a new version opens; customers without a version open one; equal ones
    and absent ones are untouched. Applying a day again changes nothing, also
    after later days: an open version then equals its row or began later.

    Only the open versions of customers in the extract meet it: they are
    split off by a semi join on the day's keys, stacked with the day's rows
    and compared in a window over the customer key, where each customer holds
    at most two rows (its open version, then its new row). Closed versions
    and the open versions of absent customers pass through unshuffled.
    """
    day = F.lit(extract_date).cast("date")
    stamp = day.cast("timestamp_ntz")
    rows = clean_rows(extract.withColumn("extract_date", day)).select(
        *CUSTOMER_COLUMNS, stamp.alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit(1).alias("src"))
    # A version that opened later shows that the day was merged before.
    later = history.filter(F.col("end_date").isNull() & (F.col("start_date") > stamp)).select(KEY)
    rows = rows.join(later, KEY, "left_anti").select(*rows.columns)
    keys = extract.select(KEY).distinct().withColumn("in_extract", F.lit(True))
    # One pass marks each version; versions that are closed or belong to a
    # customer absent from the extract pass through as they are.
    marked = history.select(*HISTORY_COLUMNS).join(keys, KEY, "left")
    meets = F.col("end_date").isNull() & F.col("in_extract").isNotNull()
    passing = marked.filter(~meets).select(*HISTORY_COLUMNS)
    touched = marked.filter(meets).select(*HISTORY_COLUMNS).withColumn("src", F.lit(0))
    w = Window.partitionBy(KEY).orderBy("src")
    both = touched.unionByName(rows).withColumn("v", _values()).withColumn(
        "other", F.when(F.col("src") == 0, F.lead("v").over(w)).otherwise(F.lag("v").over(w)))
    differs = F.col("other").isNotNull() & ~F.col("v").eqNullSafe(F.col("other"))
    kept_open = both.filter(F.col("src") == 0).withColumn(
        "end_date", F.when(differs, stamp).otherwise(F.col("end_date")))
    opened = both.filter((F.col("src") == 1) & (F.col("other").isNull() | differs))
    return passing.unionByName(kept_open.select(*HISTORY_COLUMNS)).unionByName(opened.select(*HISTORY_COLUMNS))


def open_versions(history: DataFrame) -> DataFrame:
    """Each customer's current version."""
    return history.filter(F.col("end_date").isNull())


def versions_as_of(history: DataFrame, as_of) -> DataFrame:
    """The version valid at ``as_of``: ``start <= as_of < end`` (open end unbounded)."""
    t = F.lit(as_of).cast("timestamp_ntz")
    return history.filter((F.col("start_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t)))


def change_log(history: DataFrame) -> DataFrame:
    """Customers whose tracked value changed, per extract day and attribute.

    Each version with a predecessor (the same customer's version ending at
    its start) is compared with it attribute by attribute; ``stack`` turns
    the 17 comparisons into rows so one aggregate counts them.
    """
    w = Window.partitionBy(KEY).orderBy("start_date")
    prev_cols = [F.lag(c).over(w).alias(f"prev_{c}") for c in TRACKED]
    paired = history.select(KEY, "start_date", "end_date", *TRACKED, *prev_cols,
                            F.lag("end_date").over(w).alias("prev_end"))
    with_pred = paired.filter(F.col("prev_end").isNotNull() & (F.col("prev_end") == F.col("start_date")))
    stacked = with_pred.select(
        F.to_date("start_date").alias("extract_date"),
        F.explode(F.array(*[
            F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in TRACKED
        ])).alias("attribute"),
    ).filter(F.col("attribute").isNotNull())
    return stacked.groupBy("extract_date", "attribute").agg(F.count(F.lit(1)).alias("changed_customers"))


def history_checks(history: DataFrame) -> DataFrame:
    """Violation counts of the five history invariants; all 0 when correct.

    ``open_versions``: customers without exactly one open version;
    ``bad_interval``: end not after start; ``overlap``: pairs of one
    customer's versions whose ``[start, end)`` intervals overlap;
    ``gap``: closed versions with no version starting at their end;
    ``no_change``: versions equal to the version ending at their start.

    Overlaps are counted without pairing a customer's versions: a running
    sum over each customer's start and end instants gives, at every start,
    how many earlier versions are still open.
    """
    per_customer = history.groupBy(KEY).agg(F.count(F.when(F.col("end_date").isNull(), 1)).alias("n_open"))
    open_bad = per_customer.filter(F.col("n_open") != 1).agg(F.count(F.lit(1)).alias("v"))
    bad_interval = history.filter(F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date"))).agg(
        F.count(F.lit(1)).alias("v"))
    w = Window.partitionBy(KEY).orderBy("start_date", F.asc_nulls_last("end_date"))
    ranked = history.select(KEY, "start_date", "end_date", *TRACKED,
                            F.row_number().over(w).alias("rn"),
                            F.lead("start_date").over(w).alias("next_start"),
                            F.lag(_values()).over(w).alias("prev_v"),
                            F.lag("end_date").over(w).alias("prev_end"))
    # Overlapping pairs, counted on a timeline per customer: at each start,
    # the intervals still active (started earlier, not ended by then) are the
    # earlier partners it overlaps. Ends sort before starts at the same
    # instant, as intervals are half-open.
    # Versions that end before they start, counted above, cover no time.
    lasting = history.filter(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    events = lasting.select(KEY, F.col("start_date").alias("t"), F.lit(1).alias("kind")).unionByName(
        lasting.filter(F.col("end_date").isNotNull()).select(KEY, F.col("end_date").alias("t"), F.lit(0).alias("kind")))
    before = Window.partitionBy(KEY).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.sum(F.when(F.col("kind") == 1, 1).otherwise(-1)).over(before), F.lit(0))
    overlap = (events.withColumn("active", active).filter(F.col("kind") == 1)
               .agg(F.coalesce(F.sum("active"), F.lit(0)).alias("v")))
    starts_set = history.select(KEY, F.col("start_date").alias("end_date")).distinct()
    gap = (history.filter(F.col("end_date").isNotNull()).join(starts_set, [KEY, "end_date"], "left_anti")
           .agg(F.count(F.lit(1)).alias("v")))
    no_change = ranked.filter(F.col("prev_end").isNotNull() & (F.col("prev_end") == F.col("start_date")) &
                              _values().eqNullSafe(F.col("prev_v"))).agg(F.count(F.lit(1)).alias("v"))
    parts = [("open_versions", open_bad), ("bad_interval", bad_interval), ("overlap", overlap),
             ("gap", gap), ("no_change", no_change)]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out
