"""Reference SQL that states what some queries return, for DuckDB.

Each statement reads the raw tables registered as views under their own
names. The statements are plain and slow on purpose: they restate a
query's definition without the Spark plan's shortcuts, and the tests
compare the two.
"""

from __future__ import annotations

from importlib import resources


import re

_INCLUDE = re.compile(r"\{\{([a-z_/0-9]+)\}\}")


def load_sql(name: str) -> str:
    """The reference SQL stored as ``sql/<name>.sql`` beside the plans.

    ``{{other}}`` inside a statement is replaced by the statement stored as
    ``sql/<other>.sql`` (shared parts live in ``sql/parts``), so a query
    defined on top of another restates it rather than copying it.
    """
    text = resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: load_sql(m.group(1)), text).strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("tidemark.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
