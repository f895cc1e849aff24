"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tidemark.plans.reference_sql import load_sql
from tidemark.sources.tables import RAW_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows):
    return Counter(tuple(_norm(v) for v in r) for r in df_rows)


def assert_same(spark_df, sql_name: str, tables_dir: str, sql: str | None = None):
    con = duck(tables_dir)
    ref = con.execute(sql or load_sql(sql_name)).fetchall()
    got = spark_df.collect()
    a, b = rows_of(got), rows_of(ref)
    if a != b:
        extra = list((a - b).elements())[:5]
        missing = list((b - a).elements())[:5]
        raise AssertionError(f"{sql_name}: spark {len(got)} rows, reference {len(ref)} rows\n"
                             f"only in spark: {extra}\nonly in reference: {missing}")
    return got
