"""Merges of one table into another: update matched rows, insert unmatched ones.

Keys match null-safely: NULL equals NULL and nothing else.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class DuplicateKeyError(ValueError):
    """The source of an update has several rows of one key, so the result would be a matter of chance."""


def _same(keys: list[str]) -> Column:
    return reduce(and_, (F.col(f"target.{key}").eqNullSafe(F.col(f"source.{key}")) for key in keys))


def with_unique_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """``source`` itself, once it is known to hold each key only once."""
    twice = source.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1").drop("rows").first()
    if twice:
        raise DuplicateKeyError(f"several source rows for {twice.asDict()}")
    return source


def matched_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The target's rows that have a source row of equal keys."""
    return target.alias("target").join(source.alias("source"), _same(keys), "left_semi")


def unmatched_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The source's rows whose keys the target doesn't hold."""
    return source.alias("source").join(target.alias("target"), _same(keys), "left_anti")


def updated_rows(target: DataFrame, source: DataFrame, keys: list[str], assign: dict[str, Column], when: Column | None = None) -> DataFrame:
    """All rows of ``target``, those with a source row of equal keys with the values of ``assign``.

    ``assign`` and ``when`` may use columns of both sides, as ``target.<column>`` and ``source.<column>``.
    Rows for which ``when`` isn't true stay as they are. A source row counts as found also
    where all its values are NULL. ``source`` must hold each key once (``with_unique_keys``).
    """
    marked = source.withColumn("__found", F.lit(True))
    found = F.col("source.__found") if when is None else F.col("source.__found") & when
    return target.alias("target").join(marked.alias("source"), _same(keys), "left").select(*(
        F.when(found, assign[f.name].cast(f.dataType)).otherwise(F.col(f"target.{f.name}")).alias(f.name) if f.name in assign
        else F.col(f"target.{f.name}") for f in target.schema))


def in_columns_of(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` in the order and types of ``schema``, with NULL for columns they lack."""
    if unknown := set(rows.columns) - set(schema.fieldNames()):
        raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")
    return rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))
