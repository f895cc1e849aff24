"""Customer history, the current dimension and their checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import scd2
from tidemark.operators.customer import DIM_COLUMNS, customer_dim
from tidemark.sources.tables import RawTables

# The moment the point-in-time view is taken at by default.
DEFAULT_AS_OF = dt.datetime(2003, 1, 5)


def history_frame(t: RawTables) -> DataFrame:
    return scd2.history_from_feed(t.customer_feed)


def dimension_frame(t: RawTables, columns: Sequence[str] = DIM_COLUMNS) -> DataFrame:
    return customer_dim(history_frame(t), t.customer_address, t.customer_demographics, t.household_demographics,
                        t.income_band, columns)


def customer_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type-2 history after every extract, applied in date order."""
    return history_frame(RawTables(spark, tables_dir))


def customer_dim_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions with address, demographics, household and income band."""
    return dimension_frame(RawTables(spark, tables_dir))


def customer_versions_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The version of each customer valid at ``as_of``."""
    return scd2.versions_as_of(history_frame(RawTables(spark, tables_dir)), as_of)


def customer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed customers per extract day and attribute."""
    return scd2.change_log(history_frame(RawTables(spark, tables_dir)))


def customer_history_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the history invariants."""
    return scd2.history_checks(history_frame(RawTables(spark, tables_dir)))
