"""Raw retail tables, one Parquet dataset per table in a folder.

Readers are lazy: nothing is scanned until an action runs, so the filters
and column choices of each job reach the Parquet scan (``PushedFilters``,
``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "catalog_sales",
    "web_sales",
    "inventory",
    "inventory_landing",
    "customer_feed",
    "customer_address",
    "customer_demographics",
    "household_demographics",
    "income_band",
    "item",
    "warehouse",
    "catalog_page",
    "catalog_sales_page",
    "date_dim",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Attribute access to the raw tables of one folder: ``RawTables(spark, d).item``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
