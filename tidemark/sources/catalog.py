"""The maintained tables under fixed names in Spark's catalog, for everyone who reads by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_layer(spark: SparkSession, layer: str) -> None:
    """Create the database ``layer`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def create_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create the empty table ``layer.table`` of ``schema`` unless it exists; column names are in lower case."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name.lower()}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")


def publish(name: str, rows: DataFrame) -> None:
    """Replace the rows of the table ``layer.table``; columns go by name."""
    columns = rows.sparkSession.table(name).columns
    rows.select(*columns).write.insertInto(name, overwrite=True)


def columns_of(spark: SparkSession, names: list[str]) -> DataFrame:
    """``layer, table_name, position, column_name, data_type`` of every column of the tables."""
    rows = [(*name.split("."), n, f.name, f.dataType.simpleString()) for name in names for n, f in enumerate(spark.table(name).schema, 1)]
    return spark.createDataFrame(rows, "layer string, table_name string, position bigint, column_name string, data_type string").orderBy(
        F.col("layer"), "table_name", "position")
