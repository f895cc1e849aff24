"""Layered Parquet tables under one root folder.

A table is the folder ``<root>/<layer>/<name>`` with one subfolder per partition;
tables without a partition column have a single one. Every write replaces whole
partitions through Spark's dynamic partition overwrite: the new files are written
beside the table and moved in once the job has succeeded, so a job that fails leaves
the rows as they were, and a job may read the table that it writes.

What a table looks like (schema and partition column) is noted beside it, which keeps
column types and lets tables without rows be read. The store assumes one
writer per table. Paths go through Hadoop's file system API, so the root may be any
shared file system the cluster reaches.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import merge

#: The partition column of tables that have none of their own.
WHOLE = "part"
#: What Spark calls the partition of rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """Read, replace and merge into layered Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, dict] = {}

    # -- paths and notes -----------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _file(self, path: str):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop

    def note(self, name: str, value) -> None:
        """Keep a small value beside the tables, such as how far a job has come."""
        fs, path = self._file(f"{self.root}/_notes/{name}.json")
        out = fs.create(path, True)
        try:
            out.write(bytearray(json.dumps(value).encode()))
        finally:
            out.close()

    def noted(self, name: str):
        """The value last noted under ``name``, or None."""
        fs, path = self._file(f"{self.root}/_notes/{name}.json")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode() or "null")
        finally:
            stream.close()

    def _about(self, layer: str, name: str) -> dict | None:
        key = f"{layer}.{name}"
        if key not in self._known and (found := self.noted(key)):
            self._known[key] = found
        return self._known.get(key)

    # -- tables ----------------------------------------------------------------
    def create_layers(self, layers: tuple[str, ...] = ("raw", "intermediate", "analytics")) -> None:
        """Create the layer folders that are missing; existing ones are kept."""
        for layer in layers:
            fs, path = self._file(f"{self.root}/{layer}")
            fs.mkdirs(path)

    def exists(self, layer: str, name: str) -> bool:
        return self._about(layer, name) is not None

    def create(self, layer: str, name: str, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table of ``schema`` unless the table exists."""
        if self.exists(layer, name):
            return
        fs, path = self._file(self.path(layer, name))
        fs.mkdirs(path)
        about = {"schema": schema.json(), "partition_by": partition_by}
        self.note(f"{layer}.{name}", about)
        self._known[f"{layer}.{name}"] = about

    def read(self, layer: str, name: str) -> DataFrame:
        """The table with the columns and types it was created with."""
        about = self._about(layer, name)
        if about is None:
            raise ValueError(f"there is no table {layer}.{name}")
        schema = StructType.fromJson(json.loads(about["schema"]))
        return self.spark.read.schema(schema).parquet(self.path(layer, name)).select(*schema.fieldNames())

    def row_count(self, layer: str, name: str) -> DataFrame:
        """One row ``table_name, row_count`` computed from the stored table."""
        return self.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")

    def partition_values(self, layer: str, name: str, col: str) -> list[str]:
        """Values of a partition column, from the folder listing alone (no data read)."""
        if not self.exists(layer, name):
            return []
        fs, path = self._file(self.path(layer, name))
        return [found.getPath().getName()[len(col) + 1:] for found in fs.listStatus(path)
                if found.isDirectory() and found.getPath().getName().startswith(f"{col}=")]

    # -- whole partitions ------------------------------------------------------
    def truncate(self, layer: str, name: str) -> None:
        """Remove every row and keep the schema."""
        self.replace(layer, name, self.spark.createDataFrame([], self.read(layer, name).schema), self._about(layer, name)["partition_by"])

    def replace(self, layer: str, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace the whole table, its columns included, with ``df``."""
        before = self._about(layer, name)
        if before and before["partition_by"] != partition_by:
            raise ValueError(f"{layer}.{name} is partitioned by {before['partition_by']}")
        if before and json.loads(before["schema"]) != json.loads(df.schema.json()):
            self.note(f"{layer}.{name}", about := {"schema": df.schema.json(), "partition_by": partition_by})
            self._known[f"{layer}.{name}"] = about
        self.create(layer, name, df.schema, partition_by)
        self._write(layer, name, df, self.partition_values(layer, name, partition_by or WHOLE))

    def replace_partitions(self, layer: str, name: str, df: DataFrame, partition_col: str, from_value: int | None = None,
                           values: Collection[str] = ()) -> None:
        """Replace only the partitions of ``partition_col`` that ``df`` holds rows for.

        Partitions ``df`` has no rows for keep their rows, but for those named in ``values`` and,
        with ``from_value``, all from that number on: ``df`` holds all rows these shall have.
        """
        self.create(layer, name, df.schema, partition_col)
        stood_for = set(values)
        if from_value is not None:
            stood_for |= {v for v in self.partition_values(layer, name, partition_col) if v.lstrip("-").isdigit() and int(v) >= from_value}
        self._write(layer, name, df, stood_for)

    def _write(self, layer: str, name: str, df: DataFrame, stood_for: Collection[str]) -> None:
        """Write the partitions of ``df`` and empty those of ``stood_for`` that it has no rows for."""
        column = self._about(layer, name)["partition_by"]
        if column is None:
            column, df = WHOLE, df.withColumn(WHOLE, F.lit(0))
        written = Observation()
        rows = df.observe(written, F.collect_set(F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))).alias("values")) if stood_for else df
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(self.path(layer, name))
        if stood_for:
            nothing = self.spark.createDataFrame([], df.drop(column).schema)
            for value in set(stood_for) - set(written.get["values"]):
                nothing.write.mode("overwrite").parquet(f"{self.path(layer, name)}/{column}={value}")

    # -- single rows -------------------------------------------------------------
    def insert(self, layer: str, name: str, rows: DataFrame, keys: list[str]) -> None:
        """Add the rows whose ``keys`` the table doesn't hold yet; columns go by name, missing ones are NULL.

        Keys match null-safely, so adding the same rows again adds nothing.
        """
        table = self.read(layer, name)
        new = merge.unmatched_rows(table, merge.in_columns_of(rows, table.schema), keys)
        column = self._about(layer, name)["partition_by"]
        if column is None:
            column, new = WHOLE, new.withColumn(WHOLE, F.lit(0))
        new.write.mode("append").partitionBy(column).parquet(self.path(layer, name))

    def update(self, layer: str, name: str, source: DataFrame, keys: list[str], assign: dict[str, Column], when: Column | None = None) -> None:
        """Change the table's rows that ``source`` has a row of equal ``keys`` for, as ``merge.updated_rows`` does."""
        column = self._about(layer, name)["partition_by"]
        if column in assign:
            raise ValueError(f"rows can't move to another partition of {layer}.{name}")
        source = merge.with_unique_keys(source, keys)
        self._rewrite(layer, name, lambda table: merge.matched_rows(table, source, keys),
                      lambda table: merge.updated_rows(table, source, keys, assign, when))

    def delete(self, layer: str, name: str, where: Column) -> None:
        """Remove the rows for which ``where`` is true; those for which it is NULL stay."""
        self._rewrite(layer, name, lambda table: table.filter(where), lambda table: table.filter(~F.coalesce(where, F.lit(False))))

    def _rewrite(self, layer: str, name: str, touched, change) -> None:
        """Apply ``change`` to the partitions that hold a ``touched`` row."""
        table, column = self.read(layer, name), self._about(layer, name)["partition_by"]
        if column is None:
            if not touched(table).isEmpty():
                self._write(layer, name, change(table), ["0"])
            return
        values = [row[0] for row in touched(table).select(column).distinct().collect()]  # one per partition
        if values:
            part = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
            rows = table.filter(part | F.col(column).isNull() if None in values else part)
            self._write(layer, name, change(rows), [NULL_PARTITION if v is None else str(v) for v in values])
