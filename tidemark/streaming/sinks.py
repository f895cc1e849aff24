"""Idempotent table sinks for ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import TableStore


#: Most files that a batch leaves in a partition of a table of totals.
SLICES = 8


def add_to_totals(store: TableStore, layer: str, name: str, rows: DataFrame, keys: list[str],
                  totals: dict[str, Callable[[str], Column]], partition_col: str, batch_id: int) -> None:
    """Add a batch's rows to the table's totals of equal ``keys``, each batch once.

    ``totals`` names the aggregate that joins a column of old totals and new rows.
    The table is the only state, so a batch costs what the partitions it touches hold,
    however many groups there are. ``partition_col`` follows from the keys and is never NULL.

    ``batch_id`` of a row is the last batch that changed it. A batch that is replayed
    after a failure leaves out the partitions that it had already replaced. Batch 0 is
    the first of a new checkpoint: it starts the table anew.
    """
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(partition_col, *keys, *totals, "batch_id")
    if batch_id == 0:
        before = store.spark.createDataFrame([], rows.schema)
    else:
        store.create(layer, name, rows.schema, partition_col)
        touched = _values(rows, partition_col)
        before = store.read(layer, name).filter(F.col(partition_col).isin(touched))
        if done := _values(before.filter(F.col("batch_id") == batch_id), partition_col):
            before, rows = (df.filter(~F.col(partition_col).isin(done)) for df in (before, rows))
    types = {f.name: f.dataType for f in rows.schema}
    # Slices let several tasks share a large partition; small ones are gathered into few tasks and files.
    after = (before.unionByName(rows).withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(SLICES))).repartition(partition_col, "slice")
             .groupBy(partition_col, "slice", *keys)
             .agg(*(join(c).cast(types[c]).alias(c) for c, join in totals.items()), F.max("batch_id").alias("batch_id")).drop("slice"))
    if batch_id == 0:
        store.replace(layer, name, after, partition_col)
    else:
        store.replace_partitions(layer, name, after, partition_col)


def _values(rows: DataFrame, partition_col: str) -> list:
    """The partitions that ``rows`` belong to: one value each, so bounded by the table's layout."""
    return rows.agg(F.collect_set(partition_col)).first()[0]


def upsert_rows(store: TableStore, layer: str, name: str, changed: DataFrame, keys: list[str],
                partition_col: str) -> None:
    """Replace the rows of ``changed`` keys, rewriting only the partitions they touch.

    Keys match null-safely. The touched partition values are collected (one
    value per partition, so bounded by the table layout) and used as a
    literal filter, which prunes the read to exactly those partitions.
    Writing the same ``changed`` twice leaves the same table.

    Rows are gathered by partition before they are written. Otherwise each task
    would add a file to each partition, and all later batches would read them.
    """
    changed = changed.persist()
    try:
        store.create(layer, name, changed.schema, partition_col)
        touched = [r[0] for r in changed.select(partition_col).distinct().collect()]
        if not touched:
            return
        current = store.read(layer, name).filter(F.col(partition_col).isin(touched)).select(*changed.columns)
        # A stateful query hands over one small piece per state partition; each would cost a task in both shuffles.
        rows = changed.coalesce(store.spark.sparkContext.defaultParallelism)
        match = reduce(lambda a, b: a & b, [current[k].eqNullSafe(rows[k]) for k in keys])
        kept = current.join(rows, match, "left_anti")
        store.replace_partitions(layer, name, kept.unionByName(rows).repartition(partition_col), partition_col)
    finally:
        changed.unpersist()


def overwrite_batch(store: TableStore, layer: str, name: str, rows: DataFrame, batch_id: int) -> None:
    """Write one batch's rows to the table's ``batch_id`` partition.

    A replayed batch overwrites its own partition with the same rows, so
    appends stay exactly-once.
    """
    store.replace_partitions(layer, name, rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "batch_id")
