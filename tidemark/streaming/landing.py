"""Landed stock files loaded as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import landing
from tidemark.sources.storage import TableStore
from tidemark.streaming.sinks import overwrite_batch


def landed_file_stream(spark: SparkSession, path: str, files_per_batch: int = 16) -> DataFrame:
    """Landed files as a stream of lines with their file and place in it.

    All lines of a file arrive in one batch, and the file source's log
    hands every file to exactly one batch across restarts.
    """
    return landing.stream_landed_files(spark, path, files_per_batch)


def inventory_landing_stream(lines: DataFrame, store: TableStore, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Parse arriving lines into ``raw/inventory_stream``; rejects to ``raw/inventory_stream_rejects``.

    Each batch's rows go to that batch's partition, so a replayed batch
    rewrites the same rows instead of appending them again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_landed_lines(landing.number_lines(batch)).persist()
        try:
            overwrite_batch(store, "raw", "inventory_stream",
                            parsed.filter(F.col("status") == "loaded").select(*landing.INVENTORY_FIELDS), batch_id)
            overwrite_batch(store, "raw", "inventory_stream_rejects",
                            parsed.filter(F.col("status") == "rejected").select(
                                "file_name", "line_number", "line", "reason"), batch_id)
        finally:
            parsed.unpersist()

    q = (lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def read_stream_inventory(store: TableStore) -> DataFrame:
    return store.read("raw", "inventory_stream").select(*landing.INVENTORY_FIELDS)
