"""Helpers the operators share: bounded Arrow batches, words and durable intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder

#: Bytes that one Arrow batch may hold, so that a worker's memory does not depend on how long texts are.
BATCH_BYTES = 16 << 20
#: Shuffle files of a written table are of no more use, so Spark may delete them at once.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Letters A-Z in lower case; every other ASCII character but digits and a-z parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(df: DataFrame, function: BatchMap, schema: str) -> DataFrame:
    """``mapInArrow`` with batches bounded by bytes as well as by rows."""
    conf = df.sparkSession.conf
    if int(conf.get(BATCH_SETTING, str(2**31 - 1))) > BATCH_BYTES:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it from there.

    This cuts the lineage, so a lost executor costs a read and not a
    recomputation; later joins see plain tables of known size, whose skewed
    keys adaptive execution can split.
    """
    spark = df.sparkSession
    folder, before = run_folder(spark, "settled"), spark.conf.get(CLEANUP_SETTING, "false")
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(folder)


def encoded(column: pa.Array) -> list[bytes]:
    """The column's texts in UTF-8; NULL reads as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
