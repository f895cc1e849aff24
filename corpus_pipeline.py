"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage's result is written as Parquet
to the shared working folder and read again, so a lost executor never costs
more than the stage it was lost in. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, line_dedup, near_dedup, packing, toxicity
from tidemark.llm.common import table
from tidemark.session import run_folder


def _beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], added: tuple[str, ...]) -> DataFrame:
    """``operator`` on ``docs``, whose own columns named as ``added`` ones are out of its way under other names."""
    away = {name: f"__own_{name}" for name in added if name in docs.columns}
    return operator(docs.withColumnsRenamed(away)).drop(*away).withColumnsRenamed({other: name for name, other in away.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return _beside(docs, lambda rows: toxicity.score(rows, model).filter("toxicity < 0.5"), ("toxicity",))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    kept = _beside(docs, line_dedup.dedup_lines, ("n_lines", "n_dropped"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word pairs."""
    return near_dedup.keep_one_of_each(docs, shingle_words=2, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; the vocabulary lies in ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of all documents under ``sf_dir`` that pass every stage."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
