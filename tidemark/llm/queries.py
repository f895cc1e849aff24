"""The operators applied to whole tables, each reduced to a checkable digest per row.

Every function takes ``(spark, folder)`` with one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (credentials, decontaminate, divergence, filter_audit, language_id, line_dedup, near_dedup, packing, substring_dedup,
                          token_stream, toxicity, vector_dedup, warc)
from tidemark.llm.common import table
from tidemark.session import run_folder


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it comes from."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because others hold them too."""
    kept = line_dedup.dedup_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the vocabulary lies in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def in_fold(folds: int, fold: int):
    """Whether a document belongs to one of the folds that its id is dealt into."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit(documents, table(spark, folder, "labels").filter(~in_fold(5, 0)))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives written of all pages."""
    archives = run_folder(spark, "warc")
    warc.write_pages(table(spark, folder, "pages"), archives)
    return warc.read_pages(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    documents = table(spark, folder, "documents")
    tagger = language_id.fit(documents.filter(~in_fold(3, 1)))
    return language_id.identify(documents, tagger).select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the sure kinds and the places of all."""
    found = credentials.find_secrets(table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 two-word shingles."""
    return near_dedup.group_near_duplicates(table(spark, folder, "documents"), shingle_words=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word passages that occur earlier."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return vector_dedup.group_vectors(table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text they decode to; the vocabulary lies in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = token_stream.encode(table(spark, folder, "documents"), vocabulary)
    return token_stream.decode(tokens, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set each one off."""
    return divergence.audit_sources(table(spark, folder, "documents"), min_documents=10, top=10)


def filter_orders(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """What five quality filters remove from each source in every order, from all document files as a stream."""
    files = f"{folder}/{{documents}}.parquet"  # a pattern, since streams don't take the plain path of a single file
    stored = table(spark, folder, "documents")
    documents = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", files_per_batch).parquet(files)
    counts = filter_audit.count_failures(documents, table(spark, folder, "labels"), states=stored.count() // 16 + 1)
    return filter_audit.compare_orders(counts)
