"""Drop lines that many documents repeat, such as navigation, licence and cookie texts.

Texts are exploded into lines; each line is normalised and hashed to 128
bits. Counting distinct documents per hash aggregates before it shuffles, so a
line that is in a third of all documents costs no more than any other. Only
the positions of repeated lines travel back to their documents, whose texts
are then put together from the runs of lines between the dropped ones.

Everything runs as built-in column expressions.

Defined results: a NULL or empty text has one empty line; lines count once per
document however often it repeats them; rows with a NULL ``doc_id`` keep all
lines and count for none; rows that repeat a ``doc_id`` are taken as one
document when counting, and each loses only repeated lines of its own text.
Further columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without blanks at either end and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def dedup_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """The documents with ``text`` rewritten, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` documents stays only in the largest ``doc_id``
    that holds it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    version = F.xxhash64(text)  # tells texts of one doc_id apart
    lines = settle(
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", version.alias("version"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
        .select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
        .filter(F.length("key") >= min_chars)
        .select("doc_id", "version", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check")))
    repeated = settle(
        lines.select("hash", "check", "doc_id").distinct()
        .groupBy("hash", "check").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents).select("hash", "check", "keeper"))
    dropped = (lines.join(repeated, ["hash", "check"]).filter(F.col("doc_id") != F.col("keeper"))
               .groupBy(F.col("doc_id").alias("__dropped_from"), F.col("version").alias("__dropped_version"))
               .agg(F.collect_set("position").alias("__dropped")))

    taken = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    split = documents.select(*taken, version.alias("__version"), F.split(text, "\n").alias("__lines"))
    joined = split.join(dropped.hint("shuffle_hash"), (F.col("doc_id") == F.col("__dropped_from"))
                        & (F.col("__version") == F.col("__dropped_version")), "left")
    order = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    out = joined.select(*taken, _without("__lines", "__dropped").alias("text"),
                        F.size("__lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return out.select(*order, "n_lines", "n_dropped")


def _without(lines: str, dropped: str) -> Column:
    """The lines but those at the dropped positions, joined again; linear in the number of lines."""
    cuts = F.concat(F.array(F.lit(-1)), F.array_sort(dropped), F.array(F.size(lines)))
    runs = F.zip_with(cuts, F.slice(cuts, 2, F.size(cuts) - 1), lambda cut, after: F.struct(
        (cut + 2).alias("first"), (after - cut - 1).alias("count")))
    kept = F.transform(F.filter(runs, lambda run: run["count"] > 0),
                       lambda run: F.slice(lines, run["first"], run["count"]))
    return F.when(F.col(dropped).isNull(), F.array_join(lines, "\n")).otherwise(F.array_join(F.flatten(kept), "\n"))
