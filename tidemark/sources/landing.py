"""Landed comma-separated stock files: reading, parsing and listing.

A landed line loads when, after one trailing carriage return is removed, it
splits on commas into exactly four fields and each field, trimmed of spaces,
is empty or an optional minus sign with 1 to 18 decimal digits. Empty lines
are skipped; every other line (header lines included) is rejected with a
reason. Parsing is a chain of built-in expressions per line: no shuffle, no
Python worker, and the same result however the lines are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INVENTORY_FIELDS = ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk", "inv_quantity_on_hand")
# An integer field: optional minus sign and 1 to 18 digits, or nothing at all.
# \A and \z anchor at the very ends, so a stray line break cannot slip through.
_INTEGER_FIELD = r"\A(-?[0-9]{1,18})?\z"


def _lines_of_files(reader, path: str) -> DataFrame:
    """Lines with the file and the place of the file's part (split) that a task read them from."""
    return reader.format("text").option("lineSep", "\n").load(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_number, line`` of lines read in parts, each part by one task.

    Spark cuts large files into parts. Rows of one part are numbered in order by the
    task that reads it, so a line's number is its distance from the part's first row plus
    the lines in the parts before. One small row per part is all that is shuffled. Both uses
    of ``lines`` must read the same parts, which holds for files that don't change.
    """
    rows = lines.withColumn("row", F.monotonically_increasing_id())
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("file_name", "part").agg(F.min("row").alias("first_row"), F.count("*").alias("lines")).select(
        F.col("file_name").alias("of_file"), F.col("part").alias("of_part"),
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first_row") + 1).alias("shift"))
    return rows.join(parts, (F.col("file_name") == F.col("of_file")) & (F.col("part") == F.col("of_part"))).select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_number"), "line")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files of any size as ``file_name, line_number, line`` rows.

    A final line break does not make an extra empty line.
    """
    return number_lines(_lines_of_files(spark.read, path))


def stream_landed_files(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Landed files as a stream; ``number_lines`` numbers the lines of each batch."""
    return _lines_of_files(spark.readStream.option("maxFilesPerTrigger", files_per_batch), path)


def parse_landed_lines(lines: DataFrame, fields: tuple[str, ...] = INVENTORY_FIELDS) -> DataFrame:
    """Classify each landed line and parse the ones that load.

    Adds ``status`` ('loaded', 'rejected' or 'skipped'), ``reason`` for
    rejected lines ('field_count' or 'bad_field') and one bigint column per
    field, NULL for an empty field and for lines that do not load.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    parts = F.split(text, ",", -1)
    n = len(fields)
    trimmed = [F.trim(F.get(parts, i)) for i in range(n)]
    all_ok = None
    for t in trimmed:
        ok = F.coalesce(t.rlike(_INTEGER_FIELD), F.lit(False))
        all_ok = ok if all_ok is None else all_ok & ok
    status = (F.when(text == "", "skipped")
              .when((F.size(parts) == n) & all_ok, "loaded").otherwise("rejected"))
    reason = (F.when(text == "", F.lit(None))
              .when(F.size(parts) != n, "field_count")
              .when(~all_ok, "bad_field"))
    out = lines.withColumn("status", status).withColumn("reason", reason)
    loaded = F.col("status") == "loaded"
    for name, t in zip(fields, trimmed):
        out = out.withColumn(name, F.when(loaded & (t != ""), t.cast("bigint")))
    return out


def landing_manifest(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, bytes (UTF-8, one per newline) and the largest line number."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("byte_count"),
        F.max("line_number").alias("max_line_number"))
