"""Data-quality checks on the raw sales and stock feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import calendar as cal
from tidemark.operators import inventory as inv
from tidemark.operators import sales
from tidemark.sources.tables import RawTables

QUALITY_CHECKS = (
    "lines", "null_date", "date_not_in_calendar", "null_quantity", "non_positive_quantity", "null_price",
    "null_profit", "null_warehouse", "unknown_warehouse", "unknown_item", "null_customer", "unknown_customer",
    "repeated", "late",
)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines the facts cannot count, with the reasons, in a fixed order."""
    reasons = F.array_compact(F.array(
        F.when(F.col("sold_date_sk").isNull(), F.lit("null_date")),
        F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
        F.when(F.col("sales_price").isNull(), F.lit("null_price")),
    ))
    return lines.filter(F.col("sold_date_sk").isNull() | F.col("quantity").isNull() | F.col("sales_price").isNull()).select(
        "channel", "order_number", "sold_date_sk", "item_sk", "warehouse_sk", "quantity", "sales_price", "loaded_at",
        reasons.alias("reasons"))


def sales_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with a NULL date, quantity or price, and why."""
    t = RawTables(spark, tables_dir)
    return quarantined_lines(sales.sales_lines(t.catalog_sales, t.web_sales))


def _lines_where(condition) -> F.Column:
    """How many lines of rows with their number ``n`` meet a condition."""
    return F.sum(F.when(condition, F.col("n")))


def sales_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing each quality check, per channel; every pair appears.

    Equal lines are folded into one row with their number first. All checks
    read these rows, so each sales table is scanned and shuffled once. No check
    filters them, as a filter would move into a scan of its own. Checks against
    dimensions sum the rows per key, so each lookup meets one row per key and
    a hot customer or item adds nothing to any join partition.
    """
    t = RawTables(spark, tables_dir)
    lines = sales.sales_lines(t.catalog_sales, t.web_sales)
    rows = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    calendar = F.broadcast(t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "cal_dt"))
    base = rows.join(calendar, "sold_date_sk", "left").groupBy("channel").agg(
        F.sum("n").alias("lines"),
        _lines_where(F.col("sold_date_sk").isNull()).alias("null_date"),
        _lines_where(F.col("sold_date_sk").isNotNull() & F.col("cal_dt").isNull()).alias("date_not_in_calendar"),
        _lines_where(F.col("quantity").isNull()).alias("null_quantity"),
        _lines_where(F.col("quantity") <= 0).alias("non_positive_quantity"),
        _lines_where(F.col("sales_price").isNull()).alias("null_price"),
        _lines_where(F.col("net_profit").isNull()).alias("null_profit"),
        _lines_where(F.col("warehouse_sk").isNull()).alias("null_warehouse"),
        _lines_where(F.col("bill_customer_sk").isNull()).alias("null_customer"),
        _lines_where(F.datediff(F.to_date("loaded_at"), F.col("cal_dt")) >= 7).alias("late"),
        F.sum(F.col("n") - 1).alias("repeated"),
    )

    def unknown(key: str, known: DataFrame, name: str, count_null: bool = False) -> DataFrame:
        # An anti join would move below the sums, into a scan of its own.
        per_key = rows.groupBy("channel", key).agg(F.sum("n").alias("n")).join(
            known.distinct().withColumn("known", F.lit(True)), key, "left")
        return per_key.groupBy("channel").agg(
            _lines_where(F.col("known").isNull() & (F.lit(count_null) | F.col(key).isNotNull())).alias(name))

    parts = [unknown("warehouse_sk", t.warehouse.select(F.col("w_warehouse_sk").alias("warehouse_sk")), "unknown_warehouse"),
             unknown("item_sk", t.item.select(F.col("i_item_sk").alias("item_sk")), "unknown_item", count_null=True),
             unknown("bill_customer_sk", t.customer_feed.select(F.col("c_customer_sk").alias("bill_customer_sk")), "unknown_customer")]
    channels = t.catalog_sales.sparkSession.createDataFrame([("catalog",), ("web",)], "channel string")
    wide = channels.join(base, "channel", "left")
    for p in parts:
        wide = wide.join(p, "channel", "left")
    stacked = wide.select("channel", F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("line_count"))
        for c in QUALITY_CHECKS])).alias("m"))
    return stacked.select("channel", "m.check", "m.line_count")


def inventory_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows breaking the one-per-day and one-date-per-week grain."""
    t = RawTables(spark, tables_dir)
    same_day = t.inventory.groupBy("inv_date_sk", "inv_item_sk", "inv_warehouse_sk").agg(
        F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1).select(
        F.lit("same_day").alias("kind"), "inv_item_sk", "inv_warehouse_sk", F.col("inv_date_sk").alias("period_sk"),
        "row_count")
    same_week = inv.dated_inventory(t.inventory, cal.bounded_calendar(t.date_dim)).groupBy(
        "inv_item_sk", "inv_warehouse_sk", "sold_wk_sk").agg(
        F.count_distinct("inv_date_sk").alias("row_count")).filter(F.col("row_count") > 1).select(
        F.lit("same_week").alias("kind"), "inv_item_sk", "inv_warehouse_sk", F.col("sold_wk_sk").alias("period_sk"),
        "row_count")
    return same_day.unionByName(same_week)


def inventory_landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed stock lines the loader rejects, with file, line number and reason."""
    from tidemark.sources.landing import parse_landed_lines

    parsed = parse_landed_lines(RawTables(spark, tables_dir).inventory_landing)
    return parsed.filter(F.col("status") == "rejected").select("file_name", "line_number", "line", "reason")


def customer_feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with differing rows within one extract, set aside from the history."""
    from tidemark.operators.scd2 import CUSTOMER_COLUMNS, conflicting_rows

    return conflicting_rows(RawTables(spark, tables_dir).customer_feed).select(
        "extract_date", *CUSTOMER_COLUMNS, F.col("day_rows").alias("distinct_rows"))
