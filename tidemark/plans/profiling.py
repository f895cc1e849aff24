"""Profiling queries over the raw tables and the first weekly prototypes.

These keep the exploratory definitions as written: a "week" here is the week
number alone, so equal week numbers of different years merge, and sales use
the catalog channel only. The weekly fact in :mod:`tidemark.plans.facts` is
the measure to trust; these are kept for checking the raw data and for
comparison.

Every aggregate groups before it joins the item or warehouse tables, so the
map-side partial aggregate folds hot items and warehouses before a shuffle,
and the joins that remain touch already reduced rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import MONEY
from tidemark.sources.tables import RawTables


def _calendar(t: RawTables, *cols: str) -> DataFrame:
    return F.broadcast(t.date_dim.select("d_date_sk", *cols))


def calendar_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` calendar days with their keys, in date order."""
    return (RawTables(spark, tables_dir).date_dim.select("cal_dt", "d_date_sk")
            .orderBy(F.asc_nulls_last("cal_dt"), F.asc_nulls_last("d_date_sk")).limit(n))


def key_date_range(rows: DataFrame, key: str, date_dim: DataFrame) -> DataFrame:
    """First and last calendar date of ``key`` and the rows outside the calendar.

    ``first_date``/``last_date`` are the dates of the smallest and largest key
    found in the calendar; ``outside_calendar`` counts rows whose key is NULL
    or missing from it. One pass: a broadcast lookup and a global aggregate.
    """
    cal = F.broadcast(date_dim.select(F.col("d_date_sk").alias(key), "cal_dt"))
    looked_up = rows.select(key).join(cal, key, "left")
    return looked_up.agg(
        F.min_by("cal_dt", F.when(F.col("cal_dt").isNotNull(), F.col(key))).alias("first_date"),
        F.max_by("cal_dt", F.when(F.col("cal_dt").isNotNull(), F.col(key))).alias("last_date"),
        F.count(F.when(F.col("cal_dt").isNull(), 1)).alias("outside_calendar"),
    )


def catalog_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last catalog sale date and the lines without a calendar date."""
    t = RawTables(spark, tables_dir)
    return key_date_range(t.catalog_sales, "cs_sold_date_sk", t.date_dim)


def web_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last web sale date and the lines without a calendar date."""
    t = RawTables(spark, tables_dir)
    return key_date_range(t.web_sales, "ws_sold_date_sk", t.date_dim)


def inventory_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stock count date and the rows without a calendar date."""
    t = RawTables(spark, tables_dir)
    return key_date_range(t.inventory, "inv_date_sk", t.date_dim)


def sales_calendar_link(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A sample of ``n`` catalog lines joined to their calendar day.

    The limit is the point of the query: it shows that the date key joins.
    """
    t = RawTables(spark, tables_dir)
    cal = F.broadcast(t.date_dim)
    joined = t.catalog_sales.join(cal, F.col("cs_sold_date_sk") == F.col("d_date_sk"), "inner")
    return joined.select(*t.catalog_sales.columns, *t.date_dim.columns).limit(n)


def inventory_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows per date and item, to learn the inventory grain."""
    return (RawTables(spark, tables_dir).inventory.groupBy("inv_date_sk", "inv_item_sk")
            .agg(F.count(F.lit(1)).alias("counting")))


def inventory_cadence(spark: SparkSession, tables_dir: str, item_sk: int = 1) -> DataFrame:
    """Days and week numbers on which one item was counted, in any warehouse."""
    t = RawTables(spark, tables_dir)
    dates = t.inventory.filter(F.col("inv_item_sk") == item_sk).select(
        F.col("inv_date_sk").alias("d_date_sk")).distinct()
    return dates.join(_calendar(t, "cal_dt", "wk_num"), "d_date_sk", "inner").select("cal_dt", "wk_num").distinct()


def item_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item keys against the number of item rows."""
    return RawTables(spark, tables_dir).item.agg(
        F.count_distinct("i_item_sk").alias("individual_items"), F.count(F.lit(1)).alias("total_items"))


def customer_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers over every extract of the customer feed."""
    return RawTables(spark, tables_dir).customer_feed.agg(
        F.count_distinct("c_customer_sk").alias("individual_customers"), F.count(F.lit(1)).alias("feed_rows"))


def item_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, distinct customer ids and stock item keys, joined literally.

    Kept as the exploration wrote it: items join inventory on the item key
    and the customer feed on ``i_item_sk = c_customer_sk`` (an item key
    compared with a customer key), so both counts are at most 1 for unique
    keys. Each side is reduced to one row per key before the joins, which
    gives the same distinct counts without multiplying stock rows by feed
    rows.
    """
    t = RawTables(spark, tables_dir)
    stocked = t.inventory.select(F.col("inv_item_sk").alias("i_item_sk")).distinct().withColumn("num_inventory", F.lit(1))
    feed = t.customer_feed.groupBy(F.col("c_customer_sk").alias("i_item_sk")).agg(
        F.count_distinct("c_customer_id").alias("num_order"))
    items = t.item.select("i_item_sk", "i_product_name").distinct()
    return items.join(stocked, "i_item_sk", "inner").join(feed, "i_item_sk", "inner").select(
        "i_item_sk", "i_product_name", F.col("num_order").cast("bigint"), F.col("num_inventory").cast("bigint"))


def catalog_week_item(t: RawTables, measures: dict[str, Column], item_sk: int | None = None) -> DataFrame:
    """Catalog lines per week number and item, with ``measures`` aggregated.

    Lines join the calendar (broadcast) and are aggregated per
    ``(wk_num, item)`` before the item join, which then only keeps items
    present in ``item`` and adds their name. Unique item keys make this equal
    to joining first.
    """
    lines = t.catalog_sales
    if item_sk is not None:
        lines = lines.filter(F.col("cs_item_sk") == item_sk)
    dated = lines.join(_calendar(t, "wk_num"), F.col("cs_sold_date_sk") == F.col("d_date_sk"), "inner")
    agg = dated.groupBy("wk_num", F.col("cs_item_sk").alias("i_item_sk")).agg(
        *[expr.alias(name) for name, expr in measures.items()])
    items = t.item.select("i_item_sk", "i_product_name")
    return agg.join(items, "i_item_sk", "inner").select("wk_num", "i_item_sk", "i_product_name", *measures)


def weekly_item_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog quantity per week number and item."""
    return catalog_week_item(RawTables(spark, tables_dir),
                             {"quantity_per_week": F.sum("cs_quantity").cast("bigint")})


def weekly_item_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog amount (unit price times quantity) per week number and item."""
    return catalog_week_item(RawTables(spark, tables_dir), {
        "amount_per_week": F.sum(F.col("cs_sales_price") * F.col("cs_quantity")).cast(MONEY)})


def item_amount_check(spark: SparkSession, tables_dir: str, item_sk: int = 1) -> DataFrame:
    """One item's weekly quantity and summed unit price side by side."""
    return catalog_week_item(RawTables(spark, tables_dir), {
        "quantity_per_week": F.sum("cs_quantity").cast("bigint"),
        "sum_sales_price": F.sum("cs_sales_price").cast(MONEY),
    }, item_sk=item_sk)


def weekly_profitable_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-number and item pairs with positive catalog profit, largest first."""
    df = catalog_week_item(RawTables(spark, tables_dir), {"profit_per_week": F.sum("cs_net_profit").cast(MONEY)})
    return df.filter(F.col("profit_per_week") > 0).orderBy(F.desc_nulls_last("profit_per_week"))


def weekly_avg_daily_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly catalog quantity over 7 per week number and item, where positive."""
    df = catalog_week_item(RawTables(spark, tables_dir), {
        "avg_qnt_per_day": (F.sum("cs_quantity") / F.lit(7.0)).cast("double")})
    return df.filter(F.col("avg_qnt_per_day") > 0).orderBy(F.desc_nulls_last("avg_qnt_per_day"))


def _warehouse_week_stock(t: RawTables) -> DataFrame:
    dated = t.inventory.join(_calendar(t, "wk_num"), F.col("inv_date_sk") == F.col("d_date_sk"), "inner")
    agg = dated.groupBy("wk_num", F.col("inv_warehouse_sk").alias("w_warehouse_sk")).agg(
        F.sum("inv_quantity_on_hand").cast("bigint").alias("inv_on_hand_qnt_per_week"))
    wh = t.warehouse.select("w_warehouse_sk", "w_warehouse_name")
    return agg.join(wh, "w_warehouse_sk", "inner").select(
        "wk_num", "w_warehouse_sk", "w_warehouse_name", "inv_on_hand_qnt_per_week")


def weekly_warehouse_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock counted per week number and warehouse, largest first (NULLs first)."""
    return _warehouse_week_stock(RawTables(spark, tables_dir)).orderBy(F.desc_nulls_first("inv_on_hand_qnt_per_week"))


def _same_day_pairs(t: RawTables) -> DataFrame:
    """Sales matched to stock counted the same day, pre-aggregated per day and item.

    The exploration pairs every catalog line with every stock row of the same
    date and item, in any warehouse. Summing over those pairs equals summing
    per (date, item) each side's total times the other side's row count, so
    both sides are aggregated first and joined one to one; the pairs are
    never built. Columns: ``d_date_sk, i_item_sk`` plus pair-weighted sums
    and non-NULL counts of each side.
    """
    items = t.item.select("i_item_sk").distinct()
    cal = _calendar(t)
    sales = (t.catalog_sales.select(F.col("cs_sold_date_sk").alias("d_date_sk"), F.col("cs_item_sk").alias("i_item_sk"),
                                    "cs_quantity")
             .join(cal, "d_date_sk", "inner")
             .groupBy("d_date_sk", "i_item_sk").agg(
                 F.count(F.lit(1)).alias("s_rows"), F.sum("cs_quantity").alias("s_qty"),
                 F.count("cs_quantity").alias("s_qty_n")))
    stock = (t.inventory.select(F.col("inv_date_sk").alias("d_date_sk"), F.col("inv_item_sk").alias("i_item_sk"),
                                "inv_quantity_on_hand")
             .groupBy("d_date_sk", "i_item_sk").agg(
                 F.count(F.lit(1)).alias("i_rows"), F.sum("inv_quantity_on_hand").alias("i_qty"),
                 F.count("inv_quantity_on_hand").alias("i_qty_n")))
    return sales.join(stock, ["d_date_sk", "i_item_sk"], "inner").join(items, "i_item_sk", "inner").select(
        "d_date_sk", "i_item_sk",
        (F.col("s_qty") * F.col("i_rows")).alias("pair_qty"), (F.col("s_qty_n") * F.col("i_rows")).alias("pair_qty_n"),
        (F.col("i_qty") * F.col("s_rows")).alias("pair_inv"), (F.col("i_qty_n") * F.col("s_rows")).alias("pair_inv_n"),
    )


def _sum_or_null(total: str, nonnull: str) -> Column:
    return F.when(F.sum(nonnull) > 0, F.sum(total)).cast("bigint")


def weeks_of_supply_same_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock over quantity per week number and item from same-day matches."""
    t = RawTables(spark, tables_dir)
    pairs = _same_day_pairs(t).join(_calendar(t, "wk_num"), "d_date_sk", "inner")
    agg = pairs.groupBy("wk_num", "i_item_sk").agg(
        _sum_or_null("pair_qty", "pair_qty_n").alias("q"), _sum_or_null("pair_inv", "pair_inv_n").alias("s"))
    names = t.item.select("i_item_sk", "i_product_name")
    return (agg.join(names, "i_item_sk", "inner")
            .select("wk_num", "i_item_sk", "i_product_name",
                    F.try_divide(F.col("s").cast("double"), F.col("q").cast("double")).alias("wks_sply"))
            .filter(F.col("wks_sply") > 0).orderBy(F.desc_nulls_last("wks_sply")))


def weeks_of_supply_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's weekly quantity against each warehouse's weekly stock.

    Matched on the week number alone, as the exploration does: every item
    row of a week pairs with every warehouse row of that week, and the
    warehouse is not output, so rows repeat. The stock side has at most one
    row per week number and warehouse, so it is broadcast after a size check.
    """
    t = RawTables(spark, tables_dir)
    qty = weekly_item_quantity(spark, tables_dir)
    stock = _warehouse_week_stock(t).select("wk_num", "inv_on_hand_qnt_per_week")
    return (qty.join(stock, "wk_num", "inner")
            .select("wk_num", "i_item_sk", "i_product_name", "quantity_per_week", "inv_on_hand_qnt_per_week",
                    F.try_divide(F.col("inv_on_hand_qnt_per_week").cast("double"),
                                 F.when(F.col("quantity_per_week") != 0, F.col("quantity_per_week")).cast("double")
                                 ).alias("wks_sply"))
            .orderBy(F.desc_nulls_last("wks_sply")))


def _overall(t: RawTables) -> DataFrame:
    pairs = _same_day_pairs(t)
    return pairs.agg(
        (_sum_or_null("pair_qty", "pair_qty_n") / F.lit(7.0)).alias("avg_qnt_per_day"),
        _sum_or_null("pair_inv", "pair_inv_n").alias("inv_on_hand_qnt_per_week"))


def low_stock_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: daily quantity, stock and a three-valued low-stock flag."""
    df = _overall(RawTables(spark, tables_dir))
    a, s = F.col("avg_qnt_per_day"), F.col("inv_on_hand_qnt_per_week")
    return df.select(a, s, ((a > 0) & (a > s)).alias("low_stock_flg_wk"))


def low_stock_overall_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`low_stock_overall`, with FALSE where the flag would be NULL."""
    df = _overall(RawTables(spark, tables_dir))
    a, s = F.col("avg_qnt_per_day"), F.col("inv_on_hand_qnt_per_week")
    return df.select(a, s, F.when((a > 0) & (a > s), True).otherwise(False).alias("low_stock_flg_wk"))
