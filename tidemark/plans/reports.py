"""Revenue, channel, customer and stock reports over both sales channels.

Sales are reduced to one row per joining key (customer, item, warehouse and
week) before any dimension joins, so a hot key - a large account, the
best-selling item, the main warehouse - is folded by the map-side partial
aggregate and never becomes one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import MONEY, cents, normalise_text
from tidemark.operators import calendar as cal
from tidemark.operators import inventory as inv
from tidemark.operators import sales
from tidemark.plans.customers import dimension_frame
from tidemark.plans.facts import weekly_fact_frame
from tidemark.sources.tables import RawTables


def _usable(t: RawTables) -> DataFrame:
    return sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales))


def _dated(t: RawTables, usable: DataFrame, *cols: str) -> DataFrame:
    weeks = cal.bounded_calendar(t.date_dim).select(F.col("d_date_sk").alias("sold_date_sk"), *cols)
    return usable.join(weeks, "sold_date_sk", "inner")


def revenue_by_customer(t: RawTables, group_cols: list[str]) -> DataFrame:
    """Lines, quantity, amount and distinct customers per customer attribute.

    Lines are first summed per ``bill_customer_sk``; those per-customer rows
    meet the current dimension one to one, and are then summed per group.
    Lines without a matched customer fall in the group whose values are NULL.
    """
    per_customer = _usable(t).groupBy("bill_customer_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amt").alias("sales_amt"))
    dim = dimension_frame(t, ["c_customer_sk", *group_cols]).withColumn("bill_customer_sk", F.col("c_customer_sk"))
    joined = per_customer.join(dim, "bill_customer_sk", "left")
    return joined.groupBy(*group_cols).agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amt").cast(MONEY).alias("sales_amt"),
        F.count_distinct("c_customer_sk").alias("customers"))


def revenue_by_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by the income band of the buyer's household."""
    return revenue_by_customer(RawTables(spark, tables_dir), ["ib_lower_bound", "ib_upper_bound"])


def revenue_by_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by the buyer's gender, marital status and education."""
    return revenue_by_customer(RawTables(spark, tables_dir), ["cd_gender", "cd_marital_status", "cd_education_status"])


def revenue_by_customer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by the state of the buyer's current address."""
    return revenue_by_customer(RawTables(spark, tables_dir), ["ca_state"])


def customer_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buying customer: lines, orders, quantity, amount, profit, first and last sale.

    The distinct order count is planned as a two-level aggregate (customer
    and order first), so one large account does not hold its orders in a
    single task.
    """
    t = RawTables(spark, tables_dir)
    return _usable(t).filter(F.col("bill_customer_sk").isNotNull()).groupBy("bill_customer_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("channel", "order_number").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amt").cast(MONEY).alias("sales_amt"),
        F.sum("net_profit").cast(MONEY).alias("net_profit"),
        F.min("sold_date_sk").alias("first_sold_date_sk"),
        F.max("sold_date_sk").alias("last_sold_date_sk"))


def monthly_channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, amount and profit per channel and calendar month."""
    t = RawTables(spark, tables_dir)
    calendar = F.broadcast(t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "cal_dt"))
    # Sum per channel and day first; the calendar lookup then touches one row per day.
    per_day = _usable(t).groupBy("channel", "sold_date_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("sales_amt").alias("sales_amt"), F.sum("net_profit").alias("net_profit"))
    dated = per_day.join(calendar, "sold_date_sk", "inner")
    return dated.groupBy("channel", F.year("cal_dt").cast("bigint").alias("cal_year"),
                         F.month("cal_dt").cast("bigint").alias("cal_month")).agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amt").cast(MONEY).alias("sales_amt"), F.sum("net_profit").cast(MONEY).alias("net_profit"))


def channel_mix_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog and web amounts per item and the web share of their total."""
    t = RawTables(spark, tables_dir)
    amt = F.col("sales_amt")
    agg = _usable(t).filter(F.col("item_sk").isNotNull()).groupBy("item_sk").agg(
        F.coalesce(F.sum(F.when(F.col("channel") == "catalog", amt)), F.lit(0)).cast(MONEY).alias("catalog_amt"),
        F.coalesce(F.sum(F.when(F.col("channel") == "web", amt)), F.lit(0)).cast(MONEY).alias("web_amt"))
    total = F.col("catalog_amt") + F.col("web_amt")
    return agg.withColumn("web_share", F.when(total != 0, F.col("web_amt").cast("double") / total.cast("double")))


def low_stock_by_warehouse_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse and week: item-weeks sold, flagged low, and without stock."""
    weekly = weekly_fact_frame(RawTables(spark, tables_dir))
    return weekly.groupBy("warehouse_sk", "sold_wk_sk").agg(
        F.count(F.lit(1)).alias("item_weeks"),
        F.count(F.when(F.col("low_stock_flg_wk"), 1)).alias("flagged"),
        F.count(F.when(F.col("inv_on_hand_qty_wk") == 0, 1)).alias("missing_stock"),
    ).withColumn("flagged_share", F.col("flagged").cast("double") / F.col("item_weeks").cast("double")).select(
        "warehouse_sk", "sold_wk_sk", "item_weeks", "flagged", "flagged_share", "missing_stock")


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity, amount and items per cleaned item category."""
    t = RawTables(spark, tables_dir)
    per_item = _usable(t).groupBy("item_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amt").alias("sales_amt"))
    items = t.item.select(F.col("i_item_sk").alias("item_sk"), normalise_text(F.col("i_category")).alias("category"))
    return per_item.join(items, "item_sk", "left").groupBy("category").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amt").cast(MONEY).alias("sales_amt"), F.count_distinct("item_sk").alias("items"))


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per channel and number of lines, over every line."""
    t = RawTables(spark, tables_dir)
    lines = sales.sales_lines(t.catalog_sales, t.web_sales)
    sizes = lines.groupBy("channel", "order_number").agg(F.count(F.lit(1)).alias("order_lines"))
    return sizes.groupBy("channel", "order_lines").agg(F.count(F.lit(1)).alias("orders"))


def warehouse_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, amount, items sold and weekly stock per warehouse and week."""
    t = RawTables(spark, tables_dir)
    weeks = cal.bounded_calendar(t.date_dim)
    sold = _dated(t, _usable(t).filter(F.col("warehouse_sk").isNotNull()), "sold_wk_sk").groupBy(
        "warehouse_sk", "sold_wk_sk").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amt").alias("sales_amt"),
        F.count_distinct("item_sk").alias("items_sold"))
    stock = inv.weekly_inventory_latest(t.inventory, weeks).groupBy("warehouse_sk", "sold_wk_sk").agg(
        F.sum("inv_on_hand_qty").alias("stock"))
    names = t.warehouse.select(F.col("w_warehouse_sk").alias("warehouse_sk"), "w_warehouse_name")
    both = sold.join(stock, ["warehouse_sk", "sold_wk_sk"], "full_outer").join(names, "warehouse_sk", "left")
    return both.select(
        "warehouse_sk", "sold_wk_sk", "w_warehouse_name",
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("sales_amt", F.lit(0)).cast(MONEY).alias("sales_amt"),
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"))


def unsold_stock_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-warehouse weeks with stock on hand and no row in the weekly fact."""
    t = RawTables(spark, tables_dir)
    weeks = cal.bounded_calendar(t.date_dim)
    stock = inv.weekly_inventory_latest(t.inventory, weeks).filter(F.col("inv_on_hand_qty") > 0)
    sold = weekly_fact_frame(t).select("item_sk", "warehouse_sk", "sold_wk_sk")
    return stock.join(sold, ["item_sk", "warehouse_sk", "sold_wk_sk"], "left_anti").select(
        "item_sk", "warehouse_sk", "sold_wk_sk", "inv_on_hand_qty")


def stock_gap_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly fact rows reading stock 0, split by why."""
    t = RawTables(spark, tables_dir)
    weeks = cal.bounded_calendar(t.date_dim)
    # max(struct(date, qty)) orders NULL quantities first, so its quantity is
    # NULL exactly when every row on the week's latest date is NULL.
    counts = inv.dated_inventory(t.inventory, weeks).groupBy(
        F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_item_sk").alias("item_sk"), "sold_wk_sk").agg(
        F.max(F.struct("inv_date_sk", "inv_quantity_on_hand")).alias("latest")).select(
        "warehouse_sk", "item_sk", "sold_wk_sk", F.lit(True).alias("counted"),
        F.col("latest.inv_quantity_on_hand").isNull().alias("all_null"))
    gaps = weekly_fact_frame(t).filter(F.col("inv_on_hand_qty_wk") == 0).select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sum_qty_wk")
    joined = gaps.join(counts, ["warehouse_sk", "item_sk", "sold_wk_sk"], "left")
    status = (F.when(F.col("warehouse_sk").isNull(), "no_warehouse")
              .when(F.col("counted").isNull(), "missing")
              .when(F.col("all_null"), "null").otherwise("zero"))
    return joined.select("warehouse_sk", "item_sk", "sold_wk_sk", "sum_qty_wk", status.alias("count_status"))


def replenishment_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stock, the last four weeks' sales and weeks of cover per item and warehouse."""
    t = RawTables(spark, tables_dir)
    weeks = cal.bounded_calendar(t.date_dim)
    latest = F.max(F.struct(F.col("inv_date_sk").alias("d"),
                            F.coalesce(F.col("inv_quantity_on_hand"), F.lit(0)).alias("q"),
                            F.col("sold_wk_sk").alias("s")))
    pos = inv.dated_inventory(t.inventory, weeks).groupBy(
        F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk")).agg(
        latest.alias("l")).select("item_sk", "warehouse_sk", F.col("l.d").alias("latest_date_sk"),
                                  F.col("l.q").cast("bigint").alias("on_hand"), F.col("l.s").alias("sunday_sk"))
    # Daily quantities per item and warehouse meet the position one to one on
    # the pair; only days inside the four-week window add up.
    daily = _usable(t).groupBy("item_sk", "warehouse_sk", "sold_date_sk").agg(F.sum("quantity").alias("q"))
    window = daily.join(pos.select("item_sk", "warehouse_sk", "sunday_sk"), ["item_sk", "warehouse_sk"], "inner").filter(
        (F.col("sold_date_sk") >= F.col("sunday_sk") - 21) & (F.col("sold_date_sk") <= F.col("sunday_sk") + 6))
    recent = window.groupBy("item_sk", "warehouse_sk").agg(F.sum("q").alias("recent_qty"))
    out = pos.join(recent, ["item_sk", "warehouse_sk"], "left").withColumn(
        "recent_qty", F.coalesce(F.col("recent_qty"), F.lit(0)).cast("bigint"))
    avg = F.col("recent_qty").cast("double") / F.lit(4.0)
    return out.select("item_sk", "warehouse_sk", "latest_date_sk", "on_hand", "recent_qty", avg.alias("avg_weekly_qty"),
                      F.when(avg > 0, F.col("on_hand").cast("double") / avg).alias("weeks_of_cover"))


def sales_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per channel and days between sale and arrival."""
    t = RawTables(spark, tables_dir)
    calendar = F.broadcast(t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "cal_dt"))
    lines = sales.sales_lines(t.catalog_sales, t.web_sales).select("channel", "sold_date_sk", "loaded_at")
    lag = F.datediff(F.to_date("loaded_at"), F.col("cal_dt"))
    bucket = (F.when(lag < 0, "negative").when(lag <= 6, lag.cast("string"))
              .when(lag <= 13, "7-13").when(lag <= 29, "14-29").otherwise("30+"))
    return lines.join(calendar, "sold_date_sk", "inner").groupBy("channel", bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("lines"))


def loss_making_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose total profit is negative, with their share of loss-making lines."""
    t = RawTables(spark, tables_dir)
    agg = _usable(t).filter(F.col("item_sk").isNotNull()).groupBy("item_sk").agg(
        F.sum("net_profit").alias("total_profit"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("net_profit") < 0, 1)).alias("loss_lines")).filter(F.col("total_profit") < 0)
    names = t.item.select(F.col("i_item_sk").alias("item_sk"), "i_product_name")
    return agg.join(names, "item_sk", "left").select(
        "item_sk", "i_product_name", F.col("total_profit").cast(MONEY).alias("total_profit"), "lines", "loss_lines",
        (F.col("loss_lines").cast("double") / F.col("lines").cast("double")).alias("loss_share"))


def item_price_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling price spread per item against its list price."""
    t = RawTables(spark, tables_dir)
    per_price = _usable(t).filter(F.col("item_sk").isNotNull()).groupBy("item_sk", "sales_price").agg(
        F.count(F.lit(1)).alias("n"))
    items = t.item.select(F.col("i_item_sk").alias("item_sk"), F.col("i_current_price").alias("list_price"))
    return per_price.join(items, "item_sk", "left").groupBy("item_sk").agg(
        F.min("sales_price").alias("min_price"), F.max("sales_price").alias("max_price"),
        F.count(F.lit(1)).alias("price_points"), F.max("list_price").alias("list_price"),
        F.coalesce(F.sum(F.when(F.col("sales_price") < F.col("list_price"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("below_list_lines"))


def weekly_top_items_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the largest amount in each calendar week."""
    t = RawTables(spark, tables_dir)
    per_item = _dated(t, _usable(t).filter(F.col("item_sk").isNotNull()), "sold_wk_sk", "yr_num", "wk_num").groupBy(
        "sold_wk_sk", "item_sk").agg(F.max("yr_num").alias("yr_num"), F.max("wk_num").alias("wk_num"),
                                     F.sum("sales_amt").alias("sales_amt"))
    w = Window.partitionBy("sold_wk_sk").orderBy(F.desc("sales_amt"), F.asc("item_sk"))
    return per_item.withColumn("sales_rank", F.row_number().over(w).cast("bigint")).filter(
        F.col("sales_rank") <= k).select("sold_wk_sk", "yr_num", "wk_num", "sales_rank", "item_sk",
                                          F.col("sales_amt").cast(MONEY).alias("sales_amt"))


def weekly_item_sales_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of quantity per item."""
    t = RawTables(spark, tables_dir)
    per_week = _dated(t, _usable(t).filter(F.col("item_sk").isNotNull()), "sold_wk_sk").groupBy(
        "item_sk", "sold_wk_sk").agg(F.sum("quantity").cast("bigint").alias("qty"))
    w = Window.partitionBy("item_sk").orderBy("sold_wk_sk")
    prev_wk, prev_qty = F.lag("sold_wk_sk").over(w), F.lag("qty").over(w)
    out = per_week.select("item_sk", "sold_wk_sk", "qty",
                          F.when(prev_wk == F.col("sold_wk_sk") - 7, prev_qty).alias("prev_qty"))
    return out.withColumn("change", F.col("qty") - F.col("prev_qty"))


def customer_first_purchase_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded first-sale date of each current customer against the sales found."""
    t = RawTables(spark, tables_dir)
    first = _usable(t).filter(F.col("bill_customer_sk").isNotNull()).groupBy(
        F.col("bill_customer_sk").alias("c_customer_sk")).agg(F.min("sold_date_sk").alias("actual_first_sk"))
    dim = dimension_frame(t, ["c_customer_sk", "c_first_sales_date_sk"]).withColumnRenamed("c_first_sales_date_sk", "recorded_first_sk")
    joined = dim.join(first, "c_customer_sk", "left")
    status = (F.when(F.col("actual_first_sk").isNull(), "no_sales")
              .when(F.col("recorded_first_sk").isNull(), "no_record")
              .when(F.col("recorded_first_sk") == F.col("actual_first_sk"), "match").otherwise("differs"))
    return joined.select("c_customer_sk", "recorded_first_sk", "actual_first_sk", status.alias("status"))


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of usable lines, the daily fact and the weekly fact side by side."""
    from tidemark.plans.facts import daily_sales_frame

    t = RawTables(spark, tables_dir)
    lines = _usable(t).agg(F.sum("quantity").alias("q"), F.sum("sales_amt").alias("a"), F.sum("net_profit").alias("p"))
    daily = daily_sales_frame(t).agg(F.sum("daily_qnt").alias("dq"), F.sum("daily_sales_amt").alias("da"),
                                     F.sum("daily_net_profit").alias("dp"))
    weekly = weekly_fact_frame(t).agg(F.sum("sum_qty_wk").alias("wq"), F.sum("sum_amt_wk").alias("wa"),
                                      F.sum("sum_profit_wk").alias("wp"))
    def measures(df: DataFrame, q: str, a: str, p: str, out: str) -> DataFrame:
        # One row per measure, so the three totals meet in an equi-join on it.
        return df.select(F.explode(F.array(
            F.struct(F.lit("quantity").alias("measure"), F.col(q).cast(MONEY).alias(out)),
            F.struct(F.lit("amount").alias("measure"), F.col(a).cast(MONEY).alias(out)),
            F.struct(F.lit("profit").alias("measure"), F.col(p).cast(MONEY).alias(out)),
        )).alias("m")).select("m.*")

    out = (measures(lines, "q", "a", "p", "lines_total")
           .join(measures(daily, "dq", "da", "dp", "daily_total"), "measure")
           .join(measures(weekly, "wq", "wa", "wp", "weekly_total"), "measure"))
    return out.select("measure", "lines_total", "daily_total", "weekly_total",
                      F.col("lines_total").eqNullSafe(F.col("daily_total")).alias("daily_matches"))


def item_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items by falling revenue, classed A up to 80% of it, B up to 95% and C after that.

    Ranks and running totals don't pass through one task: items fall into
    bands by the length and first three digits of their amount, at most 900 to
    a power of ten. Totals run over the bands first, then within each band.
    """
    t = RawTables(spark, tables_dir)
    items = (_usable(t).filter("item_sk is not null").groupBy("item_sk").agg(F.sum("sales_amt").cast(MONEY).alias("sales_amt"))
             .filter("sales_amt > 0").withColumn("amount", cents(F.col("sales_amt"))))
    digits = F.col("amount").cast("string")
    items = items.withColumn("band", F.concat(F.lpad(F.length(digits).cast("string"), 2, "0"), F.substring(digits, 1, 3)))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = (items.groupBy("band").agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))
             .select("band", F.coalesce(F.sum("rows").over(above), F.lit(0)).alias("rows_above"),
                     F.coalesce(F.sum("total").over(above), F.lit(0)).alias("total_above"),
                     F.sum("total").over(Window.partitionBy()).alias("total")))
    order = Window.partitionBy("band").orderBy(F.desc("amount"), "item_sk")
    ranked = items.join(F.broadcast(bands), "band").select(
        "item_sk", "sales_amt", "amount", "total", (F.col("rows_above") + F.row_number().over(order)).alias("revenue_rank"),
        (F.col("total_above") + F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("running"))
    before = F.col("running") - F.col("amount")
    return ranked.select(
        "item_sk", "revenue_rank", "sales_amt", (F.col("running") / F.col("total")).alias("cumulative_share"),
        F.when(before * 5 < F.col("total") * 4, "A").when(before * 20 < F.col("total") * 19, "B").otherwise("C").alias("abc_class"))
