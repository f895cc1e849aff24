"""Tables for planners: catalog pages, stock movements and transfers, demand history and customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import MONEY, line_amount
from tidemark.operators import calendar as cal
from tidemark.operators import inventory as inv
from tidemark.operators import sales
from tidemark.operators.weekly import is_low_on_stock
from tidemark.plans.facts import weekly_fact_frame
from tidemark.sources import landing
from tidemark.sources.tables import RawTables

COUNTS_PER_TASK = 1_000_000


def page_links(t: RawTables) -> DataFrame:
    """The catalog page each item of an order came from: ``order_number, item_sk, page_sk``."""
    return t.catalog_sales_page.groupBy(F.col("csp_order_number").alias("order_number"), F.col("csp_item_sk").alias("item_sk")).agg(
        F.max("csp_catalog_page_sk").alias("page_sk"))


def sales_page_link(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A sample of ``n`` catalog lines joined to their catalog page.

    The limit is the point of the query: it shows that the page key joins.
    """
    t = RawTables(spark, tables_dir)
    link = (F.col("cs_order_number") == F.col("csp_order_number")) & (F.col("cs_item_sk") == F.col("csp_item_sk"))
    return (t.catalog_sales.join(t.catalog_sales_page, link)
            .join(t.catalog_page, F.col("csp_catalog_page_sk") == F.col("cp_catalog_page_sk"))
            .select(*t.catalog_sales.columns, *t.catalog_page.columns).limit(n))


def catalog_page_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per catalog page, pages without sales included.

    One further row with NULL page columns holds the usable lines whose page is
    unknown. Lines are summed per page and order first, so orders are counted
    without a distinct aggregate and front pages don't gather in one task.
    """
    t = RawTables(spark, tables_dir)
    lines = sales.usable_lines(sales.channel_lines(t.catalog_sales, "catalog", "cs_"))
    days = t.catalog_page.select(F.col("cp_catalog_page_sk").alias("page_sk"), "cp_start_date_sk", "cp_end_date_sk",
                                 F.lit(True).alias("known"))
    outside = (F.col("sold_date_sk") < F.col("cp_start_date_sk")) | (F.col("sold_date_sk") > F.col("cp_end_date_sk"))
    per_order = (lines.join(page_links(t), ["order_number", "item_sk"], "left").join(days, "page_sk", "left")
                 .groupBy(F.when(F.col("known"), F.col("page_sk")).alias("page_sk"), "order_number")
                 .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amt").alias("sales_amt"),
                      F.sum("net_profit").alias("net_profit"), F.count_if(outside).alias("outside_lines")))
    totals = per_order.groupBy("page_sk").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("orders"), F.sum("quantity").alias("quantity"),
        F.sum("sales_amt").cast(MONEY).alias("sales_amt"), F.sum("net_profit").cast(MONEY).alias("net_profit"),
        F.sum("outside_lines").alias("outside_lines"))
    pages = t.catalog_page.select(F.col("cp_catalog_page_sk").alias("catalog_page_sk"), F.col("cp_catalog_number").alias("catalog_number"),
                                  F.col("cp_catalog_page_number").alias("catalog_page_number"), F.col("cp_department").alias("department"))
    # A full join keeps both pages without sales and the row of unknown pages.
    return pages.join(totals, F.col("catalog_page_sk") == F.col("page_sk"), "full").select(
        *pages.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "orders", "quantity")],
        F.coalesce("sales_amt", F.lit(0)).cast(MONEY).alias("sales_amt"), "net_profit",
        F.coalesce("outside_lines", F.lit(0)).cast("bigint").alias("outside_lines"))


def stock_movement_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change between successive stock counts, explained by sales and implied receipts.

    Sales of a count's own day precede the count. Both sides are summed to one
    row per day first; a running total of units sold then gives the sales
    between any two counts without pairing lines with counts.
    """
    t = RawTables(spark, tables_dir)
    sold = (sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales))
            .filter("warehouse_sk is not null").groupBy("item_sk", "warehouse_sk", F.col("sold_date_sk").alias("date_sk"))
            .agg(F.sum("quantity").alias("sold"), F.lit(None).cast("bigint").alias("counted")))
    counts = (t.inventory.filter("inv_quantity_on_hand is not null")
              .groupBy(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_date_sk").alias("date_sk"))
              .agg(F.lit(0).cast("bigint").alias("sold"), F.max("inv_quantity_on_hand").alias("counted")))
    by_day = Window.partitionBy("item_sk", "warehouse_sk").orderBy("date_sk")
    # The default frame takes in all rows of the same day.
    marks = sold.unionByName(counts).withColumn("total", F.sum("sold").over(by_day)).filter("counted is not null")
    steps = marks.select("item_sk", "warehouse_sk", F.lag("date_sk").over(by_day).alias("from_date_sk"), F.col("date_sk").alias("to_date_sk"),
                         F.lag("counted").over(by_day).alias("opening_qty"), F.col("counted").alias("closing_qty"),
                         (F.col("total") - F.lag("total").over(by_day)).alias("sold_qty"))
    return steps.filter("from_date_sk is not null").withColumn(
        "implied_receipts", F.col("closing_qty") - F.col("opening_qty") + F.col("sold_qty"))


def weekly_item_measures_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly quantity, amount, profit and average daily quantity per channel and item, years kept apart."""
    t = RawTables(spark, tables_dir)

    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"), F.sum("net_profit").alias("net_profit"))

    lines = sales.sales_lines(t.catalog_sales, t.web_sales).withColumn("amount", line_amount("sales_price", "quantity"))
    days = F.broadcast(t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "yr_num", "wk_num"))
    weekly = sums(sums(lines, "channel", "item_sk", "sold_date_sk").join(days, "sold_date_sk"), "channel", "yr_num", "wk_num", "item_sk")
    return weekly.join(t.item.select("i_item_sk", "i_product_name"), F.col("item_sk") == F.col("i_item_sk")).select(
        "channel", "yr_num", "wk_num", "i_item_sk", "i_product_name", F.col("quantity").alias("sum_qty_wk"),
        F.col("amount").cast(MONEY).alias("sum_amt_wk"), F.col("net_profit").cast(MONEY).alias("sum_profit_wk"),
        (F.col("quantity") / 7).alias("avg_qty_dy"))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month."""
    t = RawTables(spark, tables_dir)
    bought = (sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales)).filter("bill_customer_sk is not null and quantity > 0")
              .groupBy("bill_customer_sk", "sold_date_sk").agg(F.sum("sales_amt").alias("amount")))
    days = F.broadcast(t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), F.trunc("cal_dt", "month").alias("month")))
    monthly = bought.join(days, "sold_date_sk").groupBy("bill_customer_sk", "month").agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("bill_customer_sk"))
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("months_since"))
               .agg(F.count("*").alias("customers"), F.sum("amount").cast(MONEY).alias("sales_amt")))
    # Everyone of a cohort buys in its first month, its largest one.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "sales_amt")


def stock_transfer_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item low on stock in a warehouse, the other warehouses with stock to spare that week."""
    t = RawTables(spark, tables_dir)
    fact = weekly_fact_frame(t).filter("warehouse_sk is not null")
    sold = fact.select("warehouse_sk", "item_sk", "sold_wk_sk", "sum_qty_wk")
    spare = (inv.weekly_stock(t.inventory, cal.bounded_calendar(t.date_dim)).join(sold, ["warehouse_sk", "item_sk", "sold_wk_sk"], "left")
             .select("item_sk", "sold_wk_sk", F.col("warehouse_sk").alias("from_warehouse_sk"),
                     (F.col("stock") - F.coalesce("sum_qty_wk", F.lit(0))).alias("spare_qty")).filter("spare_qty > 0"))
    low = fact.filter("low_stock_flg_wk").select("item_sk", "sold_wk_sk", F.col("warehouse_sk").alias("to_warehouse_sk"),
                                                 (F.col("sum_qty_wk") - F.col("inv_on_hand_qty_wk")).alias("short_qty"))
    return low.join(spare, ["item_sk", "sold_wk_sk"]).filter("to_warehouse_sk != from_warehouse_sk").select(
        "item_sk", "sold_wk_sk", "to_warehouse_sk", "from_warehouse_sk", "short_qty", "spare_qty")


def weekly_demand_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless weekly demand per item and warehouse with stock and earlier weeks' sales, to train forecasts on.

    A pair's weeks run from its first sale to the latest week in which any
    warehouse sold; ``is_complete`` is false for a week that sales don't reach
    the end of yet. Each week with sales fills the weeks up to the pair's next
    one, so the grid needs no join with the sales.
    """
    t = RawTables(spark, tables_dir)
    cal.assert_calendar_valid(t.date_dim)
    weeks = cal.bounded_calendar(t.date_dim)
    usable = sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales))
    keys = ["item_sk", "warehouse_sk", "sold_wk_sk"]
    sums = (usable.join(weeks.withColumnRenamed("d_date_sk", "sold_date_sk"), "sold_date_sk").groupBy(*keys)
            .agg(F.sum("quantity").alias("sold"), F.max("sold_date_sk").alias("last_day")))
    in_fact = F.col("warehouse_sk").isNotNull() & (F.col("sold") > 0)
    ends = sums.agg(F.struct(F.max(F.when(in_fact, F.col("sold_wk_sk"))).alias("week"), F.max("last_day").alias("day"))).scalar()
    pair = Window.partitionBy("item_sk", "warehouse_sk")
    next_sale = F.coalesce(F.lead("sold_wk_sk").over(pair.orderBy("sold_wk_sk")), ends.getField("week") + 7)
    filled = (sums.filter(in_fact).select("item_sk", "warehouse_sk", "sold", F.col("sold_wk_sk").alias("sale_wk"), next_sale.alias("next_sale"))
              .withColumn("sold_wk_sk", F.explode(F.sequence("sale_wk", F.col("next_sale") - 7, F.lit(7).cast("bigint"))))
              .select(*keys, F.when(F.col("sold_wk_sk") == F.col("sale_wk"), F.col("sold")).otherwise(0).alias("sum_qty_wk")))
    order = pair.orderBy("sold_wk_sk")
    return (filled.join(inv.weekly_stock(t.inventory, weeks), keys, "left")
            .select(*keys, "sum_qty_wk", is_low_on_stock("sum_qty_wk", "stock").alias("low_stock_flg_wk"), F.col("stock").alias("on_hand_qty"))
            .select("*", F.lag("sum_qty_wk").over(order).alias("qty_prev_1"),
                    F.when(F.row_number().over(order) > 4, F.avg("sum_qty_wk").over(order.rowsBetween(-4, -1))).alias("avg_qty_prev_4"),
                    (F.col("sold_wk_sk") + 6 <= ends.getField("day")).alias("is_complete")))


def demand_baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per week of three simple forecasts: last week, the mean of four weeks and the same week a year ago.

    A trained forecast is worth its cost only if it beats them. All three are
    measured on the same rows: complete weeks with a year of history.
    """
    order = Window.partitionBy("item_sk", "warehouse_sk").orderBy("sold_wk_sk")
    panel = weekly_demand_panel(spark, tables_dir).filter("is_complete").withColumn("year_ago", F.lag("sum_qty_wk", 52).over(order))
    methods = {"last_week": "qty_prev_1", "mean_4_weeks": "avg_qty_prev_4", "year_ago": "year_ago"}
    errors = panel.filter("year_ago is not null").select("sold_wk_sk", "sum_qty_wk", F.explode(F.create_map(*[
        c for name, column in methods.items() for c in (F.lit(name), F.col(column) - F.col("sum_qty_wk").cast("double"))])).alias("method", "error"))
    return errors.groupBy("sold_wk_sk", "method").agg(
        F.count("*").alias("pairs"), F.sum("sum_qty_wk").alias("actual_qty"),
        F.avg(F.abs("error")).alias("mean_abs_error"), F.avg("error").alias("mean_error"))


def low_stock_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of low-stock weeks per item and warehouse: how long shortages last and which are still open."""
    fact = weekly_fact_frame(RawTables(spark, tables_dir)).filter("warehouse_sk is not null").select(
        "item_sk", "warehouse_sk", "sold_wk_sk", "sum_qty_wk", "low_stock_flg_wk")
    order = Window.partitionBy("item_sk", "warehouse_sk").orderBy("sold_wk_sk")
    # Weeks of one run lie 7 days apart, so week less 7 times its number is the same for all of them.
    runs = fact.filter("low_stock_flg_wk").withColumn("run", F.col("sold_wk_sk") - 7 * F.row_number().over(order))
    return (runs.groupBy("item_sk", "warehouse_sk", "run")
            .agg(F.min("sold_wk_sk").alias("first_wk_sk"), F.max("sold_wk_sk").alias("last_wk_sk"),
                 F.count("*").alias("weeks"), F.sum("sum_qty_wk").alias("sum_qty")).drop("run")
            .withColumn("is_open", F.col("last_wk_sk") == fact.agg(F.max("sold_wk_sk")).scalar()))


def inventory_reload_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that loading the landed stock files would add, change, keep or lose, per count date. Writes nothing.

    Rows are dealt out by count before they are grouped, about ``COUNTS_PER_TASK`` to
    a task. Stock tables compress so well that one file part holds more counts than a task can group.
    """
    t = RawTables(spark, tables_dir)
    keys = landing.INVENTORY_FIELDS[:3]
    landed = landing.parse_landed_lines(t.inventory_landing).filter("status = 'loaded'")
    both = t.inventory.select(*landing.INVENTORY_FIELDS, F.lit(True).alias("old")).unionByName(
        landed.select(*landing.INVENTORY_FIELDS, F.lit(False).alias("old")))
    tasks = max(spark.sparkContext.defaultParallelism, (t.inventory.count() + t.inventory_landing.count()) // COUNTS_PER_TASK)
    quantities = both.repartition(tasks, *keys).groupBy(*landing.INVENTORY_FIELDS).agg(F.bool_or("old").alias("old"), F.bool_or(~F.col("old")).alias("new"))
    counts = quantities.groupBy(*keys).agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"),
                                           F.bool_and(F.col("old") & F.col("new")).alias("same"))
    return counts.groupBy("inv_date_sk").agg(
        F.count_if(F.col("new") & ~F.col("old")).alias("added"),
        F.count_if(F.col("new") & F.col("old") & ~F.col("same")).alias("changed"),
        F.count_if("same").alias("unchanged"), F.count_if(F.col("old") & ~F.col("new")).alias("lost"))
