"""Put late sales lines back into the stored facts.

The daily refresh only looks at the newest stored day and later ones, so a
line that arrives after its day has passed is never counted. This job finds
those lines and derives their days, and the weeks these belong to, anew from
all lines. It never adds to what is stored, so a stopped repair simply runs
again, and repairing twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import MONEY
from tidemark.operators import calendar as cal
from tidemark.operators import incremental as inc
from tidemark.operators import inventory as inv
from tidemark.operators import sales
from tidemark.operators.weekly import WEEKLY_COLUMNS, weekly_sales_inventory
from tidemark.plans.incremental import replay_daily_frame
from tidemark.plans.jobs import DAILY, DEFAULT_BUCKET_WIDTH, WEEKLY, bucket_of
from tidemark.session import run_folder, shared_root
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables


def late_sales_by_day(t: RawTables) -> DataFrame:
    """What each day lacks in facts that are refreshed after every load day, with its week."""
    lost = inc.lost_lines(sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales)))
    days = lost.groupBy("sold_date_sk").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("qty_added"),
        F.sum("sales_amt").cast(MONEY).alias("amt_added"), F.sum("net_profit").cast(MONEY).alias("profit_added"))
    weeks = cal.bounded_calendar(t.date_dim).withColumnRenamed("d_date_sk", "sold_date_sk")
    return days.join(weeks, "sold_date_sk", "left").select(
        "sold_date_sk", F.col("wk_num").alias("sold_wk_num"), F.col("yr_num").alias("sold_yr_num"),
        "lines", "qty_added", "amt_added", "profit_added", "sold_wk_sk")


def with_bucket(daily: DataFrame, width: int) -> DataFrame:
    return daily.withColumn("date_bucket", bucket_of(F.col("sold_date_sk"), width).cast("bigint"))


def repair_days(store: TableStore, t: RawTables, days: list[int], bucket_width: int) -> None:
    """Derive ``days`` of the daily fact from all their lines; other days in their partitions are carried over."""
    late = F.col("sold_date_sk").isin(days)
    lines = sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales)).filter(late)
    fresh = with_bucket(sales.daily_sales(lines, F.broadcast(t.date_dim)), bucket_width)
    buckets = sorted({bucket_of(day, bucket_width) for day in days})
    kept = store.read(*DAILY).filter(F.col("date_bucket").isin(buckets) & ~late)
    store.replace_partitions(*DAILY, fresh.unionByName(kept).hint("rebalance", "date_bucket"), "date_bucket")


def repair_weeks(store: TableStore, t: RawTables, first_days: list[int], bucket_width: int) -> None:
    """Derive the weeks that begin on ``first_days`` from the daily fact; a week left without rows is emptied."""
    buckets = sorted({bucket_of(first + day, bucket_width) for first in first_days for day in range(7)})
    weeks = F.broadcast(cal.calendar_weeks(t.date_dim).filter(F.col("sold_wk_sk").isin(first_days)))
    daily = store.read(*DAILY).filter(F.col("date_bucket").isin(buckets)).select(*sales.DAILY_COLUMNS)
    counts = t.inventory.filter(F.col("inv_date_sk").between(min(first_days), max(first_days) + 6))
    fact = weekly_sales_inventory(sales.weekly_sales_from_daily(daily, weeks), inv.weekly_stock(counts, weeks))
    store.replace_partitions(*WEEKLY, fact.hint("rebalance", "sold_wk_sk"), "sold_wk_sk", values=[str(first) for first in first_days])


def add_late_sales(store: TableStore, t: RawTables, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Bring the stored daily and weekly facts up to date with late lines, and return what each day had lacked.

    Only partitions with such days or weeks are written. ``bucket_width`` is
    the one the daily fact is refreshed with. Day and week keys alone reach
    the driver: at most one per calendar day.
    """
    cal.assert_calendar_valid(t.date_dim)
    shared_root(store.spark)
    report = late_sales_by_day(t).checkpoint()
    found = report.select("sold_date_sk", "sold_wk_sk").collect()
    if found:
        repair_days(store, t, sorted(r.sold_date_sk for r in found), bucket_width)
    # Dates outside the calendar belong to no week.
    if first_days := sorted({r.sold_wk_sk for r in found if r.sold_wk_sk is not None}):
        repair_weeks(store, t, first_days, bucket_width)
    return report.drop("sold_wk_sk")


def store_incremental_facts(store: TableStore, t: RawTables, bucket_width: int) -> None:
    """Store both facts as one refresh per load day would have left them."""
    weeks = cal.bounded_calendar(t.date_dim)
    daily = with_bucket(replay_daily_frame(t), bucket_width)
    store.replace_partitions(*DAILY, daily.hint("rebalance", "date_bucket"), "date_bucket")
    fact = weekly_sales_inventory(sales.weekly_sales_from_daily(store.read(*DAILY), weeks), inv.weekly_stock(t.inventory, weeks))
    store.replace_partitions(*WEEKLY, fact.select(*WEEKLY_COLUMNS).hint("rebalance", "sold_wk_sk"), "sold_wk_sk")


def repair_late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair facts that were refreshed once per load day, and report per day what they had lost."""
    store, t = TableStore(spark, run_folder(spark, "late-sales")), RawTables(spark, tables_dir)
    store_incremental_facts(store, t, bucket_width=28)
    return add_late_sales(store, t, bucket_width=28)
