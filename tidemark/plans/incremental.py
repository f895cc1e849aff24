"""Closed forms of the incremental refreshes, and what the mark rule costs.

The refresh jobs themselves live in :mod:`tidemark.plans.jobs`; these
queries state their final result directly from the raw lines, which lets the
result be computed in one pass instead of one refresh per load day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import MONEY
from tidemark.operators import calendar as cal
from tidemark.operators import incremental as inc
from tidemark.operators import inventory as inv
from tidemark.operators import sales
from tidemark.operators.weekly import weekly_sales_inventory as derive_weekly
from tidemark.plans.facts import daily_sales_frame
from tidemark.sources.tables import RawTables


def _usable(t: RawTables) -> DataFrame:
    return sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales))


def replay_daily_frame(t: RawTables, lookback_days: int = 0) -> DataFrame:
    cal.assert_calendar_valid(t.date_dim)
    calendar = F.broadcast(t.date_dim.select("d_date_sk", "wk_num", "yr_num"))
    return sales.daily_sales(inc.counted_lines(_usable(t), lookback_days), calendar)


def daily_sales_incremental_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact after refreshing once per load day with the mark rule."""
    return replay_daily_frame(RawTables(spark, tables_dir), 0)


def daily_sales_lookback_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the incremental replay, with the mark lowered by seven days."""
    return replay_daily_frame(RawTables(spark, tables_dir), 7)


def weekly_sales_inventory_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly fact refreshed after each incremental daily refresh."""
    t = RawTables(spark, tables_dir)
    weeks = cal.bounded_calendar(t.date_dim)
    daily = replay_daily_frame(t, 0)
    return derive_weekly(sales.weekly_sales_from_daily(daily, weeks), inv.weekly_stock(t.inventory, weeks))


def late_sales_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines the incremental refresh never counts, with the mark that passed them."""
    t = RawTables(spark, tables_dir)
    return inc.lost_lines(_usable(t)).select(
        "channel", "order_number", "item_sk", "warehouse_sk", "sold_date_sk", "quantity", "loaded_at", "mark")


def incremental_vs_full_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows where the incremental fact differs from a full rebuild."""
    t = RawTables(spark, tables_dir)
    full = daily_sales_frame(t).alias("f")
    incr = replay_daily_frame(t, 0).alias("i")
    keys = ["warehouse_sk", "item_sk", "sold_date_sk"]
    cond = None
    for k in keys:
        c = F.col(f"f.{k}").eqNullSafe(F.col(f"i.{k}"))
        cond = c if cond is None else cond & c
    joined = full.join(incr, cond, "full_outer")
    same = (F.col("f.daily_qnt").eqNullSafe(F.col("i.daily_qnt")) &
            F.col("f.daily_sales_amt").eqNullSafe(F.col("i.daily_sales_amt")) &
            F.col("f.daily_net_profit").eqNullSafe(F.col("i.daily_net_profit")))
    one_side = F.col("f.sold_date_sk").isNull() | F.col("i.sold_date_sk").isNull()
    return joined.filter(one_side | ~same).select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"i.{k}")).alias(k) for k in keys],
        F.col("f.daily_qnt").alias("full_qnt"), F.col("i.daily_qnt").alias("incr_qnt"),
        F.col("f.daily_sales_amt").cast(MONEY).alias("full_amt"), F.col("i.daily_sales_amt").cast(MONEY).alias("incr_amt"),
        F.col("f.daily_net_profit").cast(MONEY).alias("full_profit"),
        F.col("i.daily_net_profit").cast(MONEY).alias("incr_profit"),
    )


def weekly_sales_inventory_lookback_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly fact when each refresh looks back: seven days daily, one week weekly.

    Every daily change then lies in a week the weekly refresh recomputes, so
    the final weekly fact is the weekly fact of the final lookback daily fact.
    """
    t = RawTables(spark, tables_dir)
    weeks = cal.bounded_calendar(t.date_dim)
    daily = replay_daily_frame(t, 7)
    return derive_weekly(sales.weekly_sales_from_daily(daily, weeks), inv.weekly_stock(t.inventory, weeks))
