"""The weekly sales-versus-stock fact.

Weekly sales sums meet the week's stock level on warehouse, item and week.
Both sides arrive aggregated to exactly that grain, so the left join is one
to one and shuffles nothing beyond the two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import MONEY, cents, round_half_away_div

WEEKLY_COLUMNS = (
    "warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num", "sum_qty_wk",
    "sum_amt_wk", "sum_profit_wk", "avg_qty_dy", "avg_daily_amt_wk", "avg_daily_net_profit_wk",
    "inv_on_hand_qty_wk", "wks_sply", "low_stock_flg_wk",
)


def is_low_on_stock(quantity: str, stock: str) -> Column:
    """Whether a week sold more than seven times its stock; false for a week without sales, NULL stock reads 0."""
    sold = F.col(quantity)
    return (sold > 0) & (sold > F.coalesce(F.col(stock), F.lit(0)) * 7)


def weekly_sales_inventory(weekly_sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Join weekly sums to stock and derive the weekly measures.

    ``weekly_sales`` comes from ``weekly_sales_from_lines`` or
    ``weekly_sales_from_daily``; ``stock`` from ``weekly_stock``. Only weeks
    with a positive quantity are kept. A NULL warehouse or a week without a
    count reads stock 0. Averages divide by 7 even in a part week, and every
    ratio rounds half away from zero. A row is low on stock when the week's
    quantity exceeds seven times the stock, i.e. under one day of cover.
    """
    joined = weekly_sales.filter(F.col("sum_qty_wk") > 0).join(
        stock, ["warehouse_sk", "item_sk", "sold_wk_sk"], "left")
    qty = F.col("sum_qty_wk")
    inv = F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    return joined.select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num", "sum_qty_wk",
        F.col("sum_amt_wk").cast(MONEY).alias("sum_amt_wk"),
        F.col("sum_profit_wk").cast(MONEY).alias("sum_profit_wk"),
        round_half_away_div(qty, F.lit(7)).alias("avg_qty_dy"),
        round_half_away_div(cents(F.col("sum_amt_wk")), F.lit(700)).alias("avg_daily_amt_wk"),
        round_half_away_div(cents(F.col("sum_profit_wk")), F.lit(700)).alias("avg_daily_net_profit_wk"),
        inv.alias("inv_on_hand_qty_wk"),
        round_half_away_div(inv, qty).alias("wks_sply"),
        is_low_on_stock("sum_qty_wk", "stock").alias("low_stock_flg_wk"),
    )
