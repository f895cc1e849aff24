"""Sales lines of both channels and the daily and weekly sales aggregates.

Each channel's columns carry a prefix (``cs_`` catalog, ``ws_`` web). Both
are mapped to one unprefixed layout and stacked with ``unionByName``; the
optimizer pushes later filters and column choices into each channel's scan.

Aggregations group before any join, so the map-side partial aggregate folds
hot keys (one item on a tenth of the lines, one warehouse with a third)
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import MONEY, line_amount, usable_line

CHANNELS = (("catalog", "cs_"), ("web", "ws_"))

LINE_COLUMNS = (
    "order_number",
    "sold_date_sk",
    "item_sk",
    "warehouse_sk",
    "bill_customer_sk",
    "quantity",
    "sales_price",
    "net_profit",
    "loaded_at",
)

DAILY_COLUMNS = (
    "warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
    "daily_qnt", "daily_sales_amt", "daily_net_profit",
)

WEEKLY_SALES_KEYS = ("warehouse_sk", "item_sk", "sold_wk_sk")


def channel_lines(df: DataFrame, channel: str, prefix: str) -> DataFrame:
    """One channel's lines with a ``channel`` label and unprefixed names."""
    return df.select(F.lit(channel).alias("channel"),
                     *[F.col(prefix + c).alias(c) for c in LINE_COLUMNS])


def sales_lines(catalog_sales: DataFrame, web_sales: DataFrame) -> DataFrame:
    """Every line of both channels, repeats kept (``UNION ALL``)."""
    return channel_lines(catalog_sales, "catalog", "cs_").unionByName(
        channel_lines(web_sales, "web", "ws_"))


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines the facts count, with ``sales_amt`` = price times quantity.

    A line is usable when its date key, quantity and price are all set.
    """
    return lines.filter(usable_line("sold_date_sk", "quantity", "sales_price")).withColumn(
        "sales_amt", line_amount("sales_price", "quantity"))


def unified_sales_lines(catalog_sales: DataFrame, web_sales: DataFrame) -> DataFrame:
    """Usable lines of both channels in one column layout."""
    return usable_lines(sales_lines(catalog_sales, web_sales)).select(
        "channel", "order_number", "warehouse_sk", "item_sk", "sold_date_sk", "quantity",
        F.col("sales_amt").cast(MONEY).alias("sales_amt"),
        F.col("net_profit").cast(MONEY).alias("net_profit"),
    )


def daily_sales(usable: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quantity, amount and profit per warehouse, item and day.

    ``usable`` holds usable lines; ``calendar`` is the raw calendar (or any
    frame with ``d_date_sk, wk_num, yr_num``). A date key missing from the
    calendar keeps its rows with NULL week and year. NULL warehouse and item
    are groups of their own.
    """
    agg = usable.groupBy("warehouse_sk", "item_sk", "sold_date_sk").agg(
        F.sum("quantity").alias("daily_qnt"),
        F.sum("sales_amt").alias("daily_sales_amt"),
        F.sum("net_profit").alias("daily_net_profit"),
    )
    cal = calendar.select(F.col("d_date_sk").alias("sold_date_sk"),
                          F.col("wk_num").alias("sold_wk_num"), F.col("yr_num").alias("sold_yr_num"))
    return agg.join(cal, "sold_date_sk", "left").select(
        "warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
        F.col("daily_qnt").cast("bigint").alias("daily_qnt"),
        F.col("daily_sales_amt").cast(MONEY).alias("daily_sales_amt"),
        F.col("daily_net_profit").cast(MONEY).alias("daily_net_profit"),
    )


def _weekly_sums(df: DataFrame, qty: str, amt: str, profit: str) -> DataFrame:
    # Grouping by exactly the join keys of the stock lookup lets the join reuse
    # this shuffle; year and week follow from the Sunday key.
    return df.groupBy(*WEEKLY_SALES_KEYS).agg(
        F.max("yr_num").alias("sold_yr_num"),
        F.max("wk_num").alias("sold_wk_num"),
        F.sum(qty).cast("bigint").alias("sum_qty_wk"),
        F.sum(amt).alias("sum_amt_wk"),
        F.sum(profit).alias("sum_profit_wk"),
    )


def weekly_sales_from_lines(usable: DataFrame, weeks: DataFrame) -> DataFrame:
    """Weekly sums straight from usable lines.

    ``weeks`` comes from :func:`tidemark.operators.calendar.calendar_weeks`;
    lines whose date is not in it are left out.
    """
    dated = usable.join(weeks.select(F.col("d_date_sk").alias("sold_date_sk"), "yr_num", "wk_num", "sold_wk_sk"),
                        "sold_date_sk", "inner")
    return _weekly_sums(dated, "quantity", "sales_amt", "net_profit")


def weekly_sales_from_daily(daily: DataFrame, weeks: DataFrame) -> DataFrame:
    """Weekly sums from daily fact rows; rows with NULL week drop out."""
    dated = daily.filter(F.col("sold_wk_num").isNotNull()).join(
        weeks.select(F.col("d_date_sk").alias("sold_date_sk"), "yr_num", "wk_num", "sold_wk_sk"),
        "sold_date_sk", "inner")
    return _weekly_sums(dated, "daily_qnt", "daily_sales_amt", "daily_net_profit")
