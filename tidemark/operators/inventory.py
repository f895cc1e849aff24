"""Stock counts reduced to the week.

Counts are taken weekly, but some weeks hold a second count or repeated
rows. The weekly fact uses one stock level per item, warehouse and week:
the largest quantity on the week's latest count date, NULL read as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOCK_KEYS = ("warehouse_sk", "item_sk", "sold_wk_sk")


def dated_inventory(inventory: DataFrame, weeks: DataFrame) -> DataFrame:
    """Inventory rows whose date is in the calendar, with their week."""
    return inventory.join(
        weeks.select(F.col("d_date_sk").alias("inv_date_sk"), "yr_num", "wk_num", "sold_wk_sk"),
        "inv_date_sk", "inner")


def weekly_inventory_latest(inventory: DataFrame, weeks: DataFrame) -> DataFrame:
    """One stock row per item, warehouse and week: the week's latest count.

    ``inv_on_hand_qty`` is the largest quantity among rows on the latest
    date, NULL read as 0; ``count_rows`` counts the week's rows, repeats
    included. Computed with a single ``max(struct(date, qty))`` so the
    aggregate combines map-side.
    """
    latest = F.max(F.struct(F.col("inv_date_sk").alias("d"),
                            F.coalesce(F.col("inv_quantity_on_hand"), F.lit(0)).alias("q")))
    return (
        dated_inventory(inventory, weeks)
        .groupBy(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"),
                 "sold_wk_sk")
        .agg(F.max("wk_num").alias("wk_num"), F.max("yr_num").alias("yr_num"), latest.alias("latest"),
             F.count(F.lit(1)).alias("count_rows"))
        .select("item_sk", "warehouse_sk", "sold_wk_sk", "wk_num", "yr_num",
                F.col("latest.d").alias("latest_date_sk"), F.col("latest.q").cast("bigint").alias("inv_on_hand_qty"),
                "count_rows")
    )


def weekly_stock(inventory: DataFrame, weeks: DataFrame) -> DataFrame:
    """``warehouse_sk, item_sk, sold_wk_sk, stock`` for the sales-to-stock join.

    Grouped by exactly the join keys, in the join's order, so the join needs
    no further shuffle of this side.
    """
    latest = F.max(F.struct(F.col("inv_date_sk").alias("d"),
                            F.coalesce(F.col("inv_quantity_on_hand"), F.lit(0)).alias("q")))
    return (
        dated_inventory(inventory, weeks)
        .groupBy(F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_item_sk").alias("item_sk"),
                 "sold_wk_sk")
        .agg(latest.alias("latest"))
        .select(*STOCK_KEYS, F.col("latest.q").cast("bigint").alias("stock"))
    )
