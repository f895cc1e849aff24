"""Small raw tables built by the tests themselves, written as Parquet."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

SALES_SCHEMA = ("{p}order_number bigint, {p}sold_date_sk bigint, {p}item_sk bigint, {p}warehouse_sk bigint, "
                "{p}bill_customer_sk bigint, {p}quantity bigint, {p}sales_price decimal(7,2), "
                "{p}net_profit decimal(7,2), {p}loaded_at timestamp_ntz")
INVENTORY_SCHEMA = "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inv_quantity_on_hand bigint"
DATE_SCHEMA = ("d_date_sk bigint, cal_dt date, day_of_wk_num bigint, wk_num bigint, yr_num bigint, d_day_name string, "
               "d_moy bigint, d_dom bigint, d_qoy bigint, d_holiday string")
FIRST_SUNDAY = dt.date(1997, 12, 28)
FIRST_KEY = 2442410


def calendar_rows(days: int):
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    rows = []
    for i in range(days):
        d = FIRST_SUNDAY + dt.timedelta(days=i)
        dow = i % 7
        sat = d + dt.timedelta(days=6 - dow)
        wk = (sat.timetuple().tm_yday - 1) // 7 + 1
        rows.append((FIRST_KEY + i, d, dow, wk, sat.year, names[dow], d.month, d.day, (d.month - 1) // 3 + 1, "N"))
    return rows


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_tables(spark, folder: str, catalog=(), web=(), inventory=(), days: int = 70, **others):
    """Write raw tables to ``folder``; sales rows are tuples in column order."""
    def fix(rows):
        return [(*r[:6], money(r[6]), money(r[7]), r[8]) for r in rows]

    spark.createDataFrame(fix(catalog), SALES_SCHEMA.format(p="cs_")).write.mode("overwrite").parquet(
        f"{folder}/catalog_sales.parquet")
    spark.createDataFrame(fix(web), SALES_SCHEMA.format(p="ws_")).write.mode("overwrite").parquet(
        f"{folder}/web_sales.parquet")
    spark.createDataFrame(list(inventory), INVENTORY_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/inventory.parquet")
    spark.createDataFrame(calendar_rows(days), DATE_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/date_dim.parquet")
    for name, (rows, schema) in others.items():
        spark.createDataFrame(list(rows), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def line(order, date_sk, item, wh, qty, price, profit=0, loaded=dt.datetime(1998, 1, 5, 8), customer=1):
    return (order, date_sk, item, wh, customer, qty, price, profit, loaded)
