"""Fact queries: usable lines, daily sales, weekly stock and the weekly fact.

Each function takes a session and the folder of raw tables and returns a
DataFrame; nothing is collected except the calendar check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import calendar as cal
from tidemark.operators import inventory as inv
from tidemark.operators import sales
from tidemark.operators.weekly import weekly_sales_inventory as derive_weekly
from tidemark.sources.tables import RawTables


def validate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rule violations; empty when the calendar is usable."""
    return cal.calendar_violations(RawTables(spark, tables_dir).date_dim)


def unified_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines of both channels in one layout."""
    t = RawTables(spark, tables_dir)
    return sales.unified_sales_lines(t.catalog_sales, t.web_sales)


def daily_sales_frame(t: RawTables) -> DataFrame:
    cal.assert_calendar_valid(t.date_dim)
    usable = sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales))
    calendar = F.broadcast(t.date_dim.select("d_date_sk", "wk_num", "yr_num"))
    return sales.daily_sales(usable, calendar)


def daily_sales_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales fact built from every usable line."""
    return daily_sales_frame(RawTables(spark, tables_dir))


def weekly_inventory_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stock count per item, warehouse and week: the week's latest."""
    t = RawTables(spark, tables_dir)
    return inv.weekly_inventory_latest(t.inventory, cal.bounded_calendar(t.date_dim))


def weekly_fact_frame(t: RawTables) -> DataFrame:
    cal.assert_calendar_valid(t.date_dim)
    weeks = cal.bounded_calendar(t.date_dim)
    usable = sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales))
    return derive_weekly(sales.weekly_sales_from_lines(usable, weeks), inv.weekly_stock(t.inventory, weeks))


def weekly_sales_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly sales-versus-stock fact over all usable lines."""
    return weekly_fact_frame(RawTables(spark, tables_dir))
