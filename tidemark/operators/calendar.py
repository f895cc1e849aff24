"""The calendar table: validation, and week keys.

Weeks run Sunday to Saturday and belong to the year of their Saturday, so a
week is identified either by ``(yr_num, wk_num)`` or by the date key of its
Sunday. Spark's own ``weekofyear`` starts weeks on Monday, so every week
label comes from the calendar table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class CalendarError(ValueError):
    """The calendar breaks a rule the facts rely on."""


def calendar_violations(date_dim: DataFrame) -> DataFrame:
    """One row per rule the calendar breaks; empty when it passes.

    Kinds: ``repeated_key`` and ``repeated_date`` (a key or a date on more
    than one row), ``sunday_count`` (a week without exactly one Sunday) and
    ``day_count`` (a week without seven days).
    """
    null_long = F.lit(None).cast("bigint")
    null_date = F.lit(None).cast("date")
    repeated_key = (
        date_dim.groupBy("d_date_sk").agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit("repeated_key").alias("kind"), "d_date_sk", null_long.alias("yr_num"),
                null_long.alias("wk_num"), null_date.alias("cal_dt"), "row_count")
    )
    repeated_date = (
        date_dim.groupBy("cal_dt").agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit("repeated_date").alias("kind"), null_long.alias("d_date_sk"), null_long.alias("yr_num"),
                null_long.alias("wk_num"), "cal_dt", "row_count")
    )
    weeks = date_dim.groupBy("yr_num", "wk_num").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("day_of_wk_num") == 0, 1)).alias("sundays"),
    )
    week_kinds = weeks.select(
        "yr_num", "wk_num",
        F.explode(F.array(
            F.when(F.col("sundays") != 1, F.struct(F.lit("sunday_count").alias("kind"), F.col("sundays").alias("n"))),
            F.when(F.col("days") != 7, F.struct(F.lit("day_count").alias("kind"), F.col("days").alias("n"))),
        )).alias("v"),
    ).filter(F.col("v").isNotNull()).select(
        F.col("v.kind").alias("kind"), null_long.alias("d_date_sk"), "yr_num", "wk_num",
        null_date.alias("cal_dt"), F.col("v.n").alias("row_count"),
    )
    return repeated_key.unionByName(repeated_date).unionByName(week_kinds)


def assert_calendar_valid(date_dim: DataFrame) -> None:
    """Raise :class:`CalendarError` when the calendar breaks any rule.

    Fact refreshes call this first: a repeated key would double sales and a
    week without one Sunday would lose or double a week.
    """
    found = calendar_violations(date_dim).limit(10).collect()
    if found:
        raise CalendarError("calendar check failed: " + "; ".join(
            f"{r.kind} key={r.d_date_sk} date={r.cal_dt} week={r.yr_num}/{r.wk_num} rows={r.row_count}"
            for r in found))


def calendar_weeks(date_dim: DataFrame) -> DataFrame:
    """Each calendar day with its week and the date key of that week's Sunday.

    Columns: ``d_date_sk, cal_dt, day_of_wk_num, yr_num, wk_num, sold_wk_sk``.
    A day whose week has no Sunday row is left out, as the weekly fact drops
    such weeks.
    """
    days = date_dim.select("d_date_sk", "cal_dt", "day_of_wk_num", "yr_num", "wk_num")
    sundays = days.filter(F.col("day_of_wk_num") == 0).select(
        "yr_num", "wk_num", F.col("d_date_sk").alias("sold_wk_sk"))
    return days.join(sundays, ["yr_num", "wk_num"], "inner")


def bounded_calendar(date_dim: DataFrame) -> DataFrame:
    """:func:`calendar_weeks`, marked for broadcast: one row per day, about 36,500 in a century."""
    return F.broadcast(calendar_weeks(date_dim))
