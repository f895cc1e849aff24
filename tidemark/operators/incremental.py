"""The high-water-mark rule of the incremental daily refresh, in closed form.

The daily refresh runs after each load day: it takes the mark ``M``, the
largest date key stored, drops the rows dated ``M`` (or ``M - lookback``)
and later, and adds the aggregates of loaded lines dated from there on. A
line therefore counts exactly when its date key is at least the mark left by
the lines of earlier load days. :func:`load_day_marks` computes that mark
per load day from one aggregate (one row per load day) and a running
maximum; the lines then meet their day's mark in a broadcast lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_load_day(lines: DataFrame) -> DataFrame:
    """Add ``load_day``, the date part of ``loaded_at``."""
    return lines.withColumn("load_day", F.to_date("loaded_at"))


def load_day_marks(usable: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Per load day, the mark its refresh starts from: ``load_day, mark``.

    ``mark`` is the largest date key among usable lines loaded on earlier
    days, lowered by ``lookback_days``; NULL on the first load day, when the
    refresh is a full load. The window runs over one row per load day, so
    its single partition holds only as many rows as there are load days.
    """
    per_day = with_load_day(usable).groupBy("load_day").agg(F.max("sold_date_sk").alias("day_max"))
    earlier = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("load_day", (F.max("day_max").over(earlier) - F.lit(lookback_days)).alias("mark"))


def counted_lines(usable: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Usable lines the incremental refresh counts, with their ``mark``."""
    marks = F.broadcast(load_day_marks(usable, lookback_days))
    tagged = with_load_day(usable).join(marks, "load_day", "left")
    return tagged.filter(F.col("mark").isNull() | (F.col("sold_date_sk") >= F.col("mark")))


def lost_lines(usable: DataFrame) -> DataFrame:
    """Usable lines the refresh never counts: dated below their day's mark."""
    marks = F.broadcast(load_day_marks(usable, 0))
    return with_load_day(usable).join(marks, "load_day", "inner").filter(F.col("sold_date_sk") < F.col("mark"))
