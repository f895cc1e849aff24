"""Column expressions that every job applies the same way.

All of them are built-in Catalyst expressions, so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money as stored and returned: exact cents.
MONEY = "decimal(18,2)"
# Money while summing: wide enough that totals over a very large table do not
# overflow before the final cast (ANSI mode raises instead of wrapping).
MONEY_WIDE = "decimal(38,2)"


def money(col: Column) -> Column:
    """Cast a money expression to the stored ``decimal(18,2)``."""
    return col.cast(MONEY)


def usable_line(date_col: str, qty_col: str, price_col: str) -> Column:
    """A sales line counts only when its date key, quantity and price are set.

    NULL warehouse, item or profit and zero or negative quantities still count.
    """
    return F.col(date_col).isNotNull() & F.col(qty_col).isNotNull() & F.col(price_col).isNotNull()


def line_amount(price_col: str, qty_col: str) -> Column:
    """Unit price times quantity, exact to the cent (NULL if either is NULL)."""
    return (F.col(price_col) * F.col(qty_col)).cast(MONEY_WIDE)


def round_half_away_div(num: Column, den: Column) -> Column:
    """``round(num / den)`` for integer columns, halves rounded away from zero.

    Done in integer arithmetic so no intermediate decimal or double rounding
    can move a value across a half. NULL when either side is NULL or ``den``
    is 0.
    """
    n = num.cast("bigint")
    d = den.cast("bigint")
    d_or_null = F.when(d != 0, d)
    mag = F.abs(n) * 2 + F.abs(d_or_null)
    q = F.call_function("div", mag, F.abs(d_or_null) * 2)
    return (q * F.signum(n) * F.signum(d_or_null)).cast("bigint")


def cents(col: Column) -> Column:
    """Money as whole cents (bigint), exact for two-decimal values."""
    return (col * 100).cast("bigint")


def null_safe_equal_all(left: str, right: str, cols: list[str]) -> Column:
    """AND of null-safe equalities ``left.c <=> right.c`` over ``cols``.

    Two NULLs are equal; NULL differs from 0 and from the empty string.
    """
    return reduce(
        lambda acc, c: acc & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")),
        cols,
        F.lit(True),
    )


def normalise_text(col: Column) -> Column:
    """Trim spaces at both ends and lower-case; empty becomes NULL."""
    t = F.lower(F.trim(col))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
