"""Column expressions shared by the jobs."""

from tidemark.functions.columns import (
    MONEY,
    line_amount,
    money,
    normalise_text,
    null_safe_equal_all,
    round_half_away_div,
    usable_line,
)

__all__ = [
    "MONEY",
    "line_amount",
    "money",
    "normalise_text",
    "null_safe_equal_all",
    "round_half_away_div",
    "usable_line",
]
