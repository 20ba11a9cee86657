"""Column expressions shared by every load: calendar arithmetic, text
normalisation and fixed-point rounding.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from carestar.functions.calendar import (
    boundary_diff,
    date_key,
    day_of,
    elapsed_hours,
    elapsed_minutes,
    trunc_hour,
    ts_literal,
)
from carestar.functions.text import clean_trailing_cr, contains_ci, norm_text, same_text
from carestar.functions.numeric import div_round2, safe_rate

__all__ = [
    "boundary_diff",
    "date_key",
    "day_of",
    "elapsed_hours",
    "elapsed_minutes",
    "trunc_hour",
    "ts_literal",
    "clean_trailing_cr",
    "contains_ci",
    "norm_text",
    "same_text",
    "div_round2",
    "safe_rate",
]
