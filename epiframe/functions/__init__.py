"""Column expressions shared by the operators: exact rounding, casts, text folding."""

from epiframe.functions.arithmetic import growth, pct, rate, rounded_ratio
from epiframe.functions.conversion import blank_to_null, lenient_int, strict_date, strict_int
from epiframe.functions.text import first_letter_upper, fold, rtrim_ws

__all__ = [
    "blank_to_null",
    "first_letter_upper",
    "fold",
    "growth",
    "lenient_int",
    "pct",
    "rate",
    "rounded_ratio",
    "rtrim_ws",
    "strict_date",
    "strict_int",
]
