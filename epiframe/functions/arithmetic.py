"""Ratios rounded half away from zero on the exact quotient.

Rates, growth and percentages are ratios of integer sums.  Rounding the
floating-point quotient can land on the wrong side of a tie (23/4000 x 100 is
0.575 exactly but not as a double), so the rounding is done in exact decimal
integer arithmetic and only the final, already rounded value becomes a double.
Everything stays a built-in expression, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 1, digits: int = 2) -> Column:
    """``num * scale / den`` rounded half away from zero to ``digits`` decimals, as a double.

    NULL when either side is NULL or ``den`` is 0.  ``num`` and ``den`` must be
    integral (int, bigint or an integral decimal).
    """
    num, den = _col(num), _col(den)
    unit = 10**digits
    a = F.abs(num).cast(_EXACT) * F.lit(2 * scale * unit) + F.abs(den).cast(_EXACT)
    b = F.abs(den).cast(_EXACT) * F.lit(2)
    # Exact integer quotient of a / b: subtract the remainder, then divide.
    q = ((a - a % b) / b).cast("double")
    signed = q * F.signum(num) * F.signum(den) / F.lit(float(unit)) + F.lit(0.0)
    return F.when(num.isNull() | den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(signed)


def rate(num: Column | str, den: Column | str) -> Column:
    """Percentage ``num / den x 100`` to two decimals; never capped at 100."""
    return rounded_ratio(num, den, scale=100, digits=2)


def growth(current: Column | str, prior: Column | str) -> Column:
    """Percentage change ``(current - prior) / prior x 100`` to one decimal."""
    current, prior = _col(current), _col(prior)
    return rounded_ratio(current - prior, prior, scale=100, digits=1)


def pct(num: Column | str, den: Column | str) -> Column:
    """Share ``num x 100 / den`` to one decimal."""
    return rounded_ratio(num, den, scale=100, digits=1)
