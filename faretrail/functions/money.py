"""Exact decimal arithmetic for money and ratios.

Amounts arrive as doubles with two decimals. Summing doubles is order dependent
and can flip a half-cent tie, so sums run on ``decimal`` and means and ratios are
rounded half away from zero with integer arithmetic, exactly, for any row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(20,2)"


def as_cents(col: str | Column) -> Column:
    """An amount as an exact two-decimal value (the double's shortest text, half up)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals, as double.

    Both arguments must be exact values with at most two decimals (integers,
    counts or decimal sums of amounts). They are scaled to integers and the
    quotient is taken as an integer count of ``10**-scale`` units:
    ``(2 * |n| + d) div (2 * d)`` is ``|n| / d`` rounded half up, with no
    intermediate rounding that could push a value across a half-unit boundary.
    NULL when the denominator is zero or NULL.
    """
    n = (numerator.cast("decimal(38,2)") * F.lit(100 * 10**scale)).cast("decimal(38,0)")
    d = (denominator.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    units = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d > 0, (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast("double"))


def finish_sum(sum_col: Column) -> Column:
    """Present an exact decimal sum as a double."""
    return sum_col.cast("double")


def finish_mean(sum_col: Column, count_col: Column) -> Column:
    """Mean from an exact sum and its non-NULL count, rounded half up to two decimals."""
    return rounded_quotient(sum_col, count_col, 2)
