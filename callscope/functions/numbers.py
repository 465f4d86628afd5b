"""Numeric column helpers: half-up rounding through decimals and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.text import col_of

# Wide enough for sums of latencies and exact enough for money rounded to 8 places.
_EXACT = "decimal(38,12)"


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero on the decimal value, returned as double.

    Rounding the binary double directly can turn 2.675 into 2.67; going through a
    decimal rounds the written value instead.
    """
    return F.round(col_of(c).cast(_EXACT), places).cast("double")


def pct(part: Column | str, whole: Column | str) -> Column:
    """part / whole x 100 as double, NULL when whole is 0 (ANSI-safe)."""
    return F.try_divide(col_of(part).cast("double") * F.lit(100.0), col_of(whole).cast("double"))


def ratio(part: Column | str, whole: Column | str) -> Column:
    return F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double"))


def mean_of(c: Column | str, scale: int = 6) -> Column:
    """Mean of non-NULL values, NULL when there are none.

    The sum is exact (decimal with ``scale`` places), so the mean does not depend on
    the order in which partitions are combined; one division gives the double.
    """
    c = col_of(c)
    total = F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))


def fixed(c: Column | str, places: int) -> Column:
    """A number as text with exactly ``places`` decimals and no grouping, rounded half-even on
    the binary value (the way Python's ``f"{x:.6f}"`` rounds)."""
    return F.regexp_replace(F.format_number(col_of(c), places), ",", "")


def squared_deviation_sum(value: Column, mean: Column, scale: int = 10) -> Column:
    """Exact sum of (value - mean)^2 over non-NULL values, each square taken in double."""
    d = value - mean
    return F.sum((d * d).cast(f"decimal(38,{scale})"))


def sample_sd(sum_squares: Column, n: Column) -> Column:
    """Sample standard deviation from an exact sum of squared deviations; NULL below two values."""
    return F.when(n > 1, F.sqrt(sum_squares.cast("double") / (n - 1).cast("double")))
