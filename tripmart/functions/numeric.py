"""Exact arithmetic helpers built from Spark column expressions.

Means and ratios in the summaries must round the same way whatever order the
rows arrive in, so sums are taken over decimals (exact and order independent)
and quotients are rounded with integral division, never by rounding a
floating-point or scale-limited decimal quotient a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double cast to this type keeps six decimal places; sums of it widen to
# decimal(38, 6), which holds 10^32 before overflowing.
EXACT = "decimal(28,6)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: Column | str) -> Column:
    """The value as a six-place decimal; NULL for NULL, NaN or infinity."""
    return _c(col).try_cast(EXACT)


def present(col: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncated toward zero (Spark's `div`), exact on decimals."""
    return F.call_function("div", a, b)


def half_up_quotient(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places` decimals, as a double.

    num and den are integers or decimals. NULL when den is 0 or either is NULL.
    """
    scale = 10**places
    den_abs = F.abs(den)
    magnitude = int_div(F.abs(num) * F.lit(2 * scale) + den_abs, den_abs * F.lit(2))
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed.cast("double") / F.lit(float(scale)))


def half_even_quotient(num: Column, den: Column) -> Column:
    """num / den rounded to the nearest integer, ties to even, for num >= 0, den > 0.

    Returns a bigint; NULL when den is 0 or either side is NULL.
    """
    q = int_div(num, den)
    twice_rest = (num - q * den) * F.lit(2)
    bump = (twice_rest > den) | ((twice_rest == den) & (q % F.lit(2) == F.lit(1)))
    return F.when(den != 0, (q + F.when(bump, 1).otherwise(0)).cast("bigint"))


def mean_half_up(sum_col: Column, count_col: Column, places: int = 2) -> Column:
    """Exact mean sum / count rounded half up to `places` decimals; NULL for no values."""
    return F.when(count_col > 0, half_up_quotient(sum_col, count_col.cast("decimal(20,0)"), places))


def round_half_up(value: Column, places: int = 2) -> Column:
    """An exact decimal rounded half up and returned as a double."""
    return F.round(value, places).cast("double")
