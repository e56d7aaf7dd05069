"""Exact means and ratios, rounded half away from zero.

Spark sums doubles in partition order, so a plain ``avg`` can differ in the
last bit between runs and engines, which flips a rounding tie. Summing the
values as decimals is exact and order independent; the division and the
rounding then happen in decimal arithmetic (HALF_UP, i.e. half away from zero).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale used to carry double inputs as decimals. Feed values carry at most six
# fractional digits; ten keeps every one of them exact.
MEAN_SCALE = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column, scale: int = MEAN_SCALE, factor: int = 1) -> Column:
    """Aggregate: mean of the non-NULL values (times ``factor``) as a double, NULL when none.

    The sum is exact (decimal); the one division then rounds once, to the
    double nearest the true mean, independent of row order.
    """
    x = _col(c)
    d = x.cast(DecimalType(28, scale))
    if factor != 1:
        d = d * F.lit(factor)
    return F.sum(d).cast("double") / F.nullif(F.count(x), F.lit(0))


def mean_rounded(c: str | Column, places: int, factor: int = 1, scale: int = MEAN_SCALE) -> Column:
    """Aggregate: mean times ``factor``, rounded half away from zero on its exact value."""
    x = _col(c)
    d = x.cast(DecimalType(28, scale))
    return quotient_rounded(F.sum(d if factor == 1 else d * F.lit(factor)), F.count(x), places)


def quotient_rounded(total: Column, n: Column, places: int) -> Column:
    """A decimal sum divided by a count, rounded half away from zero on its exact value.

    The double quotient only proposes a result; whether it is the right one is
    decided by multiplying back in decimals, so no tie is lost to a double.
    """
    count = n.cast(DecimalType(12, 0))
    size = F.abs(total)
    step = F.lit(Decimal(1).scaleb(-places))
    half = F.lit(Decimal(5).scaleb(-places - 1))
    near = F.round(size.cast("double") / F.nullif(n, F.lit(0)), places).cast(DecimalType(20, places))
    exact = (F.when(size >= (near + half) * count, near + step)
              .when(size < (near - half) * count, near - step).otherwise(near))
    return F.when(total < 0, -exact).otherwise(exact).cast("double")


def ratio_rounded(num: str | Column, den: str | Column, places: int, factor: int = 1) -> Column:
    """``num / den * factor`` computed exactly and rounded half away from zero.

    NULL when either side is NULL or the denominator is zero.
    """
    n = _col(num).cast(DecimalType(20, 0))
    d = _col(den).cast(DecimalType(20, 0))
    if factor != 1:
        n = n * F.lit(factor)
    return F.round(n / F.nullif(d, F.lit(0)), places).cast("double")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double's shortest decimal form half away from zero.

    Spark's ``round`` on a double already goes through the shortest decimal
    representation with HALF_UP, which is exactly this rule.
    """
    return F.round(_col(c), places)


def times_rounded(c: str | Column, factor: int, places: int) -> Column:
    """``c * factor`` in decimal arithmetic, rounded half away from zero, as double."""
    x = _col(c).cast(DecimalType(28, MEAN_SCALE)) * F.lit(factor)
    return F.round(x, places).cast("double")


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` holds, as a sum of the condition cast to int.

    Unlike ``count_if`` this is NULL when ``cond`` is NULL on every row of the
    group, which is how the published rollups report an all-NULL column.
    """
    return F.sum(cond.cast("int")).cast("long")
