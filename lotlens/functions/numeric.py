"""Exact percentages and rounding.

Percentages are reported rounded half up to two places from the exact ratio
``100 * a / b``. Doing that in floating point (or in Spark decimals, whose
division is itself rounded to six places first) misrounds values that sit on
or near a half-hundredth, so percentages are carried as whole *hundredths* in
64-bit integers: ``floor((20000 * a + b) / (2 * b))`` is ``100 * a / b``
rounded half up, for ``a >= 0`` and ``b > 0``. Sums, differences and means of
rounded percentages stay exact in that form; they are turned into doubles only
for output.

Means and deviations of raw readings are doubles. They are rounded to four
places through a decimal, so that a double just below a half (``1.00005`` is
stored as ``1.0000499999...``) still rounds up, as decimal arithmetic would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(value: Column) -> Column:
    """True when a reading is missing: NULL or NaN."""
    return value.isNull() | F.isnan(value)


def nan_to_null_col(value: Column) -> Column:
    """NaN becomes NULL; every other value, infinities and -0.0 included, is kept."""
    return F.nanvl(value, F.lit(None).cast("double"))


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative longs, staying in integers."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def pct_hundredths(a: Column, b: Column) -> Column:
    """``100 * a / b`` rounded half up, as a whole number of hundredths.

    NULL when ``b`` is NULL or zero (an empty group has no percentage).
    """
    a = a.cast("long")
    b = b.cast("long")
    num = a * F.lit(20000) + b
    den = b * F.lit(2)
    return F.when(b > 0, _floor_div(num, den))


def hundredths_to_double(h: Column) -> Column:
    """Hundredths to the nearest double of the two-place decimal."""
    return h.cast("double") / F.lit(100.0)


def pct(a: Column, b: Column) -> Column:
    """``100 * a / b`` rounded half up to 2 places, as a double."""
    return hundredths_to_double(pct_hundredths(a, b))


def mean_hundredths(total: Column, n: Column) -> Column:
    """Mean of ``n`` non-negative hundredth values summing to ``total``,
    rounded half up to a whole hundredth."""
    total = total.cast("long")
    n = n.cast("long")
    return F.when(n > 0, _floor_div(total * F.lit(2) + n, n * F.lit(2)))


def r4(x: Column) -> Column:
    """A double rounded half up to 4 places through ``decimal(38, 10)``.

    Infinite means (from infinite readings) cannot be represented as decimals
    and come out as NULL rather than failing the job.
    """
    return F.round(x.try_cast("decimal(38,10)"), 4).cast("double")
