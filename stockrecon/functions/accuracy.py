"""Accuracy score of book stock against physical stock.

Rules, in order (nulls count as 0):

* both 0                      -> 100.0
* either 0                    -> 0.0
* either negative             -> 0.0
* otherwise ``min / max * 100`` rounded to one decimal, half to even on the
  exact binary value of the quotient; a result that rounds to 100 while the
  two quantities differ is reported as 99.9.

Spark's ``round`` rounds half up and ``bround`` rounds the decimal image of the
double, so neither matches rounding on the exact binary value.
``round_half_even_1dp`` does: it recovers the rounding error of ``10 * x`` from
``8x`` and ``2x`` (both are exact) and uses it to break apparent ties.  Everything
stays a native expression, and a short one: Spark writes a column out wherever it
is used, and Java does not compile methods that grow too long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_1dp(x: Column) -> Column:
    """Round a double to one decimal, half to even on its exact binary value."""
    scaled = x * F.lit(10.0)
    error = x * F.lit(2.0) - (scaled - x * F.lit(8.0))  # 10x == scaled + error, exactly
    at_half = (scaled - F.floor(scaled)) == F.lit(0.5)
    return F.rint(F.when(at_half, scaled + F.signum(error) * F.lit(0.25)).otherwise(scaled)) / F.lit(10.0)


def accuracy(book: Column, physical: Column) -> Column:
    """Accuracy in percent (double) of ``book`` against ``physical`` stock."""
    b = F.coalesce(book.cast("double"), F.lit(0.0))
    p = F.coalesce(physical.cast("double"), F.lit(0.0))
    ratio = round_half_even_1dp(F.try_divide(F.least(b, p), F.greatest(b, p)) * F.lit(100.0))
    return (
        F.when((b == 0) & (p == 0), F.lit(100.0))
        .when((b <= 0) | (p <= 0), F.lit(0.0))
        .when(b == p, F.lit(100.0))
        .otherwise(F.least(ratio, F.lit(99.9)))
    )


def physical_stock(wms: Column, waiting: Column) -> Column:
    """Physical stock: warehouse plus waiting, each missing part as 0."""
    return F.coalesce(wms, F.lit(0)) + F.coalesce(waiting, F.lit(0))
