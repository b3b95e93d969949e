"""Exact decimal rounding of ratios, half away from zero, without floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``round(num / den, places)`` computed exactly; NULL when den is 0 or NULL.

    The result is the integer count of 10^-places units, rounded half away
    from zero, divided by 10^places as a double.  Floating-point means round
    the wrong way on some exact halves; this never does.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2 * scale) + d
    b = d * F.lit(2)
    # a and b are non-negative integers, so (a - a mod b) / b is their exact
    # integer quotient: the rounded magnitude in units.
    units = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole, exactly rounded."""
    return round_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, places)
