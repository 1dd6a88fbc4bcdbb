"""Exact decimal arithmetic on Spark columns.

Prices are ``DECIMAL(10,4)``. Averages and percentages are computed on the
integer number of ten-thousandths ("units") and rounded half away from zero
with integer arithmetic, then returned as doubles. This keeps every rounding
decision exact instead of depending on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,4)"
PRICE_SCALE = 4
UNITS_PER_PRICE = 10**PRICE_SCALE


def to_units(c: Column, scale: int = PRICE_SCALE) -> Column:
    """A decimal with ``scale`` places as a long count of its smallest unit."""
    return (c * F.lit(10**scale)).cast("long")


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` are integer columns. NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    a = F.abs(num) * F.lit(2 * scale) + F.abs(den)
    b = F.abs(den) * F.lit(2)
    whole = (a - F.pmod(a, b)) / b
    signed = F.signum(num) * F.signum(den) * whole / F.lit(float(scale))
    return F.when(den.isNotNull() & (den != 0), signed)


def mean_of_units(total_units: Column, n: Column, places: int = PRICE_SCALE) -> Column:
    """Mean of prices given their sum in units and their count, rounded to ``places``."""
    extra = 10 ** (places - PRICE_SCALE) if places >= PRICE_SCALE else None
    if extra is not None:
        return round_ratio(total_units * F.lit(extra), n, 0) / F.lit(float(10**places))
    return round_ratio(total_units, n * F.lit(10 ** (PRICE_SCALE - places)), 0) / F.lit(
        float(10**places)
    )


def pct_change(new: Column, base: Column, places: int) -> Column:
    """``100 * (new - base) / base`` for two prices, rounded; NULL on a zero or NULL base."""
    n = to_units(new)
    b = to_units(base)
    return round_ratio((n - b) * F.lit(100), b, places)
