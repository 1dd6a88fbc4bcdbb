"""Display formatters: money, signed changes, fixed decimals and dates.

Numbers are rounded half away from zero as exact decimals and cast to text,
so ``2.675`` shows as ``2.68``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"
NO_CHANGE = "no change"
RANGE_SEPARATOR = " – "  # an en dash between spaces


def _abs_text(c: Column, places: int) -> Column:
    return F.round(F.abs(c), places).cast(f"decimal(38,{places})").cast("string")


def money(c: Column, currency: str = "RM") -> Column:
    """``RM2.05``; NULL gives ``n/a``."""
    text = F.round(c, 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(F.concat(F.lit(currency), text), F.lit(NOT_AVAILABLE))


def signed(c: Column, percent: bool = False, places: int = 2) -> Column:
    """``+0.10`` or ``-1.34%``; exactly zero gives ``no change``; NULL gives ``n/a``."""
    suffix = F.lit("%" if percent else "")
    body = _abs_text(c, places)
    return (
        F.when(c.isNull(), F.lit(NOT_AVAILABLE))
        .when(c == 0, F.lit(NO_CHANGE))
        .when(c > 0, F.concat(F.lit("+"), body, suffix))
        .otherwise(F.concat(F.lit("-"), body, suffix))
    )


def decimals(c: Column, places: int) -> Column:
    """``c`` rounded half away from zero with exactly ``places`` decimals; NULL gives ``n/a``."""
    text = F.round(c, places).cast(f"decimal(38,{places})").cast("string")
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def money_range(low: Column, high: Column, currency: str = "RM") -> Column:
    """``RM1.90 – RM2.20``."""
    return F.concat(money(low, currency), F.lit(RANGE_SEPARATOR), money(high, currency))


def short_date(c: Column) -> Column:
    """``04 Jan 2024``."""
    return F.date_format(c, "dd MMM yyyy")
