"""Per-series enrichment: previous observation, change, movement, rolling mean, recency.

One window pass over ``Window.partitionBy(key).orderBy(obs_date, value)`` computes
every column, so the fact costs one exchange and one sort. Ordering by value
after the date makes the result deterministic when a date holds conflicting values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.numeric import PRICE_TYPE, mean_of_units, pct_change, to_units

FIRST = "first_observation"
INCREASE = "increase"
DECREASE = "decrease"
UNCHANGED = "unchanged"
MOVED = (INCREASE, DECREASE)

ROLLING_ROWS = 52


def series_window(key: Sequence[str]):
    return Window.partitionBy(*key).orderBy("obs_date", "value")


def movement_label(value: Column, prev: Column) -> Column:
    """``first_observation``, ``increase``, ``decrease`` or ``unchanged`` by exact comparison."""
    return (
        F.when(prev.isNull(), F.lit(FIRST))
        .when(value > prev, F.lit(INCREASE))
        .when(value < prev, F.lit(DECREASE))
        .otherwise(F.lit(UNCHANGED))
    )


def series_fact(
    obs: DataFrame, key: Sequence[str] = ("series",), rolling_rows: int = ROLLING_ROWS, keep: Sequence[str] = ()
) -> DataFrame:
    """Enrich staged observations; one output row per input row.

    Adds year, month, prev_value, days_since_prev, change (4 places), change_pct
    (3 places, NULL on a zero or NULL base), movement, rolling_avg (mean of this
    and up to ``rolling_rows - 1`` earlier rows, 4 places) and recency_rank
    (1 for the newest row of the series). Columns named in ``keep`` come last, as they are.
    """
    key = list(key)
    w = series_window(key)
    frame = w.rowsBetween(-(rolling_rows - 1), Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value = F.col("value")
    prev = F.lag("value").over(w)
    enriched = obs.select(
        *key,
        "obs_date",
        "value",
        prev.alias("prev_value"),
        F.lag("obs_date").over(w).alias("_prev_date"),
        F.sum(to_units(value)).over(frame).alias("_roll_units"),
        F.count(value).over(frame).alias("_roll_n"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        *keep,
    )
    v, p = F.col("value"), F.col("prev_value")
    return enriched.select(
        *key,
        "obs_date",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        "value",
        p.alias("prev_value"),
        F.datediff("obs_date", "_prev_date").alias("days_since_prev"),
        (v - p).cast(PRICE_TYPE).alias("change"),
        pct_change(v, p, 3).alias("change_pct"),
        movement_label(v, p).alias("movement"),
        mean_of_units(F.col("_roll_units"), F.col("_roll_n")).alias("rolling_avg"),
        (F.col("_n") - F.col("_rn") + 1).cast("int").alias("recency_rank"),
        *keep,
    )


def previous_observation(obs: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """Add prev_value and prev_date within each series."""
    w = series_window(list(key))
    return obs.withColumn("prev_value", F.lag("value").over(w)).withColumn("prev_date", F.lag("obs_date").over(w))


def latest_observation(fact: DataFrame) -> DataFrame:
    """The newest fact row of each series."""
    return fact.where(F.col("recency_rank") == 1)


def rolling_average(obs: DataFrame, key: Sequence[str] = ("series",), rows: int = ROLLING_ROWS) -> DataFrame:
    """Add rolling_avg: mean of this and up to ``rows - 1`` earlier rows (rows, not days), 4 places."""
    frame = series_window(list(key)).rowsBetween(-(rows - 1), Window.currentRow)
    units = F.sum(to_units(F.col("value"))).over(frame)
    n = F.count(F.col("value")).over(frame)
    return obs.withColumn("rolling_avg", mean_of_units(units, n))


def recency_rank(obs: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """Add recency_rank: 1 for the newest row of each series, counting back.

    Computed as the series' row count minus the ascending row number, so it shares
    the ascending window's sort.
    """
    w = series_window(list(key))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.count(F.lit(1)).over(whole) - F.row_number().over(w) + 1
    return obs.withColumn("recency_rank", rank.cast("int"))


def period_change(lagged: DataFrame) -> DataFrame:
    """From rows carrying prev_value and prev_date: year, month, day gap, change (4 places) and percent change (3 places)."""
    v, p = F.col("value"), F.col("prev_value")
    return lagged.withColumns(
        {
            "year": F.year("obs_date"),
            "month": F.month("obs_date"),
            "days_since_prev": F.datediff("obs_date", "prev_date"),
            "change": (v - p).cast(PRICE_TYPE),
            "change_pct": pct_change(v, p, 3),
        }
    )
