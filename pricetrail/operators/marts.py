"""Marts over the fact table: summary against history, annual statistics, largest moves.

Each mart is a single aggregation (or ranked window) keyed by the series key,
so it partially aggregates before its one exchange. Ordered picks such as the
latest, opening and closing values use ``min_by``/``max_by`` on recency_rank,
which is unique within a series and follows the (obs_date, value) order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.numeric import PRICE_TYPE, mean_of_units, pct_change, round_ratio, to_units
from pricetrail.operators.series import DECREASE, INCREASE, MOVED, UNCHANGED

TRAILING_DAYS = 364
LOOKBACK_MONTHS = 12
TOP_MOVES = 5


def series_summary(
    fact: DataFrame,
    key: Sequence[str] = ("series",),
    trailing_days: int = TRAILING_DAYS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """One row per series: its latest row against its trailing range, a year earlier and all time.

    The trailing range covers rows dated after ``latest_date - trailing_days``. The
    year-ago value is the last row dated on or before ``latest_date`` minus
    ``lookback_months`` calendar months (an as-of match without tolerance).

    The latest date comes from a window over each series, which shares the
    aggregation's exchange.
    """
    key = list(key)
    cols = [*key, "obs_date", "value", "change", "change_pct", "movement", "recency_rank"]
    latest = F.max("obs_date").over(Window.partitionBy(*key))
    f = fact.select(*cols, latest.alias("_latest"))
    in_trail = F.col("obs_date") > F.date_sub(F.col("_latest"), trailing_days)
    in_past = F.col("obs_date") <= F.add_months(F.col("_latest"), -lookback_months)
    rank = F.col("recency_rank")
    units = to_units(F.col("value"))
    agg = f.groupBy(*key).agg(
        F.max("obs_date").alias("latest_date"),
        F.min_by("value", rank).alias("latest_value"),
        F.min_by("change", rank).alias("latest_change"),
        F.min_by("change_pct", rank).alias("latest_change_pct"),
        F.min_by("movement", rank).alias("latest_movement"),
        F.min(F.when(in_trail, F.col("value"))).alias("trailing_low"),
        F.max(F.when(in_trail, F.col("value"))).alias("trailing_high"),
        F.sum(F.when(in_trail, units)).alias("_trail_units"),
        F.count(F.when(in_trail, units)).alias("_trail_n"),
        F.min_by("value", F.when(in_past, rank)).alias("value_1y_ago"),
        F.min("value").alias("all_time_low"),
        F.max("value").alias("all_time_high"),
        F.min("obs_date").alias("first_date"),
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col("movement").isin(*MOVED)).alias("n_moved"),
    )
    latest_units = to_units(F.col("latest_value"))
    t_units, t_n = F.col("_trail_units"), F.col("_trail_n")
    return agg.select(
        *key,
        "latest_date",
        "latest_value",
        "latest_change",
        "latest_change_pct",
        "latest_movement",
        "trailing_low",
        "trailing_high",
        mean_of_units(t_units, t_n).alias("trailing_avg"),
        round_ratio((latest_units * t_n - t_units) * F.lit(100), t_units, 2).alias("pct_vs_trailing_avg"),
        "value_1y_ago",
        pct_change(F.col("latest_value"), F.col("value_1y_ago"), 2).alias("yoy_pct"),
        "all_time_low",
        "all_time_high",
        "first_date",
        F.col("n_obs").cast("long").alias("n_obs"),
        F.col("n_moved").cast("long").alias("n_moved"),
        round_ratio(F.col("n_moved") * F.lit(100), F.col("n_obs") - 1, 1).alias("pct_moved"),
    )


def _dispersion_aggs() -> list:
    v = F.col("value")
    return [
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(to_units(v)).alias("_units"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("_sd"),
    ]


def _dispersion_columns() -> list:
    return [
        F.col("n_obs").cast("long").alias("n_obs"),
        mean_of_units(F.col("_units"), F.col("n_obs")).alias("avg_value"),
        "min_value",
        "max_value",
        (F.col("max_value") - F.col("min_value")).cast(PRICE_TYPE).alias("value_range"),
        F.round(F.col("_sd"), 4).alias("volatility"),
    ]


def _open_close_aggs() -> list:
    rank = F.col("recency_rank")
    return [F.max_by("value", rank).alias("open_value"), F.min_by("value", rank).alias("close_value")]


def _open_close_columns() -> list:
    o, c = F.col("open_value"), F.col("close_value")
    return ["open_value", "close_value", (c - o).cast(PRICE_TYPE).alias("net_change"), pct_change(c, o, 2).alias("net_change_pct")]


def _movement_aggs() -> list:
    m = F.col("movement")
    return [
        F.count_if(m == INCREASE).alias("n_up"),
        F.count_if(m == DECREASE).alias("n_down"),
        F.count_if(m == UNCHANGED).alias("n_flat"),
    ]


def _movement_columns() -> list:
    return [F.col(c).cast("long").alias(c) for c in ("n_up", "n_down", "n_flat")]


def _yearly(fact: DataFrame, key: Sequence[str], aggs: list, columns: list) -> DataFrame:
    key = list(key)
    agg = fact.groupBy(*key, "year").agg(*aggs)
    return agg.select(*key, F.col("year").cast("int").alias("year"), *columns)


def period_dispersion(fact: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """Per series and year: count, mean (4 places), min, max, range and sample standard deviation (4 places)."""
    return _yearly(fact, key, _dispersion_aggs(), _dispersion_columns())


def period_open_close(fact: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """Per series and year: first and last value in (obs_date, value) order, net change and its percent."""
    return _yearly(fact, key, _open_close_aggs(), _open_close_columns())


def period_movement_counts(fact: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """Per series and year: rows labelled increase, decrease and unchanged."""
    return _yearly(fact, key, _movement_aggs(), _movement_columns())


def annual_stats(fact: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """One row per series and calendar year: dispersion, open and close, and movement counts.

    A year's first row keeps its label from the fact, so it compares with the year
    before. All three groups of statistics come from one aggregation.
    """
    return _yearly(
        fact,
        key,
        [*_dispersion_aggs(), *_open_close_aggs(), *_movement_aggs()],
        [*_dispersion_columns(), *_open_close_columns(), *_movement_columns()],
    )


def trailing_range_stats(obs: DataFrame, key: Sequence[str] = ("series",), days: int = TRAILING_DAYS) -> DataFrame:
    """Per series: low, high and mean (4 places) of rows dated after its latest date minus ``days``.

    The range join of the latest row with the history becomes a window for the
    latest date and a conditional aggregation: one exchange, no join.
    """
    key = list(key)
    latest = F.max("obs_date").over(Window.partitionBy(*key))
    f = obs.select(*key, "obs_date", "value", latest.alias("_latest"))
    inside = F.col("obs_date") > F.date_sub(F.col("_latest"), days)
    v = F.when(inside, F.col("value"))
    agg = f.groupBy(*key).agg(
        F.min(v).alias("low"), F.max(v).alias("high"), F.sum(to_units(v)).alias("_u"), F.count(v).alias("_n")
    )
    return agg.select(*key, "low", "high", mean_of_units(F.col("_u"), F.col("_n")).alias("avg"))


def year_over_year(obs: DataFrame, key: Sequence[str] = ("series",), months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Per series: the value as of ``months`` calendar months before its latest date, that date, and the percent change.

    The last row in (obs_date, value) order on or before the probe date, found by a
    conditional ``max_by`` over the series; this equals a backward as-of join.
    """
    key = list(key)
    latest = F.max("obs_date").over(Window.partitionBy(*key))
    f = obs.select(*key, "obs_date", "value", latest.alias("_latest"))
    past = F.col("obs_date") <= F.add_months(F.col("_latest"), -months)
    order = F.when(past, F.struct("obs_date", "value"))
    agg = f.groupBy(*key).agg(
        F.max_by(F.struct("obs_date", "value"), F.struct("obs_date", "value")).alias("_last"),
        F.max(order).alias("_ago"),
    )
    return agg.select(
        *key,
        F.col("_ago.value").alias("value_1y_ago"),
        F.col("_ago.obs_date").alias("date_1y_ago"),
        pct_change(F.col("_last.value"), F.col("_ago.value"), 2).alias("yoy_pct"),
    )


def history_stats(fact: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """Per series: rows, first date, all-time low and high, moved rows and their share (1 place)."""
    key = list(key)
    agg = fact.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("obs_date").alias("first_date"),
        F.min("value").alias("all_time_low"),
        F.max("value").alias("all_time_high"),
        F.count_if(F.col("movement").isin(*MOVED)).alias("n_moved"),
    )
    return agg.select(
        *key,
        F.col("n_obs").cast("long"),
        "first_date",
        "all_time_low",
        "all_time_high",
        F.col("n_moved").cast("long"),
        round_ratio(F.col("n_moved") * F.lit(100), F.col("n_obs") - 1, 1).alias("pct_moved"),
    )


def top_moves(fact: DataFrame, key: Sequence[str] = ("series",), k: int = TOP_MOVES) -> DataFrame:
    """The ``k`` largest non-zero changes of each series.

    Ranked by absolute change, then the later date, then the higher value. The
    filter sits directly on the rank so Spark applies a per-partition top-k
    before the exchange.
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(F.abs("change").desc(), F.col("obs_date").desc(), F.col("value").desc())
    moved = fact.where(F.col("change").isNotNull() & (F.col("change") != 0))
    ranked = moved.select(
        *key,
        F.row_number().over(w).alias("move_rank"),
        "obs_date",
        "prev_value",
        "value",
        "change",
        "change_pct",
        "movement",
    )
    return ranked.where(F.col("move_rank") <= k)
