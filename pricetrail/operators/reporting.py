"""Report and dashboard datasets derived from the models.

Slices, reshapes, headline counts and display text. Scalars such as the newest
year or date are one-value aggregates; every other step stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import formatting as fmt
from pricetrail.operators.ranking import global_position

FLAT_RANGE = 0.005
ALL_MONTHS = "all"


def recent_periods(annual: DataFrame, n: int = 5, dated: DataFrame | None = None) -> DataFrame:
    """Annual rows of the last ``n`` calendar years, counted back from the table's newest year.

    With ``dated``, any rows whose ``obs_date`` go as far as those behind the table, the newest year comes
    from them, which spares making the table twice.
    """
    newest = (annual.select("year") if dated is None else dated.select(F.year("obs_date"))).toDF("year").agg(F.max("year")).first()[0]
    if newest is None:
        return annual
    return annual.where(F.col("year") > F.lit(newest - n))


def trailing_slice(
    obs: DataFrame, series: Sequence[str] | None = None, months: int | str = 12, dated: DataFrame | None = None
) -> DataFrame:
    """Chosen series over the last ``months`` calendar months, back from the whole table's newest date.

    The cutoff is inclusive; a missing day is clamped to the month's end. ``months='all'``
    keeps every row of the chosen series. The newest date comes from ``dated`` if given, as in
    :func:`recent_periods`.
    """
    rows = obs if series is None else obs.where(F.col("series").isin(list(series)))
    if months == ALL_MONTHS:
        return rows
    newest = (obs if dated is None else dated).agg(F.max("obs_date")).first()[0]
    if newest is None:
        return rows
    cutoff = F.add_months(F.lit(newest), -int(months))
    return rows.where(F.col("obs_date") >= cutoff)


def value_extent(rows: DataFrame) -> DataFrame:
    """Lowest and highest value; both NULL when there are no rows."""
    return rows.agg(F.min("value").alias("low"), F.max("value").alias("high"))


def range_position(summary: DataFrame, key: Sequence[str] = ("series",), flat: float = FLAT_RANGE) -> DataFrame:
    """Where the latest value and the trailing average sit in the trailing range; flat ranges give 0.5."""
    low = F.col("trailing_low").cast("double")
    width = (F.col("trailing_high") - F.col("trailing_low")).cast("double")
    is_flat = width < F.lit(flat)
    pos = (F.col("latest_value").cast("double") - low) / width
    avg_pos = (F.col("trailing_avg") - low) / width
    return summary.select(
        *key,
        is_flat.alias("is_flat"),
        F.when(is_flat, F.lit(0.5)).otherwise(pos).alias("position"),
        F.when(is_flat, F.lit(0.5)).otherwise(avg_pos).alias("avg_position"),
    )


def conflicting_duplicates(obs: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """(key, obs_date) groups holding two or more values, with their count and extremes."""
    groups = obs.groupBy(*key, "obs_date").agg(
        F.count(F.lit(1)).alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    return groups.where(F.col("n_values") > 1).select(
        *key, "obs_date", F.col("n_values").cast("long"), "min_value", "max_value"
    )


def pivot_series(obs: DataFrame, series: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long to wide: one row per (keys, obs_date), one column per series, NULL where absent.

    Where a series holds several values for a date, the greatest counts and
    ``conflicts`` names the series.
    """
    keys = list(keys)
    name, value = F.col("series"), F.col("value")
    highest = [F.max(F.when(name == s, value)).alias(s) for s in series]
    lowest = [F.min(F.when(name == s, value)).alias(f"_low_{s}") for s in series]
    wide = obs.groupBy(*keys, "obs_date").agg(*highest, *lowest)
    clashes = F.array_compact(F.array(*[F.when(F.col(f"`{s}`") != F.col(f"`_low_{s}`"), F.lit(s)) for s in sorted(series)]))
    return wide.select(*keys, "obs_date", *[F.col(f"`{s}`") for s in series], clashes.alias("conflicts"))


def aligned_series(obs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series, its values on one shared ascending date axis per ``keys`` group, NULL where absent.

    The axis of a group is bounded by its time span, not by the data volume. Where a
    series holds several values for a date, the greatest counts and ``conflict_dates``
    lists the date.
    """
    keys = list(keys)
    by_date = obs.groupBy(*keys, "series", "obs_date").agg(F.max("value").alias("value"), F.min("value").alias("_low"))
    clash = F.when(F.col("value") != F.col("_low"), F.col("obs_date"))
    per_series = by_date.groupBy(*keys, "series").agg(
        F.map_from_entries(F.collect_list(F.struct("obs_date", "value"))).alias("_by_date"),
        F.array_sort(F.collect_list(clash)).alias("conflict_dates"),
    )
    dates = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("_by_date")))))
    axis = per_series.groupBy(*keys).agg(dates.alias("dates"))
    joined = per_series.join(axis, keys) if keys else per_series.crossJoin(F.broadcast(axis))
    values = F.transform(F.col("dates"), lambda d: F.try_element_at(F.col("_by_date"), d))
    return joined.select(*keys, "series", "dates", values.alias("values"), "conflict_dates")


def pivot_annual(
    annual: DataFrame, series: Sequence[str], metric: str = "avg_value", keys: Sequence[str] = ()
) -> DataFrame:
    """Year-by-series matrix of one yearly metric (``avg_value`` or ``volatility``)."""
    if metric not in ("avg_value", "volatility"):
        raise ValueError(f"metric must be avg_value or volatility, not {metric!r}")
    keys = list(keys)
    wide = annual.groupBy(*keys, "year").pivot("series", list(series)).agg(F.first(metric))
    return wide.select(*keys, "year", *[F.col(f"`{s}`").cast("double").alias(s) for s in series])


def headline_breadth(summary: DataFrame) -> DataFrame:
    """Latest date overall and how many series stand above or below their trailing average."""
    latest = F.col("latest_value").cast("double")
    avg = F.col("trailing_avg")
    return summary.agg(
        F.max("latest_date").alias("latest_date"),
        F.count(F.lit(1)).cast("long").alias("n_series"),
        F.count_if(latest > avg).cast("long").alias("n_above"),
        F.count_if(latest < avg).cast("long").alias("n_below"),
    )


def moves_leaderboard(moves: DataFrame, key: Sequence[str] = ("series",), k: int = 3) -> DataFrame:
    """Each series' top ``k`` moves, numbered across all series by absolute size."""
    kept = moves.where(F.col("move_rank") <= k)
    order = [F.abs(F.col("change")).desc(), *[F.col(c).asc() for c in key], F.col("move_rank").asc()]
    return global_position(kept, order, "position")


def latest_movers(summary: DataFrame, key: Sequence[str] = ("series",)) -> DataFrame:
    """Series whose latest observation changed, with the change and the new value."""
    moved = summary.where(F.col("latest_change").isNotNull() & (F.col("latest_change") != 0))
    return moved.select(*key, "latest_date", "latest_value", "latest_change", "latest_change_pct")


def steadiest_series(summary: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per group, the series that moved in the smallest share of observations; NULL shares rank last."""
    group = list(group)
    order = F.struct(
        F.col("pct_moved").isNull().alias("a"), F.col("pct_moved").alias("b"), F.col("series").alias("c")
    )
    picked = summary.groupBy(*group).agg(F.min_by(F.struct("series", "pct_moved"), order).alias("_s"))
    return picked.select(*group, "_s.series", "_s.pct_moved")


def summary_display(summary: DataFrame, key: Sequence[str] = ("series",), currency: str = "RM") -> DataFrame:
    """The summary as display text."""
    return summary.select(
        *key,
        F.upper("series").alias("grade"),
        fmt.money(F.col("latest_value"), currency).alias("latest_value"),
        fmt.signed(F.col("latest_change")).alias("latest_change"),
        fmt.money_range(F.col("trailing_low"), F.col("trailing_high"), currency).alias("range_52w"),
        fmt.signed(F.col("pct_vs_trailing_avg"), percent=True).alias("pct_vs_avg"),
        fmt.signed(F.col("yoy_pct"), percent=True).alias("yoy"),
        "n_obs",
    )


def annual_display(annual: DataFrame, key: Sequence[str] = ("series",), currency: str = "RM") -> DataFrame:
    """Annual statistics as display text; volatility to three places or ``n/a``."""
    return annual.select(
        *key,
        "year",
        F.upper("series").alias("grade"),
        fmt.money(F.col("avg_value"), currency).alias("avg"),
        fmt.money_range(F.col("min_value"), F.col("max_value"), currency).alias("range"),
        fmt.decimals(F.col("volatility"), 3).alias("volatility"),
        fmt.signed(F.col("net_change_pct"), percent=True).alias("net_change_pct"),
        "n_up",
        "n_down",
        "n_flat",
    )


def moves_display(moves: DataFrame, key: Sequence[str] = ("series",), currency: str = "RM", k: int = 3) -> DataFrame:
    """The top ``k`` moves as display text with ``dd MMM yyyy`` dates."""
    return moves.where(F.col("move_rank") <= k).select(
        *key,
        "move_rank",
        F.upper("series").alias("grade"),
        fmt.short_date(F.col("obs_date")).alias("date"),
        fmt.signed(F.col("change")).alias("change"),
        fmt.signed(F.col("change_pct"), percent=True).alias("change_pct"),
        fmt.money(F.col("value"), currency).alias("price"),
    )
