"""Figures over many outlets: a table of all subtotals, a matched price index, and price bands of any span."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.numeric import PRICE_TYPE
from pricetrail.functions.timeutil import month_start
from pricetrail.operators.outlets import with_district

#: Steps into which a day's sorted prices are cut; each span's quantiles are off by this share of its prices at most.
SUMMARY_STEPS = 100
SPANS = {"1Y": 12, "5Y": 60, "All": None}
BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def report_totals(prices: DataFrame, districts: DataFrame) -> DataFrame:
    """Prices by district, series and month with every subtotal; outlets without a district have a null one.

    The subtotals over series and months are made for each outlet first. An outlet has one district, so after
    that every outlet is one row in each total, and no distinct count is needed.
    """
    cells = prices.join(districts, "outlet_id", "left").withColumn("month", month_start(F.col("obs_date")))
    outlet = ["district", "outlet_id"]
    per_outlet = cells.groupingSets(
        [[*outlet, "series", "month"], [*outlet, "series"], [*outlet, "month"], outlet], *outlet, "series", "month"
    ).agg(
        (F.grouping("series") == 1).alias("all_series"),
        (F.grouping("month") == 1).alias("all_months"),
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    rest = ["series", "month", "all_series", "all_months"]
    totals = per_outlet.groupingSets([["district", *rest], rest], "district", *rest).agg(
        (F.grouping("district") == 1).alias("all_districts"),
        F.count(F.lit(1)).alias("n_outlets"),
        F.sum("n").alias("n_prices"),
        F.sum("total").alias("total"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    return totals.select(
        "district",
        "series",
        "month",
        "all_districts",
        "all_series",
        "all_months",
        "n_outlets",
        "n_prices",
        (F.col("total").cast("double") / F.col("n_prices")).alias("avg_value"),
        "min_value",
        "max_value",
    )


def matched_index(prices: DataFrame) -> DataFrame:
    """Monthly price index per series over the outlets with prices in both the month and its base month.

    The base is the series' latest earlier month with any price. An outlet has a price there exactly if its own
    latest earlier month is the base.
    """
    monthly = prices.groupBy("outlet_id", "series", month_start(F.col("obs_date")).alias("month")).agg(
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("price")
    )
    own = Window.partitionBy("outlet_id", "series").orderBy("month")
    steps = monthly.select(
        "series", "month", F.lag("month").over(own).alias("from_month"), F.ln(F.col("price") / F.lag("price").over(own)).alias("step")
    )
    sums = steps.groupBy("series", "month", "from_month").agg(F.count(F.lit(1)).alias("n"), F.avg("step").alias("step"))
    every = Window.partitionBy("series").orderBy("month")
    months = sums.groupBy("series", "month").agg(
        F.sum("n").alias("n_outlets"), F.max("from_month").alias("_from"), F.max_by(F.struct("n", "step"), "from_month").alias("_last")
    )
    matched = F.col("_from") == F.lag("month").over(every)
    months = months.withColumn("_matched", F.when(matched, F.col("_last")))
    return months.select(
        "series",
        "month",
        "n_outlets",
        F.coalesce("_matched.n", F.lit(0)).cast("long").alias("n_matched"),
        F.exp("_matched.step").alias("ratio"),
        (100 * F.exp(F.coalesce(F.sum("_matched.step").over(every), F.lit(0.0)))).alias("price_index"),
    )


def daily_summaries(prices: DataFrame, districts: DataFrame, steps: int = SUMMARY_STEPS) -> DataFrame:
    """One small summary per district, series and day: ``n`` prices and at most ``steps`` + 1 ``points`` of them.

    A point (value, weight) stands for the prices up to its value since the point before it. So the weights up to a
    value never exceed the number of prices up to it, nor fall short by more than ``n`` / ``steps``. Summaries of
    different days are merged by taking all their points, which keeps that bound.
    """
    day = ["district", "series", "obs_date"]
    counts = with_district(prices, districts).groupBy(*day, "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*day))
    up_to = F.sum("n").over(Window.partitionBy(*day).orderBy("value"))
    ranked = counts.select(*day, "value", total.alias("n"), up_to.alias("up_to"))
    step = F.ceil(F.col("n") / steps)
    told = F.when(F.col("up_to") == F.col("n"), F.col("n")).otherwise(F.floor(F.col("up_to") / step) * step)
    weight = told - F.coalesce(F.lag(told).over(Window.partitionBy(*day).orderBy("value")), F.lit(0))
    points = ranked.withColumn("weight", weight).where("weight > 0")
    return points.groupBy(*day).agg(F.first("n").alias("n"), F.collect_list(F.struct("value", "weight")).alias("points"))


def price_bands(daily: DataFrame, spans: Mapping[str, int | None] = SPANS, bands: Mapping[str, float] = BANDS) -> DataFrame:
    """Quantiles of each district's and series' prices in every span of months back from the newest day.

    Only the stored summaries are read, never prices. A span without months takes every day.
    """
    newest = daily.agg(F.max("obs_date")).first()[0]
    inside = [
        F.when(F.lit(True) if months is None else F.col("obs_date") >= F.add_months(F.lit(newest), -months), F.lit(span))
        for span, months in spans.items()
    ]
    group = ["district", "series", "span"]
    days = daily.withColumn("span", F.explode(F.array_compact(F.array(*inside))))
    counts = days.groupBy(*group).agg(F.sum("n").alias("n"))
    points = days.select(*group, F.inline("points")).groupBy(*group, "value").agg(F.sum("weight").alias("weight"))
    up_to = F.sum("weight").over(Window.partitionBy(*group).orderBy("value"))
    ranked = points.withColumn("up_to", up_to).join(counts, group)
    found = [F.min(F.when(F.col("up_to") >= q * F.col("n"), F.col("value"))).cast(PRICE_TYPE).alias(name) for name, q in bands.items()]
    return ranked.groupBy(*group, "n").agg(*found)
