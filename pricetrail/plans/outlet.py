"""Jobs over the outlet-level wide price feed (``outlet_prices``).

The feed's grain is (outlet_id, grade, date); its series key is (outlet_id, series).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.numeric import PRICE_TYPE, pct_change
from pricetrail.functions.schema import detect_measures as _detect
from pricetrail.functions.schema import series_name
from pricetrail.functions.timeutil import utc_date
from pricetrail.operators import asof, diagnostics, outlets, reporting
from pricetrail.operators.quality import Limits, append_history, is_blocked, quality_gate, run_checks
from pricetrail.operators.staging import stage_series
from pricetrail.plans.models import SeriesModels
from pricetrail.plans.tables import GRADE_PRICES, source_path, job_workspace
from pricetrail.sources.tables import read_source, replace_parquet, table_path, write_table

OUTLET_TABLE = "outlet_prices"
OUTLET_KEYS = ("outlet_id",)
OUTLET_KEY = ("outlet_id", "series")
OUTLET_DATASET = "outlet_feed"


def outlet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, f"{data_dir.rstrip('/')}/{OUTLET_TABLE}.parquet")


def outlet_models(spark: SparkSession, data_dir: str) -> SeriesModels:
    return SeriesModels(outlet_feed(spark, data_dir), keys=OUTLET_KEYS)


def detect_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's measure columns and their 1-based positions; fails when there are none."""
    schema = outlet_feed(spark, data_dir).schema
    names = _detect(schema, ["date", "series_type", *OUTLET_KEYS])
    return spark.createDataFrame(
        [(name, i + 1) for i, name in enumerate(names)], "column_name string, position int"
    )


def stage_outlet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean long observations of the feed, written as the staged table."""
    models = outlet_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "outlet", "stage_outlet_series")
    return write_table(models.staging, table_path(root, "staging"))


def series_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched fact table of the feed, written as the fact table."""
    models = outlet_models(spark, data_dir)
    return models.store("fact", job_workspace(spark, data_dir, "outlet", "series_fact"))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per outlet and grade, the latest price against its own history."""
    models = outlet_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "outlet", "series_summary")
    return models.store("summary", root)


def annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet, grade and calendar year statistics, written as the annual table."""
    models = outlet_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "outlet", "annual_stats")
    return models.store("annual", root)


def top_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest moves of each outlet and grade, written as the moves table."""
    models = outlet_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "outlet", "top_moves")
    return models.store("moves", root)


def outlet_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole outlet model set and report each table's row count."""
    models = outlet_models(spark, data_dir)
    return models.build(job_workspace(spark, data_dir, "outlet", "models"))


# ---------------------------------------------------------------- shared inputs


def outlet_grades(spark: SparkSession, data_dir: str) -> list[str]:
    """The feed's grade names, in source column order."""
    return [series_name(c) for c in _detect(outlet_feed(spark, data_dir).schema, ["date", "series_type", *OUTLET_KEYS])]


def feed_as_of(feed: DataFrame) -> _dt.date:
    """The run date of a feed: the UTC date of its newest load."""
    day = feed.agg(F.max(utc_date(F.col("ingested_at")))).first()[0]
    return day or _dt.datetime.now(_dt.timezone.utc).date()


def _districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlets.outlet_district(outlet_feed(spark, data_dir))


# ---------------------------------------------------------------- quality


def outlet_quality_run(
    spark: SparkSession, data_dir: str, as_of: _dt.date | None = None, limits: Limits = Limits(), fail_on_error: bool = True
) -> DataFrame:
    """The eight checks over the staged and fact outlet data as of ``as_of``, by default the feed's newest load.

    Results are appended to the job's check history under one UTC run instant,
    and the gate verdict is written next to them.
    """
    models = outlet_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "outlet", "quality_run")
    as_of = as_of or feed_as_of(models.raw)
    models.store_fact(root)
    results = write_table(run_checks(models.staging, models.fact, OUTLET_KEY, as_of, limits), table_path(root, "results"))
    append_history(results, table_path(root, "history"), OUTLET_DATASET)
    blocked = fail_on_error and is_blocked(results)
    replace_parquet(spark.createDataFrame([(as_of, blocked)], "as_of date, blocked boolean"), table_path(root, "gate"))
    return results


def quarantine_observations(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Staged rows breaking a row-level error rule, with the reason; the rest become the staged table."""
    models = outlet_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "outlet", "quarantine")
    as_of = as_of or feed_as_of(models.raw)
    candidates = write_table(models.staging, table_path(root, "candidates"))
    quarantined = write_table(diagnostics.quarantine_reasons(candidates, as_of), table_path(root, "quarantine"))
    write_table(diagnostics.clean_remainder(candidates, as_of), table_path(root, "staging"))
    return quarantined


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet, grade and date combinations holding more than one value after staging."""
    return reporting.conflicting_duplicates(outlet_models(spark, data_dir).staging, OUTLET_KEY)


def reporting_gap_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap of more than 21 days between consecutive observations of a series."""
    return diagnostics.reporting_gap_list(outlet_models(spark, data_dir).fact, OUTLET_KEY)


def stale_series(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Series whose own newest observation is over 21 days old at the feed's newest load."""
    models = outlet_models(spark, data_dir)
    return diagnostics.stale_series(models.summary, as_of or feed_as_of(models.raw), OUTLET_KEY)


def change_row_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published change rows that disagree with changes recomputed from the levels."""
    models = outlet_models(spark, data_dir)
    return diagnostics.change_row_consistency(models.raw, models.fact, OUTLET_KEYS)


# ---------------------------------------------------------------- as-of


def asof_year_ago_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with the same series' value one calendar year earlier."""
    models = outlet_models(spark, data_dir)
    return asof.year_ago_per_row(models.fact, OUTLET_KEY)


def outlet_premium_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's latest price against the national price of the grade in force on that date."""
    summary = outlet_models(spark, data_dir).summary.select(*OUTLET_KEY, "latest_date", "latest_value")
    national = SeriesModels(read_source(spark, source_path(data_dir, GRADE_PRICES))).staging
    matched = asof.asof_lookup(summary, national, ["series"], "latest_date", "obs_date", "value")
    premium = (F.col("latest_value") - F.col("match_value")).cast(PRICE_TYPE)
    return matched.select(
        *OUTLET_KEY,
        "latest_date",
        "latest_value",
        F.col("match_date").alias("national_date"),
        F.col("match_value").alias("national_value"),
        premium.alias("premium"),
        pct_change(F.col("latest_value"), F.col("match_value"), 2).alias("premium_pct"),
    )


# ---------------------------------------------------------------- districts and cross-outlet


def district_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and grade, outlets above or below their own trailing average."""
    return outlets.district_breadth(outlet_models(spark, data_dir).summary, _districts(spark, data_dir))


def district_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, grade and date: reporting outlets and the mean, lowest and highest price."""
    return outlets.district_price_index(outlet_models(spark, data_dir).staging, _districts(spark, data_dir))


def cross_outlet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationwide dispersion of outlet prices per grade and date."""
    return outlets.cross_outlet_spread(outlet_models(spark, data_dir).staging)


def cheapest_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each district, the three cheapest outlets by latest price per grade."""
    return outlets.cheapest_outlets(outlet_models(spark, data_dir).summary, _districts(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month, rows loaded and how many arrived over a week after their date."""
    return outlets.late_arrival_profile(outlet_feed(spark, data_dir))


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outlet grade series and outlets per district."""
    cells = stage_series(outlet_feed(spark, data_dir), OUTLET_KEYS, dedupe=False)
    return outlets.approx_series_count(cells, _districts(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per grade and year."""
    return outlets.approx_price_quantiles(outlet_models(spark, data_dir).staging)


# ---------------------------------------------------------------- report datasets


def recent_years(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Annual statistics of the last ``n`` calendar years of the whole table."""
    models = outlet_models(spark, data_dir)
    return reporting.recent_periods(models.annual, n, models.cells)


def trailing_slice(
    spark: SparkSession, data_dir: str, series: list[str] | None = None, months: int | str = 12
) -> DataFrame:
    """Chosen grades over the last ``months`` months (default: every grade, 12 months)."""
    models = outlet_models(spark, data_dir)
    dated = models.raw.withColumn("obs_date", F.col("date").cast("date"))
    recent = reporting.trailing_slice(dated, None, months, models.cells).drop("obs_date")  # the rest needs no staging
    return reporting.trailing_slice(SeriesModels(recent, keys=OUTLET_KEYS).staging, series, reporting.ALL_MONTHS)


def value_extent(
    spark: SparkSession, data_dir: str, series: list[str] | None = None, months: int | str = 12
) -> DataFrame:
    """Lowest and highest value of a trailing slice, for chart scaling."""
    return reporting.value_extent(trailing_slice(spark, data_dir, series, months))


def range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each series' latest value and trailing average sit in its trailing range."""
    return reporting.range_position(outlet_models(spark, data_dir).summary, OUTLET_KEY)


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet and date, one column per grade; fails if a grade holds two values for a date."""
    models = outlet_models(spark, data_dir)
    return reporting.pivot_series(models.staging, outlet_grades(spark, data_dir), OUTLET_KEYS)


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet and grade, values aligned to the outlet's shared date axis."""
    return reporting.aligned_series(outlet_models(spark, data_dir).staging, OUTLET_KEYS)


def pivot_annual(spark: SparkSession, data_dir: str, metric: str = "avg_value") -> DataFrame:
    """Per outlet, a year-by-grade matrix of the yearly average or volatility."""
    models = outlet_models(spark, data_dir)
    return reporting.pivot_annual(models.annual, outlet_grades(spark, data_dir), metric, OUTLET_KEYS)


def headline_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date overall and how many series stand above or below their trailing average."""
    return reporting.headline_breadth(outlet_models(spark, data_dir).summary)


def moves_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' three largest moves, numbered across all series by absolute size."""
    return reporting.moves_leaderboard(outlet_models(spark, data_dir).moves, OUTLET_KEY)


def latest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose latest observation changed."""
    return reporting.latest_movers(outlet_models(spark, data_dir).summary, OUTLET_KEY)


def steadiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outlet, the grade that moved in the smallest share of its observations."""
    return reporting.steadiest_series(outlet_models(spark, data_dir).summary, OUTLET_KEYS)


def summary_display(spark: SparkSession, data_dir: str, currency: str = "RM") -> DataFrame:
    """The series summary as display text."""
    return reporting.summary_display(outlet_models(spark, data_dir).summary, OUTLET_KEY, currency)


def annual_display(spark: SparkSession, data_dir: str, currency: str = "RM") -> DataFrame:
    """The last five years of annual statistics as display text."""
    recent = recent_years(spark, data_dir)
    return reporting.annual_display(recent, OUTLET_KEY, currency)


def moves_display(spark: SparkSession, data_dir: str, currency: str = "RM") -> DataFrame:
    """Each series' three largest moves as display text."""
    return reporting.moves_display(outlet_models(spark, data_dir).moves, OUTLET_KEY, currency)


# ---------------------------------------------------------------- further outlet datasets


def outlet_premium_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outlet observation against the national price of its grade in force on that date.

    The national calendar is bounded by its time span, so it is broadcast (after a
    size check) and the fact rows are never shuffled for the lookup.
    """
    fact = outlet_models(spark, data_dir).fact.select(*OUTLET_KEY, "obs_date", "value")
    national = SeriesModels(read_source(spark, source_path(data_dir, GRADE_PRICES))).staging
    matched = asof.asof_lookup(fact, national, ["series"], "obs_date", "obs_date", "value")
    return matched.select(
        *OUTLET_KEY,
        "obs_date",
        "value",
        F.col("match_date").alias("national_date"),
        F.col("match_value").alias("national_value"),
        (F.col("value") - F.col("match_value")).cast(PRICE_TYPE).alias("premium"),
        pct_change(F.col("value"), F.col("match_value"), 2).alias("premium_pct"),
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade and calendar year: outlets reporting, observations, distinct dates, first and last date."""
    staged = outlet_models(spark, data_dir).staging
    return staged.groupBy("series", F.year("obs_date").cast("int").alias("year")).agg(
        F.count_distinct("outlet_id").cast("long").alias("n_outlets"),
        F.count(F.lit(1)).cast("long").alias("n_obs"),
        F.count_distinct("obs_date").cast("long").alias("n_dates"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def outlet_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: whether the outlet feed's checks block publication, with failed error and warning counts."""
    models = outlet_models(spark, data_dir)
    as_of = feed_as_of(models.raw)
    models.store_fact(job_workspace(spark, data_dir, "outlet", "quality_gate"))
    results = run_checks(models.staging, models.fact, OUTLET_KEY, as_of)
    return quality_gate(results).select(F.lit(as_of).alias("as_of"), "*")
