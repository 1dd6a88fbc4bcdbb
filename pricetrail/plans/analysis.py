"""Jobs over the trusted outlet prices: their history, courses, indices and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import curation, phases, spells, totals
from pricetrail.operators.outlets import outlet_district
from pricetrail.plans.outlet import outlet_feed
from pricetrail.plans.streams import outlet_reporting_spells
from pricetrail.plans.tables import job_workspace
from pricetrail.sources.tables import replace_parquet, table_path, write_table


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each outlet price with the time in which it was known, written as a table."""
    history = curation.price_history(curation.price_candidates(outlet_feed(spark, data_dir)))
    return write_table(history, job_workspace(spark, data_dir, "outlet", "price_versions"))


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady price level of each outlet and grade."""
    return phases.price_regimes(curation.trusted_prices(outlet_feed(spark, data_dir)))


def price_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price cuts that an outlet took back within four weeks."""
    return phases.price_dips(curation.trusted_prices(outlet_feed(spark, data_dir)))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per grade over outlets present in both months."""
    return totals.matched_index(curation.trusted_prices(outlet_feed(spark, data_dir)))


def price_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet prices by district, grade and month with every subtotal."""
    feed = outlet_feed(spark, data_dir)
    return totals.report_totals(curation.trusted_prices(feed), outlet_district(feed))


def dashboard_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bands per district, grade and span, from one stored summary per day.

    The summaries are partitioned by date: ``replace_parquet`` with ``dynamic`` adds the summaries of a new day
    and leaves all others alone.
    """
    feed = outlet_feed(spark, data_dir)
    path = table_path(job_workspace(spark, data_dir, "outlet", "daily_summaries"), "summaries")
    daily = totals.daily_summaries(curation.trusted_prices(feed), outlet_district(feed))
    replace_parquet(daily.repartition("obs_date"), path, partition_by=["obs_date"])
    return totals.price_bands(spark.read.schema(daily.schema).parquet(path))


def district_silence_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When most outlets of each district were silent at once."""
    return spells.silence_peaks(outlet_reporting_spells(spark, data_dir), outlet_district(outlet_feed(spark, data_dir)))
