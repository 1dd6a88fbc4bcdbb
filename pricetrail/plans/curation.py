"""Jobs that turn the outlet feed into trusted prices and report on its corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import curation
from pricetrail.plans.models import SeriesModels
from pricetrail.plans.outlet import outlet_feed
from pricetrail.plans.tables import GRADE_PRICES, job_workspace, source_path
from pricetrail.sources.tables import read_source, table_path, write_table


def curated_outlet_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted price per outlet, grade and date.

    Rejected candidates and the values that later loads replaced are written beside the prices.
    """
    root = job_workspace(spark, data_dir, "outlet", "curated")
    candidates = curation.price_candidates(outlet_feed(spark, data_dir))
    write_table(curation.rejected(candidates), table_path(root, "rejected"))
    versions = write_table(curation.price_versions(candidates), table_path(root, "versions"))
    write_table(versions.where("version > 1"), table_path(root, "replaced"))
    return write_table(curation.current_prices(versions), table_path(root, "prices"))


def monthly_average_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late and corrected rows have moved each grade's monthly average since its first edition."""
    return curation.monthly_restatement(curation.price_candidates(outlet_feed(spark, data_dir)))


def outlet_reporting_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliably each outlet reports."""
    feed = outlet_feed(spark, data_dir)
    return curation.reporting_record(feed, curation.price_candidates(feed))


def announcement_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per national price change, how many outlets followed it within a week, and how many exactly.

    The outlets that took part but did not follow are written beside the result.
    """
    root = job_workspace(spark, data_dir, "outlet", "adoption")
    announced = curation.announcements(SeriesModels(read_source(spark, source_path(data_dir, GRADE_PRICES))).staging)
    announced = write_table(announced, table_path(root, "announcements"))
    prices = curation.current_prices(curation.price_versions(curation.price_candidates(outlet_feed(spark, data_dir))))
    answers = write_table(curation.responses(prices, announced), table_path(root, "answers"))
    write_table(answers.where(~curation.followed()), table_path(root, "not_followed"))
    return curation.adoption(announced, answers)
