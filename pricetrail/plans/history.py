"""Jobs over the recorded data-quality history (``check_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import quality
from pricetrail.plans.tables import CHECK_HISTORY, source_path
from pricetrail.sources.tables import read_source


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, source_path(data_dir, CHECK_HISTORY))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded run: checks passed out of the total, warnings, failures and whether it blocked."""
    return quality.quality_scorecard(_history(spark, data_dir))


def latest_check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check's result from each dataset's newest recorded run."""
    return quality.latest_check_status(_history(spark, data_dir))


def check_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly failure trend of each check on each dataset."""
    return quality.check_history_trend(_history(spark, data_dir))
