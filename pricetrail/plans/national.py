"""Jobs over the national source: models from the newest landed snapshot, checks and the gate.

The national source has one series per grade; its series key is the grade name alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import diagnostics
from pricetrail.operators.quality import Limits, append_history, is_blocked, run_checks
from pricetrail.plans.models import SeriesModels
from pricetrail.plans.tables import GRADE_PRICE_SNAPSHOTS, source_path, job_workspace
from pricetrail.sources.snapshots import newest_snapshot
from pricetrail.sources.tables import replace_parquet, table_path, write_table

NATIONAL_DATASET = "national"


def national_models(spark: SparkSession, data_dir: str) -> tuple[str, SeriesModels]:
    """The newest snapshot's day and the lazy model plans over it."""
    day, raw = newest_snapshot(spark, source_path(data_dir, GRADE_PRICE_SNAPSHOTS))
    return day, SeriesModels(raw)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild raw, staging, fact, summary, annual and moves from the newest snapshot; row counts."""
    _, models = national_models(spark, data_dir)
    return models.build(job_workspace(spark, data_dir, "national", "models"))


def national_series_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national fact table, written as the fact table."""
    _, models = national_models(spark, data_dir)
    return models.store("fact", job_workspace(spark, data_dir, "national", "series_fact"))


def national_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each national grade stands against its own last year."""
    _, models = national_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "national", "series_summary")
    return models.store("summary", root)


def national_annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national annual mart, written as the annual table."""
    _, models = national_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "national", "annual_stats")
    return models.store("annual", root)


def national_top_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest weekly moves of each national grade, written as the moves table."""
    _, models = national_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "national", "top_moves")
    return models.store("moves", root)


def run_national_checks(
    spark: SparkSession,
    models: SeriesModels,
    root: str,
    history_path: str,
    as_of: _dt.date,
    run_at: _dt.datetime | None = None,
    limits: Limits = Limits(),
    dataset: str = NATIONAL_DATASET,
) -> tuple[DataFrame, bool]:
    """Run the eight checks on stored national models, append them to the history and decide the gate."""
    models.store_fact(root)
    results = write_table(run_checks(models.staging, models.fact, ["series"], as_of, limits), table_path(root, "quality"))
    append_history(results, history_path, dataset, run_at)
    return results, is_blocked(results)


def quality_run(
    spark: SparkSession, data_dir: str, as_of: _dt.date | None = None, limits: Limits = Limits(), fail_on_error: bool = True
) -> DataFrame:
    """The eight checks on the national models as of ``as_of``, by default the newest snapshot's landing day.

    The results are appended to the job's check history and the gate verdict is
    written next to them.
    """
    day, models = national_models(spark, data_dir)
    as_of = as_of or _dt.date.fromisoformat(day)
    root = job_workspace(spark, data_dir, "national", "quality_run")
    results, blocked = run_national_checks(spark, models, root, table_path(root, "history"), as_of, limits=limits)
    gate = [(as_of.isoformat(), blocked and fail_on_error)]
    replace_parquet(spark.createDataFrame(gate, "as_of string, blocked boolean"), table_path(root, "gate"))
    return results


def national_change_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published change rows of the newest snapshot that disagree with changes recomputed from its levels."""
    _, models = national_models(spark, data_dir)
    return diagnostics.change_row_consistency(models.raw, models.fact)
