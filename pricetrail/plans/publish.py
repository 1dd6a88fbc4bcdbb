"""Report and dashboard datasets for the national source, the gated export, and ad hoc SQL.

``report_datasets`` gathers the written report's data; ``publish_feeds`` runs the
checks on the exact models it would publish and exports the dashboard sections
only when the gate is open.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import quality, reporting
from pricetrail.operators.quality import Limits
from pricetrail.plans.models import SeriesModels
from pricetrail.plans.national import NATIONAL_DATASET, national_models, run_national_checks
from pricetrail.plans.outlet import outlet_models
from pricetrail.plans.tables import CHECK_HISTORY, SNAPSHOT_MANIFEST, source_path, job_workspace
from pricetrail.sources import feeds, snapshots
from pricetrail.sources.tables import read_source, table_path, write_table

REPORT_YEARS = 5
DASHBOARD_YEARS = 6
SHOWN_MOVES = 3
FEED_SCHEMA = "section string, rows bigint, path string, published boolean"


def national_history(history: DataFrame) -> DataFrame:
    return history.where(F.col("dataset") == NATIONAL_DATASET)


def report_sections(
    models: SeriesModels, manifest_log: DataFrame, history: DataFrame, currency: str = "RM"
) -> dict[str, DataFrame]:
    """The written report's datasets, keyed by section name."""
    summary, annual, moves = models.summary, models.annual, models.moves
    recent = reporting.recent_periods(annual, REPORT_YEARS)
    latest_run = quality.latest_run_results(national_history(history))
    return {
        "headline": reporting.headline_breadth(summary),
        "movers": reporting.latest_movers(summary),
        "steadiest": reporting.steadiest_series(summary),
        "ingestion": snapshots.ingestion_log(manifest_log),
        "scorecard": quality.quality_scorecard(latest_run),
        "checks": quality.scorecard_of_results(latest_run),
        "summary_table": reporting.summary_display(summary, currency=currency),
        "annual_table": reporting.annual_display(recent, currency=currency),
        "moves_table": reporting.moves_display(moves, currency=currency, k=SHOWN_MOVES),
    }


@dataclass(frozen=True)
class SourceDetails:
    """Where a source comes from, as the dashboard states it; unknown details are null."""

    publisher: str | None = None
    catalogue_page: str | None = None
    url: str | None = None
    licence: str | None = None
    cadence: str | None = None


def dashboard_sections(
    models: SeriesModels,
    manifest_log: DataFrame,
    results: DataFrame,
    generated_at: _dt.datetime,
    details: SourceDetails = SourceDetails(),
) -> dict[str, DataFrame]:
    """The dashboard's datasets: meta, grades, aligned series, summary, annual, moves and quality."""
    summary = models.summary
    log = snapshots.ingestion_log(manifest_log)
    meta = log.select(
        F.lit(generated_at.astimezone(_dt.timezone.utc).isoformat(timespec="seconds")).alias("generated_at"),
        F.col("n_snapshots").alias("snapshots"),
        "snapshot_date",
        "is_sample",
        *[F.lit(text).cast("string").alias(name) for name, text in asdict(details).items()],
    )
    grades = summary.select(F.col("series").alias("key"), F.upper(F.translate("series", "_", " ")).alias("label"))
    positions = reporting.range_position(summary)
    return {
        "meta": meta,
        "grades": grades,
        "series": reporting.aligned_series(models.staging),
        "summary": summary.join(positions, "series"),
        "annual": reporting.recent_periods(models.annual, DASHBOARD_YEARS),
        "moves": reporting.moves_leaderboard(models.moves, k=SHOWN_MOVES),
        "quality": results,
    }


def report_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written report's data as ``(section, record)`` rows; each section is also written as JSON."""
    _, models = national_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "national", "report")
    models.store_fact(root)
    sections = report_sections(
        models,
        read_source(spark, source_path(data_dir, SNAPSHOT_MANIFEST)),
        read_source(spark, source_path(data_dir, CHECK_HISTORY)),
    )
    feeds.export_feeds(sections, table_path(root, "sections"))
    return feeds.as_records(sections)


def publish(
    spark: SparkSession,
    models: SeriesModels,
    manifest_log: DataFrame,
    root: str,
    as_of: _dt.date,
    history_path: str,
    fail_on_error: bool = True,
    limits: Limits = Limits(),
    details: SourceDetails = SourceDetails(),
    dataset: str = NATIONAL_DATASET,
) -> DataFrame:
    """Check the models, record the run, and export the dashboard sections only if the gate is open.

    Returns ``(section, rows, path, published)``; a blocked run writes no section.
    """
    results, blocked = run_national_checks(spark, models, root, history_path, as_of, limits=limits, dataset=dataset)
    blocked = blocked and fail_on_error
    names = ("meta", "grades", "series", "summary", "annual", "moves", "quality")
    if blocked:
        return spark.createDataFrame([(n, 0, None, False) for n in names], FEED_SCHEMA)
    sections = dashboard_sections(models, manifest_log, results, _dt.datetime.now(_dt.timezone.utc), details)
    written = feeds.export_feeds(sections, table_path(root, "feeds"))
    return written.withColumn("published", F.lit(True))


def publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gated dashboard datasets for the newest snapshot, checked as of its landing day.

    The first run carries the recorded national history into the job's own history;
    every run is appended to it.
    """
    day, models = national_models(spark, data_dir)
    root = job_workspace(spark, data_dir, "national", "publish")
    history_path = table_path(root, "history")
    if not snapshots.was_finished(spark, history_path):
        write_table(national_history(read_source(spark, source_path(data_dir, CHECK_HISTORY))), history_path)
    return publish(
        spark,
        models,
        read_source(spark, source_path(data_dir, SNAPSHOT_MANIFEST)),
        root,
        _dt.date.fromisoformat(day),
        history_path,
    )


ADHOC_EXAMPLE_SQL = """
SELECT o.series,
       COUNT(*) AS n_outlets,
       MIN(o.latest_value) AS lowest_outlet_price,
       MAX(o.latest_value) AS highest_outlet_price,
       n.latest_value AS national_price,
       n.latest_date AS national_date
FROM outlet_summary o
LEFT JOIN national_summary n ON o.series = n.series
GROUP BY o.series, n.latest_value, n.latest_date
"""


def adhoc_model_sql(spark: SparkSession, data_dir: str, sql: str = ADHOC_EXAMPLE_SQL) -> DataFrame:
    """Build the outlet and national summaries, then run read-only SQL over them.

    The views are ``outlet_summary``, ``outlet_fact``, ``national_summary`` and ``national_fact``.
    """
    root = job_workspace(spark, data_dir, "adhoc")
    outlet = outlet_models(spark, data_dir)
    outlet.store("fact", f"{root}/outlet")
    outlet.store("summary", f"{root}/outlet")
    _, nat = national_models(spark, data_dir)
    nat.store("fact", f"{root}/national")
    nat.store("summary", f"{root}/national")
    tables = {
        "outlet_fact": f"{root}/outlet/fact",
        "outlet_summary": f"{root}/outlet/summary",
        "national_fact": f"{root}/national/fact",
        "national_summary": f"{root}/national/summary",
    }
    return feeds.query_models(spark, tables, sql)

