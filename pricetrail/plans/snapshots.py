"""Jobs over landed snapshots of the national source and their manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.staging import stage_series
from pricetrail.plans.tables import GRADE_PRICE_SNAPSHOTS, SNAPSHOT_MANIFEST, source_path, job_workspace
from pricetrail.sources import archive
from pricetrail.sources import snapshots as snap
from pricetrail.sources.tables import read_source


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, source_path(data_dir, GRADE_PRICE_SNAPSHOTS))


def _manifest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, source_path(data_dir, SNAPSHOT_MANIFEST))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed snapshot: rows, level and change rows, first and last date."""
    return snap.snapshot_profile(_snapshots(spark, data_dir))


def snapshot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order-independent content digest per landed snapshot."""
    return snap.snapshot_fingerprints(_snapshots(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations added or removed between consecutive landed snapshots."""
    landed = _snapshots(spark, data_dir)
    staged = stage_series(
        landed, keys=[snap.SNAPSHOT_COLUMN], exclude=("date", "series_type"), deal_by=[snap.SNAPSHOT_COLUMN, "obs_date"]
    )
    return snap.snapshot_revisions(staged, landed)


def manifest_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest log collapsed to one entry per day, stored with only the replaced days rewritten."""
    path = job_workspace(spark, data_dir, "national", "manifest")
    return snap.compact_manifest(spark, _manifest_log(spark, data_dir), path)


def ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: snapshot count and the newest snapshot's size, span, hash prefix and sample flag."""
    return snap.ingestion_log(_manifest_log(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each source column first and last appeared across the current manifest."""
    return snap.schema_drift(_manifest_log(spark, data_dir))


def newest_day(spark: SparkSession, data_dir: str) -> str:
    return _snapshots(spark, data_dir).agg(F.max(snap.SNAPSHOT_COLUMN)).first()[0]


def snapshot_store_compaction(spark: SparkSession, data_dir: str, keep_days: int = archive.KEEP_DAYS) -> DataFrame:
    """Archive the landed snapshots older than the retention window, data and manifest entries together."""
    tables = {archive.DATA: GRADE_PRICE_SNAPSHOTS, archive.MANIFEST: SNAPSHOT_MANIFEST}
    given = {table: source_path(data_dir, name) for table, name in tables.items()}
    store = archive.adopt(spark, job_workspace(spark, data_dir, "stores", "compaction"), given)
    return archive.compact(spark, store, keep_days)
