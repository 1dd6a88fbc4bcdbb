"""The scheduled end-to-end run: ingest, build, check, then report and publish if the gate is open."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.models import SeriesModels
from pricetrail.plans.publish import publish, report_sections
from pricetrail.sources import feeds
from pricetrail.sources.snapshots import SnapshotStore, land_snapshot, newest_snapshot, read_manifest
from pricetrail.sources.tables import read_source, table_path

STEP_SCHEMA = "step string, status string, detail string"


def ingest(
    spark: SparkSession, source_path: str, store: SnapshotStore, day: str, origin: str | None = None, force: bool = False
) -> DataFrame:
    """Land the source as the full snapshot for ``day`` and return the manifest after the run."""
    land_snapshot(spark, read_source(spark, source_path), store, day, origin or source_path, force)
    return store.manifest(spark)


def weekly_refresh(
    spark: SparkSession,
    source_path: str,
    store: SnapshotStore,
    history_path: str,
    out_root: str,
    day: str,
    origin: str | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Run every step for landing day ``day`` and return one ``(step, status, detail)`` row per step.

    The checks run as of ``day``. Report data and dashboard feeds are written only
    when no error check failed, or when ``fail_on_error`` is off.
    """
    steps = []
    landed = land_snapshot(spark, read_source(spark, source_path), store, day, origin or source_path)
    steps.append(("ingest", "landed" if landed else "skipped", day))
    newest_day, raw = newest_snapshot(spark, store.data_path)
    models = SeriesModels(raw)
    counts = models.build(table_path(out_root, "models"))
    detail = ", ".join(f"{r['model']}={r['rows']}" for r in counts.collect())
    steps.append(("build", "built", f"snapshot {newest_day}: {detail}"))
    written = publish(
        spark,
        models,
        read_manifest(spark, store.manifest_path),
        table_path(out_root, "publish"),
        _dt.date.fromisoformat(day),
        history_path,
        fail_on_error,
    )
    published = [r for r in written.collect() if r["published"]]
    steps.append(("check", "blocked" if not published else "passed", history_path))
    if published:
        report = report_sections(models, read_manifest(spark, store.manifest_path), read_source(spark, history_path))
        feeds.export_feeds(report, table_path(out_root, "report"))
        steps.append(("report", "written", ", ".join(sorted(report))))
        steps.append(("publish", "published", ", ".join(f"{r['section']}={r['rows']}" for r in published)))
    else:
        steps += [(step, "blocked", "an error check failed") for step in ("report", "publish")]
    return spark.createDataFrame(steps, STEP_SCHEMA)
