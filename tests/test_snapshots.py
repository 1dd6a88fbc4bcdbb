"""Landing, manifest and fingerprint behaviour of the snapshot store."""

import datetime as dt
import os

import pytest
from conftest import d
from pyspark.sql import functions as F

from pricetrail.sources import snapshots as snap


def source(spark, n=3, extra=0.0):
    rows = [("level", d("2024-01-04") + dt.timedelta(days=7 * i), 2.0 + i / 10 + extra) for i in range(n)]
    return spark.createDataFrame(rows, "series_type string, date date, ron95 double")


def test_land_writes_data_then_manifest(spark, scratch):
    store = snap.SnapshotStore(scratch)
    assert snap.land_snapshot(spark, source(spark), store, "2024-02-01", "https://example.org/src.parquet")
    entry = store.manifest(spark).first()
    assert entry.rows == 3 and entry.columns == ["series_type", "date", "ron95"]
    assert entry.min_date == "2024-01-04" and entry.max_date == "2024-01-18" and len(entry.sha256) == 64
    assert entry.fetched_at_utc.endswith("+00:00")


def test_rerun_is_idempotent_and_force_relands(spark, scratch):
    store = snap.SnapshotStore(scratch)
    assert snap.land_snapshot(spark, source(spark), store, "2024-02-01", "https://x")
    assert not snap.land_snapshot(spark, source(spark, extra=1), store, "2024-02-01", "https://x")
    assert store.latest(spark).agg(F.max("ron95")).first()[0] == pytest.approx(2.2)
    assert snap.land_snapshot(spark, source(spark, extra=1), store, "2024-02-01", "https://x", force=True)
    assert store.latest(spark).agg(F.max("ron95")).first()[0] == pytest.approx(3.2)
    assert store.manifest(spark).count() == 1


def test_live_run_replaces_sample(spark, scratch):
    store = snap.SnapshotStore(scratch)
    snap.land_snapshot(spark, source(spark, 2), store, "2024-02-01", "fixture:sample.parquet")
    assert not snap.land_snapshot(spark, source(spark), store, "2024-02-01", "fixture:other.parquet")
    assert snap.land_snapshot(spark, source(spark), store, "2024-02-01", "https://live")
    entries = store.manifest(spark).collect()
    assert len(entries) == 1 and entries[0].origin == "https://live" and entries[0].rows == 3


def test_empty_source_is_refused(spark, scratch):
    store = snap.SnapshotStore(scratch)
    with pytest.raises(snap.EmptySourceError):
        snap.land_snapshot(spark, source(spark, 0), store, "2024-02-01", "https://x")
    assert not os.path.exists(store.partition_path("2024-02-01"))


def test_newest_snapshot_ignores_broken_older_partition(spark, scratch):
    store = snap.SnapshotStore(scratch)
    snap.land_snapshot(spark, source(spark), store, "2024-02-01", "https://x")
    broken = store.partition_path("2024-01-01")
    os.makedirs(broken)
    open(os.path.join(broken, "part-0.parquet"), "wb").close()
    day, latest = snap.newest_snapshot(spark, store.data_path)
    assert day == "2024-02-01" and latest.count() == 3


def test_no_snapshot_raises(spark, scratch):
    with pytest.raises(snap.NoSnapshotError):
        snap.latest_snapshot(spark, scratch)


def test_stop_before_manifest_relands(spark, scratch):
    store = snap.SnapshotStore(scratch)
    assert snap.land_snapshot(spark, source(spark), store, "2024-01-25", "https://x")
    source(spark).write.parquet(store.partition_path("2024-02-01"))  # data written, then a stop before the entry
    assert snap.land_snapshot(spark, source(spark), store, "2024-02-01", "https://x")
    assert store.manifest(spark).count() == 2


def test_fingerprint_laws(spark):
    rows = [("a", 1.0, None), ("b", float("nan"), 2), ("b", float("nan"), 2)]
    base = spark.createDataFrame([("s1", *r) for r in rows], "snapshot_date string, k string, x double, y int")
    shuffled = spark.createDataFrame([("s2", *r) for r in reversed(rows)], base.schema).repartition(3)
    fewer = spark.createDataFrame([("s3", *r) for r in rows[:2]], base.schema)
    nulled = spark.createDataFrame([("s4", "a", None, None), ("s4", *rows[1][0:1], float("nan"), 2), ("s4", *rows[2])], base.schema)
    digests = {r.snapshot_date: r.digest for r in snap.snapshot_fingerprints(base.union(shuffled).union(fewer).union(nulled)).collect()}
    assert digests["s1"] == digests["s2"]
    assert len({digests["s1"], digests["s3"], digests["s4"]}) == 3


def test_manifest_current_and_drift(spark):
    rows = [
        ("2024-01-01", "2024-01-01T09:00:00+00:00", "fixture:a", 1, ["date", "x"], None, None, "aa"),
        ("2024-01-01", "2024-01-01T10:00:00+00:00", "https://live", 2, ["date", "x", "y"], "2024-01-01", "2024-01-01", "bb"),
        ("2024-01-01", "2024-01-01T10:00:00+00:00", "https://live", 2, ["date", "x", "y"], "2024-01-01", "2024-01-01", "bb"),
        ("2024-01-08", "2024-01-08T09:00:00+01:00", "https://live", 3, ["date", "x"], None, None, "cc"),
        ("2024-01-08", "2024-01-08T08:30:00+00:00", "https://live", 4, ["date", "x"], None, None, "dd"),
    ]
    log = spark.createDataFrame(rows, snap.MANIFEST_SCHEMA)
    cur = {r.snapshot_date: r for r in snap.manifest_current(log).collect()}
    assert cur["2024-01-01"].origin == "https://live" and cur["2024-01-08"].sha256 == "dd"
    drift = {r.column_name: r for r in snap.schema_drift(log).collect()}
    assert drift["y"].first_seen == "2024-01-01" and drift["y"].last_seen == "2024-01-01" and drift["y"].n_total == 2
    logrow = snap.ingestion_log(log).first()
    assert logrow.n_snapshots == 2 and logrow.snapshot_date == "2024-01-08" and logrow.sha_prefix == "dd"


def test_revisions_between_consecutive_snapshots(spark):
    rows = [
        ("2024-01-01", "ron95", d("2024-01-04"), 2.0),
        ("2024-01-08", "ron95", d("2024-01-04"), 2.1),
        ("2024-01-08", "ron95", d("2024-01-11"), 2.2),
    ]
    staged = spark.createDataFrame(rows, "snapshot_date string, series string, obs_date date, value double").withColumn(
        "value", F.col("value").cast("decimal(10,4)")
    )
    got = sorted((r.snapshot_date, r.prev_snapshot_date, str(r.obs_date), float(r.value), r.change_kind) for r in snap.snapshot_revisions(staged, staged).collect())
    assert got == [
        ("2024-01-08", "2024-01-01", "2024-01-04", 2.0, "removed"),
        ("2024-01-08", "2024-01-01", "2024-01-04", 2.1, "added"),
        ("2024-01-08", "2024-01-01", "2024-01-11", 2.2, "added"),
    ]


def test_foreign_folder_is_never_replaced(spark, scratch):
    from pricetrail.sources.tables import ForeignPathError, write_table

    foreign = os.path.join(scratch, "theirs")
    os.makedirs(foreign)
    open(os.path.join(foreign, "notes.txt"), "w").write("not a table")
    with pytest.raises(ForeignPathError):
        write_table(source(spark), foreign)
    assert open(os.path.join(foreign, "notes.txt")).read() == "not a table"
    ours = os.path.join(scratch, "ours")
    write_table(source(spark), ours)
    assert write_table(source(spark, 2), ours).count() == 2


@pytest.mark.parametrize("step", ["write", "manifest_entry", "manifest_upsert"])
def test_forced_landing_stopped_anywhere_lands_again(spark, scratch, monkeypatch, step):
    store = snap.SnapshotStore(scratch)
    assert snap.land_snapshot(spark, source(spark, 5), store, "2024-02-01", "https://x")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if step == "write":
            patch.setattr(snap.SnapshotStore, "partition_path", lambda self, day: stop() if stopping else f"{self.data_path}/snapshot_date={day}")
            upsert = snap.manifest_upsert
            stopping = False

            def then_stop(*args):
                nonlocal stopping
                upsert(*args)
                stopping = True

            patch.setattr(snap, "manifest_upsert", then_stop)
        elif step == "manifest_entry":
            patch.setattr(snap, step, stop)
        else:
            upsert = snap.manifest_upsert
            patch.setattr(snap, step, lambda path, rows: upsert(path, rows) if rows.first().sha256 is None else stop())
        with pytest.raises(RuntimeError):
            snap.land_snapshot(spark, source(spark, 3), store, "2024-02-01", "https://x", force=True)
    assert store.manifest(spark).count() == 0
    assert snap.land_snapshot(spark, source(spark, 3), store, "2024-02-01", "https://x")
    assert store.manifest(spark).first().rows == store.latest(spark).count() == 3
    assert not snap.land_snapshot(spark, source(spark, 3), store, "2024-02-01", "https://x")
