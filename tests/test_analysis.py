"""Histories, courses, indices and totals of trusted prices against plain Python over the same rows."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricetrail.operators import phases, totals
from pricetrail.plans.outlet import outlet_feed
from pricetrail.sources import archive

PRICES = "outlet_id bigint, series string, obs_date date, value decimal(10,4)"


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return outlet_feed(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def districts(feed):
    counts = defaultdict(Counter)
    for outlet, district in feed.select("outlet_id", "district").collect():
        if district is not None:
            counts[outlet][district] += 1
    return {outlet: min(names, key=lambda x: (-names[x], x)) for outlet, names in counts.items()}


def test_series_searched_together_get_their_own_levels():
    series = [np.array(units) * 10_000 for units in ([2, 2, 2, 5, 5], [3], [4, 4, 1, 1, 1, 1, 7, 7], [6, 6])]
    assert phases.steady_levels(series) == [[0, 3], [0], [0, 2, 6], [0]]
    assert phases.steady_levels(series) == [phases.steady_levels([units])[0] for units in series]


def brute_dips(points):
    at, found = 1, []
    while at < len(points):
        if points[at][1] < points[at - 1][1]:
            back = next((k for k in range(at + 1, len(points)) if points[k][1] >= points[at - 1][1]), None)
            if back and (points[back][0] - points[at][0]).days <= phases.RECOVERY_DAYS:
                found.append((points[at][0], points[at - 1][1], min(v for _, v in points[at:back]), *points[back]))
                at = back
        at += 1
    return found


def test_compaction_moves_days_whole(spark, scratch):
    days = [("2024-01-01", 1), ("2024-01-01", 1), ("2024-02-05", 2), ("2024-02-06", 3), ("2024-04-02", 4)]
    spark.createDataFrame(days, "snapshot_date string, x int").write.parquet(scratch + "/data")
    entries = [("2024-01-01", "fixture:a"), ("2024-01-01", "https://x"), ("2023-12-01", "https://x"), ("2024-04-09", "https://x")]
    spark.createDataFrame(entries, "snapshot_date string, origin string").write.parquet(scratch + "/manifest")
    store = archive.adopt(spark, scratch + "/store", {archive.DATA: scratch + "/data", archive.MANIFEST: scratch + "/manifest"})
    read = lambda part, table: sorted(tuple(r) for r in store.read(spark, part, table).collect())
    report = sorted(tuple(r) for r in archive.compact(spark, store, 56).collect())
    assert report == [
        ("2023-12-01", 0, True, "archived"),
        ("2024-01-01", 2, True, "archived"),
        ("2024-02-05", 1, False, "archived"),
        ("2024-02-06", 1, False, "kept"),
        ("2024-04-02", 1, False, "kept"),
        ("2024-04-09", 0, True, "kept"),
    ]
    assert read(archive.LIVE, archive.DATA) == days[3:] and read(archive.ARCHIVE, archive.DATA) == days[:3]
    assert read(archive.LIVE, archive.MANIFEST) == entries[3:] and read(archive.ARCHIVE, archive.MANIFEST) == sorted(entries[:3])
    archive.compact(spark, store, 10)
    assert read(archive.LIVE, archive.DATA) == days[4:] and read(archive.ARCHIVE, archive.DATA) == days[:4]


def test_compaction_stopped_before_its_end_changes_nothing(spark, scratch, monkeypatch):
    spark.createDataFrame([("2024-01-01", 1), ("2024-04-02", 4)], "snapshot_date string, x int").write.parquet(scratch + "/data")
    store = archive.adopt(spark, scratch + "/store", {archive.DATA: scratch + "/data", archive.MANIFEST: scratch + "/data"})

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(archive.ListedStore, "publish", stop)
        with pytest.raises(RuntimeError):
            archive.compact(spark, store, 10)
    assert store.read(spark, archive.LIVE, archive.DATA).count() == 2 and store.read(spark, archive.ARCHIVE, archive.DATA) is None
    archive.compact(spark, store, 10)
    assert store.read(spark, archive.LIVE, archive.DATA).count() == store.read(spark, archive.ARCHIVE, archive.DATA).count() == 1
