"""The gated dashboard export: seven sections when the gate is open, nothing when it is blocked."""

import datetime as dt
import json
import os

from pricetrail.plans.models import SeriesModels
from pricetrail.plans.publish import publish
from pricetrail.sources import snapshots as snap


def wide(spark, bad=False):
    # made-up national source: two grades over three weeks
    rows = []
    for i in range(3):
        day = dt.date(2024, 1, 4) + dt.timedelta(days=7 * i)
        rows.append(("level", day, 2.05 + i / 100, 3.10 if not bad else 31.0))
        rows.append(("change", day, 0.01, 0.0))
    return spark.createDataFrame(rows, "series_type string, date date, ron95 double, diesel double")


def manifest(spark):
    entry = ("2024-01-20", "2024-01-20T08:00:00+00:00", "https://example.org/prices.parquet", 6,
             ["series_type", "date", "ron95", "diesel"], "2024-01-04", "2024-01-18", "ab" * 32)
    return spark.createDataFrame([entry], snap.MANIFEST_SCHEMA)


def read_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            out += [json.loads(line) for line in open(os.path.join(path, name)) if line.strip()]
    return out


def test_open_gate_exports_all_sections(spark, scratch):
    written = publish(spark, SeriesModels(wide(spark)), manifest(spark), scratch, dt.date(2024, 1, 20), scratch + "/history")
    sections = {r.section: r for r in written.collect()}
    assert set(sections) == {"meta", "grades", "series", "summary", "annual", "moves", "quality"}
    assert all(r.published for r in sections.values())
    grades = {g["key"] for g in read_lines(sections["grades"].path)}
    series = read_lines(sections["series"].path)
    summary = read_lines(sections["summary"].path)
    assert grades == {s["series"] for s in series} == {s["series"] for s in summary} == {"ron95", "diesel"}
    assert all(len(s["dates"]) == len(s["values"]) for s in series)
    assert series[0]["dates"][0] == "2024-01-04"
    meta = read_lines(sections["meta"].path)[0]
    assert meta["is_sample"] is False and meta["snapshots"] == 1
    assert len(read_lines(sections["quality"].path)) == 8
    assert "trailing_avg" in summary[0] and "position" in summary[0]


def test_blocked_run_exports_nothing(spark, scratch):
    written = publish(spark, SeriesModels(wide(spark, bad=True)), manifest(spark), scratch, dt.date(2024, 1, 20), scratch + "/history")
    assert all(not r.published and r.rows == 0 for r in written.collect())
    assert not os.path.exists(os.path.join(scratch, "feeds"))
    history = spark.read.parquet(scratch + "/history")
    assert history.where("check_name = 'price_within_plausible_range' AND NOT passed").count() == 1
