"""The scheduled run writes report and feeds behind an open gate only, and keeps the check history."""

import datetime as dt
import os

from pricetrail.plans.refresh import weekly_refresh
from pricetrail.sources.snapshots import SnapshotStore


def run(spark, root, high, day="2024-01-20", **options):
    # made-up national source: two grades over three weeks
    days = [dt.date(2024, 1, 4) + dt.timedelta(days=7 * i) for i in range(3)]
    rows = [("level", x, 2.05, high if i else 3.10) for i, x in enumerate(days)]
    spark.createDataFrame(rows, "series_type string, date date, ron95 double, diesel double").write.mode("overwrite").parquet(root + "/source")
    out = weekly_refresh(spark, root + "/source", SnapshotStore(root + "/store"), root + "/history", root + "/out", day, **options)
    return {r.step: r.status for r in out.collect()}


def test_a_warning_leaves_the_gate_open(spark, scratch):
    steps = run(spark, scratch, high=5.0)  # a move of 1.90 only warns
    assert (steps["check"], steps["report"], steps["publish"]) == ("passed", "written", "published")
    assert os.path.isdir(scratch + "/out/report") and os.path.isdir(scratch + "/out/publish/feeds")


def test_an_error_blocks_report_and_feeds(spark, scratch):
    steps = run(spark, scratch, high=31.0)
    assert (steps["check"], steps["report"], steps["publish"]) == ("blocked", "blocked", "blocked")
    assert not os.path.exists(scratch + "/out/report") and not os.path.exists(scratch + "/out/publish/feeds")
    steps = run(spark, scratch, high=31.0, day="2024-01-21", fail_on_error=False)
    assert steps["publish"] == "published"
    assert spark.read.parquet(scratch + "/history").select("run_at").distinct().count() == 2
