"""Each check passes at its limit and fails one unit beyond it; warnings never block."""

import datetime as dt

from conftest import d, obs_frame
from pyspark.sql import functions as F

from pricetrail.operators import quality
from pricetrail.operators.series import series_fact

AS_OF = d("2024-02-29")


def results(spark, rows, as_of=AS_OF, staged=None):
    obs = obs_frame(spark, rows)
    fact = series_fact(obs)
    out = quality.run_checks(staged if staged is not None else obs, fact, ["series"], as_of)
    return {r.check_name: r for r in out.collect()}, out


def clean_rows():
    return [("x", "2024-01-04", 2.00), ("x", "2024-01-11", 2.10), ("x", "2024-01-18", 2.05), ("x", "2024-02-08", 2.05)]


def test_clean_data_passes_everything(spark):
    r, out = results(spark, clean_rows())
    assert len(r) == 8 and all(x.passed for x in r.values())
    assert not quality.is_blocked(out)


def test_limits_are_inclusive(spark):
    rows = [("x", "2024-01-01", 0.50), ("x", "2024-01-22", 2.00), ("x", "2024-02-09", 15.00)]
    r, _ = results(spark, rows, as_of=d("2024-03-01"))
    assert r["price_within_plausible_range"].passed
    assert r["reporting_gaps"].passed  # a gap of exactly 21 days
    assert r["source_freshness"].passed  # exactly 21 days old
    r2, _ = results(spark, [("x", "2024-01-01", 0.49), ("x", "2024-01-08", 15.01)], as_of=d("2024-01-30"))
    assert r2["price_within_plausible_range"].failing_rows == 2
    assert r2["source_freshness"].failing_rows == 1


def test_move_and_gap_limits(spark):
    r, out = results(spark, [("x", "2024-01-01", 2.00), ("x", "2024-01-22", 3.50), ("x", "2024-02-13", 5.01)], as_of=d("2024-02-13"))
    assert r["implausible_weekly_move"].failing_rows == 1  # 1.50 passes, 1.51 fails
    assert r["reporting_gaps"].failing_rows == 1  # 21 days passes, 22 fails
    assert r["implausible_weekly_move"].severity == "warn"
    assert not quality.is_blocked(out)


def test_duplicate_grain_counts_groups(spark):
    rows = clean_rows() + [("x", "2024-01-04", 2.10), ("x", "2024-01-04", 2.20)]
    r, out = results(spark, rows)
    assert r["unique_grain"].failing_rows == 1 and quality.is_blocked(out)


def test_future_date_fails(spark):
    r, _ = results(spark, clean_rows() + [("x", "2024-03-02", 2.0)])
    assert r["chronological_integrity"].failing_rows == 1


def test_not_null_on_unstaged_input(spark):
    bad = spark.createDataFrame([("x", None, None), (None, d("2024-01-04"), None)], "series string, obs_date date, value decimal(10,4)")
    r, _ = results(spark, clean_rows(), staged=bad)
    assert r["not_null_core_fields"].failing_rows == 2


def test_empty_table_fails_only_non_empty(spark):
    empty = spark.createDataFrame([], "series string, obs_date date, value decimal(10,4)")
    out = quality.run_checks(empty, series_fact(empty), ["series"], AS_OF)
    failed = {r.check_name for r in out.collect() if not r.passed}
    assert failed == {"non_empty_fact"}


def test_history_append_and_scorecard(spark, scratch):
    _, out = results(spark, clean_rows() + [("x", "2024-02-10", 3.9)])
    path = scratch + "/history"
    t = dt.datetime(2024, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
    quality.append_history(out, path, "demo", t)
    quality.append_history(out, path, "demo", t)  # logged twice
    hist = spark.read.parquet(path)
    assert hist.count() == 16 and hist.select("run_at").distinct().count() == 1
    card = quality.quality_scorecard(hist).first()
    assert (card.n_checks, card.n_passed, card.n_warned, card.n_failed) == (8, 7, 1, 0)
    assert card.label == "7 of 8 checks passed" and card.blocked is False
    latest = quality.latest_check_status(hist)
    assert latest.count() == 8
    trend = quality.check_history_trend(hist).where(F.col("check_name") == "implausible_weekly_move").first()
    assert trend.month == d("2024-03-01") and trend.n_runs == 1 and trend.fail_share == 1.0
