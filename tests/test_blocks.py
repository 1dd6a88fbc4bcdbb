"""Each building block agrees with the fused model that contains it."""

import datetime as dt
import os

import pytest

from pricetrail.operators import marts, quality, series
from pricetrail.plans import outlet
from pricetrail.sources import snapshots


@pytest.fixture(scope="module")
def models(spark, data_root):
    m = outlet.outlet_models(spark, os.path.join(data_root, "sf0.001"))
    return m


KEY = ["outlet_id", "series"]


def by_key(df, cols, key=KEY):
    return {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in df.collect()}


def test_summary_blocks(models):
    summary = models.summary
    fact = models.fact
    t = marts.trailing_range_stats(fact, KEY)
    assert by_key(t, ["low", "high", "avg"]) == by_key(summary, ["trailing_low", "trailing_high", "trailing_avg"])
    y = marts.year_over_year(fact, KEY)
    assert by_key(y, ["value_1y_ago", "yoy_pct"]) == by_key(summary, ["value_1y_ago", "yoy_pct"])
    h = marts.history_stats(fact, KEY)
    cols = ["n_obs", "first_date", "all_time_low", "all_time_high", "n_moved", "pct_moved"]
    assert by_key(h, cols) == by_key(summary, cols)


def test_annual_blocks(models):
    annual = models.annual
    key = [*KEY, "year"]
    for block, cols in (
        (marts.period_dispersion, ["n_obs", "avg_value", "min_value", "max_value", "value_range", "volatility"]),
        (marts.period_open_close, ["open_value", "close_value", "net_change", "net_change_pct"]),
        (marts.period_movement_counts, ["n_up", "n_down", "n_flat"]),
    ):
        assert by_key(block(models.fact, KEY), cols, key) == by_key(annual, cols, key)


def test_fact_blocks(models):
    fact = models.fact
    staged = models.staging
    key = [*KEY, "obs_date", "value"]
    lagged = series.period_change(series.previous_observation(staged, KEY))
    cols = ["year", "month", "days_since_prev", "change", "change_pct"]
    assert by_key(lagged, cols, key) == by_key(fact, cols, key)
    assert by_key(series.rolling_average(staged, KEY), ["rolling_avg"], key) == by_key(fact, ["rolling_avg"], key)
    assert by_key(series.recency_rank(staged, KEY), ["recency_rank"], key) == by_key(fact, ["recency_rank"], key)


def test_single_checks_agree_with_run(models):
    as_of = dt.date(2026, 1, 1)
    run = {r.check_name: r.failing_rows for r in quality.run_checks(models.staging, models.fact, KEY, as_of).collect()}
    singles = [
        quality.check_not_null(models.staging),
        quality.check_unique_grain(models.fact, [*KEY, "obs_date"]),
        quality.check_non_empty(models.fact),
        quality.check_value_range(models.fact),
        quality.check_no_future_dates(models.fact, as_of),
        quality.check_freshness(models.fact, as_of),
        quality.check_max_move(models.fact),
        quality.check_reporting_gaps(models.fact),
    ]
    got = {r.check_name: r.failing_rows for df in singles for r in df.collect()}
    assert got == run
    gate = quality.quality_gate(quality.run_checks(models.staging, models.fact, KEY, as_of)).first()
    assert gate.blocked == quality.is_blocked(quality.run_checks(models.staging, models.fact, KEY, as_of))
