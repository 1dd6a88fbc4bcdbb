"""The fact, summary, annual and moves models against plain Python over the staged rows."""

import datetime as dt
import os
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pricetrail.plans import outlet
from pricetrail.plans.models import SeriesModels
from pricetrail.sources.tables import ForeignPathError, ensure_replaceable, mark, write_table


def near(value, places):
    return None if value is None else float(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def percent(new, old, places):
    return None if not old or new is None else near(100 * (new - old) / old, places)


@pytest.fixture(scope="module")
def series(spark, data_root):
    found = defaultdict(list)
    for r in outlet.stage_outlet_series(spark, os.path.join(data_root, "sf0.001")).collect():
        found[r.outlet_id, r.series].append((r.obs_date, r.value))
    return {k: sorted(v) for k, v in found.items()}


def test_fact(spark, data_root, series):
    rows = outlet.series_fact(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == sum(map(len, series.values()))
    for r in rows:
        own = series[r.outlet_id, r.series]
        at = len(own) - r.recency_rank
        assert own[at] == (r.obs_date, r.value)
        before = own[at - 1] if at else (None, None)
        assert r.prev_value == before[1]
        assert r.days_since_prev == ((r.obs_date - before[0]).days if at else None)
        assert (None if r.change_pct is None else float(r.change_pct)) == percent(r.value, before[1], 3)
        recent = [v for _, v in own[max(0, at - 51) : at + 1]]
        assert float(r.rolling_avg) == near(sum(recent) / len(recent), 4)


def test_summary(spark, data_root, series):
    rows = outlet.series_summary(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {(r.outlet_id, r.series) for r in rows} == set(series)
    for r in rows:
        own = series[r.outlet_id, r.series]
        day, value = own[-1]
        recent = [v for d, v in own if d > day - dt.timedelta(days=364)]
        year_ago = day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)
        past = [v for d, v in own if d <= year_ago]
        moved = sum(a[1] != b[1] for a, b in zip(own, own[1:]))
        assert (r.latest_date, r.latest_value, r.trailing_low, r.trailing_high) == (day, value, min(recent), max(recent))
        assert float(r.trailing_avg) == near(sum(recent) / len(recent), 4)
        assert r.value_1y_ago == (past[-1] if past else None)
        assert (None if r.yoy_pct is None else float(r.yoy_pct)) == (percent(value, past[-1], 2) if past else None)
        assert (r.n_obs, r.n_moved, r.first_date) == (len(own), moved, own[0][0])


def test_annual_and_moves(spark, data_root, series):
    folder = os.path.join(data_root, "sf0.001")
    for r in outlet.annual_stats(spark, folder).collect():
        own = [v for d, v in series[r.outlet_id, r.series] if d.year == r.year]
        assert (r.n_obs, r.min_value, r.max_value, r.open_value, r.close_value) == (len(own), min(own), max(own), own[0], own[-1])
        assert r.volatility == (pytest.approx(statistics.stdev(map(float, own)), abs=1e-4) if len(own) > 1 else None)
    moves = defaultdict(list)
    for r in outlet.top_moves(spark, folder).collect():
        moves[r.outlet_id, r.series].append((r.move_rank, r.obs_date, r.value, r.change))
    for key, own in series.items():
        steps = [(b[0], b[1], b[1] - a[1]) for a, b in zip(own, own[1:]) if a[1] != b[1]]
        steps.sort(key=lambda s: (abs(s[2]), s[0], s[1]), reverse=True)
        assert sorted(moves[key]) == [(k, *s) for k, s in enumerate(steps[:5], 1)]


def test_one_outlet_with_millions_of_replayed_rows(spark):
    """Replays collapse in staging, so ranks run from 1 to the number of dates at any size."""
    raw = spark.range(2_100_000).selectExpr(
        "date_add(date'2016-01-07', cast(id % 500 as int) * 7) as date", "'level' as series_type", "1L as outlet_id", "1.5 + (id % 500) / 1000 as ron95"
    )
    fact = SeriesModels(raw, keys=("outlet_id",)).fact
    assert sorted(r.recency_rank for r in fact.collect()) == list(range(1, 501))


def test_columns_of_a_source_can_be_named(spark):
    raw = spark.createDataFrame([("2024-01-04", "price", 2.0), ("2024-01-04", "delta", 0.1)], "day string, kind string, gas double")
    raw = raw.selectExpr("cast(day as date) day", "kind", "gas")
    models = SeriesModels(raw, date_column="day", kind_column="kind", kind_value="price", exclude=("day", "kind"))
    assert [(r.series, float(r.value)) for r in models.fact.collect()] == [("gas", 2.0)]


def test_stopped_write_can_be_repeated(spark, scratch):
    path = scratch + "/table"
    mark(spark, path)
    os.makedirs(path + "/_temporary/0")  # what a run leaves that was killed while it wrote
    assert write_table(spark.range(3), path).count() == 3
    os.makedirs(scratch + "/other/_temporary")
    with pytest.raises(ForeignPathError):
        ensure_replaceable(spark, scratch + "/other")
