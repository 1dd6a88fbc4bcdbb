"""Hand-made edge cases for the fact, summary, annual and moves models."""

from conftest import d, obs_frame, p
from pyspark.sql import functions as F

from pricetrail.operators.asof import asof_join, year_ago_per_row
from pricetrail.operators.marts import annual_stats, series_summary, top_moves
from pricetrail.operators.series import series_fact


def models(spark, rows):
    fact = series_fact(obs_frame(spark, rows))
    return fact, series_summary(fact), annual_stats(fact), top_moves(fact)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_single_row(spark):
    fact, summary, annual, moves = models(spark, [("x", "2024-01-04", 2.00)])
    f = one(fact)
    assert f.movement == "first_observation" and f.change is None and f.change_pct is None and f.recency_rank == 1
    s = one(summary)
    assert s.pct_moved is None and s.yoy_pct is None and s.n_obs == 1
    assert one(annual).volatility is None
    assert moves.count() == 0


def test_constant_series(spark):
    rows = [("x", day, 2.15) for day in ("2024-01-04", "2024-01-11", "2024-01-18")]
    fact, summary, annual, moves = models(spark, rows)
    a = one(annual)
    assert a.volatility == 0.0 and a.n_flat == 2 and a.n_up == 0
    assert one(summary).pct_moved == 0.0
    assert moves.count() == 0


def test_zero_base(spark):
    fact, *_ = models(spark, [("x", "2024-01-04", 0.00), ("x", "2024-01-11", 1.00)])
    last = fact.where("recency_rank = 1").first()
    assert last.change == p(1.0) and last.change_pct is None and last.movement == "increase"


def test_range_edge_and_rolling_average(spark):
    rows = [("x", "2024-01-04", 9.00), ("x", "2024-01-11", 2.00), ("x", "2025-01-02", 3.00)]
    fact, summary, *_ = models(spark, rows)
    s = one(summary)
    assert s.trailing_high == p(3.0) and s.trailing_avg == 2.5 and s.value_1y_ago is None
    assert fact.where("recency_rank = 1").first().rolling_avg == 4.6667


def test_leap_day_lookback(spark):
    rows = [("x", "2023-02-28", 2.00), ("x", "2023-03-01", 5.00), ("x", "2024-02-29", 3.00)]
    _, summary, *_ = models(spark, rows)
    s = one(summary)
    assert s.value_1y_ago == p(2.0) and s.yoy_pct == 50.0


def test_distant_lookback(spark):
    _, summary, *_ = models(spark, [("x", "2020-01-02", 2.00), ("x", "2024-01-04", 3.00)])
    assert one(summary).value_1y_ago == p(2.0)


def test_year_boundary(spark):
    rows = [("x", "2023-12-28", 2.00), ("x", "2024-01-04", 2.50), ("x", "2024-01-11", 2.50)]
    _, _, annual, _ = models(spark, rows)
    y = annual.where("year = 2024").first()
    assert y.net_change == p(0) and y.n_up == 1 and y.n_flat == 1


def test_tied_moves_later_date_wins(spark):
    rows = [("x", "2024-01-04", 2.00), ("x", "2024-01-11", 2.60), ("x", "2024-01-18", 2.00)]
    *_, moves = models(spark, rows)
    first = moves.where("move_rank = 1").first()
    assert first.change == p(-0.6) and first.obs_date == d("2024-01-18")


def test_rounding_tie_goes_up(spark):
    fact, *_ = models(spark, [("x", "2024-01-04", 1.0000), ("x", "2024-01-11", 1.0001)])
    assert fact.where("recency_rank = 1").first().rolling_avg == 1.0001


def test_conflicting_date_orders_by_value(spark):
    rows = [("x", "2024-01-04", 2.20), ("x", "2024-01-04", 2.00), ("x", "2024-01-11", 2.10)]
    fact, summary, *_ = models(spark, rows)
    ordered = [(r.value, r.recency_rank) for r in fact.orderBy(F.desc("recency_rank")).collect()]
    assert ordered == [(p(2.0), 3), (p(2.2), 2), (p(2.1), 1)]
    assert one(summary).latest_change == p(-0.1)


def test_rolling_frame_is_52_rows(spark):
    rows = [("x", f"2024-{1 + i // 28:02d}-{1 + i % 28:02d}", float(i)) for i in range(60)]
    fact, *_ = models(spark, rows)
    last = fact.where("recency_rank = 1").first()
    assert last.rolling_avg == sum(range(8, 60)) / 52


def test_asof_join_matches_brute_force(spark):
    rows = [("x", f"2022-{m:02d}-{day:02d}", 1.0 + m + day / 100) for m in range(1, 13) for day in (3, 17)]
    rows += [("x", "2023-06-17", 9.0), ("y", "2023-06-17", 4.0), ("x", "2022-06-17", 0.5)]
    fact = series_fact(obs_frame(spark, rows))
    got = {(r.series, r.recency_rank): (r.date_1y_ago, r.value_1y_ago) for r in year_ago_per_row(fact, ["series"]).collect()}
    facts = fact.collect()
    for r in facts:
        probe = r.obs_date.replace(year=r.obs_date.year - 1)
        cands = [c for c in facts if c.series == r.series and c.obs_date <= probe]
        best = max(cands, key=lambda c: (c.obs_date, c.value)) if cands else None
        assert got[(r.series, r.recency_rank)] == ((best.obs_date, best.value) if best else (None, None))


def test_asof_join_is_inclusive(spark):
    left = spark.createDataFrame([("x", d("2024-01-04"))], "series string, t date")
    right = spark.createDataFrame([("x", d("2024-01-04"), 1), ("x", d("2024-01-05"), 2)], "series string, t2 date, v int")
    row = one(asof_join(left, right, ["series"], "t", "t2", ["v"]))
    assert row.v == 1
