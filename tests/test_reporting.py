"""Report datasets, reshapes, display text and the global ranking."""

import os
import random

import pytest
from conftest import d, obs_frame, p
from pyspark.sql import functions as F

from pricetrail.operators import reporting
from pricetrail.operators.marts import series_summary, top_moves
from pricetrail.operators.ranking import global_position
from pricetrail.operators.series import series_fact
from pricetrail.sources import feeds


def test_pivot_and_aligned_series(spark):
    obs = obs_frame(spark, [("a", "2024-01-04", 2.0), ("b", "2024-01-11", 3.0), ("a", "2024-01-11", 2.1)])
    wide = {r.obs_date: (r.a, r.b) for r in reporting.pivot_series(obs, ["a", "b"]).collect()}
    assert wide == {d("2024-01-04"): (p(2.0), None), d("2024-01-11"): (p(2.1), p(3.0))}
    aligned = {r.series: (r.dates, r.values) for r in reporting.aligned_series(obs).collect()}
    assert aligned["b"] == ([d("2024-01-04"), d("2024-01-11")], [None, p(3.0)])
    assert aligned["a"][0] == aligned["b"][0]


def test_reshapes_take_the_greatest_value_and_name_conflicts(spark):
    obs = obs_frame(spark, [("a", "2024-01-04", 2.0), ("a", "2024-01-04", 2.1), ("b", "2024-01-04", 3.0), ("b", "2024-01-11", 3.0)])
    wide = [(r.a, r.b, r.conflicts) for r in reporting.pivot_series(obs, ["b", "a"]).orderBy("obs_date").collect()]
    assert wide == [(p(2.1), p(3.0), ["a"]), (None, p(3.0), [])]
    aligned = {r.series: (r["values"], r.conflict_dates) for r in reporting.aligned_series(obs).collect()}
    assert aligned == {"a": ([p(2.1), None], [d("2024-01-04")]), "b": ([p(3.0), p(3.0)], [])}


def test_range_position_and_flat_range(spark):
    rows = [("flat", day, 2.15) for day in ("2024-01-04", "2024-01-11")]
    rows += [("up", "2024-01-04", 2.0), ("up", "2024-01-11", 3.0), ("up", "2024-01-18", 2.5)]
    summary = series_summary(series_fact(obs_frame(spark, rows)))
    pos = {r.series: r for r in reporting.range_position(summary).collect()}
    assert pos["flat"].is_flat and pos["flat"].position == 0.5 and pos["flat"].avg_position == 0.5
    assert pos["up"].position == 0.5 and pos["up"].avg_position == pytest.approx(0.5)


def test_recent_years_and_trailing_slice(spark):
    rows = [("a", f"{y}-06-05", 2.0) for y in range(2015, 2025)] + [("b", "2016-06-02", 1.0)]
    obs = obs_frame(spark, rows)
    from pricetrail.operators.marts import annual_stats

    annual = annual_stats(series_fact(obs))
    assert sorted(r.year for r in reporting.recent_periods(annual, 5).collect()) == [2020, 2021, 2022, 2023, 2024]
    sliced = reporting.trailing_slice(obs, ["a", "b"], 12).collect()
    assert sorted(r.obs_date for r in sliced) == [d("2023-06-05"), d("2024-06-05")]
    assert reporting.trailing_slice(obs, ["b"], "all").count() == 1
    ext = reporting.value_extent(reporting.trailing_slice(obs, ["b"], 12)).first()
    assert ext.low is None and ext.high is None


def test_month_cutoff_clamps(spark):
    obs = obs_frame(spark, [("a", "2024-03-31", 1.0), ("a", "2024-02-29", 2.0), ("a", "2024-02-28", 3.0)])
    kept = {r.obs_date for r in reporting.trailing_slice(obs, None, 1).collect()}
    assert kept == {d("2024-03-31"), d("2024-02-29")}


def test_global_position_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    got = {r.id: r.position for r in global_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_displays(spark):
    rows = [("ron95", "2024-01-04", 2.675), ("ron95", "2024-01-11", 2.05), ("ron95", "2024-01-18", 2.05)]
    fact = series_fact(obs_frame(spark, rows))
    summary = series_summary(fact)
    s = reporting.summary_display(summary).first()
    assert s.grade == "RON95" and s.latest_value == "RM2.05" and s.latest_change == "no change"
    assert s.range_52w == "RM2.05 – RM2.68" and s.yoy == "n/a"
    m = {r.move_rank: r for r in reporting.moves_display(top_moves(fact)).collect()}
    assert m[1].date == "11 Jan 2024" and m[1].change == "-0.63" and m[1].change_pct == "-23.36%" and m[1].price == "RM2.05"


def test_steadiest_nulls_last_and_ties_to_name(spark):
    summary = spark.createDataFrame(
        [(1, "b", 10.0), (1, "a", 10.0), (1, "c", None), (2, "x", None)], "outlet_id bigint, series string, pct_moved double"
    )
    got = {r.outlet_id: (r.series, r.pct_moved) for r in reporting.steadiest_series(summary, ["outlet_id"]).collect()}
    assert got == {1: ("a", 10.0), 2: ("x", None)}


def test_export_keeps_nulls_and_iso_dates(spark, scratch):
    df = spark.createDataFrame([(d("2024-01-04"), None)], "day date, v double")
    out = feeds.export_feeds({"s": df}, scratch).first()
    assert out.rows == 1
    text = spark.read.text(out.path).first()[0]
    assert text == '{"day":"2024-01-04","v":null}'


def test_query_models_is_read_only(spark, scratch):
    spark.createDataFrame([(1,)], "x int").write.parquet(scratch + "/t")
    assert feeds.query_models(spark, {"t": scratch + "/t"}, "SELECT sum(x) AS s FROM t").first().s == 1
    with pytest.raises(feeds.ReadOnlyQueryError):
        feeds.query_models(spark, {"t": scratch + "/t"}, "DROP TABLE t")
    for sql in (
        f"FROM t INSERT OVERWRITE DIRECTORY '{scratch}/stolen' USING parquet SELECT x",
        "WITH u AS (SELECT 1 AS x) INSERT INTO t SELECT x FROM u",
        "CREATE TABLE u AS SELECT 1 AS x",
    ):
        with pytest.raises(feeds.ReadOnlyQueryError):
            feeds.query_models(spark, {"t": scratch + "/t"}, sql)
    assert feeds.query_models(spark, {"t": scratch + "/t"}, "WITH u AS (SELECT x FROM t) SELECT max(x) AS m FROM u").first().m == 1


def test_aligned_series_per_outlet_axis(spark):
    rows = [(1, "a", d("2024-01-04"), p(2.0)), (1, "b", d("2024-01-11"), p(3.0)), (2, "a", d("2024-02-01"), p(4.0))]
    obs = spark.createDataFrame(rows, "outlet_id bigint, series string, obs_date date, value decimal(10,4)")
    got = {(r.outlet_id, r.series): (r.dates, r.values) for r in reporting.aligned_series(obs, ["outlet_id"]).collect()}
    assert got == {
        (1, "a"): ([d("2024-01-04"), d("2024-01-11")], [p(2.0), None]),
        (1, "b"): ([d("2024-01-04"), d("2024-01-11")], [None, p(3.0)]),
        (2, "a"): ([d("2024-02-01")], [p(4.0)]),
    }


@pytest.mark.parametrize(
    "sql",
    [
        "EXECUTE IMMEDIATE 'INSERT OVERWRITE DIRECTORY \"{0}/out\" USING json SELECT 1'",
        "INSERT OVERWRITE DIRECTORY '{0}/out' USING json SELECT x FROM t",
        "FROM t INSERT OVERWRITE DIRECTORY '{0}/out' USING json SELECT x",
        "CREATE TABLE u AS SELECT 1",
        "CREATE OR REPLACE TEMP VIEW t AS SELECT 2 AS x",
        "BEGIN SELECT 1; DROP TABLE t; END",
        "SET spark.sql.shuffle.partitions = 1",
        "EXPLAIN SELECT 1",
        "SELECT java_method('java.lang.System', 'setProperty', 'a', 'b')",
        "SELECT x FROM t WHERE x IN (SELECT int(reflect('java.lang.Math', 'abs', 1)))",
        "WITH u AS (SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', 1) AS y) SELECT * FROM u",
    ],
)
def test_sql_that_does_more_than_read_is_refused(spark, scratch, sql):
    spark.range(3).withColumnRenamed("id", "x").write.parquet(scratch + "/t")
    with pytest.raises(feeds.ReadOnlyQueryError):
        feeds.query_models(spark, {"t": scratch + "/t"}, sql.format(scratch))
    assert not os.path.exists(scratch + "/out")


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT a.x, COUNT(*) AS n FROM t a JOIN t b ON a.x = b.x GROUP BY a.x HAVING COUNT(*) > 0 ORDER BY 1 LIMIT 5 OFFSET 0",
        "WITH u AS (SELECT DISTINCT x FROM t) SELECT x, (SELECT MAX(x) FROM u) AS m FROM u UNION ALL (SELECT 1, 2 EXCEPT SELECT 2, 3)",
        "SELECT x, SUM(x) OVER w AS s FROM (VALUES (1), (2)) v(x) WINDOW w AS (ORDER BY x)",
        "SELECT /*+ BROADCAST(t) */ y FROM t LATERAL VIEW explode(array(x, 1)) AS y",
        "SELECT * FROM (SELECT x, 'a' AS k FROM t) PIVOT (SUM(x) FOR k IN ('a', 'b'))",
        "SELECT * FROM range(3) WHERE EXISTS (SELECT 1 FROM t) INTERSECT SELECT x FROM t TABLESAMPLE (100 PERCENT)",
    ],
)
def test_queries_of_any_shape_are_allowed(spark, scratch, sql):
    spark.range(3).withColumnRenamed("id", "x").write.parquet(scratch + "/t")
    assert feeds.query_models(spark, {"t": scratch + "/t"}, sql).collect()


def _summary(spark):
    # made-up summary rows: above, below and at their trailing average, and one without earlier values
    rows = [("a", "2024-03-07", 2.2, 0.1, 4.762, 2.0), ("b", "2024-03-14", 1.8, -0.2, -10.0, 2.0), ("c", "2024-02-01", 2.0, 0.0, 0.0, 2.0), ("d", "2024-01-04", 3.0, None, None, 3.0)]
    data = [(s, d(day), p(v), p(c), pct, avg) for s, day, v, c, pct, avg in rows]
    return spark.createDataFrame(
        data, "series string, latest_date date, latest_value decimal(10,4), latest_change decimal(10,4), latest_change_pct double, trailing_avg double"
    )


def test_headline_counts_series_above_and_below_their_average(spark):
    assert tuple(reporting.headline_breadth(_summary(spark)).first()) == (d("2024-03-14"), 4, 1, 1)


def test_latest_movers_are_those_with_a_change(spark):
    got = {tuple(r) for r in reporting.latest_movers(_summary(spark)).collect()}
    assert got == {("a", d("2024-03-07"), p(2.2), p(0.1), 4.762), ("b", d("2024-03-14"), p(1.8), p(-0.2), -10.0)}


def test_leaderboard_takes_three_moves_a_series_by_size(spark):
    rows = [("a", 1, -0.5), ("a", 2, 0.4), ("a", 3, 0.2), ("a", 4, 0.1), ("b", 1, 0.5), ("b", 2, -0.3)]
    moves = spark.createDataFrame([(s, k, p(c)) for s, k, c in rows], "series string, move_rank int, change decimal(10,4)")
    got = [(r.position, r.series, r.move_rank) for r in reporting.moves_leaderboard(moves).orderBy("position").collect()]
    assert got == [(1, "a", 1), (2, "b", 1), (3, "a", 2), (4, "b", 2), (5, "a", 3)]


def test_newest_year_and_date_need_no_second_shuffle(spark, data_root):
    from pricetrail.plans import outlet

    models = outlet.outlet_models(spark, os.path.join(data_root, "sf0.001"))
    newest = models.cells.agg(F.max("obs_date"))
    text = newest._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in text and text.count("Exchange ") == 1
    for months in (12, "all"):
        given = reporting.trailing_slice(models.staging, None, months, models.cells)
        assert given.exceptAll(reporting.trailing_slice(models.staging, None, months)).isEmpty()
    assert reporting.recent_periods(models.annual, 3, models.cells).count() == reporting.recent_periods(models.annual, 3).count() > 0
