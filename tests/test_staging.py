import math

import pytest
from conftest import d
from pyspark.sql import functions as F

from pricetrail.functions.schema import NoMeasuresError, detect_measures
from pricetrail.operators.staging import HANDS, filter_series_kind, stage_series, without_copies
from pricetrail.sources import tables


def test_metadata_columns_are_not_measures(spark):
    df = spark.createDataFrame([("2024-01-04", "level", 2.05, 2.10)], "date string, series_type string, ron95 double, diesel double")
    assert detect_measures(df.schema) == ["ron95", "diesel"]


def test_new_column_is_detected(spark):
    df = spark.createDataFrame([("2024-01-04", "level", 2.05, 3.1)], "date string, series_type string, ron95 double, ron100 double")
    assert "ron100" in detect_measures(df.schema)


def test_no_measures_raises(spark):
    df = spark.createDataFrame([("2024-01-04", "level")], "date string, series_type string")
    with pytest.raises(NoMeasuresError):
        detect_measures(df.schema)


def test_exclusion_is_case_insensitive_and_trimmed(spark):
    df = spark.createDataFrame([(1, 2.0, True, 3)], "` Outlet_ID ` bigint, ron95 double, flag boolean, n int")
    assert detect_measures(df.schema, ["date", "series_type", "outlet_id"]) == ["ron95", "n"]


def test_kind_filter_applied_and_skipped(spark):
    with_kind = spark.createDataFrame(
        [("level", 1.0), ("change", 0.1), ("LEVEL", 1.0), ("level ", 1.0), (None, 1.0)], "series_type string, ron95 double"
    )
    assert filter_series_kind(with_kind).count() == 1
    without = spark.createDataFrame([(1.0,)], "ron95 double")
    assert filter_series_kind(without).count() == 1


def test_awkward_wide_input(spark):
    # made-up rows: NaN and NULL cells, a NULL date, an odd column name and a boolean column
    rows = [
        (d("2024-01-04"), "level", float("nan"), 2.0, True),
        (d("2024-01-04"), "level", 2.05, None, False),
        (None, "level", 2.10, 2.2, True),
        (d("2024-01-11"), "change", 0.05, 0.1, True),
        (d("2024-01-11"), "level", 2.1, 2.1, None),
        (d("2024-01-11"), "level", 2.1, 2.1, None),
    ]
    wide = spark.createDataFrame(rows, "date date, series_type string, ron95 double, ` Ron.95 ` double, flag boolean")
    staged = stage_series(wide).orderBy("series", "obs_date").collect()
    got = [(r.series, r.obs_date.isoformat(), float(r.value)) for r in staged]
    assert got == [
        ("ron.95", "2024-01-04", 2.0),
        ("ron.95", "2024-01-11", 2.1),
        ("ron95", "2024-01-04", 2.05),
        ("ron95", "2024-01-11", 2.1),
    ]


def test_conflicting_duplicates_survive_and_exact_ones_collapse(spark):
    rows = [(d("2024-01-04"), "level", v) for v in (2.0, 2.1, 2.2, 2.2)]
    wide = spark.createDataFrame(rows, "date date, series_type string, ron95 double")
    assert stage_series(wide).count() == 3


def test_values_round_half_away_from_zero(spark):
    rows = [(d("2024-01-04"), "level", 2.00005, -2.00005)]
    wide = spark.createDataFrame(rows, "date date, series_type string, a double, b double")
    vals = {r.series: float(r.value) for r in stage_series(wide).collect()}
    assert vals == {"a": 2.0001, "b": -2.0001}
    assert not any(math.isnan(v) for v in vals.values())


def test_outlet_key_is_kept_and_never_a_measure(spark):
    rows = [(7, d("2024-01-04"), "level", 2.0), (8, d("2024-01-04"), "level", 2.5)]
    wide = spark.createDataFrame(rows, "outlet_id bigint, date date, series_type string, ron95 double")
    staged = stage_series(wide, keys=["outlet_id"])
    assert sorted(staged.select("outlet_id", F.col("value").cast("double")).collect()) == [(7, 2.0), (8, 2.5)]


def test_partitions_follow_the_size_of_the_source(spark, scratch, monkeypatch):
    rows = [(k, d("2024-01-04"), "level", 2.0 + k % 7) for k in range(2000)]
    spark.createDataFrame(rows, "outlet_id bigint, date date, series_type string, ron95 double").coalesce(1).write.parquet(scratch + "/wide")
    monkeypatch.setattr(tables, "PARTITION_BYTES", 100)
    staged = stage_series(spark.read.parquet(scratch + "/wide"), keys=["outlet_id"])
    sizes = staged.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 2 * spark.sparkContext.defaultParallelism and sum(r["count"] for r in sizes) == 2000


def test_no_task_holds_all_rows_of_a_large_file(spark, scratch):
    one_file = spark.range(0, 400_000, 1, 1)
    sizes = [r["count"] for r in without_copies(one_file, 8).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400_000 and max(sizes) < 2 * 400_000 / 8
    assert 1 <= without_copies(one_file.selectExpr("0 as id"), 8).count() <= 8 * HANDS
    rows = one_file.selectExpr("id as outlet_id", "date'2024-01-04' as date", "'level' as series_type", "2.0 as ron95")
    rows.write.parquet(scratch + "/wide")
    plan = stage_series(spark.read.parquet(scratch + "/wide"), keys=["outlet_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]  # what reads the files only deals their rows out
