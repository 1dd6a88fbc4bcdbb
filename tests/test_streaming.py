"""Streaming staging, latest prices and check counts over feed files arriving in load order."""

import datetime as dt

from conftest import d
from pyspark.sql import functions as F

from pricetrail.operators.staging import stage_series
from pricetrail.sources.tables import append_new
from pricetrail.streaming import feed as streams

SCHEMA = "date date, series_type string, outlet_id bigint, ron95 double, ingested_at timestamp"


def batches():
    t = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    first = [(d("2024-01-04"), "level", 1, 2.0, t), (d("2024-01-04"), "level", 2, 2.1, t)]
    replay = first + [(d("2024-01-11"), "level", 1, 2.2, t + dt.timedelta(days=7))]
    late = [(d("2023-12-28"), "level", 1, 1.9, t + dt.timedelta(days=60)), (d("2024-01-11"), "level", 2, float("nan"), t)]
    conflict = [(d("2024-01-11"), "level", 1, 2.3, t + dt.timedelta(days=61))]
    return [first, replay, late, conflict]


def write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def feed(spark, folder, schema):
    return streams.read_feed_stream(spark, folder + "/*", schema, max_files_per_trigger=1)


def test_streams_end_equal_to_batch_and_resume(spark, scratch):
    src = scratch + "/src"
    all_rows = [r for b in batches() for r in b]
    schema = spark.createDataFrame(all_rows, SCHEMA).schema
    for i, b in enumerate(batches()[:2]):
        write_batch(spark, src, i, b)
    streams.start_staging(feed(spark, src, schema), scratch + "/staged", scratch + "/ck1").awaitTermination()
    streams.start_latest_prices(feed(spark, src, schema), scratch + "/latest", scratch + "/ck2").awaitTermination()
    as_of = d("2024-01-20")
    streams.start_quality_counts(feed(spark, src, schema), scratch + "/q", scratch + "/ck3").awaitTermination()
    # stop here, more files arrive, and the queries resume from their checkpoints
    for i, b in enumerate(batches()[2:], start=2):
        write_batch(spark, src, i, b)
    streams.start_staging(feed(spark, src, schema), scratch + "/staged", scratch + "/ck1").awaitTermination()
    streams.start_latest_prices(feed(spark, src, schema), scratch + "/latest", scratch + "/ck2").awaitTermination()
    streams.start_quality_counts(feed(spark, src, schema), scratch + "/q", scratch + "/ck3").awaitTermination()

    batch = stage_series(spark.createDataFrame(all_rows, SCHEMA), keys=["outlet_id"])
    streamed = streams.read_staged(spark, scratch + "/staged", batch.schema)
    assert streamed.count() == batch.count() == 5
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    latest = {(r.outlet_id, r.series): (r.latest_date, float(r.latest_value)) for r in streams.read_current(spark, scratch + "/latest").collect()}
    assert latest == {(1, "ron95"): (d("2024-01-11"), 2.3), (2, "ron95"): (d("2024-01-04"), 2.1)}

    counts = {r.check_name: r.failing_rows for r in streams.quality_rows(streams.read_counts(spark, scratch + "/q"), as_of).collect()}
    assert counts == {
        "price_within_plausible_range": 0,
        "chronological_integrity": 0,
        "non_empty_fact": 0,
        "source_freshness": 0,
    }
    earlier = {r.check_name: r.failing_rows for r in streams.quality_rows(streams.read_counts(spark, scratch + "/q"), d("2024-01-05")).collect()}
    assert earlier["chronological_integrity"] == batch.where(F.col("obs_date") > d("2024-01-05")).count()
    assert streamed.where(F.col("obs_date") == d("2023-12-28")).count() == 1


def test_a_repeated_batch_adds_only_what_is_missing(spark, scratch):
    """A run that stopped after part of a batch was stored, and repeats of rows without a key."""
    rows = spark.createDataFrame([(1, 10, 202401), (None, 10, 202401), (2, 20, 202402)], "id int, value int, month int")
    append_new(rows.where("value = 10"), scratch + "/t", "month")
    assert sorted(append_new(rows.union(rows), scratch + "/t", "month")) == [202401, 202402]
    stored = spark.read.parquet(scratch + "/t").select(*rows.columns)
    assert stored.count() == 3 and stored.exceptAll(rows).isEmpty()


def test_streams_of_no_rows(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    empty.coalesce(1).write.parquet(scratch + "/src/part=0")
    streams.start_staging(feed(spark, scratch + "/src", empty.schema), scratch + "/s", scratch + "/c1").awaitTermination()
    streams.start_quality_counts(feed(spark, scratch + "/src", empty.schema), scratch + "/q", scratch + "/c2").awaitTermination()
    schema = stage_series(empty, keys=["outlet_id"]).schema
    assert streams.read_staged(spark, scratch + "/s", schema).isEmpty()
    failing = {r.check_name: r.failing_rows for r in streams.quality_rows(streams.read_counts(spark, scratch + "/q"), d("2024-01-20")).collect()}
    assert failing["non_empty_fact"] == 1
