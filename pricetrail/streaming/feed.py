"""Structured Streaming over a wide feed that arrives as Parquet files.

* :func:`start_staging` appends staged observations to a table laid out by month. Replays and
  late repeats are found in the table itself, by reading only the months that a batch touches, so a
  row may arrive months late and no state grows with the feed.
* :func:`start_latest_prices` keeps the latest (obs_date, value) per series in
  streaming aggregation state (one row per series) and upserts the series that
  changed into a bucketed latest-price table after every micro-batch; a late row
  wins only if it is later in (obs_date, value) order.
* :func:`start_reported_dates` keeps each outlet's reported dates in the same way.
* :func:`start_quality_counts` keeps counts of the row-level checks per date, recounting the months
  that a batch touches.

Every query runs under a checkpoint, so a restart resumes where it stopped. A batch
that is repeated after a stop changes nothing that it had already done.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricetrail.operators.curation import accepted, price_candidates
from pricetrail.operators.quality import Limits
from pricetrail.operators.staging import stage_series
from pricetrail.sources.tables import BUCKET, append_new, finish_upsert, partitions_for, replace_parquet, upsert, with_bucket

LATEST_COLUMNS = ("latest_date", "latest_value")


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


MONTH = "_month"


def _with_month(staged: DataFrame) -> DataFrame:
    return staged.withColumn(MONTH, F.year("obs_date") * 100 + F.month("obs_date"))


def _staged_batch(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct observations of a batch of feed rows; a batch doesn't tell which files it reads, so its rows are counted."""
    return _with_month(stage_series(batch, keys=keys, partitions=partitions_for(batch, batch.count())))


def start_staging(
    feed: DataFrame, table_path: str, checkpoint_path: str, keys: Sequence[str] = ("outlet_id",), available_now: bool = True
) -> StreamingQuery:
    """Append each distinct staged observation to the table at ``table_path`` once; see :func:`read_staged`."""

    def add(batch: DataFrame, batch_id: int) -> None:
        append_new(_staged_batch(batch, keys), table_path, MONTH)

    writer = feed.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
    return _trigger(writer, available_now).start()


def read_staged(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The observations that a staging stream has appended so far, with the columns of ``schema``."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def latest_state(feed: DataFrame, keys: Sequence[str] = ("outlet_id",)) -> DataFrame:
    """Per series, the last observation in (obs_date, value) order seen so far."""
    obs = stage_series(feed, keys=keys, dedupe=False)
    best = F.max(F.struct("obs_date", "value")).alias("_best")
    return obs.groupBy(*keys, "series").agg(best).select(
        *keys, "series", F.col("_best.obs_date").alias("latest_date"), F.col("_best.value").alias("latest_value")
    )


LATEST_BUCKETS = 64


def start_latest_prices(
    feed: DataFrame,
    table_path: str,
    checkpoint_path: str,
    keys: Sequence[str] = ("outlet_id",),
    available_now: bool = True,
    buckets: int = LATEST_BUCKETS,
) -> StreamingQuery:
    """Keep the latest-price table at ``table_path`` current by upserting each micro-batch.

    The streaming aggregation emits only the series whose latest price changed
    (update mode); they replace their rows in a table bucketed by a hash of the
    series key. Replaying a batch after a restart writes the same rows again.
    """
    key = [*keys, "series"]
    return _keep_current(latest_state(feed, keys), table_path, checkpoint_path, key, available_now, buckets)


def _keep_current(
    state: DataFrame, table_path: str, checkpoint_path: str, key: Sequence[str], available_now: bool, buckets: int
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation into the table at ``table_path`` as they change."""
    finish_upsert(state.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.checkpoint(), table_path, list(key))  # the batch is used more than once

    writer = (
        with_bucket(state, list(key), buckets)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(merge)
    )
    return _trigger(writer, available_now).start()


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """A table that a stream keeps current, without its bucket column."""
    return spark.read.parquet(table_path).drop(BUCKET)


def reported_dates(feed: DataFrame) -> DataFrame:
    """Per outlet, all dates with a trusted price of any grade seen so far; at most one entry a day."""
    return accepted(price_candidates(feed)).groupBy("outlet_id").agg(F.collect_set("obs_date").alias("dates"))


def start_reported_dates(
    feed: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True, buckets: int = LATEST_BUCKETS
) -> StreamingQuery:
    """Keep the table of each outlet's reported dates current, however late its rows come."""
    return _keep_current(reported_dates(feed), table_path, checkpoint_path, ["outlet_id"], available_now, buckets)


def quality_by_date(staged: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts per date over staged observations; they do not depend on the day of the check."""
    v = F.col("value")
    low, high = F.lit(limits.low).cast("decimal(10,4)"), F.lit(limits.high).cast("decimal(10,4)")
    return staged.groupBy(MONTH, "obs_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if((v < low) | (v > high)).alias("out_of_band")
    )


COUNTS_SCHEMA = f"obs_date date, n long, out_of_band long, {MONTH} int"


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts per date that :func:`start_quality_counts` keeps."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(table_path)


def quality_rows(by_date: DataFrame, as_of: _dt.date, limits: Limits = Limits()) -> DataFrame:
    """The running counts per date as ``(check_name, failing_rows, passed)`` rows of a check on day ``as_of``."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    state = by_date.agg(
        total("n").alias("n"),
        total("out_of_band").alias("out_of_band"),
        total(F.when(F.col("obs_date") > F.lit(as_of), F.col("n"))).alias("future"),
        F.max("obs_date").alias("newest"),
    )
    stale = F.when(
        F.col("newest").isNotNull() & (F.datediff(F.lit(as_of), F.col("newest")) > limits.max_age_days), 1
    ).otherwise(0)
    counts = state.select(
        F.col("out_of_band").cast("long").alias("price_within_plausible_range"),
        F.col("future").cast("long").alias("chronological_integrity"),
        F.when(F.col("n") == 0, 1).otherwise(0).cast("long").alias("non_empty_fact"),
        stale.cast("long").alias("source_freshness"),
    )
    rows = counts.unpivot([], counts.columns, "check_name", "failing_rows")
    return rows.select("check_name", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


def start_quality_counts(
    feed: DataFrame,
    table_path: str,
    checkpoint_path: str,
    keys: Sequence[str] = ("outlet_id",),
    limits: Limits = Limits(),
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table of counts per date at ``table_path`` current; see ``read_counts`` and ``quality_rows``.

    The observations themselves are kept beside it, in ``<table_path>.rows``.
    """
    rows_path = f"{table_path}.rows"

    def recount(batch: DataFrame, batch_id: int) -> None:
        staged = _staged_batch(batch, keys)
        months = append_new(staged, rows_path, MONTH)
        rows = read_staged(batch.sparkSession, rows_path, staged.schema)
        counts = quality_by_date(rows.where(F.col(MONTH).isin(months)), limits)
        replace_parquet(counts, table_path, partition_by=[MONTH], dynamic=True)

    writer = feed.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(recount)
    return _trigger(writer, available_now).start()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
