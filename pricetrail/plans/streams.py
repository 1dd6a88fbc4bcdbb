"""Streaming jobs over the outlet feed, read as a stream of Parquet files from the data folder.

Each job runs its stream to the end of the available files, then returns the
table the stream maintains. Checkpoints and tables live in the job's workspace,
so rerunning a job resumes from its checkpoint and leaves the result unchanged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators.spells import reporting_spells
from pricetrail.plans.outlet import OUTLET_KEYS, feed_as_of, outlet_feed, outlet_models
from pricetrail.plans.tables import OUTLET_PRICES, job_workspace, source_path
from pricetrail.streaming import feed as streams


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's files as they arrive; the table is one file or a folder of part files."""
    schema = outlet_feed(spark, data_dir).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_path(data_dir, OUTLET_PRICES))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return streams.read_feed_stream(spark, source_path(data_dir, OUTLET_PRICES), schema)
    return streams.read_feed_stream(spark, data_dir, schema, file_pattern=f"{OUTLET_PRICES}.parquet")


def stream_stage_outlet_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed as a stream; the appended table ends equal to the batch staging."""
    root = job_workspace(spark, data_dir, "outlet", "stream_stage_by_month")
    q = streams.start_staging(_feed_stream(spark, data_dir), f"{root}/staging", f"{root}/checkpoint", OUTLET_KEYS)
    q.awaitTermination()
    return streams.read_staged(spark, f"{root}/staging", outlet_models(spark, data_dir).staging.schema)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each outlet grade's latest price current as the feed streams in."""
    root = job_workspace(spark, data_dir, "outlet", "stream_latest_upsert")
    q = streams.start_latest_prices(_feed_stream(spark, data_dir), f"{root}/latest", f"{root}/checkpoint", OUTLET_KEYS)
    q.awaitTermination()
    return streams.read_current(spark, f"{root}/latest")


def stream_quality_counts(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Row-level check counts over the streamed staged feed on day ``as_of``, by default that of its newest load."""
    root = job_workspace(spark, data_dir, "outlet", "stream_quality_by_month")
    q = streams.start_quality_counts(
        _feed_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint", OUTLET_KEYS
    )
    q.awaitTermination()
    as_of = as_of or feed_as_of(outlet_feed(spark, data_dir))
    return streams.quality_rows(streams.read_counts(spark, f"{root}/counts"), as_of)


def outlet_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spells in which each outlet reported without a long break, kept current as the feed streams in."""
    root = job_workspace(spark, data_dir, "outlet", "stream_spells")
    q = streams.start_reported_dates(_feed_stream(spark, data_dir), f"{root}/dates", f"{root}/checkpoint")
    q.awaitTermination()
    return reporting_spells(streams.read_current(spark, f"{root}/dates"))
