"""Tables that operators write between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pricetrail.session import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint folder and read back.

    The written table cuts the lineage and survives lost executors. Every call takes a new folder,
    so concurrent runs never meet; clean the checkpoint folder as you do for Spark's own checkpoints.
    """
    path = workspace(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
