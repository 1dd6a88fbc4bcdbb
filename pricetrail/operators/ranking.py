"""Global ordering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_position` instead range-partitions and sorts the rows, numbers them
within each partition, and adds the row counts of all earlier partitions, taken
from a small per-partition count that is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.session import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbering to be
    deterministic.
    """
    order = list(order)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    # Both uses below must see the same partitions, so the sorted rows are stored once.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint()
    first_id = tagged.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = first_id.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    position = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return numbered.select(*df.columns, position.alias(name))
