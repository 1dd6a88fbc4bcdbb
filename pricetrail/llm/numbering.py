"""Running totals and gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window of a group holds on average at most.
CELL_ROWS = 2000


def running_total(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str, value: Column | None = None) -> DataFrame:
    """`df` with the sum of `value` over the rows before each one in its group; without a value, their number.

    Groups are dealt into cells by a hash of `order`, which must tell rows apart. Only a cell is ever
    sorted in one place; what lies before a cell comes from one small row for each group and cell. `df`
    is read three times, so pass a stored table. Key columns must not be null.
    """
    value = F.lit(1) if value is None else value
    cells = df.count() // CELL_ROWS + 1
    dealt = df.withColumns({"_cell": F.pmod(F.xxhash64(*order), F.lit(cells)), "_value": value.cast("long")})
    totals = dealt.groupBy(*key, "_cell").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*key, "_cell", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*key, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return inner.join(before, [*key, "_cell"]).select(*df.columns, (F.col("_before") + F.col("_inner")).alias(name))
