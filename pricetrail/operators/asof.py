"""As-of joins: for each probe, the newest matching row on or before the probe date.

Spark has no as-of join, so two compositions are used:

* :func:`asof_join` unions probes and candidates and carries the last candidate
  forward with ``last(..., ignorenulls=True)`` over a window keyed by ``by``. One
  exchange, one sort, no row blow-up. Suited to keys of high cardinality.
* :func:`asof_self` matches a table against itself (a year-ago value for every
  row) in one pass over the table, expanding each row into a candidate and a probe.
* :func:`asof_lookup` serves a small candidate table with few keys (a national
  series looked up by every outlet): the candidates become a day-by-day calendar of
  the value in force, bounded by the time span rather than the data, joined on
  (key, day). The calendar's size is checked before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.numeric import pct_change

BROADCAST_ROW_LIMIT = 2_000_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    right_columns: Sequence[str],
    right_order: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Backward as-of left join: every left row plus ``right_columns`` of the last right row
    with the same ``by`` and ``right_on <= left_on``, ordered by (``right_on``, ``right_order``).

    Inclusive, no tolerance; NULL when no right row qualifies.
    """
    by = list(by)
    right_struct = F.struct(*[F.col(c).alias(c) for c in right_columns])
    left_struct = F.struct(*[F.col(c).alias(c) for c in left.columns])
    r_type = right.select(right_struct.alias("r")).schema["r"].dataType
    l_type = left.select(left_struct.alias("l")).schema["l"].dataType
    order_cols = [f"_o{i}" for i in range(len(right_order))]
    probes = left.select(
        *[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
        F.col(left_on).alias("_t"),
        F.lit(1).alias("_side"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(o) for c, o in zip(right_order, order_cols)],
        left_struct.alias("_l"),
        F.lit(None).cast(r_type).alias("_r"),
    )
    candidates = right.select(
        *[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
        F.col(right_on).alias("_t"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(o) for c, o in zip(right_order, order_cols)],
        F.lit(None).cast(l_type).alias("_l"),
        right_struct.alias("_r"),
    )
    w = (
        Window.partitionBy(*[f"_by{i}" for i in range(len(by))])
        .orderBy("_t", "_side", *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = probes.unionByName(candidates).select(
        "_side", "_l", F.last("_r", ignorenulls=True).over(w).alias("_m")
    )
    return carried.where(F.col("_side") == 1).select(
        "_l.*", *[F.col(f"_m.{c}").alias(prefix + c) for c in right_columns]
    )


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    value_column: str,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``left`` plus ``match_date`` and ``match_value``: the last right row, in (``right_on``,
    ``value_column``) order, with the same ``by`` dated on or before ``left_on``.

    The right side is reduced to the value in force per key and date, spread over
    the days until the next date; probes after the last date match the last row.
    Both lookup tables are broadcast only when their row count is within ``row_limit``.
    """
    by = list(by)
    rk = [f"_rk{i}" for i in range(len(by))]
    renamed = right.select(*[F.col(b).alias(r) for b, r in zip(by, rk)], F.col(right_on).alias("_d"), F.col(value_column).alias("_v0"))
    w = Window.partitionBy(*rk).orderBy("_d")
    in_force = renamed.groupBy(*rk, "_d").agg(F.max("_v0").alias("_v"))
    spans = in_force.select(*rk, "_d", "_v", F.lead("_d").over(w).alias("_next"))
    calendar = spans.where(F.col("_next").isNotNull()).select(
        *rk,
        F.explode(F.sequence(F.col("_d"), F.date_sub(F.col("_next"), 1))).alias("_day"),
        F.col("_d").alias("_match_date"),
        F.col("_v").alias("_match_value"),
    )
    last = spans.where(F.col("_next").isNull()).select(
        *rk, F.col("_d").alias("_last_date"), F.col("_v").alias("_last_value")
    )
    sizes = spans.agg(
        F.coalesce(F.sum(F.datediff("_next", "_d")), F.lit(0)).alias("calendar_rows"),
        F.count_if(F.col("_next").isNull()).alias("last_rows"),
    ).first()
    small = sizes["calendar_rows"] <= row_limit and sizes["last_rows"] <= row_limit
    cal = F.broadcast(calendar) if small else calendar
    tail = F.broadcast(last) if small else last

    probe = F.col(left_on)
    on_cal = [F.col(b) == F.col(r) for b, r in zip(by, rk)] + [probe == F.col("_day")]
    joined = left.join(cal, on_cal, "left").drop(*rk, "_day")
    joined = joined.join(tail, [F.col(b) == F.col(r) for b, r in zip(by, rk)], "left").drop(*rk)
    after_last = probe >= F.col("_last_date")
    return joined.select(
        *left.columns,
        F.when(after_last, F.col("_last_date")).otherwise(F.col("_match_date")).alias("match_date"),
        F.when(after_last, F.col("_last_value")).otherwise(F.col("_match_value")).alias("match_value"),
    )


def asof_self(
    df: DataFrame,
    by: Sequence[str],
    probe: Column,
    on: str,
    columns: Sequence[str],
    order: Sequence[str] = (),
    prefix: str = "match_",
) -> DataFrame:
    """As-of join of a table with itself: each row gets ``columns`` of the last row of its ``by``
    group, in (``on``, ``order``) order, with ``on <= probe`` (inclusive, no tolerance).

    Every row is expanded into a candidate and a probe in one pass, so the table is
    read once; keeping the ``by`` columns lets the window reuse an existing
    partitioning on them.
    """
    by = list(by)
    cand = F.struct(*[F.col(c).alias(c) for c in columns])
    cand_type = df.select(cand.alias("c")).schema["c"].dataType
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    no_keys = [F.lit(None).cast(df.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(order)]
    roles = F.array(
        F.struct(F.lit(0).alias("_side"), F.col(on).alias("_t"), *keys, cand.alias("_cand")),
        F.struct(F.lit(1).alias("_side"), probe.alias("_t"), *no_keys, F.lit(None).cast(cand_type).alias("_cand")),
    )
    base = df.columns
    expanded = df.select(*base, F.inline(roles))
    w = (
        Window.partitionBy(*by)
        .orderBy("_t", "_side", *[f"_o{i}" for i in range(len(order))])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = expanded.select(*base, "_side", F.last("_cand", ignorenulls=True).over(w).alias("_m"))
    return carried.where(F.col("_side") == 1).select(*base, *[F.col(f"_m.{c}").alias(prefix + c) for c in columns])


def year_ago_per_row(fact: DataFrame, key: Sequence[str], months: int = 12) -> DataFrame:
    """Every fact row with the same series' value as of ``months`` calendar months earlier.

    A self as-of reads the fact once and reuses its partitioning by series.
    """
    key = list(key)
    rows = fact.select(*key, "recency_rank", "obs_date", "value")
    probe = F.add_months(F.col("obs_date"), -months)
    joined = asof_self(rows, key, probe, "obs_date", ["obs_date", "value"], ["value"], prefix="m_")
    return joined.select(
        *key,
        "recency_rank",
        "obs_date",
        "value",
        probe.alias("probe_date"),
        F.col("m_obs_date").alias("date_1y_ago"),
        F.col("m_value").alias("value_1y_ago"),
        pct_change(F.col("value"), F.col("m_value"), 2).alias("yoy_pct"),
    )
