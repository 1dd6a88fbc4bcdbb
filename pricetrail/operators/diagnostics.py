"""Row-level diagnostics behind the table-level checks.

Where a check reports a count, these list the rows: quarantined observations,
reporting gaps, stale series and published change rows that disagree with the
levels.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.numeric import PRICE_TYPE
from pricetrail.operators.quality import Limits
from pricetrail.operators.staging import CHANGE_KIND, stage_series

OUT_OF_BAND = "out_of_band"
FUTURE_DATE = "future_date"


def quarantine_reasons(staged: DataFrame, as_of: _dt.date, limits: Limits = Limits()) -> DataFrame:
    """One row per staged row and failed row-level rule, with the reason."""
    v = F.col("value")
    low, high = F.lit(limits.low).cast(PRICE_TYPE), F.lit(limits.high).cast(PRICE_TYPE)
    reasons = F.filter(
        F.array(
            F.when((v < low) | (v > high), F.lit(OUT_OF_BAND)),
            F.when(F.col("obs_date") > F.lit(as_of), F.lit(FUTURE_DATE)),
        ),
        lambda r: r.isNotNull(),
    )
    return staged.select("*", F.explode(reasons).alias("reason"))


def clean_remainder(staged: DataFrame, as_of: _dt.date, limits: Limits = Limits()) -> DataFrame:
    """Staged rows that break no row-level rule."""
    v = F.col("value")
    low, high = F.lit(limits.low).cast(PRICE_TYPE), F.lit(limits.high).cast(PRICE_TYPE)
    return staged.where(v.between(low, high) & (F.col("obs_date") <= F.lit(as_of)))


def reporting_gap_list(fact: DataFrame, key: Sequence[str] = ("series",), max_gap_days: int = 21) -> DataFrame:
    """Every gap longer than ``max_gap_days`` between consecutive observations of a series."""
    gaps = fact.where(F.col("days_since_prev") > max_gap_days)
    return gaps.select(
        *key,
        F.col("obs_date").alias("gap_end"),
        F.date_sub(F.col("obs_date"), F.col("days_since_prev")).alias("gap_start"),
        F.col("days_since_prev").alias("days"),
    )


def stale_series(summary: DataFrame, as_of: _dt.date, key: Sequence[str] = ("series",), max_days: int = 21) -> DataFrame:
    """Series whose own newest observation is more than ``max_days`` old at ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("latest_date"))
    return summary.where(age > max_days).select(*key, "latest_date", age.alias("days_stale"))


def change_row_consistency(wide: DataFrame, fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Published change rows that disagree with the change recomputed from the levels.

    Only dates where the series holds exactly one level row are compared; a NULL
    recomputed change (a first observation) counts as 0.
    """
    keys = list(keys)
    key = [*keys, "series"]
    published = stage_series(wide, keys=keys, kind_value=CHANGE_KIND).withColumnRenamed(
        "value", "published_change"
    )
    single = fact.groupBy(*key, "obs_date").agg(
        F.count(F.lit(1)).alias("_n"), F.first("change").alias("_change")
    ).where(F.col("_n") == 1)
    recomputed = single.select(*key, "obs_date", F.coalesce("_change", F.lit(0).cast(PRICE_TYPE)).alias("recomputed_change"))
    joined = published.join(recomputed, [*key, "obs_date"], "inner")
    return joined.where(F.col("published_change") != F.col("recomputed_change")).select(
        *key, "obs_date", "published_change", F.col("recomputed_change").cast(PRICE_TYPE)
    )
