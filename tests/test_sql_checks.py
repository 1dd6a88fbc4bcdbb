"""Jobs against independent DuckDB SQL over the sf0.01 tables and the small tables with nulls and repeats."""

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from pricetrail.plans import history, national, outlet, outlet_sql, snapshots

TABLES = ("outlet_prices", "grade_prices", "grade_price_snapshots", "snapshot_manifest", "check_history")

CASES = [
    ("stage_outlet_series", outlet.stage_outlet_series, outlet_sql.STAGE_OUTLET_SERIES_SQL),
    ("cross_outlet_spread", outlet.cross_outlet_spread, outlet_sql.CROSS_OUTLET_SPREAD_SQL),
    ("district_price_index", outlet.district_price_index, outlet_sql.DISTRICT_PRICE_INDEX_SQL),
    ("late_arrival_profile", outlet.late_arrival_profile, outlet_sql.LATE_ARRIVAL_PROFILE_SQL),
    ("quality_scorecard", history.quality_scorecard, outlet_sql.QUALITY_SCORECARD_SQL),
    ("check_history_trend", history.check_history_trend, outlet_sql.CHECK_HISTORY_TREND_SQL),
    ("snapshot_profile", snapshots.snapshot_profile, outlet_sql.SNAPSHOT_PROFILE_SQL),
    ("conflicting_duplicates", outlet.conflicting_duplicates, outlet_sql.CONFLICTING_DUPLICATES_SQL),
    ("quarantine_observations", outlet.quarantine_observations, outlet_sql.QUARANTINE_OBSERVATIONS_SQL),
    ("latest_check_status", history.latest_check_status, outlet_sql.LATEST_CHECK_STATUS_SQL),
    ("manifest_current", snapshots.manifest_current, outlet_sql.MANIFEST_CURRENT_SQL),
    ("schema_drift", snapshots.schema_drift, outlet_sql.SCHEMA_DRIFT_SQL),
    ("ingestion_log", snapshots.ingestion_log, outlet_sql.INGESTION_LOG_SQL),
    ("outlet_premium_history", outlet.outlet_premium_history, outlet_sql.OUTLET_PREMIUM_HISTORY_SQL),
    ("series_coverage", outlet.series_coverage, outlet_sql.SERIES_COVERAGE_SQL),
]


def _cell(x):
    if isinstance(x, (list, tuple)) or (hasattr(x, "tolist") and not hasattr(x, "hour") and getattr(x, "ndim", 0) > 0):
        return tuple(_cell(v) for v in (x.tolist() if hasattr(x, "tolist") else x))
    if x is None or x is pd.NA or x is pd.NaT or (isinstance(x, float) and math.isnan(x)):
        return None
    if hasattr(x, "to_pydatetime"):
        x = x.to_pydatetime()
    if hasattr(x, "tzinfo") and hasattr(x, "hour"):
        if x.tzinfo is not None:
            return x.timestamp()
        if (x.hour, x.minute, x.second, x.microsecond) == (0, 0, 0, 0):
            return x.date().isoformat()
    if hasattr(x, "isoformat"):
        return x.isoformat()
    if isinstance(x, (float, Decimal)):
        return round(float(x), 6)
    if hasattr(x, "item"):
        return _cell(x.item())
    return x


def _rows(records):
    return sorted((tuple(_cell(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_independent_sql(spark, data_root, name, job, sql, folder):
    sf = os.path.join(data_root, folder)
    if not os.path.isdir(sf):
        pytest.skip(f"no {folder} tables")
    got = job(spark, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    want = con.execute(sql).df()[got.columns]
    instants = [
        (F.unix_micros(F.col(f.name)) / 1e6).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in got.schema.fields
    ]
    spark_rows = [tuple(r) for r in got.select(*instants).collect()]
    assert _rows(spark_rows) == _rows(want.itertuples(index=False))
