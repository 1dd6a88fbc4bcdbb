"""Independent SQL (DuckDB dialect) stating what the jobs return, used to check them.

Each constant is one query over views named like the source tables. Averages and
percentages are computed on integer ten-thousandths and rounded half away from
zero with integer division, which matches the exact decimal rounding of the jobs.
"""

from __future__ import annotations

OUTLET_MEASURES = ("ron95", "ron97", "diesel", "diesel_east", "ron95_capped", "diesel_fleet")
FLOATING_MEASURES = ("ron95", "ron97", "diesel", "diesel_east", "ron95_capped")


def ratio_sql(num: str, den: str, places: int) -> str:
    """``num / den`` over integers, rounded half away from zero to ``places``, as a double."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den})) // (2 * abs({den}))) AS DOUBLE)"
        f" / {scale} END)"
    )


def units_sql(c: str) -> str:
    return f"CAST(({c}) * 10000 AS BIGINT)"


def staged_sql(table: str, keys: tuple[str, ...], measures: tuple[str, ...] = OUTLET_MEASURES) -> str:
    key_cols = "".join(f"{k}, " for k in keys)
    parts = []
    for m in measures:
        # TRY_CAST: DuckDB may cast before filtering, and a NaN cell must become NULL, not an error
        cast = (
            f"TRY_CAST(CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS DECIMAL(10,4))"
            if m in FLOATING_MEASURES
            else f"CAST({m} AS DECIMAL(10,4))"
        )
        parts.append(f"SELECT {key_cols}'{m}' AS series, date AS obs_date, {cast} AS value FROM src")
    cells = "\n  UNION ALL ".join(parts)
    return (
        f"src AS (SELECT * FROM {table} WHERE series_type = 'level' AND date IS NOT NULL),\n"
        f"cells AS (\n  {cells}\n),\n"
        f"staged AS (SELECT DISTINCT {key_cols}series, obs_date, value FROM cells WHERE value IS NOT NULL)"
    )


OUTLET = ("outlet_id",)
OUTLET_STAGED_CTE = staged_sql("outlet_prices", OUTLET)

STAGE_OUTLET_SERIES_SQL = f"WITH {OUTLET_STAGED_CTE}\nSELECT * FROM staged"


_NATIONAL_MEASURES = ("ron95", "ron97", "diesel", "diesel_east", "ron95_capped", "diesel_fleet")
_NEWEST_SNAPSHOT = (
    "(SELECT * EXCLUDE (snapshot_date) FROM grade_price_snapshots "
    "WHERE snapshot_date = (SELECT max(snapshot_date) FROM grade_price_snapshots))"
)
_NATIONAL_STAGED = staged_sql(_NEWEST_SNAPSHOT, (), _NATIONAL_MEASURES)


DISTRICT_CTE = (
    "district_counts AS (SELECT outlet_id, district, COUNT(*) AS n FROM outlet_prices "
    "WHERE district IS NOT NULL GROUP BY ALL),\n"
    "districts AS (SELECT outlet_id, arg_min(district, (-n, district)) AS district FROM district_counts GROUP BY ALL)"
)

CROSS_OUTLET_SPREAD_SQL = (
    f"WITH {OUTLET_STAGED_CTE}\n"
    "SELECT series, obs_date, COUNT(DISTINCT outlet_id) AS n_outlets, COUNT(*) AS n_rows,\n"
    f"  {ratio_sql(f'SUM({units_sql('value')})', 'COUNT(*)', 0)} / 10000 AS avg_value,\n"
    "  MIN(value) AS min_value, MAX(value) AS max_value, CAST(MAX(value) - MIN(value) AS DECIMAL(10,4)) AS spread,\n"
    "  ROUND(STDDEV_SAMP(value), 4) AS stddev\n"
    "FROM staged GROUP BY ALL"
)

DISTRICT_PRICE_INDEX_SQL = (
    f"WITH {OUTLET_STAGED_CTE},\n{DISTRICT_CTE}\n"
    "SELECT d.district, s.series, s.obs_date, COUNT(DISTINCT s.outlet_id) AS n_outlets, COUNT(*) AS n_rows,\n"
    f"  {ratio_sql(f'SUM({units_sql('s.value')})', 'COUNT(*)', 0)} / 10000 AS avg_value,\n"
    "  MIN(s.value) AS min_value, MAX(s.value) AS max_value\n"
    "FROM staged s JOIN districts d USING (outlet_id) GROUP BY ALL"
)

LATE_ARRIVAL_PROFILE_SQL = (
    "WITH r AS (SELECT date, CAST(timezone('UTC', ingested_at) AS DATE) AS loaded FROM outlet_prices)\n"
    "SELECT CAST(date_trunc('month', loaded) AS DATE) AS load_month, COUNT(*) AS n_rows, COUNT(date) AS n_dated,\n"
    "  COUNT(*) FILTER (WHERE date_diff('day', date, loaded) > 7) AS n_late,\n"
    "  CAST(MAX(date_diff('day', date, loaded)) AS INTEGER) AS max_lateness,\n"
    "  COUNT(*) FILTER (WHERE date > loaded) AS n_future\n"
    "FROM r GROUP BY ALL"
)

QUALITY_SCORECARD_SQL = (
    "WITH r AS (SELECT DISTINCT ON (run_at, dataset, check_name) * FROM check_history)\n"
    "SELECT dataset, run_at, COUNT(DISTINCT check_name) AS n_checks,\n"
    "  COUNT(*) FILTER (WHERE passed) AS n_passed,\n"
    "  COUNT(*) FILTER (WHERE NOT passed AND severity = 'warn') AS n_warned,\n"
    "  COUNT(*) FILTER (WHERE NOT passed AND severity <> 'warn') AS n_failed,\n"
    "  CAST(COUNT(*) FILTER (WHERE passed) AS VARCHAR) || ' of ' || CAST(COUNT(DISTINCT check_name) AS VARCHAR)"
    " || ' checks passed' AS label,\n"
    "  COUNT(*) FILTER (WHERE NOT passed AND severity <> 'warn') > 0 AS blocked\n"
    "FROM r GROUP BY ALL"
)

CHECK_HISTORY_TREND_SQL = (
    "WITH r AS (SELECT DISTINCT ON (run_at, dataset, check_name) * FROM check_history)\n"
    "SELECT dataset, check_name, CAST(date_trunc('month', timezone('UTC', run_at)) AS DATE) AS month,\n"
    "  COUNT(*) AS n_runs, COUNT(*) FILTER (WHERE NOT passed) AS n_not_passed,\n"
    "  COALESCE(SUM(failing_rows), 0) AS failing_rows_total,\n"
    "  CAST(COUNT(*) FILTER (WHERE NOT passed) AS DOUBLE) / COUNT(*) AS fail_share\n"
    "FROM r GROUP BY ALL"
)

SNAPSHOT_PROFILE_SQL = (
    "SELECT snapshot_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE series_type = 'level') AS n_level,\n"
    "  COUNT(*) FILTER (WHERE series_type = 'change') AS n_change, MIN(date) AS min_date, MAX(date) AS max_date\n"
    "FROM grade_price_snapshots GROUP BY ALL"
)


_FEED_AS_OF = "(SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) FROM outlet_prices)"


CONFLICTING_DUPLICATES_SQL = (
    f"WITH {OUTLET_STAGED_CTE}\n"
    "SELECT outlet_id, series, obs_date, COUNT(*) AS n_values, MIN(value) AS min_value, MAX(value) AS max_value\n"
    "FROM staged GROUP BY ALL HAVING COUNT(*) > 1"
)

QUARANTINE_OBSERVATIONS_SQL = (
    f"WITH {OUTLET_STAGED_CTE}\n"
    "SELECT *, 'out_of_band' AS reason FROM staged WHERE value < 0.50 OR value > 15.00\n"
    f"UNION ALL SELECT *, 'future_date' AS reason FROM staged WHERE obs_date > {_FEED_AS_OF}"
)


LATEST_CHECK_STATUS_SQL = (
    "WITH newest AS (SELECT dataset, max(run_at) AS run_at FROM check_history GROUP BY ALL)\n"
    "SELECT DISTINCT ON (h.dataset, h.check_name) h.dataset, h.check_name, h.run_at, h.severity, h.failing_rows, h.passed\n"
    "FROM check_history h JOIN newest n USING (dataset, run_at)"
)

MANIFEST_CURRENT_SQL = (
    "SELECT DISTINCT ON (snapshot_date) * FROM snapshot_manifest\n"
    "ORDER BY snapshot_date, CAST(fetched_at_utc AS TIMESTAMPTZ) DESC, sha256 DESC"
)

SCHEMA_DRIFT_SQL = (
    f"WITH cur AS ({MANIFEST_CURRENT_SQL}),\n"
    "cols AS (SELECT DISTINCT snapshot_date, unnest(columns) AS column_name FROM cur)\n"
    "SELECT column_name, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, COUNT(*) AS n_snapshots,\n"
    "  (SELECT COUNT(*) FROM cur) AS n_total FROM cols GROUP BY ALL"
)

INGESTION_LOG_SQL = (
    f"WITH cur AS ({MANIFEST_CURRENT_SQL})\n"
    "SELECT (SELECT COUNT(*) FROM cur) AS n_snapshots, snapshot_date, rows, min_date, max_date,\n"
    "  substr(sha256, 1, 16) AS sha_prefix, starts_with(origin, 'fixture:') AS is_sample\n"
    "FROM cur ORDER BY snapshot_date DESC LIMIT 1"
)

_NATIONAL_SOURCE_STAGED = (
    staged_sql("grade_prices", (), _NATIONAL_MEASURES)
    .replace("src AS", "nsrc AS", 1)
    .replace("FROM src", "FROM nsrc")
    .replace("cells AS", "ncells AS", 1)
    .replace("FROM cells", "FROM ncells")
    .replace("staged AS", "nstaged AS", 1)
)

OUTLET_PREMIUM_HISTORY_SQL = (
    f"WITH {OUTLET_STAGED_CTE},\n{_NATIONAL_SOURCE_STAGED},\n"
    "matched AS (SELECT s.outlet_id, s.series, s.obs_date, s.value,\n"
    "    arg_max(n.obs_date, (n.obs_date, n.value)) AS national_date, arg_max(n.value, (n.obs_date, n.value)) AS national_value\n"
    "  FROM staged s JOIN nstaged n ON n.series = s.series AND n.obs_date <= s.obs_date GROUP BY ALL)\n"
    "SELECT s.outlet_id, s.series, s.obs_date, s.value, m.national_date, m.national_value,\n"
    "  CAST(s.value - m.national_value AS DECIMAL(10,4)) AS premium,\n"
    f"  {ratio_sql(f'100 * ({units_sql('s.value')} - {units_sql('m.national_value')})', units_sql('m.national_value'), 2)}"
    " AS premium_pct\n"
    "FROM staged s LEFT JOIN matched m USING (outlet_id, series, obs_date, value)"
)

SERIES_COVERAGE_SQL = (
    f"WITH {OUTLET_STAGED_CTE}\n"
    "SELECT series, CAST(year(obs_date) AS INTEGER) AS year, COUNT(DISTINCT outlet_id) AS n_outlets, COUNT(*) AS n_obs,\n"
    "  COUNT(DISTINCT obs_date) AS n_dates, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date\n"
    "FROM staged GROUP BY ALL"
)
