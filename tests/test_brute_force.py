"""Queries checked against brute-force Python over DuckDB results."""

import os
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from pricetrail.plans import outlet, outlet_sql, snapshots

TABLES = ("outlet_prices", "grade_prices", "grade_price_snapshots", "snapshot_manifest", "check_history")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    return con


def rows(con, sql):
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def q2(v, places="0.01"):
    return Decimal(str(v)).quantize(Decimal(places), ROUND_HALF_UP)


def money(v):
    return "n/a" if v is None else f"RM{q2(v)}"


def signed(v, pct=False):
    if v is None:
        return "n/a"
    if v == 0:
        return "no change"
    return ("+" if v > 0 else "-") + str(abs(q2(v))) + ("%" if pct else "")


def test_summary_display(spark, sf, duck):
    want = {
        (r["outlet_id"], r["series"]): (
            r["series"].upper(),
            money(r["latest_value"]),
            signed(r["latest_change"]),
            f"{money(r['trailing_low'])} – {money(r['trailing_high'])}",
            signed(r["pct_vs_trailing_avg"], True),
            signed(r["yoy_pct"], True),
            r["n_obs"],
        )
        for r in as_dicts(outlet.series_summary(spark, sf))
    }
    got = {(r.outlet_id, r.series): tuple(r)[2:] for r in outlet.summary_display(spark, sf).collect()}
    assert got == want


def test_annual_display(spark, sf, duck):
    def vol(v):
        return "n/a" if v is None else str(q2(v, "0.001"))

    want = {
        (r["outlet_id"], r["series"], r["year"]): (
            r["series"].upper(),
            money(r["avg_value"]),
            f"{money(r['min_value'])} – {money(r['max_value'])}",
            vol(r["volatility"]),
            signed(r["net_change_pct"], True),
            r["n_up"],
            r["n_down"],
            r["n_flat"],
        )
        for r in as_dicts(outlet.recent_years(spark, sf))
    }
    got = {(r.outlet_id, r.series, r.year): tuple(r)[3:] for r in outlet.annual_display(spark, sf).collect()}
    assert got == want


def test_moves_display(spark, sf, duck):
    want = {
        (r["outlet_id"], r["series"], r["move_rank"]): (
            r["series"].upper(),
            r["obs_date"].strftime("%d %b %Y"),
            signed(r["change"]),
            signed(r["change_pct"], True),
            money(r["value"]),
        )
        for r in as_dicts(outlet.top_moves(spark, sf))
        if r["move_rank"] <= 3
    }
    got = {(r.outlet_id, r.series, r.move_rank): tuple(r)[3:] for r in outlet.moves_display(spark, sf).collect()}
    assert got == want


def test_approx_series_count_within_tolerance(spark, sf, duck):
    exact = {
        r["district"]: (r["s"], r["o"])
        for r in rows(
            duck,
            f"WITH {outlet_sql.OUTLET_STAGED_CTE},\n{outlet_sql.DISTRICT_CTE}\n"
            "SELECT district, COUNT(DISTINCT (outlet_id, series)) AS s, COUNT(DISTINCT outlet_id) AS o "
            "FROM staged JOIN districts USING (outlet_id) GROUP BY ALL",
        )
    }
    got = {r.district: (r.approx_series, r.approx_outlets) for r in outlet.approx_series_count(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, (es, eo) in exact.items():
        for approx, true in zip(got[k], (es, eo)):
            assert approx == true if true < 100 else abs(approx - true) <= 0.05 * true


def test_approx_quantiles_rank_tolerance(spark, sf, duck):
    values = {}
    for r in rows(duck, f"WITH {outlet_sql.OUTLET_STAGED_CTE}\nSELECT series, year(obs_date) AS y, value FROM staged"):
        values.setdefault((r["series"], r["y"]), []).append(r["value"])
    got = outlet.approx_price_quantiles(spark, sf).collect()
    assert {(r.series, r.year) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.series, r.year)])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert hi >= lo and lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n


def test_quarantine_splits_staging(spark, sf, duck):
    staged = rows(duck, outlet_sql.STAGE_OUTLET_SERIES_SQL)
    quarantined = outlet.quarantine_observations(spark, sf)
    clean = spark.read.parquet(quarantined.inputFiles()[0].rsplit("/quarantine", 1)[0] + "/staging")
    flagged = {(r.outlet_id, r.series, r.obs_date, r.value) for r in quarantined.collect()}
    kept = {(r.outlet_id, r.series, r.obs_date, r.value) for r in clean.collect()}
    assert not flagged & kept
    assert flagged | kept == {(r["outlet_id"], r["series"], r["obs_date"], r["value"]) for r in staged}


def test_model_build_counts(spark, sf):
    counts = {r.model: r.rows for r in outlet.outlet_models_build(spark, sf).collect()}
    assert counts["raw"] == spark.read.parquet(f"{sf}/outlet_prices.parquet").count()
    assert counts["fact"] == counts["staging"]
    again = {r.model: r.rows for r in outlet.outlet_models_build(spark, sf).collect()}
    assert again == counts


def test_fingerprints_are_stable_and_content_based(spark, sf):
    first = {r.snapshot_date: r.digest for r in snapshots.snapshot_fingerprints(spark, sf).collect()}
    again = {r.snapshot_date: r.digest for r in snapshots.snapshot_fingerprints(spark, sf).collect()}
    assert first == again and len(set(first.values())) == len(first)
    assert all(len(v) == 64 for v in first.values())


def test_pivot_annual_matches_annual(spark, sf):
    annual = {(r.outlet_id, r.series, r.year): r.avg_value for r in outlet.annual_stats(spark, sf).collect()}
    wide = outlet.pivot_annual(spark, sf).collect()
    grades = ["ron95", "ron97", "diesel", "diesel_east", "ron95_capped", "diesel_fleet"]
    assert len(wide) == len({(o, y) for o, _, y in annual})
    for r in wide:
        for g in grades:
            assert r[g] == annual.get((r.outlet_id, g, r.year))


def test_change_consistency_reports_disagreeing_rows(spark):
    from conftest import d

    from pricetrail.operators.diagnostics import change_row_consistency
    from pricetrail.operators.series import series_fact
    from pricetrail.operators.staging import stage_series

    # made-up feed: one published change matches the levels, one does not, one date has two levels
    rows = [
        (d("2024-01-04"), "level", 2.00),
        (d("2024-01-11"), "level", 2.10),
        (d("2024-01-18"), "level", 2.30),
        (d("2024-01-18"), "level", 2.40),
        (d("2024-01-04"), "change", 0.0),
        (d("2024-01-11"), "change", 0.10),
        (d("2024-01-18"), "change", 0.05),
        (d("2024-01-25"), "change", 0.50),
    ]
    wide = spark.createDataFrame(rows, "date date, series_type string, ron95 double")
    fact = series_fact(stage_series(wide))
    got = change_row_consistency(wide, fact).collect()
    assert got == []
    rows.append((d("2024-01-11"), "change", 0.20))
    wide = spark.createDataFrame(rows, "date date, series_type string, ron95 double")
    got = [(r.obs_date, float(r.published_change), float(r.recomputed_change)) for r in change_row_consistency(wide, fact).collect()]
    assert got == [(d("2024-01-11"), 0.2, 0.1)]


def test_outlet_gate_agrees_with_quality_run(spark, sf):
    gate = outlet.outlet_quality_gate(spark, sf).first()
    results = outlet.outlet_quality_run(spark, sf).collect()
    failed_errors = sum(1 for r in results if r.severity == "error" and not r.passed)
    assert gate.failed_errors == failed_errors and gate.blocked == (failed_errors > 0)


def test_stream_staging_equals_batch_on_real_data(spark, data_root):
    from pricetrail.plans import streams

    small = os.path.join(data_root, "sf0.001")
    streamed = streams.stream_stage_outlet_prices(spark, small)
    batch = outlet.stage_outlet_series(spark, small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    latest = streams.stream_latest_prices(spark, small)
    summary = outlet.series_summary(spark, small).select("outlet_id", "series", "latest_date", "latest_value")
    assert latest.exceptAll(summary).count() == 0 and summary.exceptAll(latest).count() == 0


def test_snapshot_revisions_brute_force(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW grade_price_snapshots AS SELECT * FROM '{small}/grade_price_snapshots.parquet'")
    staged = {}
    for m in ("ron95", "ron97", "diesel", "diesel_east", "ron95_capped", "diesel_fleet"):
        cast = f"TRY_CAST(CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS DECIMAL(10,4))" if m != "diesel_fleet" else f"CAST({m} AS DECIMAL(10,4))"
        for snap_day, day, v in con.execute(
            f"SELECT snapshot_date, date, {cast} FROM grade_price_snapshots WHERE series_type = 'level' AND date IS NOT NULL"
        ).fetchall():
            if v is not None:
                staged.setdefault(snap_day, set()).add((m, day, v))
    days = sorted(staged)
    want = set()
    for prev, cur in zip(days, days[1:]):
        want |= {(cur, prev, *r, "added") for r in staged[cur] - staged[prev]}
        want |= {(cur, prev, *r, "removed") for r in staged[prev] - staged[cur]}
    got = {tuple(r) for r in snapshots.snapshot_revisions(spark, small).collect()}
    assert got == want
