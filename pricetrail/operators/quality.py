"""Data-quality checks, the check history and the publication gate.

Eight checks cover the staged and fact tables. Each yields one count of failing
rows or groups; zero passes. All fact-level counts come from one aggregation,
the not-NULL count from one over the staged rows, and the grain count from one
grouped count, so a full run costs three scans however many checks there are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.timeutil import month_start, utc_date

ERROR = "error"
WARN = "warn"
RESULT_COLUMNS = ("check_name", "severity", "description", "failing_rows", "passed")
HISTORY_COLUMNS = ("run_at", "dataset", *RESULT_COLUMNS)


@dataclass(frozen=True)
class Limits:
    """Check limits: the plausible band, freshness, largest believable move and largest gap."""

    low: float = 0.50
    high: float = 15.00
    max_age_days: int = 21
    max_move: float = 1.50
    max_gap_days: int = 21


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    description: str


def checks(limits: Limits = Limits()) -> list[Check]:
    """The eight checks, in run order."""
    return [
        Check("not_null_core_fields", ERROR, "Date, series and value must never be NULL in staging."),
        Check("unique_grain", ERROR, "One value per series and date: groups holding more than one row."),
        Check("non_empty_fact", ERROR, "The fact table must not be empty."),
        Check(
            "price_within_plausible_range",
            ERROR,
            f"Values must lie within {limits.low:.2f} to {limits.high:.2f} inclusive.",
        ),
        Check("chronological_integrity", ERROR, "No observation may be dated after the run date."),
        Check("source_freshness", ERROR, f"The newest observation must be at most {limits.max_age_days} days old."),
        Check("implausible_weekly_move", WARN, f"Moves larger than {limits.max_move:.2f} between observations."),
        Check("reporting_gaps", WARN, f"Gaps longer than {limits.max_gap_days} days between observations."),
    ]


def _price(x: float) -> Column:
    return F.lit(x).cast("decimal(10,4)")


def _fact_count_exprs(as_of: _dt.date, limits: Limits) -> dict[str, Column]:
    """The failing-count aggregate of every check that reads the fact table."""
    v, d = F.col("value"), F.col("obs_date")
    as_of_lit = F.lit(as_of)
    newest = F.max(d)
    stale = F.when(newest.isNotNull() & (F.datediff(as_of_lit, newest) > limits.max_age_days), 1).otherwise(0)
    return {
        "non_empty_fact": F.when(F.count(F.lit(1)) == 0, 1).otherwise(0),
        "price_within_plausible_range": F.count_if((v < _price(limits.low)) | (v > _price(limits.high))),
        "chronological_integrity": F.count_if(d > as_of_lit),
        "source_freshness": stale,
        "implausible_weekly_move": F.count_if(F.abs(F.col("change")) > _price(limits.max_move)),
        "reporting_gaps": F.count_if(F.col("days_since_prev") > limits.max_gap_days),
    }


def fact_counts(fact: DataFrame, as_of: _dt.date, limits: Limits = Limits(), names: Sequence[str] | None = None) -> DataFrame:
    """One row of failing counts for the checks that read the fact table, from one aggregation."""
    exprs = _fact_count_exprs(as_of, limits)
    chosen = names or list(exprs)
    return fact.agg(*[exprs[n].cast("long").alias(n) for n in chosen])


def not_null_count(staged: DataFrame, columns: Sequence[str] = ("obs_date", "series", "value")) -> DataFrame:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return staged.agg(F.count_if(cond).alias("not_null_core_fields"))


def duplicate_grain_count(fact: DataFrame, grain: Sequence[str]) -> DataFrame:
    groups = fact.groupBy(*grain).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count_if(F.col("n") > 1).alias("unique_grain"))


def _as_rows(counts: DataFrame) -> DataFrame:
    names = counts.columns
    long = counts.select(*[F.col(c).cast("long").alias(c) for c in names])
    return long.unpivot([], names, "check_name", "failing_rows")


def with_verdicts(counts: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``(check_name, failing_rows)`` rows completed with severity, description and verdict; NULL counts become 0."""
    defs = checks(limits)
    severity = F.create_map(*[x for c in defs for x in (F.lit(c.name), F.lit(c.severity))])
    description = F.create_map(*[x for c in defs for x in (F.lit(c.name), F.lit(c.description))])
    failing = F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long")
    return counts.select(
        "check_name",
        severity[F.col("check_name")].alias("severity"),
        description[F.col("check_name")].alias("description"),
        failing.alias("failing_rows"),
        (failing == 0).alias("passed"),
    )


def run_checks(
    staged: DataFrame,
    fact: DataFrame,
    key: Sequence[str],
    as_of: _dt.date,
    limits: Limits = Limits(),
) -> DataFrame:
    """All eight results ``(check_name, severity, description, failing_rows, passed)``.

    Every check runs; none stops the others. A NULL count becomes 0.
    """
    grain = [*key, "obs_date"]
    counts = (
        _as_rows(not_null_count(staged))
        .unionByName(_as_rows(duplicate_grain_count(fact, grain)))
        .unionByName(_as_rows(fact_counts(fact, as_of, limits)))
    )
    return with_verdicts(counts, limits)


# ---------------------------------------------------------------- single checks


def check_not_null(obs: DataFrame, columns: Sequence[str] = ("obs_date", "series", "value")) -> DataFrame:
    """Error: rows with a NULL date, key or value."""
    return with_verdicts(_as_rows(not_null_count(obs, columns)))


def check_unique_grain(fact: DataFrame, keys: Sequence[str] = ("series", "obs_date")) -> DataFrame:
    """Error: (key, date) groups holding more than one row."""
    return with_verdicts(_as_rows(duplicate_grain_count(fact, keys)))


def _single(fact: DataFrame, name: str, as_of: _dt.date, limits: Limits) -> DataFrame:
    return with_verdicts(_as_rows(fact_counts(fact, as_of, limits, [name])), limits)


def check_non_empty(fact: DataFrame) -> DataFrame:
    """Error: 1 if the fact table is empty."""
    return _single(fact, "non_empty_fact", _dt.date.today(), Limits())


def check_value_range(fact: DataFrame, low: float = 0.50, high: float = 15.00) -> DataFrame:
    """Error: rows outside [low, high]; the bounds pass."""
    return _single(fact, "price_within_plausible_range", _dt.date.today(), Limits(low=low, high=high))


def check_no_future_dates(fact: DataFrame, as_of: _dt.date) -> DataFrame:
    """Error: rows dated after ``as_of``."""
    return _single(fact, "chronological_integrity", as_of, Limits())


def check_freshness(fact: DataFrame, as_of: _dt.date, max_days: int = 21) -> DataFrame:
    """Error: 1 if the newest date is more than ``max_days`` before ``as_of``; 0 when empty."""
    return _single(fact, "source_freshness", as_of, Limits(max_age_days=max_days))


def check_max_move(fact: DataFrame, limit: float = 1.50) -> DataFrame:
    """Warning: rows whose absolute change exceeds ``limit``."""
    return _single(fact, "implausible_weekly_move", _dt.date.today(), Limits(max_move=limit))


def check_reporting_gaps(fact: DataFrame, max_gap: int = 21) -> DataFrame:
    """Warning: rows more than ``max_gap`` days after the previous one."""
    return _single(fact, "reporting_gaps", _dt.date.today(), Limits(max_gap_days=max_gap))


def quality_gate(results: DataFrame, fail_on_error: bool = True) -> DataFrame:
    """One row: whether publication is blocked, and how many error and warning checks failed."""
    failed_error = (F.col("severity") == ERROR) & ~F.col("passed")
    failed_warn = (F.col("severity") == WARN) & ~F.col("passed")
    return results.agg(
        (F.coalesce(F.bool_or(failed_error), F.lit(False)) & F.lit(fail_on_error)).alias("blocked"),
        F.count_if(failed_error).cast("long").alias("failed_errors"),
        F.count_if(failed_warn).cast("long").alias("failed_warnings"),
    )


def is_blocked(results: DataFrame, fail_on_error: bool = True) -> bool:
    """Whether publication is blocked: an error check failed and blocking is on. Warnings never block."""
    if not fail_on_error:
        return False
    row = results.agg(F.bool_or((F.col("severity") == ERROR) & ~F.col("passed")).alias("b")).first()
    return bool(row["b"])


def with_run(results: DataFrame, dataset: str, run_at: _dt.datetime) -> DataFrame:
    """Results stamped with one UTC run instant and the dataset name, in history column order."""
    return results.select(F.lit(run_at).alias("run_at"), F.lit(dataset).alias("dataset"), *RESULT_COLUMNS)


def append_history(results: DataFrame, path: str, dataset: str, run_at: _dt.datetime | None = None) -> DataFrame:
    """Append a run's results to the history table at ``path`` under one UTC ``run_at``."""
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    stamped = with_run(results, dataset, run_at)
    stamped.write.mode("append").parquet(path)
    return stamped


def distinct_results(history: DataFrame) -> DataFrame:
    """One row per (run_at, dataset, check_name); runs logged twice count once."""
    return history.dropDuplicates(["run_at", "dataset", "check_name"])


def status(passed: Column, severity: Column) -> Column:
    return F.when(passed, F.lit("passed")).when(severity == WARN, F.lit("warned")).otherwise(F.lit("failed"))


def quality_scorecard(history: DataFrame) -> DataFrame:
    """Per recorded run: checks passed out of the total, warnings, failures and the gate verdict."""
    s = status(F.col("passed"), F.col("severity"))
    runs = distinct_results(history).groupBy("dataset", "run_at").agg(
        F.count_distinct("check_name").alias("n_checks"),
        F.count_if(s == "passed").alias("n_passed"),
        F.count_if(s == "warned").alias("n_warned"),
        F.count_if(s == "failed").alias("n_failed"),
    )
    label = F.concat(
        F.col("n_passed").cast("string"), F.lit(" of "), F.col("n_checks").cast("string"), F.lit(" checks passed")
    )
    return runs.select(
        "dataset",
        "run_at",
        F.col("n_checks").cast("long"),
        F.col("n_passed").cast("long"),
        F.col("n_warned").cast("long"),
        F.col("n_failed").cast("long"),
        label.alias("label"),
        (F.col("n_failed") > 0).alias("blocked"),
    )


def latest_check_status(history: DataFrame) -> DataFrame:
    """Every check's result from each dataset's newest run.

    The newest run per dataset is a partial aggregation, and only its rows go on to
    have their copies collapsed.
    """
    rows = latest_run_results(history)
    return rows.select("dataset", "check_name", "run_at", "severity", "failing_rows", "passed")


def latest_run_results(history: DataFrame) -> DataFrame:
    """All columns of each dataset's newest run, one row per check."""
    newest = history.groupBy("dataset").agg(F.max("run_at").alias("run_at"))
    return distinct_results(history.join(newest, ["dataset", "run_at"], "left_semi"))


def check_history_trend(history: DataFrame) -> DataFrame:
    """Per dataset, check and UTC month: results, failures, failing rows and failure share."""
    r = distinct_results(history).withColumn("month", month_start(utc_date(F.col("run_at"))))
    agg = r.groupBy("dataset", "check_name", "month").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(~F.col("passed")).alias("n_not_passed"),
        F.coalesce(F.sum("failing_rows"), F.lit(0)).alias("failing_rows_total"),
    )
    return agg.select(
        "dataset",
        "check_name",
        "month",
        F.col("n_runs").cast("long"),
        F.col("n_not_passed").cast("long"),
        F.col("failing_rows_total").cast("long"),
        (F.col("n_not_passed") / F.col("n_runs")).cast("double").alias("fail_share"),
    )


def scorecard_of_results(results: DataFrame) -> DataFrame:
    """Checks passed out of the total with a status per check, for one run's results."""
    return results.select(*RESULT_COLUMNS, status(F.col("passed"), F.col("severity")).alias("status"))
