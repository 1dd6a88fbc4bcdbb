"""Invariants of the outlet model set on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from pricetrail.plans import outlet

KEY = ["outlet_id", "series"]


@pytest.fixture(scope="module")
def models(spark, data_root):
    return outlet.outlet_models(spark, os.path.join(data_root, "sf0.001"))


def test_change_equals_difference_and_label_matches_sign(models):
    fact = models.fact
    assert fact.where(F.col("change") != F.col("value") - F.col("prev_value")).count() == 0
    wrong = fact.where(
        ((F.col("change") > 0) & (F.col("movement") != "increase"))
        | ((F.col("change") < 0) & (F.col("movement") != "decrease"))
        | ((F.col("change") == 0) & (F.col("movement") != "unchanged"))
        | (F.col("change").isNull() & (F.col("movement") != "first_observation"))
    )
    assert wrong.count() == 0


def test_one_summary_row_per_series_matching_latest_fact(models):
    summary = models.summary
    assert summary.count() == models.staging.select(*KEY).distinct().count()
    latest = models.fact.where("recency_rank = 1").select(*KEY, "obs_date", "value")
    joined = summary.join(latest, KEY)
    assert joined.where((F.col("latest_date") != F.col("obs_date")) | (F.col("latest_value") != F.col("value"))).count() == 0


def test_every_observed_year_is_in_the_annual_mart(models):
    years = models.fact.select(*KEY, "year").distinct()
    assert years.exceptAll(models.annual.select(*KEY, "year")).count() == 0
    assert models.annual.groupBy(*KEY, "year").count().where("count > 1").count() == 0


def test_change_rows_never_reach_staging(models):
    raw = models.raw
    change_only = (
        raw.where(F.col("series_type") == "change").select("outlet_id", F.col("date").alias("obs_date"))
        .subtract(raw.where(F.col("series_type") == "level").select("outlet_id", F.col("date").alias("obs_date")))
    )
    assert change_only.count() > 0
    assert models.staging.join(change_only, ["outlet_id", "obs_date"], "left_semi").count() == 0


def test_recency_rank_counts_back_from_one(models):
    stats = models.fact.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("recency_rank").alias("lo"), F.max("recency_rank").alias("hi"))
    assert stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
