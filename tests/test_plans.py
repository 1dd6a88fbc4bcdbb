"""Physical plan shapes of the models: exchanges, pushed filters, top-k and no Python evaluation."""

import os

import pytest

from pricetrail.plans import outlet


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def models(spark, data_root):
    m = outlet.outlet_models(spark, os.path.join(data_root, "sf0.001"))
    return m


def exchanges(text: str) -> int:
    return text.count("Exchange ") - text.count("BroadcastExchange ")


def test_fact_is_two_exchanges_with_pushed_filters(models):
    text = plan_text(models.fact)
    assert exchanges(text) == 2  # partial de-duplication, then the per-series window
    assert text.count("HashAggregate") >= 2
    assert "PushedFilters: [IsNotNull(series_type), EqualTo(series_type,level), IsNotNull(date)]" in text
    assert "Python" not in text and "NestedLoop" not in text


def test_marts_from_stored_fact_need_no_exchange(models, spark, scratch):
    fact = models.fact
    stored = models.store("fact", scratch)
    assert stored.exceptAll(fact).isEmpty() and stored.count() == fact.count()
    for name in ("summary", "annual", "moves"):
        text = plan_text(getattr(models, name))
        assert exchanges(text) == 0, name
        assert "Python" not in text and "NestedLoop" not in text and "CartesianProduct" not in text


def test_top_moves_keeps_the_largest_while_sorting(models, scratch):
    models.store("fact", scratch)
    text = plan_text(models.moves)
    assert "WindowGroupLimit" in text


def test_marts_from_the_fact_plan_reuse_its_partitioning(spark, data_root):
    fresh = outlet.outlet_models(spark, os.path.join(data_root, "sf0.001"))
    for name in ("summary", "annual", "moves"):
        assert exchanges(plan_text(getattr(fresh, name))) == 2, name
