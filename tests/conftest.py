"""Shared fixtures: one local Spark session and the folder holding the sf0.001/sf0.01/sf0.1 tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricetrail-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pricetrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.session.timeZone", "Asia/Kuala_Lumpur")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="pricetrail-case-")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def p(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def obs_frame(spark, rows, key=("series",)):
    """Long observations ``(series, obs_date, value)`` from ``(series, 'YYYY-MM-DD', price)`` tuples."""
    data = [(s, d(day), p(v)) for s, day, v in rows]
    return spark.createDataFrame(data, "series string, obs_date date, value decimal(10,4)")
