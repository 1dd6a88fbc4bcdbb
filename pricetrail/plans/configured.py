"""Building, checking and publishing any national price source from its own settings."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetrail.operators.quality import Limits
from pricetrail.plans.models import SeriesModels
from pricetrail.plans.publish import SourceDetails, publish
from pricetrail.sources.snapshots import MANIFEST_SCHEMA
from pricetrail.sources.tables import read_source, table_path


@dataclass(frozen=True)
class SourceSettings:
    """How a source names its columns, which limits its checks take, and whether failed checks block."""

    dataset: str
    date_column: str = "date"
    kind_column: str | None = "series_type"
    kind_value: str = "level"
    exclude: Sequence[str] = ("date", "series_type")
    limits: Limits = Limits()
    fail_on_error: bool = True
    details: SourceDetails = SourceDetails()


def run_source(source: DataFrame, settings: SourceSettings, root: str, as_of: _dt.date) -> DataFrame:
    """Write the source's models under ``root``, check them as of ``as_of``, and publish if the gate lets them.

    Returns the eight check results, which are also appended to the history under ``root``.
    """
    spark = source.sparkSession
    models = SeriesModels(
        source,
        exclude=settings.exclude,
        date_column=settings.date_column,
        kind_column=settings.kind_column,
        kind_value=settings.kind_value,
    )
    models.build(table_path(root, "models"))
    publish(
        spark,
        models,
        spark.createDataFrame([], MANIFEST_SCHEMA),
        table_path(root, "publish"),
        as_of,
        table_path(root, "history"),
        settings.fail_on_error,
        settings.limits,
        settings.details,
        settings.dataset,
    )
    return read_source(spark, table_path(root, "publish/quality"))
