"""A snapshot store that is kept as a list of places, so that old days can be archived without deleting anything.

The list says where the live snapshots and their manifest entries are, and where the archived ones. Every
compaction writes new folders and then a new version of the list; the newest finished version counts. A run
that stops before that leaves the store as it was, and a folder that no list names any more can be removed by
whoever owns the storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.sources.snapshots import SNAPSHOT_COLUMN, list_partitions, was_finished

LIVE, ARCHIVE = "live", "archive"
DATA, MANIFEST = "data", "manifest"
KEEP_DAYS = 56


@dataclass
class ListedStore:
    """The store whose list of places is at ``<root>/places``."""

    root: str

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        found = list_partitions(spark, f"{self.root}/places", "version")
        return {int(version): path for version, path in found.items() if was_finished(spark, path)}

    def places(self, spark: SparkSession) -> list[tuple[str, str, str]]:
        """``(part, table, path)`` of everything that the store holds."""
        versions = self._versions(spark)
        return [tuple(row) for row in spark.read.parquet(versions[max(versions)]).collect()] if versions else []

    def publish(self, spark: SparkSession, places: list[tuple[str, str, str]]) -> None:
        """Make ``places`` the store's content."""
        version = max(self._versions(spark), default=0) + 1
        rows = spark.createDataFrame(places, "part string, table string, path string").coalesce(1)
        rows.write.mode("overwrite").parquet(f"{self.root}/places/version={version}")

    def read(self, spark: SparkSession, part: str, table: str) -> DataFrame | None:
        """All rows of one part's snapshots or manifest; nothing if the part is empty."""
        paths = [path for *which, path in self.places(spark) if which == [part, table]]
        tables = [spark.read.parquet(path) for path in paths]
        for other in tables[1:]:
            tables[0] = tables[0].unionByName(other, allowMissingColumns=True)
        return tables[0] if tables else None


def adopt(spark: SparkSession, root: str, tables: Mapping[str, str]) -> ListedStore:
    """A store whose live part is the given snapshot and manifest tables where they stand."""
    store = ListedStore(root)
    store.publish(spark, [(LIVE, table, path) for table, path in tables.items()])
    return store


def compact(spark: SparkSession, store: ListedStore, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Archive the days more than ``keep_days`` before the newest snapshot, data and manifest entries together.

    Returns per day found in either table its snapshot's rows, whether the manifest names it, and whether it was
    kept or archived. Days in one table only follow the same rule. Rows move unchanged, repeats included.
    """
    live = {table: store.read(spark, LIVE, table) for table in (DATA, MANIFEST)}
    newest = live[DATA].agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    cutoff = "" if newest is None else (_dt.date.fromisoformat(newest) - _dt.timedelta(days=keep_days)).isoformat()
    is_old = F.col(SNAPSHOT_COLUMN) < cutoff
    places = [place for place in store.places(spark) if place[0] == ARCHIVE]
    run = f"{store.root}/runs/{uuid.uuid4().hex}"
    for table, rows in live.items():
        for part, kept in ((LIVE, rows.where(~is_old)), (ARCHIVE, rows.where(is_old))):
            kept.write.parquet(f"{run}/{part}/{table}")
            places.append((part, table, f"{run}/{part}/{table}"))
    days = live[DATA].groupBy(SNAPSHOT_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"))
    named = live[MANIFEST].select(SNAPSHOT_COLUMN, F.lit(True).alias("in_manifest")).distinct()
    report = days.join(named, SNAPSHOT_COLUMN, "full").select(
        SNAPSHOT_COLUMN,
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
        F.when(is_old, "archived").otherwise("kept").alias("status"),
    )
    store.publish(spark, places)
    return report
