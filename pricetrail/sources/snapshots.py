"""Versioned snapshots of a wide source and their manifest.

A snapshot store holds full copies of the source, one Hive-style partition per
landing day (``snapshot_date=YYYY-MM-DD``), and a manifest table partitioned the
same way with one entry per day. Landing first puts an open entry in place of the
day's earlier one, then writes the data, and the finished entry last. Open entries
have no digest and are never read, so a stop at any point leaves a day without an
entry, and the next run lands it again. Only the landing day's partition is ever replaced.

The same operators also accept a single table that carries a ``snapshot_date``
column, such as an export of the whole store.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pricetrail.functions.timeutil import instant
from pricetrail.operators.staging import CHANGE_KIND, KIND_COLUMN, LEVEL_KIND
from pricetrail.sources.tables import ensure_replaceable, mark, replace_parquet

SNAPSHOT_COLUMN = "snapshot_date"
SAMPLE_PREFIX = "fixture:"

MANIFEST_SCHEMA = StructType(
    [
        StructField("snapshot_date", StringType()),
        StructField("fetched_at_utc", StringType()),
        StructField("origin", StringType()),
        StructField("rows", LongType()),
        StructField("columns", ArrayType(StringType())),
        StructField("min_date", StringType()),
        StructField("max_date", StringType()),
        StructField("sha256", StringType()),
    ]
)
MANIFEST_COLUMNS = [f.name for f in MANIFEST_SCHEMA.fields]


class EmptySourceError(ValueError):
    """Raised when a source with no rows would be landed."""


class NoSnapshotError(FileNotFoundError):
    """Raised when a store holds no readable snapshot."""


# ---------------------------------------------------------------- filesystem


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_partitions(spark: SparkSession, root: str, column: str = SNAPSHOT_COLUMN) -> dict[str, str]:
    """``{value: directory}`` for the ``column=value`` partitions under ``root`` that hold a Parquet file."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return {}
    found = {}
    prefix = column + "="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix):
            continue
        files = fs.listStatus(status.getPath())
        if any(f.isFile() and f.getPath().getName().endswith(".parquet") and f.getLen() > 0 for f in files):
            found[name[len(prefix):]] = status.getPath().toString()
    return found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_partitioned_store(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return False
    return any(s.getPath().getName().startswith(SNAPSHOT_COLUMN + "=") for s in fs.listStatus(p))


# ---------------------------------------------------------------- reading


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot, without its ``snapshot_date`` column (see :func:`newest_snapshot`)."""
    return newest_snapshot(spark, path)[1]


def newest_snapshot(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """The newest snapshot's day and its rows, without the ``snapshot_date`` column.

    For a partitioned store, the newest partition holding a Parquet file is read
    alone, so older partitions with another schema or a broken file play no part.
    For a single table, rows of the greatest ``snapshot_date`` are kept; the
    literal filter reaches the Parquet scan. Raises :class:`NoSnapshotError` if
    there is none.
    """
    if is_partitioned_store(spark, path):
        parts = list_partitions(spark, path)
        if not parts:
            raise NoSnapshotError(f"no snapshot with a Parquet file under {path}")
        newest = max(parts)
        return newest, spark.read.parquet(parts[newest])
    fs, p = _fs(spark, path)
    if not fs.exists(p) or (fs.getFileStatus(p).isDirectory() and len(fs.listStatus(p)) == 0):
        raise NoSnapshotError(f"no snapshot in {path}")
    table = spark.read.parquet(path)
    newest = table.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    if newest is None:
        raise NoSnapshotError(f"no snapshot in {path}")
    return newest, table.where(F.col(SNAPSHOT_COLUMN) == F.lit(newest)).drop(SNAPSHOT_COLUMN)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The finished entries of the manifest table at ``path``; empty when it does not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path).select(*MANIFEST_COLUMNS).where("sha256 is not null")


# ---------------------------------------------------------------- profiles and digests


def _canonical_cell(df: DataFrame, name: str) -> Column:
    c = F.col("`" + name + "`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        text = F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    else:
        text = F.to_json(F.array(c)) if isinstance(dtype, (ArrayType, StructType)) else c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text))


def row_hash(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of a canonical text form of the row: fixed column order, a NULL marker, one NaN."""
    return F.sha2(F.concat_ws("|", *[_canonical_cell(df, c) for c in columns]), 256)


_LANES = (1, 17, 33, 49)


def content_digest(df: DataFrame, group: list[str] | None = None, exclude: tuple[str, ...] = (SNAPSHOT_COLUMN,)) -> DataFrame:
    """An order-independent digest of the multiset of rows, per group.

    Each row's SHA-256 is split into four 64-bit lanes that are summed exactly over
    the group; the digest is the SHA-256 of the row count and the four sums. Equal
    multisets give equal digests whatever the row order or file layout, and the
    sums partially aggregate before any exchange.
    """
    group = list(group or [])
    columns = [c for c in df.columns if c not in exclude and c not in group]
    h = row_hash(df, columns)
    lanes = [F.conv(F.substring(h, i, 15), 16, 10).cast("decimal(38,0)") for i in _LANES]
    hashed = df.select(*group, *[lane.alias(f"_l{i}") for i, lane in enumerate(lanes)])
    agg = hashed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f"_l{i}").alias(f"_s{i}") for i in range(len(lanes))]
    )
    digest = F.sha2(
        F.concat_ws(":", F.col("rows").cast("string"), *[F.col(f"_s{i}").cast("string") for i in range(len(lanes))]), 256
    )
    return agg.select(*group, F.col("rows").cast("long").alias("rows"), digest.alias("digest"))


def snapshot_profile(snapshots: DataFrame, date_column: str = "date") -> DataFrame:
    """Per snapshot: rows, level and change rows, first and last date (unparseable dates ignored)."""
    kind = F.col(KIND_COLUMN)
    d = F.col(date_column).try_cast("date")
    return snapshots.groupBy(SNAPSHOT_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kind == LEVEL_KIND).alias("n_level"),
        F.count_if(kind == CHANGE_KIND).alias("n_change"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
    )


def snapshot_fingerprints(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: row count and an order-independent content digest."""
    return content_digest(snapshots, [SNAPSHOT_COLUMN])


# ---------------------------------------------------------------- manifest


def manifest_current(log: DataFrame) -> DataFrame:
    """One entry per snapshot day: the latest landing by instant, ties to the greater sha256."""
    order = F.struct(
        instant(F.col("fetched_at_utc")).alias("t"),
        F.col("sha256").alias("h"),
        *[F.col(c).alias(f"_{c}") for c in ("origin", "rows", "min_date", "max_date", "fetched_at_utc", "columns")],
    )
    entry = F.struct(*[F.col(c) for c in MANIFEST_COLUMNS])
    picked = log.groupBy("snapshot_date").agg(F.max_by(entry, order).alias("e"))
    return picked.select("e.*")


def ingestion_log(manifest: DataFrame) -> DataFrame:
    """One row: snapshot count and the newest entry's date, rows, span, hash prefix and sample flag."""
    current = manifest_current(manifest)
    newest = F.max_by(
        F.struct("snapshot_date", "rows", "min_date", "max_date", "sha256", "origin"), F.col("snapshot_date")
    )
    one = current.agg(F.count_distinct("snapshot_date").alias("n_snapshots"), newest.alias("e"))
    return one.select(
        F.col("n_snapshots").cast("long"),
        F.col("e.snapshot_date").alias("snapshot_date"),
        F.col("e.rows").alias("rows"),
        F.col("e.min_date").alias("min_date"),
        F.col("e.max_date").alias("max_date"),
        F.substring(F.col("e.sha256"), 1, 16).alias("sha_prefix"),
        F.col("e.origin").startswith(SAMPLE_PREFIX).alias("is_sample"),
    )


def schema_drift(manifest: DataFrame) -> DataFrame:
    """When each recorded column first and last appeared, over the current manifest."""
    current = manifest_current(manifest)
    per_column = (
        current.select("snapshot_date", F.explode(F.array_distinct("columns")).alias("column_name"))
        .groupBy("column_name")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.count(F.lit(1)).alias("n_snapshots"),
        )
    )
    n_total = current.agg(F.count(F.lit(1)).alias("n_total"))
    return per_column.join(F.broadcast(n_total), how="cross").select(
        "column_name", "first_seen", "last_seen", F.col("n_snapshots").cast("long"), F.col("n_total").cast("long")
    )


def manifest_entry(
    spark: SparkSession,
    source: DataFrame,
    snapshot_date: str,
    origin: str,
    fetched_at: _dt.datetime,
    date_column: str = "date",
) -> DataFrame:
    """The manifest entry describing ``source`` landed as ``snapshot_date``: one aggregation over the source."""
    d = F.col(date_column).try_cast("date")
    digest = content_digest(source, [], exclude=())
    stats = source.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    ts = fetched_at.astimezone(_dt.timezone.utc).isoformat(timespec="seconds")
    return digest.join(stats, how="cross").select(
        F.lit(snapshot_date).alias("snapshot_date"),
        F.lit(ts).alias("fetched_at_utc"),
        F.lit(origin).alias("origin"),
        F.col("rows").cast("long").alias("rows"),
        F.array(*[F.lit(c) for c in source.columns]).cast("array<string>").alias("columns"),
        F.date_format("lo", "yyyy-MM-dd").alias("min_date"),
        F.date_format("hi", "yyyy-MM-dd").alias("max_date"),
        F.col("digest").alias("sha256"),
    )


def manifest_upsert(manifest_path: str, entries: DataFrame) -> None:
    """Replace the manifest entries of the days in ``entries`` and keep every other day."""
    replace_parquet(entries.select(*MANIFEST_COLUMNS), manifest_path, partition_by=["snapshot_date"], dynamic=True)


@dataclass
class SnapshotStore:
    """A landing folder: ``<root>/data`` holds the snapshots, ``<root>/manifest`` their entries."""

    root: str

    @property
    def data_path(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    @property
    def manifest_path(self) -> str:
        return f"{self.root.rstrip('/')}/manifest"

    def partition_path(self, snapshot_date: str) -> str:
        return f"{self.data_path}/{SNAPSHOT_COLUMN}={snapshot_date}"

    def manifest(self, spark: SparkSession) -> DataFrame:
        return manifest_current(read_manifest(spark, self.manifest_path))

    def latest(self, spark: SparkSession) -> DataFrame:
        return latest_snapshot(spark, self.data_path)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds files of a write that came to its end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return "_temporary" not in names and any(not n.startswith(("_", ".")) for n in names)


def was_finished(spark: SparkSession, folder: str) -> bool:
    """Whether a table's first write came to its end, also if a later append did not."""
    return path_exists(spark, f"{folder}/_SUCCESS") or has_data(spark, folder)


def needs_landing(current: DataFrame, snapshot_date: str, origin: str, force: bool) -> bool:
    """Land when forced, when the day has no entry, or when a live origin replaces a sample."""
    if force:
        return True
    row = current.where(F.col("snapshot_date") == F.lit(snapshot_date)).select("origin").first()
    if row is None:
        return True
    return row["origin"].startswith(SAMPLE_PREFIX) and not origin.startswith(SAMPLE_PREFIX)


def land_snapshot(
    spark: SparkSession,
    source: DataFrame,
    store: SnapshotStore,
    snapshot_date: str,
    origin: str,
    force: bool = False,
    fetched_at: _dt.datetime | None = None,
) -> bool:
    """Land ``source`` as the full copy for ``snapshot_date``; return whether it was landed.

    A finished same-day landing, one with both an entry and all its data, is skipped unless forced or replaced by a live
    origin. An empty source is refused with :class:`EmptySourceError` before anything
    is written. From before the data changes until it is all there, the day has no entry.
    """
    _dt.date.fromisoformat(snapshot_date)
    if has_data(spark, store.partition_path(snapshot_date)) and not needs_landing(
        store.manifest(spark), snapshot_date, origin, force
    ):
        return False
    if source.isEmpty():
        raise EmptySourceError(f"refusing to land an empty source as {snapshot_date}")
    fetched_at = fetched_at or _dt.datetime.now(_dt.timezone.utc)
    ensure_replaceable(spark, store.data_path)
    mark(spark, store.data_path)  # claim the store first, so a stop mid-write leaves it re-landable
    open_entry = [(snapshot_date, *[None] * (len(MANIFEST_COLUMNS) - 1))]
    manifest_upsert(store.manifest_path, spark.createDataFrame(open_entry, MANIFEST_SCHEMA))
    source.write.mode("overwrite").parquet(store.partition_path(snapshot_date))
    landed = spark.read.parquet(store.partition_path(snapshot_date))
    entry = manifest_entry(spark, landed, snapshot_date, origin, fetched_at)
    manifest_upsert(store.manifest_path, entry)
    return True


def snapshot_revisions(staged: DataFrame, days: DataFrame) -> DataFrame:
    """Observations added or removed between consecutive snapshots.

    ``staged`` holds ``(snapshot_date, series, obs_date, value)`` and ``days`` every
    landed ``snapshot_date``, also of a snapshot without observations. Every row is sent
    to its own snapshot's pair (as the later side) and to the next snapshot's pair
    (as the earlier side); one aggregation then keeps rows seen on one side only.
    The list of snapshot days is small, so it is broadcast.
    """
    days = days.select(SNAPSHOT_COLUMN).distinct()
    order = Window.orderBy(SNAPSHOT_COLUMN)
    pairs = days.select(
        SNAPSHOT_COLUMN,
        F.lag(SNAPSHOT_COLUMN).over(order).alias("prev_snapshot_date"),
        F.lead(SNAPSHOT_COLUMN).over(order).alias("next_snapshot_date"),
    )
    tagged = staged.join(F.broadcast(pairs), SNAPSHOT_COLUMN)
    later = tagged.where(F.col("prev_snapshot_date").isNotNull()).select(
        F.col(SNAPSHOT_COLUMN).alias("pair"), "prev_snapshot_date", "series", "obs_date", "value", F.lit(1).alias("side")
    )
    earlier = tagged.where(F.col("next_snapshot_date").isNotNull()).select(
        F.col("next_snapshot_date").alias("pair"),
        F.col(SNAPSHOT_COLUMN).alias("prev_snapshot_date"),
        "series",
        "obs_date",
        "value",
        F.lit(2).alias("side"),
    )
    sides = later.unionByName(earlier).groupBy("pair", "prev_snapshot_date", "series", "obs_date", "value").agg(
        F.bit_or("side").alias("sides")
    )
    return sides.where(F.col("sides") != 3).select(
        F.col("pair").alias("snapshot_date"),
        "prev_snapshot_date",
        "series",
        "obs_date",
        "value",
        F.when(F.col("sides") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change_kind"),
    )


def compact_manifest(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Store the current form of a manifest log at ``path``, rewriting only days whose entry changed.

    Entries already stored unchanged are left alone; new or replaced days are
    written with dynamic partition overwrite. Returns the stored entries of the log's days.
    """
    current = manifest_current(log)
    if path_exists(spark, path):
        changed = current.subtract(read_manifest(spark, path)).checkpoint()
    else:
        changed = current
    manifest_upsert(path, changed)
    return read_manifest(spark, path).join(current.select("snapshot_date"), "snapshot_date", "left_semi")

