"""Reading sources and writing model tables.

Tables are replaced in full on every run, but only tables this library wrote:
each written folder gets a marker file beside it, set before the first write, so
a run that was stopped midway can simply be repeated. A folder without one is never
overwritten. A path that holds someone else's data raises
:class:`ForeignPathError` instead of being deleted.
"""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_pricetrail_table"


class ForeignPathError(FileExistsError):
    """Raised when a write would replace a folder this library did not create."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marker(spark: SparkSession, folder):
    """The marker's path: a hidden file in the parent folder, which replacing the table leaves alone."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.getParent(), f"{MARKER}.{folder.getName()}")


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Allow replacing ``path`` only if it is absent, empty, or marked as written by this library."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return
    if fs.getFileStatus(p).isDirectory():
        if len(fs.listStatus(p)) == 0:
            return
        inside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, MARKER)
        if fs.exists(_marker(spark, p)) or fs.exists(inside):
            return
    raise ForeignPathError(f"refusing to replace {path}: it was not written by pricetrail")


def mark(spark: SparkSession, path: str) -> None:
    """Record that the folder at ``path`` belongs to this library; it need not exist yet."""
    fs, p = _fs(spark, path)
    marker = _marker(spark, p)
    if not fs.exists(marker):
        fs.create(marker, True).close()


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide Parquet source with whatever columns it has."""
    return spark.read.parquet(path)


#: Source bytes and source rows for each partition: less than a million observations.
PARTITION_BYTES, PARTITION_ROWS = 4 << 20, 300_000


def partitions_for(df: DataFrame, rows: int | None = None) -> int:
    """Over how many partitions to deal the rows of a source; at least one per core.

    The number follows the size of the files that ``df`` reads or, if given, its number of ``rows``.
    """
    spark = df.sparkSession
    if rows is None:
        files = [_fs(spark, file) for file in df.inputFiles()]
        wanted = sum(fs.getFileStatus(path).getLen() for fs, path in files) / PARTITION_BYTES
    else:
        wanted = rows / PARTITION_ROWS
    return max(spark.sparkContext.defaultParallelism, math.ceil(wanted))


def replace_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, replacing a table this library wrote there before.

    With ``dynamic``, only the partitions present in ``df`` are replaced.
    """
    spark = df.sparkSession
    ensure_replaceable(spark, path)
    mark(spark, path)
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` in full and return it read back.

    Reading the written table back cuts the lineage, so later models start from
    the stored rows instead of recomputing them.
    """
    replace_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_keyed_table(df: DataFrame, path: str, key: list[str], buckets: int) -> DataFrame:
    """Like :func:`write_table`, with the rows stored by a hash of ``key`` in as many ``buckets``.

    Windows and aggregations by ``key`` over the returned rows need no shuffle. Spark keeps that layout in its
    catalog only, so the table is entered there for as long as it takes to read it back; the files stay.
    """
    spark = df.sparkSession
    ensure_replaceable(spark, path)
    mark(spark, path)
    name = f"pricetrail_{uuid4().hex}"
    df.repartition(buckets, *key).write.mode("overwrite").format("parquet").bucketBy(buckets, *key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


BUCKET = "_bucket"


def with_bucket(df: DataFrame, key: list[str], buckets: int) -> DataFrame:
    """``df`` with the number of the bucket that each row's ``key`` falls into."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def finish_upsert(spark: SparkSession, path: str) -> None:
    """Bring the table at ``path`` to the end of its last upsert, in case that was stopped."""
    if _exists(spark, f"{path}.next/_SUCCESS"):
        replace_parquet(spark.read.parquet(f"{path}.next"), path, partition_by=[BUCKET], dynamic=True)


def upsert(changed: DataFrame, path: str, key: list[str]) -> None:
    """Replace the rows whose ``key`` is in ``changed`` in the bucketed table at ``path``, and add new ones.

    Only the buckets of changed rows are read and rewritten. Their new content is first written in full beside
    the table. If the run is stopped while it goes into the table, :func:`finish_upsert` repeats that step, so
    call it before the first upsert of a run; before that step the table is as it was.
    """
    spark = changed.sparkSession
    ensure_replaceable(spark, path)
    if changed.isEmpty():
        return
    if _exists(spark, path):
        current = spark.read.parquet(path)
        touched = current.join(F.broadcast(changed.select(BUCKET).distinct()), BUCKET, "left_semi")
        changed = touched.join(changed.select(*key).distinct(), key, "left_anti").unionByName(changed.select(*current.columns))
    replace_parquet(changed.hint("rebalance", BUCKET), f"{path}.next", partition_by=[BUCKET])  # few files each
    finish_upsert(spark, path)


def append_new(rows: DataFrame, path: str, partition: str) -> list:
    """Append the distinct rows that the table at ``path`` does not hold yet, and return the partitions looked at.

    Only partitions with a value of ``rows`` are read, and none is rewritten. Repeating a stopped call adds what is
    still missing. Use a partition column with few values, such as a month.
    """
    spark = rows.sparkSession
    ensure_replaceable(spark, path)
    mark(spark, path)
    distinct = rows.distinct().persist()
    values = [r[0] for r in distinct.select(partition).distinct().collect()]
    new = distinct
    if _exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).where(F.col(partition).isin(values))
        new = distinct.subtract(held.select(*rows.columns))
    new.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)  # few files each
    distinct.unpersist()
    return values


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"
