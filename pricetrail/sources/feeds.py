"""Sinks for report and dashboard datasets, and read-only SQL over built model tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.sources.tables import ensure_replaceable, mark


class ReadOnlyQueryError(ValueError):
    """Raised when ad hoc SQL is not a single read-only query."""


#: The parts that a parsed SELECT or WITH query can consist of. Anything else writes, runs or sets something.
QUERY_PARTS = frozenset(
    "Aggregate CTERelationDef CTERelationRef Deduplicate Distinct Except Filter Generate GlobalLimit Intersect Join "
    "LateralJoin LocalLimit LocalRelation Offset OneRowRelation Pivot Project Range Repartition RepartitionByExpression "
    "Sample Sort SubqueryAlias Tail Union UnresolvedHaving UnresolvedHint UnresolvedInlineTable UnresolvedOrdinal UnresolvedPivot "
    "UnresolvedRelation UnresolvedSubqueryColumnAliases UnresolvedTVFAliases UnresolvedTableValuedFunction UnresolvedTranspose "
    "UnresolvedUnpivot UnresolvedWith Unpivot Values Window WithWindowDefinition".split()
)
#: What reflect and java_method become; they call any Java code.
CALLS_CODE = "CallMethodViaReflection"


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _only_reads(plan) -> bool:
    """Whether a parsed statement is a query in all its parts."""
    return plan.getClass().getSimpleName() in QUERY_PARTS and all(map(_only_reads, _items(plan.children())))


def _calls_code(node, is_plan: bool = True) -> bool:
    """Whether a resolved plan or expression calls Java code by name, in a subquery too."""
    kinds = {node.getClass().getSimpleName(), node.getClass().getSuperclass().getSimpleName()}
    if CALLS_CODE in kinds:
        return True
    inner = [(child, is_plan) for child in _items(node.children())]
    if is_plan:
        inner += [(expression, False) for expression in _items(node.expressions())]
        inner += [(child, True) for child in _items(node.innerChildren())]
    elif kinds & {"SubqueryExpression", "PlanExpression"}:
        inner.append((node.plan(), True))
    return any(_calls_code(*each) for each in inner)


def export_feeds(sections: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each section as JSON lines under ``out_dir/<section>``, with ISO dates and explicit nulls.

    Returns ``(section, rows, path)`` per section, counted from the written files.
    """
    spark = None
    written = []
    for name, df in sections.items():
        spark = df.sparkSession
        path = f"{out_dir.rstrip('/')}/{name}"
        ensure_replaceable(spark, path)
        mark(spark, path)
        (
            df.write.mode("overwrite")
            .option("ignoreNullFields", "false")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssXXX")
            .json(path)
        )
        written.append((name, spark.read.text(path).count(), path))
    if spark is None:
        raise ValueError("no sections to export")
    return spark.createDataFrame(written, "section string, rows bigint, path string")


def as_records(sections: Mapping[str, DataFrame]) -> DataFrame:
    """All sections as one long table ``(section, record)``, each record a JSON object with explicit nulls."""
    out = None
    for name, df in sections.items():
        rec = df.select(
            F.lit(name).alias("section"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("record"),
        )
        out = rec if out is None else out.unionByName(rec)
    if out is None:
        raise ValueError("no sections")
    return out


def query_models(spark: SparkSession, tables: Mapping[str, str], sql: str) -> DataFrame:
    """Run one read-only SQL query over Parquet model tables registered as temporary views.

    ``tables`` maps view names to table paths. Spark runs commands as soon as it reads them, so a statement is
    parsed first and refused with :class:`ReadOnlyQueryError` unless every part of it is known to only read.
    Functions that call Java code by name are refused too, before anything runs.
    """
    text = sql.strip().rstrip(";").strip()
    if not _only_reads(spark._jsparkSession.sessionState().sqlParser().parsePlan(text)):
        raise ReadOnlyQueryError("only a single SELECT or WITH query is allowed")
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    result = spark.sql(text)
    if _calls_code(result._jdf.queryExecution().analyzed()):
        raise ReadOnlyQueryError("functions that call Java code are not allowed")
    return result
