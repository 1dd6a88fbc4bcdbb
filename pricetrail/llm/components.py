"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import stored


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Ties each node's larger neighbours (`upward`), or it and its smaller ones, to the smallest of all."""
    ends = links.union(links.select("b", "a")).toDF("a", "b") if upward else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ends.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    tied = ends.join(least, "a")
    if upward:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
    return tied.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node that it can reach.

    Alternates the two star steps until nothing changes; the number of turns grows with the logarithm
    of a component's size. No node's neighbours are ever gathered in one place.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        links = stored(_star(_star(links, upward=True), upward=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(links.select("b", "b")).distinct()
        seen = now
