"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of BLOCK_WORDS. A source's target decides
how many slots of the mix it fills. Each slot falls to a random output shard, which gives every shard
multinomial counts of the sources. A source's slots take its blocks through a pseudorandom permutation
of their numbers, a new one for each pass, so no block comes a second time before all came once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.numbering import running_total
from pricetrail.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
_TURNS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """(source_key, source_size, target) from documents' (source_key, size).

    The sources in order weigh as `weights` say, over and over, and share the total size. No target
    exceeds MOST_PASSES times its source; the excess goes to the others by weight. Filling the sources
    with the least room for their weight first finds that level in one pass over the sources.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("source_key"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_PASSES)
    everyone = Window.partitionBy()
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    rows = rows.withColumn("rest", F.sum("source_size").over(everyone) - F.sum("most").over(by_room) + F.col("most"))
    rows = rows.withColumn("others", F.sum("weight").over(everyone) - F.sum("weight").over(by_room) + F.col("weight"))
    rows = rows.withColumn("level", F.when(F.col("most") > F.col("weight") * F.col("rest") / F.col("others"), F.col("rest") / F.col("others")))
    rows = rows.withColumn("level", F.max("level").over(everyone))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("most")))
    return rows.select("source_key", "source_size", target.alias("target"))


def permuted(number: Column, count: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to count - 1, another for each seed.

    In each turn a number and its mirror image change places or not, as a hash of the pair says.
    """

    def turn(x: Column, k: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*seed, k), count) - x, count)
        return F.when(F.pmod(F.xxhash64(*seed, k, F.greatest(x, mirror)), F.lit(2)) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), number, turn)


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """Documents with what the mix takes of them, and the mix itself.

    The first has doc_id, source, size (words), source_size, target and taken (words, repeats counted)
    for every row of `docs` (doc_id, text, source); null texts have no words and a null source is a
    source of its own. Rows that come twice count as two documents. The second has shard, slot, source and block, one row for each slot.
    """
    key = F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b"))
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", key.alias("source_key"), words.alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    spans = running_total(sizes, ["source_key"], ["doc_id", "size"], "start", F.col("size")).join(targets, "source_key")
    spans = stored(spans, "streams")

    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    blocks = spans.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)))
    begin, end = F.col("block") * BLOCK_WORDS, (F.col("block") + 1) * BLOCK_WORDS
    inside = F.least(end, F.col("start") + F.col("size")) - F.greatest(begin, F.col("start"))
    parts = blocks.select("doc_id", "size", "start", "source_key", "block", inside.alias("words"))

    count = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.round(F.col("target") * count / F.col("source_size")).cast("long")
    firsts = blocks.where(F.col("start") <= begin).withColumns({"count": count, "slots": slots, "round": F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)))})
    slot = F.col("round") * F.col("count") + permuted(F.col("block"), F.col("count"), F.col("source_key"), F.col("round"))
    drawn = firsts.where("round * count < slots").select("source_key", "source", "block", "slots", slot.alias("slot")).where("slot < slots")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("source_key", "slot"), F.lit(total // (BLOCK_WORDS * SHARD_SLOTS) + 1))
    mix = stored(drawn.select(shard.alias("shard"), "slot", "source", "source_key", "block"), "mix")

    times = mix.groupBy("source_key", "block").agg(F.count("*").alias("times"))
    taken = parts.join(times, ["source_key", "block"]).groupBy("doc_id", "size", "start", "source_key")
    taken = taken.agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    rows = spans.join(taken, ["doc_id", "size", "start", "source_key"], "left")
    result = rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return result, mix.drop("source_key")
