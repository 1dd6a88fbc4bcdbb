"""Shards of near equal size that keep equal texts together.

Balanced label propagation: linked documents, those with equal texts, start on random shards. In each
turn every group counts its weight on each shard, and its members move to the heaviest one that still
has room, as far as that shard's quota allows. Unlinked documents then fill the shards up to equal
size, large ones first, so that small ones settle the last differences.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.groups import join_groups
from pricetrail.llm.numbering import running_total
from pricetrail.llm.storage import stored

ROW_BYTES = 16
#: Turns without fewer groups that want to move, after which the shards leave them no room.
PATIENCE = 5
#: Share of an even shard that linked documents may take.
QUOTA = 0.97
#: Sizes, as shares of all filling bytes held by larger documents, at which the next filling step begins.
STEPS = (0.8, 0.97, 0.997)


def _by_shard(shards: int, values: np.ndarray, shard: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), shard + 1)


def _chance(*seed: Column | str) -> Column:
    return F.pmod(F.xxhash64(*seed), F.lit(1_000_003)) / 1_000_003


def _loads(rows: DataFrame, shards: int) -> np.ndarray:
    out = np.zeros(shards)
    for r in rows.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        out[r.shard] = r["size"]
    return out


def propagate(linked: DataFrame, shards: int, quota: float) -> DataFrame:
    """`linked` (doc_id, size, group, shard) once no group moves towards its neighbours any more."""
    columns = [c for c in linked.columns if c != "shard"]
    fewest, best_turn = float("inf"), 0
    for turn in count():
        loads = _loads(linked, shards)
        votes = linked.groupBy("group", "shard").agg(F.sum("size").alias("weight"))
        free = _by_shard(shards, np.maximum(quota - loads, 0), F.col("shard"))
        rank = F.when(free > 0, F.struct("weight", F.xxhash64("group", "shard")))
        best = votes.groupBy("group").agg(F.max_by("shard", rank).alias("to"), F.max(rank)["weight"].alias("most"), F.sum("weight").alias("whole"))
        asked = votes.join(best, "group").withColumn("moves", F.col("to").isNotNull() & (F.col("to") != F.col("shard")) & (F.col("most") >= F.col("weight")))
        asked = stored(asked, "moves")
        wanted = np.zeros(shards)
        waiting = 0
        for r in asked.where("moves").groupBy("to").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).collect():
            wanted[r.to] = r.weight
            waiting += r.n
        if waiting < fewest:
            fewest, best_turn = waiting, turn
        if not waiting or turn - best_turn == PATIENCE:
            break
        share = np.minimum(1, np.maximum(quota - loads, 0) / np.maximum(wanted, 1))
        # Members of a group move together, unless it is so large that it must be split.
        luck = F.when(F.col("whole") > quota / 10, _chance("doc_id", F.lit(turn))).otherwise(_chance("group", F.lit(turn)))
        moved = F.col("moves") & (luck < _by_shard(shards, share, F.col("to")))
        linked = linked.join(asked.select("group", "shard", "to", "whole", "moves"), ["group", "shard"])
        linked = stored(linked.select(*columns, F.when(moved, F.col("to")).otherwise(F.col("shard")).alias("shard")), "linked")
    return linked


def fill(rows: DataFrame, loads: np.ndarray) -> DataFrame:
    """`rows` with a shard each, so that all loads come out as equal as their sizes allow."""
    by_size = rows.groupBy("size").count().withColumn("bytes", F.col("size") * F.col("count"))
    total = by_size.agg(F.sum("bytes")).first()[0] or 0
    cuts = by_size.agg(F.percentile("size", F.array(*map(F.lit, reversed([1 - s for s in STEPS]))), F.col("bytes"))).first()[0]
    limits = [float("inf"), *reversed(cuts or []), -1]
    goal, done = (loads.sum() + total) / len(loads), []
    for high, low in zip(limits[:-1], limits[1:], strict=True):
        part = rows.where((F.col("size") <= high) & (F.col("size") > low)) if high > low else None
        here = part.agg(F.sum("size")).first()[0] if part is not None else None
        if not here:
            continue
        room = np.maximum(goal - loads, 0)
        ends = np.cumsum(room / max(room.sum(), 1) * here)[:-1]
        placed = running_total(part.withColumn("all", F.lit(0)), ["all"], ["doc_id", "size"], "before", F.col("size"))
        middle = F.col("before") + F.col("size") / 2
        shard = F.size(F.filter(F.array(*(F.lit(float(e)) for e in ends)), lambda e: e <= middle))
        done.append(stored(placed.withColumn("shard", shard.cast("int")).select(*rows.columns, "shard"), "filled"))
        loads = loads + _loads(done[-1], len(loads))
    out = rows.withColumn("shard", F.lit(0)).limit(0)
    for part in done:
        out = out.union(part)
    return out


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document (doc_id, text) for `shards` shards of near equal bytes.

    A document weighs its text's UTF-8 bytes and ROW_BYTES more; a null text has none. Returns doc_id,
    size, text_crc32, shard and slot, numbered from 0 in each shard. Null texts are not linked. Rows that
    come twice are two documents with equal texts and take a slot each.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    group = F.when(F.col("text").isNull(), "").otherwise(F.concat_ws("-", F.xxhash64("text"), checksum, size))
    rows = stored(docs.select("doc_id", size.cast("long").alias("size"), checksum.alias("text_crc32"), group.alias("group")), "sizes")
    groups = stored(rows.groupBy("group").agg(F.count("*").alias("group_size")), "groups")
    linked = (F.col("group_size") > 1) & (F.col("group") != "")
    rows = stored(join_groups(rows, groups, "group").withColumn("linked", linked).drop("group_size"), "links")
    even = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    linked = rows.where("linked").drop("linked").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    linked = stored(linked, "linked")
    linked = propagate(linked, shards, QUOTA * even)
    loads = _loads(linked, shards)
    # Where links alone overfill a shard, some of its documents join the filling.
    stays = _chance("doc_id", F.lit("stay")) < _by_shard(shards, np.minimum(1, QUOTA * even / np.maximum(loads, 1)), F.col("shard"))
    over = bool((loads > even).any())
    kept = stored(linked.where(stays), "linked") if over else linked
    columns = ["doc_id", "size", "text_crc32"]
    loose = rows.where("not linked").select(*columns)
    loose = loose.union(linked.where(~stays).select(*columns)) if over else loose
    placed = fill(stored(loose, "loose"), _loads(kept, shards)).union(kept.select(*columns, "shard"))
    return running_total(stored(placed, "placed"), ["shard"], ["doc_id", "size"], "slot")
