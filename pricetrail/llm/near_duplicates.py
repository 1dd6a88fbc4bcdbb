"""Groups of near duplicates: candidates from an LSH forest, confirmed on full shingle sets.

Every text has a MinHash signature. Each tree of the forest sorts all documents by another stretch of
it, so texts with much in common come to stand side by side. Where few documents share a first value,
all of them are compared; in crowded regions deeper values count. There the candidates are each text's best
neighbours within REACH places and the region's most typical text, which finds the original of many copies.
Sorting deals out crowded regions over many tasks.

Neighbours alone can leave links of crowded regions unseen. An exact join finds the rest: two sets that share
enough must meet in their rarest shingles, so only texts that do, and are not in one group yet, are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.bitmaps import bitmap, may_hold, rows_among
from pricetrail.llm.components import connected_components
from pricetrail.llm.groups import join_groups
from pricetrail.llm.storage import stored
from pricetrail.llm.words import grouped, mix64, per_doc, split_words, text_chunks, window_hashes

SHINGLE = 5
TREES, DEPTH = 8, 8
REACH = 16
#: Share of equal signature values from which a pair is confirmed: five deviations below a similarity of 0.75.
LEAST_ALIKE = 0.5
MIN_PERCENT = 75
#: Counters of how many texts hold a shingle; shingles may share one, which changes their order only.
COUNTERS = 1 << 22
#: Bytes of text whose shingle sets are made at once; this takes about a hundred times as much memory.
SET_BYTES = 512 << 10

_RNG = np.random.default_rng(11)
_MASKS = _RNG.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64)
_FACTORS = _RNG.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.

    With fewer than SHINGLE words the whole sequence is the one shingle; without words there is none.
    """
    words = split_words(texts, lower=True)
    hashes, doc, n = words.hashes(), words.doc, len(texts)
    at, keys = window_hashes(words, hashes, SHINGLE)
    place = (np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))).astype(np.uint64)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = per_doc(words.first, mix64(hashes + mix64(place + np.uint64(1))).view(np.int64)).view(np.uint64)
    owner, keys = np.append(doc[at], short), np.append(keys, mix64(whole[short]))
    order, begins = grouped(owner, keys, n)
    pick = order[begins]
    return keys[pick], np.searchsorted(owner[pick], np.arange(n + 1))


def signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text TREES * DEPTH values of 32 bits: the least of its shingles under as many orders."""
    full = np.diff(first) > 0
    out = np.zeros((len(full), len(_MASKS)), np.uint32)
    if full.any():
        for k, (mask, factor) in enumerate(zip(_MASKS, _FACTORS, strict=True)):
            out[full, k] = np.minimum.reduceat((keys ^ mask) * factor, first[:-1][full]) >> np.uint64(32)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def sketch(docs: DataFrame) -> DataFrame:
    """Per document: number of distinct shingles, a 128-bit key of their set, and the signature.

    `tree_keys` holds all values, largest byte first, so that byte order is number order; `marks` holds
    the last byte of each, enough to compare two texts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, limit=SET_BYTES):
                keys, first = shingle_sets(part.column("text"))
                values = signatures(keys, first)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array(np.diff(first), pa.int64()),
                        "key1": per_doc(first, mix64(keys).view(np.int64)),
                        "key2": per_doc(first, mix64(keys ^ _MASKS[0]).view(np.int64)),
                        "tree_keys": _binary(values.astype(">u4").view(np.uint8).reshape(len(values), 4 * len(_MASKS))),
                        "marks": _binary(values.astype(np.uint8)),
                    }
                )

    schema = "doc_id long, n_shingles long, key1 long, key2 long, tree_keys binary, marks binary"
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    column = column.cast(pa.binary(width))
    return np.frombuffer(column.buffers()[1], np.uint8)[column.offset * width :].reshape(-1, width)[: len(column)]


def region_pairs(tree: np.ndarray, keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs, as places in the sorted rows of a piece of the forest."""
    n = len(tree)
    alike = lambda a, b: (marks[a] == marks[b]).mean(axis=1) >= LEAST_ALIKE if len(a) else np.zeros(0, bool)
    new = np.append(True, tree[1:] != tree[:-1])
    found_a, found_b, crowd = [], [], None
    for depth in range(DEPTH):
        new = new | np.append(True, keys[1:, depth] != keys[:-1, depth])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, n))
        if depth == 0:
            region, crowd = np.cumsum(new), np.repeat(size > REACH + 1, size)
        for begin, length in zip(first[size > REACH + 1], size[size > REACH + 1], strict=True):
            rows = marks[begin : begin + length]
            table = np.bincount((rows + np.arange(rows.shape[1]) * 256).ravel(), minlength=256 * rows.shape[1])
            typical = begin + (rows == table.reshape(-1, 256).argmax(axis=1)).sum(axis=1).argmax()
            others = np.delete(np.arange(begin, begin + length), typical - begin)
            others = others[alike(others, np.full(len(others), typical))]
            found_a.append(others)
            found_b.append(np.full(len(others), typical))
    near_a, near_b, score = [], [], []
    for step in range(1, min(REACH, n - 1) + 1):
        a = np.flatnonzero(region[step:] == region[:-step])
        same = (marks[a] == marks[a + step]).mean(axis=1) if len(a) else np.zeros(0)
        a, same = a[same >= LEAST_ALIKE], same[same >= LEAST_ALIKE]
        near_a.append(a), near_b.append(a + step), score.append(same)
    if near_a:
        a, b, same = map(np.concatenate, (near_a, near_b, score))
        best = np.zeros(n)
        np.maximum.at(best, a, same)
        np.maximum.at(best, b, same)
        keep = ~crowd[a] | (same >= best[a]) | (same >= best[b])
        found_a.append(a[keep]), found_b.append(b[keep])
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of documents that stand close in some tree."""
    rows = sketches.select("doc_id", "marks", "tree_keys", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = rows.select("tree", F.expr(f"substring(tree_keys, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("key"), "doc_id", "marks")
    order = ["tree", "key", "doc_id"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            batch = batch if tail is None else pa.concat_batches([tail, batch])
            tail = batch.slice(max(0, batch.num_rows - REACH))
            keys = np.ascontiguousarray(_matrix(batch.column("key"), 4 * DEPTH)).view(">u4")
            a, b = region_pairs(batch.column("tree").to_numpy(), keys, _matrix(batch.column("marks"), TREES * DEPTH))
            ids = batch.column("doc_id").to_numpy()
            pairs = np.unique(np.stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])], axis=1), axis=0)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan, "a long, b long")
    return found.distinct()


def crowded_texts(sketches: DataFrame) -> DataFrame:
    """The doc_id of every text in a region of the forest where not all texts are compared."""
    trees = sketches.select("doc_id", "tree_keys", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    places = trees.select("doc_id", F.xxhash64("tree", F.expr(f"substring(tree_keys, tree * {4 * DEPTH} + 1, 4)")).alias("region"))
    crowded = places.groupBy("region").count().where(F.col("count") > REACH + 1).select("region")
    return rows_among(places, bitmap(crowded), "region").select("doc_id").distinct()


def _chosen_sets(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids and shingle sets of the documents whose id may be in the bitmap."""
    for batch in batches:
        batch = batch.filter(pa.array(may_hold(bits, batch.column("doc_id").to_numpy())))
        for part in text_chunks(batch, limit=SET_BYTES):
            yield part.column("doc_id"), *shingle_sets(part.column("text"))


def shingle_ranks(docs: DataFrame, bits: np.ndarray) -> np.ndarray:
    """For each counter how common its shingles are among the chosen documents; 0 if one holds them at most."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, np.int64)
        for _, keys, _ in _chosen_sets(batches, bits):
            np.add.at(held, (keys % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"counter": pa.array(used, pa.int32()), "held": held[used]})

    rows = docs.select("doc_id", "text").mapInArrow(fold, "counter int, held long").groupBy("counter").agg(F.sum("held").alias("held"))
    rank = F.least(F.ceil(4 * F.log2("held")), F.lit(127)).cast("byte").alias("rank")
    rows = rows.where("held > 1").select("counter", rank).toArrow()
    out = np.zeros(COUNTERS, np.uint8)
    out[rows["counter"].to_numpy()] = rows["rank"].to_numpy()
    return out


def rarest_shingles(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Of each chosen document the rarest shingles, rarest first, one of which any partner must hold.

    A partner shares MIN_PERCENT of the larger set or more, so it can't miss all of that many and one more.
    """
    ranks = shingle_ranks(docs, bits)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, first in _chosen_sets(batches, bits):
            size = np.diff(first)
            owner, rank = np.repeat(np.arange(len(size)), size), ranks[(keys % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((keys, rank, owner))
            place = np.arange(len(keys)) - np.repeat(first[:-1], size)
            keep = place <= (size - -(-MIN_PERCENT * size // 100))[owner]
            begins = pa.array(np.searchsorted(owner[keep], np.arange(len(size) + 1)), pa.int32())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": ids,
                    "size": pa.array(size, pa.int64()),
                    "shingles": pa.ListArray.from_arrays(begins, pa.array(keys[order][keep].view(np.int64))),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(pick, "doc_id long, size long, shingles array<long>")


def shingles_between_groups(rare: DataFrame) -> DataFrame:
    """One row (doc_id, size, component, shingle, place) for each of the texts' `shingles` that several components hold.

    They are counted exactly: most texts' shingles are their own, however many texts there are. A few others may come too.
    """
    held = rare.select("doc_id", "size", "component", F.posexplode("shingles").alias("place", "shingle"))
    ends = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    met = rows_among(held, bitmap(ends.where("low < high").select("shingle")), "shingle")
    return met.select("doc_id", "size", "component", "shingle", "place")


def remaining_pairs(docs: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of `texts` (doc_id) that may be alike and are not in one of `groups` (node, component) yet.

    Of two texts the one with the smaller set needs fewer of its rarest shingles, as it shares a larger part of
    them. Texts first meet the other groups that hold a shingle, then those groups' texts, so a large group's texts
    never meet each other.
    """
    texts = stored(texts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"), "crowded")
    rare = rarest_shingles(docs, bitmap(texts.select("doc_id"))).join(texts, "doc_id")
    rare = stored(rare.withColumn("component", F.coalesce("component", "doc_id")), "rarest")
    held = stored(shingles_between_groups(rare), "held")
    large = held.toDF("a", "size_a", "group_a", "shingle", "place_a")
    small = held.toDF("b", "size_b", "group_b", "shingle", "place_b")
    small = small.where(f"(size_b - place_b) * {100 + MIN_PERCENT} >= {2 * MIN_PERCENT} * size_b")
    met = large.join(small.select("shingle", "group_b").distinct(), "shingle").where("group_a <> group_b")
    met = met.join(small, ["shingle", "group_b"]).where("size_b < size_a or (size_b = size_a and b < a)")
    # Behind the first shingle that both hold, enough others must be left.
    met = met.where(f"least(size_a - place_a, size_b - place_b) * {100 + MIN_PERCENT} >= {MIN_PERCENT} * (size_a + size_b)")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets share MIN_PERCENT of their union or more."""

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    bits = bitmap(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, first in _chosen_sets(batches, bits):
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "shingles": lists})

    found = docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")
    found = stored(found.join(wanted, "doc_id", "left_semi"), "shingles")
    side = lambda name: found.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    return both.where(f"100 * common >= {MIN_PERCENT} * (size(set_a) + size(set_b) - common)").select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of every document (doc_id, text), and whether it is the one to keep.

    Documents with equal shingle sets are one text. Different texts are linked when their sets share 75%
    of their union; a group is all that links connect, named by its smallest doc_id, which is kept.
    Texts without words have no shingles and stay alone. Returns doc_id, n_shingles, component_id, kept,
    one row for each of `docs`, also where a row comes twice.
    """
    sketches = stored(sketch(docs), "sketches")
    same = ["key1", "key2", "n_shingles"]
    classes = stored(sketches.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")), "classes")
    first_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).alias("first_id")
    members = stored(join_groups(sketches.select("doc_id", *same), classes, same).select("doc_id", "n_shingles", first_id), "members")
    texts = sketches.join(members.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    links = stored(confirmed(docs, stored(candidate_pairs(texts), "pairs")), "links")
    groups = stored(connected_components(links), "components")
    others = stored(remaining_pairs(docs, crowded_texts(texts), groups), "others")
    if not others.isEmpty():
        groups = connected_components(links.union(confirmed(docs, others)))
    groups = groups.withColumnRenamed("node", "first_id")
    group = F.coalesce("component", "first_id", "doc_id")
    return members.join(groups, "first_id", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), (F.col("doc_id") == group).alias("kept")
    )
