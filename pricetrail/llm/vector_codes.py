"""Vectors as short codes: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found without measuring all of them. In every dimension the entries are sorted, and
each place in that order keeps a bit mask of the entries before it. Two masks give the entries within a
radius there, and the masks of all dimensions together those that are near everywhere. No entry outside
can be nearer than the radius, so if the best one inside is within it, it is the nearest of all. Otherwise
its distance is the next radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: A component x is counted as the whole number below SCALE * x.
SCALE = 1024
#: Vectors compared at once; each can have all entries as candidates.
SLICE = 1024


class EntryMasks:
    """The entries of one codebook, with what it takes to find those near a point."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n = len(entries)
        bits = np.zeros((n, -(-n // 64)), np.uint64)
        bits[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        before = np.zeros((entries.shape[1], n + 1, bits.shape[1]), np.uint64)
        for d in range(entries.shape[1]):
            before[d, 1:] = np.bitwise_or.accumulate(bits[order[:, d]], axis=0)
        self.before = before
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        np.fill_diagonal(gaps, np.iinfo(np.int64).max)
        #: Half of the entries have a neighbour this near.
        self.radius = int(np.sqrt(np.median(gaps.min(axis=1)))) + 1 if n > 1 else 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries differ from each point by its radius at most in every dimension."""
        masks = np.full((len(points), self.before.shape[2]), ~np.uint64(0))
        for d, (values, before) in enumerate(zip(self.sorted.T, self.before, strict=True)):
            low = np.searchsorted(values, points[:, d] - radius, "left")
            high = np.searchsorted(values, points[:, d] + radius, "right")
            masks &= before[high] & ~before[low]
        return np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, : len(self.entries)]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, of equally near ones the first, and its squared distance."""
        best, found = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        open_, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(open_):
            row, entry = np.nonzero(self.within(points[open_], radius))
            distance = ((points[open_[row]] - self.entries[entry]) ** 2).sum(axis=1)
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1])[: len(row)])
            some = row[first]
            least = np.minimum.reduceat(distance * len(self.entries) + entry, first) if len(first) else first
            best[open_[some]], found[open_[some]] = np.divmod(least, len(self.entries))
            reach = np.ceil(np.sqrt(best[open_])).astype(np.int64)
            done = np.zeros(len(open_), bool)
            done[some] = reach[some] <= radius[some]
            radius = np.where(np.isin(np.arange(len(open_)), some), reach, 2 * radius)[~done]
            open_ = open_[~done]
        return found, best


def _assign(vectors: np.ndarray, masks: list[EntryMasks]) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every vector."""
    parts = vectors.reshape(len(vectors), len(masks), -1)
    found = np.zeros((2, len(vectors), len(masks)), np.int64)
    for begin in range(0, len(vectors), SLICE):
        for k, each in enumerate(masks):
            found[:, begin : begin + SLICE, k] = each.nearest(parts[begin : begin + SLICE, k])
    return found[0], found[1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has a finite number in every place, with the components as whole numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    parts = F.transform(column, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    return vectors.where(F.col(column).isNotNull() & F.forall(column, finite)).withColumn(column, parts)


def _moved(vectors: DataFrame, column: str, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(book) for book in codebooks]
        sums, count = np.zeros_like(codebooks).reshape(-1, width), np.zeros(parts * entries, np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0))
            slot = (_assign(rows, masks)[0] + np.arange(parts) * entries).ravel()
            np.add.at(sums, slot, rows.reshape(-1, width))
            count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"slot": used, "n": count[used], **{f"s{d}": sums[used, d] for d in range(width)}})

    names = ["n", *[f"s{d}" for d in range(width)]]
    sums = vectors.select(column).mapInArrow(add, ", ".join(f"{c} long" for c in ["slot", *names]))
    totals = sums.groupBy("slot").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    out = codebooks.reshape(-1, width).copy()
    out[totals["slot"].to_numpy()] = np.stack([totals[c].to_numpy() for c in names[1:]], axis=1) // totals["n"].to_numpy()[:, None]
    return out.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    Vectors that are null or hold a null or non-finite component are left out. All others must have one
    length that `parts` divides, and components below 2**18, so that distances are exact. The codebooks start
    as the parts of the vectors with the smallest keys and follow the means of their parts for `rounds`
    rounds. The table has the input's other columns, `codes` with one entry number per part, and `error`, the
    squared distance to the entries; repeated rows give repeated rows. Without vectors it is empty.
    """
    kept = stored(whole_vectors(vectors, column), "vectors")
    first = [row[0] for row in kept.orderBy(key).limit(entries).select(column).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 1).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _moved(kept, column, codebooks)
    others = [c for c in kept.columns if c != column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(book) for book in codebooks]
        for batch in batches:
            found, distance = _assign(_matrix(batch.column(column)), masks)
            codes = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel().astype(np.int32)), parts).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], codes, pa.array(distance.sum(axis=1))], names=[*others, "codes", "error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*others).schema)
    return kept.select(*others, column).mapInArrow(encode, f"{schema}, codes array<int>, error long"), codebooks
