"""Exact search for the largest inner products by distances to pivots.

One further coordinate gives all vectors the same length, and a query's inner products then fall as
distances rise. Every vector is kept under its nearest pivot, in a ring by its distance to it. A query
first reads the nearest rings until it has enough vectors, then only those further rings that by the
triangle inequality could hold something as good as its worst match so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.storage import stored

SCALE = 256
PIVOTS, RINGS = 16, 8
#: Vectors from which pivots and rings are chosen; all vectors are indexed.
SAMPLE_VECTORS = 4000
BLOCK_ROWS = 4096


def coded(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): the components times SCALE, rounded down. Vectors with a null, NaN or infinity drop out."""
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(whole).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("code"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The codes as rows of `width` numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy()
    return out


@dataclass(frozen=True)
class Rings:
    """Pivots with one more coordinate, and the distances at which each pivot's rings end."""

    width: int
    square: float
    pivots: np.ndarray
    ends: np.ndarray

    def raised(self, codes: np.ndarray) -> np.ndarray:
        last = np.sqrt(np.maximum(self.square - (codes.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([codes, last])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def place(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ring and distance to its pivot of each vector."""
        far = self.distances(self.raised(codes))
        pivot = far.argmin(axis=1)
        far = far[np.arange(len(far)), pivot]
        return pivot * RINGS + (far[:, None] > self.ends[pivot]).sum(axis=1), far


def choose_rings(codes: DataFrame) -> Rings:
    facts = codes.agg(F.count("*"), F.max(F.size("code")), F.max(F.aggregate("code", F.lit(0).cast("double"), lambda s, x: s + x * x))).first()
    count, width, square = facts[0], facts[1] or 1, facts[2] or 0.0
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < F.lit(1_000_003 * SAMPLE_VECTORS / max(count, 1))
    rows = [r.code for r in sorted(codes.where(share).collect())] or [[0]]
    sample = np.array([r + [0] * (width - len(r)) for r in rows])
    start = Rings(width, square, np.zeros((0, width + 1)), np.zeros((0, RINGS - 1)))
    points = start.raised(sample)
    chosen, far = [0], np.full(len(points), np.inf)
    while len(chosen) < min(PIVOTS, len(points)):
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(far.argmax()))
    rings = Rings(width, square, points[chosen], np.zeros((len(chosen), RINGS - 1)))
    far = rings.distances(points)
    own = far.argmin(axis=1)
    cuts = np.linspace(0, 1, RINGS + 1)[1:-1]
    return Rings(width, square, rings.pivots, np.stack([np.quantile(far[own == p, p], cuts) if (own == p).any() else cuts * 0 for p in range(len(chosen))]))


def _best(part: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner products for each query among `vectors` (vec_id, embedding).

    Queries are the rows that `is_query` picks; all other rows, queries too, are candidates. Returns
    query_id, rank from 1, vec_id and score; equal scores are ranked by vec_id.
    """
    codes = stored(coded(vectors), "codes")
    rings = choose_rings(codes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ring, far = rings.place(_matrix(batch.column("code"), rings.width))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "code": batch.column("code"), "ring": ring, "far": far})

    indexed = stored(codes.mapInArrow(index, "vec_id long, code array<long>, ring long, far double"), "indexed")
    held = indexed.groupBy("ring").agg(F.count("*").alias("n"), F.min("far").alias("low"), F.max("far").alias("high")).orderBy("ring").collect()
    ring, n, low, high = (np.array([r[c] for r in held]) for c in ("ring", "n", "low", "high"))
    blocks = -(-n // BLOCK_ROWS) if len(held) else n
    queries = codes.where(is_query).withColumnRenamed("vec_id", "query_id")
    groups = queries.count() // BLOCK_ROWS + 1
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rings and their blocks to read: the nearest without a worst match, else the others within reach."""
        for batch in batches:
            for a in range(0, batch.num_rows, 512):
                some = batch.slice(a, 512)
                codes_ = _matrix(some.column("code"), rings.width).astype(float)
                far = rings.distances(np.column_stack([codes_, np.zeros(len(codes_))]))[:, ring // RINGS]
                gap = np.maximum(np.maximum(far - high, low - far), 0)
                order = gap.argsort(axis=1, kind="stable")
                before = np.cumsum(n[order], axis=1) - n[order]
                first = np.empty(gap.shape, bool)
                np.put_along_axis(first, order, before < k + 1, axis=1)
                if "worst" in some.schema.names:
                    worst = some.column("worst").to_numpy(zero_copy_only=False).astype(float)
                    reach = np.sqrt(np.maximum((codes_**2).sum(axis=1) + rings.square - 2 * worst, 0)) * (1 + 1e-9) + 1e-6
                    first = ~first & ((gap <= reach[:, None]) | np.isnan(reach)[:, None])
                row, col = np.nonzero(first)
                again = blocks[col]
                row, col, block = np.repeat(row, again), np.repeat(col, again), np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
                taken = some.take(pa.array(row))
                yield pa.RecordBatch.from_pydict({c: taken.column(c) for c in ("query_id", "code", "part")} | {"ring": ring[col], "block": block})

    wanted = "query_id long, code array<long>, part long, ring long, block long"
    by_ring = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(ring, blocks, strict=True) for x in pair]), F.col("ring").cast("int")) if held else F.lit(1)
    dealt = indexed.select("vec_id", "code", "ring", F.pmod(F.xxhash64("vec_id"), by_ring).alias("block"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        ids, asked = right.column("vec_id").to_numpy(), left.column("query_id").to_numpy()
        if not len(ids) or not len(asked):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        a, b = _matrix(left.column("code"), rings.width), _matrix(right.column("code"), rings.width)
        exact = rings.square < 2**52  # sums of that size are whole in doubles
        found = []
        for i in range(0, len(a), 1024):
            part = a[i : i + 1024]
            scores = part.astype(float) @ b.T.astype(float) if exact else part @ b.T
            least = -np.inf if exact else np.iinfo(np.int64).min
            scores[asked[i : i + 1024, None] == ids] = least
            rows = np.arange(len(part))
            for _ in range(min(k, len(ids))):
                best = scores.argmax(axis=1)
                value = scores[rows, best]
                good = value > least
                found.append((asked[i : i + 1024][good], ids[best[good]], value[good].astype(np.int64)))
                scores[rows, best] = least
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    def read(asking: DataFrame) -> DataFrame:
        asked = stored(asking.mapInArrow(ask, wanted), "asked")
        needed = asked.select("part", "ring", "block").distinct()
        keys = ["part", "ring", "block"]
        rows = dealt.join(needed, ["ring", "block"]).select("vec_id", "code", *(F.col(c).alias(f"_{c}") for c in keys))
        return asked.groupBy(*keys).cogroup(rows.groupBy(*(f"_{c}" for c in keys))).applyInArrow(score, "query_id long, vec_id long, score long")

    near = stored(_best(read(queries), k), "near")
    worst = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("worst"))
    rest = read(queries.join(worst, "query_id", "left"))
    result = _best(near.select("query_id", "vec_id", "score").union(rest), k)
    return result.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
