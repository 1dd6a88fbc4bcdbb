"""Small filters that keep rows without a partner out of a shuffle.

A bitmap has BITS places however many values it stands for, so it can go to every task. It may let
through a value that was never put in, and ever more of them as values multiply, but never holds one
back, so a join after it decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.words import mix64

BITS = 1 << 26


def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = mix64(values.astype(np.int64).view(np.uint64)) % np.uint64(BITS)
    return (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))


def bitmap(values: DataFrame) -> np.ndarray:
    """The bitmap of the whole numbers in the one column of `values`."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(BITS >> 6, np.uint64)
        for batch in batches:
            np.bitwise_or.at(out, *_places(batch.column(0).to_numpy()))
        used = np.flatnonzero(out)
        yield pa.RecordBatch.from_pydict({"place": used, "bits": out[used].view(np.int64)})

    rows = values.mapInArrow(fold, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(BITS >> 6, np.uint64)
    out[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values may be in the bitmap; those that are always are."""
    place, bit = _places(values)
    return bits[place] & bit != 0


def rows_among(rows: DataFrame, bits: np.ndarray, column: str = "doc_id", inside: bool = True) -> DataFrame:
    """The rows whose `column` may be in the bitmap, or if not `inside`, all others."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits, batch.column(column).to_numpy()) == inside))

    return rows.mapInArrow(keep, rows.schema)
