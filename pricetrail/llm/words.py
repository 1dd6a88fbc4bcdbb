"""Words of whole texts, found and hashed a batch at a time with numpy.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Everything
works on the UTF-8 bytes of an Arrow string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same class for Spark SQL and Python patterns.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text handled at once; numpy needs about 40 bytes of memory per byte of text.
CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a run of documents: byte spans into `data`, and where each document's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """Each word's document, counted from 0."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; the spans are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(out):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + CHUNK_BYTES, "right")))
        lo, hi = int(start[at]), int(end[stop - 1])
        power = _powers(_BASE, hi - lo + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[lo:hi]] * power[:-1], out=total[1:])
        s, e = start[at:stop] - lo, end[at:stop] - lo
        # Raising every span to the same highest power makes equal bytes equal wherever they stand.
        out[at:stop] = (total[e] - total[s]) * power[hi - lo - s] * np.uint64(pow(_BASE, lo - hi, 2**64))
        at = stop
    return mix64(out)


def text_chunks(batch: pa.RecordBatch, column: str = "text", rows: int = 1 << 20, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most `rows` rows and `limit` bytes of text, or of one row where that is longer."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    at = 0
    while at < len(size):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
        stop = min(stop, at + rows)
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and each text's first byte with the end as last entry; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts in order; `lower` turns A-Z into a-z."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~inside[:-1]
    ends[1:-1] = inside[:-1] & ~inside[1:]
    if len(data):
        ends[-1] = inside[-1]
        edge = at[(at > 0) & (at < len(data))]
        begins[edge] = inside[edge]
        ends[edge] |= inside[edge - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends), np.searchsorted(start, at))


class Stretches:
    """Hashes of any stretches of consecutive words; `stream` picks one of two independent hashes."""

    def __init__(self, hashes: np.ndarray, stream: int = 0):
        base, n = _WINDOW_BASES[stream], len(hashes)
        self.power = _powers(base, n + 1)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(mix64(hashes ^ np.uint64(base)) * self.power[:-1], out=self.total[1:])
        self.inverse = np.uint64(pow(base, -n, 2**64))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix64((self.total[stop] - self.total[start]) * self.power[len(self.power) - 1 - start] * self.inverse)


def window_starts(words: Words, size: int) -> np.ndarray:
    """The words that begin a window of `size` consecutive words of one document."""
    at = np.arange(len(words.start))
    return at[at + size <= np.repeat(words.first[1:], np.diff(words.first))]


def window_hashes(words: Words, hashes: np.ndarray, size: int, stream: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of `size` consecutive words that lies in one document."""
    at = window_starts(words, size)
    return at, Stretches(hashes, stream)(at, at + size)


def grouped(doc: np.ndarray, keys: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys of one document together, and where each such group begins.

    The document's number takes the top bits of the sorted value, so one sort of integers does.
    """
    bits = max(int(n_docs - 1).bit_length(), 0)
    value = keys >> np.uint64(bits)
    if bits:
        value = value | (doc.astype(np.uint64) << np.uint64(64 - bits))
    order = np.argsort(value)
    value = value[order]
    begins = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, np.int64)
    return order, begins


def per_doc(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Sum of `flags` within each document, whose entries begin at `first`."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
