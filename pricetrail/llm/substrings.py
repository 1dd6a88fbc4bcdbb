"""Exact removal of long passages that an earlier document already holds.

Texts are parsed by recompression: a round names runs of one word, and further rounds name pairs of
neighbouring symbols, each pair formed when a coin tossed on the symbols' own names says so. A name is
a hash of what it stands for, so every task of every round gives equal parts equal names. Each symbol
also knows the stretch of words that alone decided it.

Every window of words picks one symbol among those whose stretch it holds. Copies of a window pick the
same one, so texts can share a window only where they share a picked stretch. Neighbouring windows with
the same pick form a group. Where all texts with a stretch agree on the words of the whole group, the
group is settled as one; where they differ, as at the ends of a repeat, single windows are compared, and only between the
earliest texts of each wording.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.bitmaps import bitmap, may_hold, rows_among
from pricetrail.llm.groups import join_groups
from pricetrail.llm.storage import stored
from pricetrail.llm.words import Stretches, Words, mix64, per_doc, split_words, text_chunks, window_starts

WINDOW = 50
ROUNDS = 5
#: Tasks over which the rows of a very common wording are dealt.
SPLITS = 64

_PAIR = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class Symbols:
    """Symbols in text order: name, document, and the words [left, right) that decide the symbol."""

    def __init__(self, words: Words, hashes: np.ndarray):
        self.name, self.doc = hashes, words.doc
        self.left = np.arange(len(hashes))
        self.right = self.left + 1
        self.doc_first, self.doc_last = words.first[:-1], words.first[1:]

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """How far a symbol's stretch reaches when its neighbour before or after it counts too.

        At a document's edge that is one word beyond it, which no window holds.
        """
        same = self.doc[1:] == self.doc[:-1]
        before, after = self.doc_first[self.doc] - 1, self.doc_last[self.doc] + 1
        before[1:] = np.where(same, self.left[:-1], before[1:])
        after[:-1] = np.where(same, self.right[1:], after[:-1])
        return before, after

    def name_runs(self) -> None:
        """One symbol for each run of equal symbols; both neighbours decide where a run ends."""
        if not len(self.name):
            return
        before, after = self.neighbours()
        new = np.append(True, (self.name[1:] != self.name[:-1]) | (self.doc[1:] != self.doc[:-1]))
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(new)))
        last = first + size - 1
        run = mix64(self.name[first] * _PAIR[1] + size.astype(np.uint64))
        self.name, self.doc = np.where(size > 1, run, self.name[first]), self.doc[first]
        self.left, self.right = before[first], after[last]

    def name_pairs(self, turn: int) -> None:
        """One symbol for each neighbouring pair whose coins show left, right."""
        if not len(self.name):
            return
        before, after = self.neighbours()
        opens = mix64(self.name ^ np.uint64(turn * 7919 + 1)) & np.uint64(1) == 1
        head = np.append(opens[:-1] & ~opens[1:] & (self.doc[1:] == self.doc[:-1]), False)
        tail = np.append(False, head[:-1])
        at = np.flatnonzero(head)
        # A symbol stays alone because of the neighbour that it could have joined.
        left = np.where(head | tail | opens, self.left, np.minimum(self.left, before))
        right = np.where(head | tail | ~opens, self.right, np.maximum(self.right, after))
        left[at], right[at] = np.minimum(left[at], left[at + 1]), np.maximum(right[at], right[at + 1])
        name = self.name.copy()
        name[at] = mix64(name[at] * _PAIR[0] + name[at + 1] * _PAIR[1])
        self.name, self.doc, self.left, self.right = name[~tail], self.doc[~tail], left[~tail], right[~tail]


def covered(n: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of n places lie in one of the closed ranges."""
    return np.cumsum(np.bincount(low, minlength=n + 1) - np.bincount(high + 1, minlength=n + 1))[:n] > 0


def window_groups(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last window start of every group of windows that pick the same symbol.

    A window that holds no symbol, as in the midst of a long run, is a group of its own.
    """
    n, symbols = len(hashes), Symbols(words, hashes)
    symbols.name_runs()
    for turn in range(1, ROUNDS + 1):
        symbols.name_pairs(turn)
    inside = (symbols.left >= symbols.doc_first[symbols.doc]) & (symbols.right <= symbols.doc_last[symbols.doc])
    low = np.maximum(symbols.right - WINDOW, symbols.doc_first[symbols.doc])
    high = np.minimum(symbols.left, symbols.doc_last[symbols.doc] - WINDOW)
    fits = np.flatnonzero(inside & (low <= high))
    low, size = low[fits], (high - low + 1)[fits]

    at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
    order = mix64(symbols.name[fits])
    least = np.full(n, np.iinfo(np.uint64).max)
    np.minimum.at(least, at, np.repeat(order, size))
    best = np.repeat(order, size) == least[at]
    pick = np.full(n, len(fits))
    np.minimum.at(pick, at[best], np.repeat(np.arange(len(fits)), size)[best])

    starts, hashed = window_starts(words, WINDOW), Stretches(hashes)
    pick = pick[starts]
    new = np.append(True, (pick[1:] != pick[:-1]) | (pick[1:] == len(fits)) | (np.diff(starts) > 1))[: len(starts)]
    first = np.flatnonzero(new)
    begin, end = starts[first], starts[np.append(first[1:], len(starts))[: len(first)] - 1]
    left, right = np.append(symbols.left[fits], 0)[pick[first]], np.append(symbols.right[fits], 0)[pick[first]]
    bare = pick[first] == len(fits)
    return hashed(np.where(bare, begin, left), np.where(bare, begin + WINDOW, right)), begin, end


def kept_bytes(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of all documents joined by one space, and where each document's bytes begin."""
    counts = np.append(0, np.cumsum(keep))
    later = counts[np.repeat(words.first[1:], np.diff(words.first))] > counts[1:]
    start, end = words.start[keep], words.end[keep] + later[keep]
    size = end - start
    at = np.append(0, np.cumsum(size))
    out = words.data[np.repeat(start - at[:-1], size) + np.arange(at[-1])]
    out[at[1:][later[keep]] - 1] = 32
    return out, at[counts[words.first]]


def digests(words: Words, keep: np.ndarray) -> list[str]:
    data, at = kept_bytes(words, keep)
    return [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)]


def _spans(column: pa.Array, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of all ranges in a column of lists of them, counted from each row's `base`."""
    size, flat = np.diff(column.offsets.to_numpy()), column.flatten()
    shift = np.repeat(base, size)
    return flat.field(0).to_numpy() + shift, flat.field(1).to_numpy() + shift


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Which words of each document (doc_id, text) to remove, and a digest of those that stay.

    A word goes if one of the windows of WINDOW words around it also starts in a document with a
    smaller doc_id. Returns doc_id, n_words, n_removed, kept_sha256 and `removed`, the ranges of word
    numbers to take out. Null and short texts lose nothing. Rows that come twice both stay, with the same result.
    """
    docs = docs.select("doc_id", "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words = split_words(part.column("text"))
                first, last = words.first[:-1], words.first[1:]
                hashes = words.hashes()
                keys = [Stretches(hashes, k)(first, last).view(np.int64) for k in (0, 1)]
                columns = [part.column("doc_id"), last - first, *keys, digests(words, np.ones(len(hashes), bool))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc_id", "n_words", "key1", "key2", "sha"])

    # Whole copies are told apart first, so that only one text of each kind takes part in what follows.
    texts = stored(docs.mapInArrow(summarise, "doc_id long, n_words long, key1 long, key2 long, sha string"), "texts")
    content = ["key1", "key2", "n_words"]
    firsts = stored(texts.groupBy(*content).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")), "firsts")
    texts = stored(join_groups(texts, firsts, content).select("doc_id", "n_words", "sha", "first_id"), "texts")

    def keyed(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None = None) -> Iterator[tuple[pa.Array, Words, list[np.ndarray]]]:
        """Per piece of text its doc_ids, its words, and key, first and last window and wording of its groups."""
        for batch in batches:
            for part in text_chunks(batch):
                words = split_words(part.column("text"))
                hashes = words.hashes()
                key, begin, end = window_groups(words, hashes)
                if bits is not None:
                    pick = may_hold(bits, key.view(np.int64))
                    key, begin, end = key[pick], begin[pick], end[pick]
                whole = Stretches(hashes, 1)(begin, end + WINDOW)
                yield part.column("doc_id"), words, [key.view(np.int64), begin, end, whole.view(np.int64)]

    def keys_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, words, (key, begin, _, whole) in keyed(batches):
            yield pa.RecordBatch.from_pydict({"key": key, "doc_id": doc_ids.to_numpy()[words.doc[begin]], "whole": whole})

    ends = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("whole").alias("least"), F.max("whole").alias("most")]
    shared = docs.mapInArrow(keys_only, "key long, doc_id long, whole long").groupBy("key").agg(*ends).where("low < high")
    shared = stored(shared.select("key", F.expr("least = most").alias("agreed")), "shared")
    bits = bitmap(shared.select("key"))

    def with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each wording in a text, however often the text repeats it."""
        for doc_ids, words, (key, begin, end, whole) in keyed(batches, bits):
            owner = words.doc[begin]
            order = np.lexsort((whole, key, owner))
            alike = [(x[order][1:] == x[order][:-1]) for x in (owner, key, whole)]
            first = np.flatnonzero(np.append(True, ~np.logical_and.reduce(alike))[: len(order)])
            row, base = order[first], words.first[owner]
            spans = pa.StructArray.from_arrays([pa.array((x - base)[order], pa.int32()) for x in (begin, end)], ["begin", "end"])
            spans = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), spans)
            yield pa.RecordBatch.from_pydict({"key": key[row], "doc_id": doc_ids.to_numpy()[owner[row]], "whole": whole[row], "spans": spans})

    repeated = docs.mapInArrow(with_places, "key long, doc_id long, whole long, spans array<struct<begin: int, end: int>>")
    repeated = stored(repeated, "groups")
    # Of the texts that word a group alike, only the earliest can hold a window that no earlier text has.
    wordings = repeated.groupBy("key", "whole").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    wordings = stored(wordings.join(shared, "key"), "wordings")
    # Wordings that fill more than a SPLITS-th of the rows, fewer than SPLITS of them, are dealt over as many tasks.
    total = wordings.agg(F.sum("n")).first()[0] or 0
    hot = [r.whole for r in wordings.where(F.col("n") > total / SPLITS).select("whole").collect()]
    tasks = F.when(F.col("whole").isin(hot), SPLITS).otherwise(1)
    lows = wordings.select("key", "whole", "low", "agreed", F.explode(F.sequence(F.lit(0), tasks - 1)).alias("task"))
    found = repeated.withColumn("task", F.pmod(F.xxhash64("doc_id"), tasks).cast("int")).join(lows, ["key", "whole", "task"])
    found = found.where("not agreed or doc_id > low").groupBy("doc_id")
    spans = lambda which: F.flatten(F.collect_list(F.when(which, F.col("spans"))))
    found = found.agg(spans(F.expr("doc_id > low")).alias("settled"), spans(F.expr("doc_id <= low")).alias("open"))
    found = stored(found.join(texts.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi"), "found")
    suspects = stored(rows_among(docs, bitmap(found.select("doc_id"))).join(found, "doc_id"), "suspects")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words = split_words(part.column("text"))
                hashes = words.hashes()
                begin, end = _spans(part.column("open"), words.first[:-1])
                size = end - begin + 1
                at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
                owner = words.doc[at]
                keys = [Stretches(hashes, k)(at, at + WINDOW).view(np.int64) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("doc_id").to_numpy()[owner]), pa.array(at - words.first[owner], pa.int32()), *map(pa.array, keys)],
                    names=["doc_id", "at", "key1", "key2"],
                )

    rows = stored(suspects.where("size(open) > 0").mapInArrow(windows, "doc_id long, at int, key1 long, key2 long"), "windows")
    earliest = rows.groupBy("key1", "key2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeats = rows.join(earliest.drop("high"), ["key1", "key2"]).where("doc_id > low")
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("at", F.col("at").alias("last"))).alias("single"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words = split_words(part.column("text"))
                begin, end = map(np.concatenate, zip(*(_spans(part.column(c), words.first[:-1]) for c in ("settled", "single")), strict=True))
                gone = covered(len(words.start), begin, end + WINDOW - 1)
                edge = np.zeros(len(gone) + 1, bool)
                edge[words.first] = True
                begins = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone)[:-1]))
                ends = np.flatnonzero(gone & (edge[1:] | ~np.append(gone, False)[1:])) + 1
                first = np.searchsorted(begins, words.first)
                base = words.first[words.doc[begins]] if len(begins) else begins
                spans = pa.StructArray.from_arrays([pa.array(begins - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "stop"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_gone": pa.array(per_doc(words.first, gone), pa.int64()),
                        "kept": digests(words, ~gone),
                        "spans": pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans),
                    }
                )

    span = "array<struct<start: long, stop: long>>"
    ranges = F.coalesce("single", F.array().cast("array<struct<at: int, last: int>>")).alias("single")
    cuts = suspects.drop("open").join(repeats, "doc_id", "left").select("doc_id", "text", "settled", ranges).mapInArrow(cut, f"doc_id long, n_gone long, kept string, spans {span}")
    copy = F.col("doc_id") != F.col("first_id")
    whole = copy & (F.col("n_words") >= WINDOW)
    return texts.join(cuts, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_gone", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept", "sha")).alias("kept_sha256"),
        F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("stop"))))
        .otherwise(F.coalesce("spans", F.array().cast(span)))
        .alias("removed"),
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` with the words that `passages` (doc_id, removed) names cut out of `text`.

    White space after a word goes with it; all else stays as it is. A text that loses all its words is
    left out.
    """
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                texts, spans = part.column("text").to_pylist(), part.column("_passages").to_pylist()
                for k in [k for k, s in enumerate(spans) if s]:
                    words = split_words(part.column("text").slice(k, 1))
                    edges = np.append(words.start, len(words.data))
                    at, kept = 0, []
                    for span in spans[k]:
                        kept.append(words.data[at : edges[span["start"]]].tobytes())
                        at = edges[span["stop"]]
                    text = (b"".join(kept) + words.data[at:].tobytes()).decode()
                    texts[k] = text if text.strip() else None
                rows = pa.array([not s or t is not None for s, t in zip(spans, texts, strict=True)])
                out = part.select(columns).set_column(columns.index("text"), "text", pa.array(texts, pa.string()))
                yield out.filter(rows)

    found = passages.where("size(removed) > 0").select("doc_id", F.col("removed").alias("_passages")).dropDuplicates(["doc_id"])
    return docs.join(found, "doc_id", "left").select(*columns, "_passages").mapInArrow(cut, docs.schema)
