"""How the tokens of two tokenizers meet: a byte-level BPE (A) and a SentencePiece model (B).

Both cut the same bytes, so a token of A and one of B are linked wherever they share a byte. How well a
pair of ids belongs together shows in the number of documents that hold it linked. Counting that over a
corpus takes one record for each pair and document. Each task merges its documents' records into a run,
sorted by A's id and cut into buckets by it, and Spark brings the runs of a bucket together. A k-way merge
reads them side by side: it sums each pair and, as an A id's pairs follow one another, knows its highest
count before it goes on. The answers go back to the runs that asked, and from there to the documents.
A pair that all documents hold is one entry for each run, never one for each document.
"""

from __future__ import annotations

import secrets
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.byte_bpe import load_byte_pairs
from pricetrail.llm.words import text_bytes, text_chunks

#: Buckets into which A's ids are dealt for counting.
BUCKETS = 1024
#: A pair of ids is one number: A's id times this, plus B's id.
B_IDS = 1 << 24
#: Records that a task gathers before it merges them with those merged before.
GATHERED = 2_000_000
CACHED_UNITS = 400_000

SPACE_MARK = "▁"


class PieceUnits(dict):
    """B's tokens of stretches of spaces with the word after them; () where they are not the stretch's bytes.

    No piece of the model goes on after a word's end, so such stretches have the same tokens as in the text.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.cuttable = not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace(SPACE_MARK, " ").encode()
            for k, piece in enumerate(pieces)
        ]
        self.sizes = np.array([len(token) for token in self.tokens])
        self.one_space = self.model.piece_to_id(SPACE_MARK)

    def __missing__(self, unit: bytes) -> tuple[int, ...]:
        # The model puts a space before what it is given, but makes nothing of an empty text.
        ids = self.model.encode(unit[1:].decode()) if len(unit) > 1 else [self.one_space]
        self[unit] = out = tuple(ids) if b"".join(self.tokens[k] for k in ids) == unit else ()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """B's ids of texts that begin with a space, where each ends in the joined bytes, and which texts B can't give back."""
        data, at = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        if self.cuttable:
            cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        cut[at] = True
        start = np.flatnonzero(cut[:-1])
        whole = data.tobytes()
        if len(self) > CACHED_UNITS:
            self.clear()
        bounds = [*start.tolist(), len(whole)]
        parts = [self[whole[a:b]] for a, b in zip(bounds, bounds[1:])]
        count = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.fromiter(chain.from_iterable(parts), np.int64)
        sizes = np.cumsum(self.sizes[ids])
        before = np.append(0, sizes)[np.cumsum(count) - count]
        broken = np.zeros(len(texts), bool)
        broken[np.searchsorted(at, start[count == 0], "right") - 1] = True
        return ids, sizes + np.repeat(start - before, count), broken


@lru_cache(maxsize=2)
def load_piece_units(path: str) -> PieceUnits:
    """One for each process, as executors keep their Python processes for further tasks."""
    return PieceUnits(path)


def _joined(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The groups as `a1,a2|b1;a3|b2,b3`, texts end to end, and each token's share of the bytes.

    `last` holds each text's last group, after which nothing is written.
    """
    ids = np.concatenate([ids_a, ids_b])
    side = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(side, kind="stable")
    ids, side = ids[order], side[order]
    digits = np.char.encode(np.arange(ids.max() + 1).astype(str), "ascii")
    width = digits.dtype.itemsize
    letters = np.zeros((len(ids), width + 1), np.uint8)
    letters[:, :width] = digits[ids].view(np.uint8).reshape(-1, width)
    ends = np.append(side[1:] != side[:-1], True)
    mark = np.where(ends, np.where(side % 2 == 0, ord("|"), ord(";")), ord(","))
    closes = np.zeros(side[-1] // 2 + 1, bool)
    closes[last] = True
    mark[ends & (side % 2 == 1) & closes[side // 2]] = 0
    letters[:, width] = mark
    return letters[letters > 0].tobytes(), (letters > 0).sum(axis=1)


def _align(texts: pa.Array, a: dict, b: PieceUnits) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Per text the numbers of tokens, groups and links, the groups and the linked pairs; and all (text, pair) once."""
    texts = pc.fill_null(texts, "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    ids_b, ends_b, broken = b.encode(texts)
    ids_a, ends_a, _ = a.encode(texts)
    at = text_bytes(texts)[1]
    owner = lambda ends: np.searchsorted(at, ends, "left") - 1
    keep_a, keep_b = ~broken[owner(ends_a)], ~broken[owner(ends_b)]
    ids_a, ends_a, ids_b, ends_b = ids_a[keep_a].astype(np.int64), ends_a[keep_a], ids_b[keep_b], ends_b[keep_b]

    # Between two neighbouring ends of either side lies one token of each, and no two tokens meet twice.
    is_end = np.zeros((2, at[-1] + 1), bool)
    is_end[0, ends_a] = is_end[1, ends_b] = True
    edges, shared = np.flatnonzero(is_end[0] | is_end[1]), np.flatnonzero(is_end[0] & is_end[1])
    before = lambda side: np.cumsum(is_end[side][edges]) - is_end[side][edges]
    pair = ids_a[before(0)] * B_IDS + ids_b[before(1)]
    n = len(texts)
    count = lambda ends: np.bincount(owner(ends), minlength=n)
    groups, share = b"", np.zeros(0, np.int64)
    n_groups = count(shared)
    if len(edges):
        last = np.cumsum(n_groups)[n_groups > 0] - 1
        groups, share = _joined(ids_a, np.searchsorted(shared, ends_a), ids_b, np.searchsorted(shared, ends_b), last)
    tokens = np.cumsum(count(ends_a) + count(ends_b))
    text_ends = np.append(0, np.append(0, np.cumsum(share))[tokens])

    order = np.lexsort([pair, owner(edges)])
    text, pair = owner(edges)[order], pair[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(pair)])
    times, text, pair = np.diff(np.append(new, len(pair))), text[new], pair[new]
    first = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
    columns = {
        "n_a": pa.array(count(ends_a)),
        "n_b": pa.array(count(ends_b)),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(count(edges)),
        "groups": pa.LargeStringArray.from_buffers(n, pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(groups)).cast(pa.string()),
        "pairs": pa.ListArray.from_arrays(first, pa.array(pair)),
        "times": pa.ListArray.from_arrays(first, pa.array(times, pa.int32())),
    }
    return columns, pair


def _summed(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, in order, with the sum of its documents."""
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    every, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return every, np.bincount(place, np.concatenate(docs)).astype(np.int64)


_ALIGNED = "run long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>, bucket int, entries binary"


def align_texts(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Both tokenizers' tokens of every text (doc_id, text), with a space before it, and how they meet.

    Rows with a doc_id: `n_a` and `n_b` tokens in `n_groups` groups, cut where tokens of both sides end;
    `groups` lists the ids as `a1,a2|b1;a3|b2,b3`; `n_links` pairs of tokens share bytes, and `pairs` with
    `times` hold them once for each pair of ids. The other rows are the runs that `count_links` merges, so
    store the result before passing it on. Texts that are null or empty, or that B's model can't give back
    byte by byte, have no tokens. Repeated rows count each; texts are never cut.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_byte_pairs(ranks_path), load_piece_units(pieces_path)
        run, pairs, held = secrets.randbits(62), [], []
        schema = pa.schema(
            [("run", pa.int64()), ("doc_id", pa.int64()), *[(x, pa.int64()) for x in ("n_a", "n_b", "n_groups", "n_links")]]
            + [("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())), ("bucket", pa.int32()), ("entries", pa.binary())]
        )
        full = lambda columns, n: pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)
        for batch in batches:
            for part in text_chunks(batch):
                columns, found = _align(part.column("text"), a, b)
                pairs.append(found)
                held.append(np.ones(len(found), np.int64))
                if sum(map(len, pairs[1:])) > GATHERED:
                    pairs, held = ([x] for x in _summed(pairs, held))
                n = part.num_rows
                yield full(columns | {"run": pa.array(np.full(n, run)), "doc_id": part.column("doc_id").cast(pa.int64())}, n)
        pairs, held = _summed(pairs, held)
        bucket = pairs // B_IDS % BUCKETS
        order = np.argsort(bucket, kind="stable")
        pack = zstandard.ZstdCompressor().compress
        used, first = np.unique(bucket[order], return_index=True)
        entries = [pack(np.stack([pairs[x], held[x]]).tobytes()) for x in np.split(order, first[1:])] if len(used) else []
        columns = {"run": pa.array(np.full(len(used), run)), "bucket": pa.array(used, pa.int32()), "entries": pa.array(entries, pa.binary())}
        yield full(columns, len(used))

    return docs.select("doc_id", "text").mapInArrow(read, _ALIGNED)


def _entries(place: int, packed: bytes) -> Iterator[tuple[int, int, int]]:
    """A run's (pair, place of the run, documents) in order of pairs."""
    pairs, docs = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.int64).reshape(2, -1)
    return zip(pairs.tolist(), repeat(place), docs.tolist())


def merge_runs(packed: list[bytes]) -> list[tuple[array, array, array]]:
    """For each run of a bucket its pairs, their counts over all runs, and whether that is the A id's highest count."""
    answers = [(array("q"), array("q"), array("b")) for _ in packed]
    for _, links in groupby(merge(*map(_entries, range(len(packed)), packed)), key=lambda entry: entry[0] // B_IDS):
        links, total = list(links), defaultdict(int)
        for pair, _, docs in links:
            total[pair] += docs
        highest = max(total.values())
        for pair, place, _ in links:
            for out, value in zip(answers[place], (pair, total[pair], total[pair] == highest)):
                out.append(value)
    return answers


def count_links(aligned: DataFrame) -> DataFrame:
    """The document rows of a stored `align_texts` with `n_best` and `count_sum` in place of their pairs.

    A pair of ids counts the documents that hold it linked. `count_sum` adds that up over a document's links;
    `n_best` counts the links whose pair has the highest count of its A id, ties included. Other columns stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for _, members in groupby(rows, key=itemgetter(0)):
            _, runs, packed = zip(*members)
            answers = merge_runs(list(packed))
            columns = [pa.array([np.frombuffer(x, x.typecode) for x in side]) for side in zip(*answers)]
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.int64()), *columns], names=["run", "asked", "total", "best"])

    parts = aligned.where("bucket is not null").select("bucket", "run", "entries")
    answers = parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "run long, asked array<long>, total array<long>, best array<byte>")
    docs = aligned.where("bucket is null").drop("bucket", "entries")
    kept = [c for c in docs.columns if c not in ("run", "pairs", "times")]
    # A run's answers come before its documents.
    both = answers.withColumn("is_doc", F.lit(False)).unionByName(docs.withColumn("is_doc", F.lit(True)), allowMissingColumns=True)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, gathered, known = None, [], None
        for batch in batches:
            key = batch.column("run").to_numpy() * 2 + batch.column("is_doc").to_numpy(zero_copy_only=False)
            edges = [*np.flatnonzero(np.append(True, key[1:] != key[:-1])).tolist(), len(key)]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if part.column("run")[0] != run:
                    run, gathered, known = part.column("run")[0], [], None
                if not part.column("is_doc")[0].as_py():
                    gathered.append([part.column(c).flatten().to_numpy() for c in ("asked", "total", "best")])
                    continue
                if known is None:
                    known = [np.concatenate(x) for x in zip(*gathered)] or [np.zeros(0, np.int64)] * 3
                    known = [x[np.argsort(known[0])] for x in known]
                pairs = part.column("pairs")
                at = np.searchsorted(known[0], pairs.flatten().to_numpy())
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                first = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
                add = lambda values: pa.array(np.diff(np.append(0, np.cumsum(times * values[at]))[first]))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], add(known[2]), add(known[1])], names=[*kept, "n_best", "count_sum"]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return both.repartition("run").sortWithinPartitions("run", "is_doc").mapInArrow(add_up, f"{schema}, n_best long, count_sum long")
