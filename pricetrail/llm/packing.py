"""Packing documents into as few sequences of fixed length as possible.

Only the number of pieces of each length matters for a packing, so the plan is made from that
histogram, which has at most one row for each possible length however many documents there are. Large
pieces form groups of equal size, and each group counts as its longest piece; for these few lengths
the best fillings are chosen. Then the real, shorter pieces take their places, and small pieces go
where they fit best. Spark numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.numbering import running_total
from pricetrail.llm.storage import stored
from pricetrail.llm.words import span_hashes, text_bytes, text_chunks

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Groups of large pieces, and the length up to which a piece is small.
GROUPS = 256
SMALL = SEQUENCE_TOKENS // 16

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTROL = {"<|endoftext|>": 50256}
#: White space beyond ASCII, and control tokens: white space next to these is not cut.
_JOINT = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|" + b"|".join(re.escape(x.encode()) for x in _CONTROL)
)
#: Units whose tokens a process keeps; then it starts afresh.
CACHED_UNITS = 2_000_000


class UnitTokens:
    """Token ids of the units of text seen so far in this process, found by the units' hashes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_CONTROL)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.clear()

    def clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        self.tokens = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, joint: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Tokens of the units data[start:end], how many each has, and the units' order in the tokens.

        Words with a space before them do not touch each other's tokens, so they are encoded as one text.
        `joint` marks units with other white space or control tokens, which stay alone.
        """
        second = data[np.minimum(start + 1, len(data) - 1)]
        spaced = ~joint & (data[start] == 32) & (end - start > 1) & (second != 32) & ((second < 9) | (second > 13))
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        size = (end - start)[spaced]
        stop = np.cumsum(size)
        joined = data[np.repeat(start[spaced] - stop + size, size) + np.arange(size.sum())].tobytes().decode()
        tokens = [np.array(self.encoding.encode_ordinary(joined), np.uint32)]
        count = np.diff(np.searchsorted(np.cumsum(self.sizes[tokens[0]]), stop) + 1, prepend=0).tolist()
        for k in order[len(size) :].tolist():
            tokens.append(np.array(self.encoding.encode(data[start[k] : end[k]].tobytes().decode(), allowed_special="all"), np.uint32))
            count.append(len(tokens[-1]))
        out = np.empty(len(start), np.int64)
        out[order] = count
        return tokens, out, order

    def look_up(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, joint: np.ndarray) -> np.ndarray:
        """First token in `tokens` and number of tokens of each unit; `keys` are sorted."""
        if len(self.keys) > CACHED_UNITS:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            tokens, count, order = self.encode(data, start[new], end[new], joint[new])
            begin = np.empty(len(count), np.int64)
            begin[order] = len(self.tokens) + np.cumsum(count[order]) - count[order]
            self.place = np.insert(self.place, at[new], np.stack([begin, count], axis=1), axis=0)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.tokens = np.concatenate([self.tokens, *tokens])
            at = np.searchsorted(self.keys, keys)
        return self.place[at]


#: One for each process, as executors keep their Python processes for further tasks.
load_units = lru_cache(maxsize=2)(UnitTokens)


def _keep_whole(cut: np.ndarray, space: np.ndarray, joints: np.ndarray) -> None:
    """Takes back the cuts in and around stretches of white space that hold one of `joints` (start, end)."""
    white = space.copy()
    for a, b in joints:
        white[a:b] = True
    edge = np.flatnonzero(np.diff(np.concatenate([[False], white, [False]]).astype(np.int8)))
    run = np.unique(np.searchsorted(edge[::2], joints[:, 0], "right") - 1)
    for a, b in zip(edge[::2][run], edge[1::2][run], strict=True):
        cut[a : b + 1] = False


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, each text closed by END_OF_TEXT, and where each text's begin.

    The tokenizer never joins a word with what follows the next white space, so texts fall into units:
    a word with one space before it, and any other white space. Each different unit is encoded once.
    White space that touches other than ASCII white space or a control token stays in one unit with the
    words around it, as there the tokenizer divides it otherwise.
    """
    units = load_units(path)
    data, at = text_bytes(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    # A unit begins with the space before a word, else with the word; white space before that is one unit,
    # but for a last character other than a space, which stands alone.
    word = ~space & np.append(True, space[:-1])[: len(data)]
    word |= ~space & cut[:-1]
    lead = np.flatnonzero(word)
    lead = lead[(lead > 0) & ~cut[lead]]
    cut[lead - 1] = True
    cut[lead[data[lead - 1] != 32]] = True
    gap = space & np.append(True, ~space[:-1])[: len(data)]
    cut[:-1] |= gap
    joints = np.array([m.span() for m in _JOINT.finditer(data)], np.int64).reshape(-1, 2)
    if len(joints):
        _keep_whole(cut, space, joints)
        cut[at] = True
    start = np.flatnonzero(cut[:-1])
    end = np.append(start[1:], len(data))[: len(start)]
    owner = np.searchsorted(at, start, "right") - 1
    keys, sample, unit = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    joint = np.zeros(len(start), bool)
    joint[np.searchsorted(start, joints[:, 0], "right") - 1] = True
    begin, size = units.look_up(keys, data, start[sample], end[sample], joint[sample])[unit].T

    per_text = np.bincount(owner, size, len(texts)).astype(np.int64) + 1
    first = np.append(0, np.cumsum(per_text))
    out = np.full(first[-1], END_OF_TEXT, np.uint32)
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    shift = np.append(0, np.cumsum(size))
    out[inner] = units.tokens[np.repeat(begin - shift[:-1], size) + np.arange(shift[-1])]
    return out, first


class _Sizes:
    """Pieces in order of falling length: the place of each length's first piece, and the reverse."""

    def __init__(self, counts: dict[int, int]):
        self.lengths = sorted(counts, reverse=True)
        self.first = np.append(0, np.cumsum([counts[x] for x in self.lengths], dtype=np.int64)).tolist()

    def at(self, place: int) -> tuple[int, int]:
        """Length of the piece at `place`, and its rank among pieces of that length."""
        k = bisect_right(self.first, place) - 1
        return self.lengths[k], place - self.first[k]

    def changes(self, begin: int, end: int) -> list[int]:
        """Where the length changes between two places, counted from the first."""
        return [x - begin for x in self.first[bisect_right(self.first, begin) : bisect_left(self.first, end)]]


def best_filling(room: int, sizes: list[int], left: list[int]) -> dict[int, int]:
    """How many of each size come closest to filling `room` with no more than there are `left`.

    Bit t of a number says that the sizes so far can add up to t.
    """
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for k, size in enumerate(sizes):
        if reach >> room & 1:
            break
        if left[k] and size <= room:
            steps.append((k, reach))
            for _ in range(min(left[k], room // size)):
                reach |= reach << size & mask
    total, uses = reach.bit_length() - 1, {}
    for k, before in reversed(steps):
        while not before >> total & 1:
            total -= sizes[k]
            uses[k] = uses.get(k, 0) + 1
    return uses


def plan_packing(counts: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, rank, stop_rank, sequence, offset).

    The pieces of `length` with ranks from `rank` to before `stop_rank` go to as many sequences in
    turn, from `sequence` on, each at `offset`. The number of rows depends on the lengths, not on how
    many pieces there are.
    """
    large = _Sizes({x: n for x, n in counts.items() if x > SMALL})
    total = large.first[-1]
    step = -(-total // GROUPS) or 1
    begin = list(range(0, total, step))
    sizes, left = [large.at(p)[0] for p in begin], [min(step, total - p) for p in begin]
    plan, room, sequence = [], [], 0
    for k in range(len(begin)):
        while left[k]:
            left[k] -= 1
            uses = best_filling(SEQUENCE_TOKENS - sizes[k], sizes[k:], left[k:])
            left[k] += 1
            uses = {k + j: n for j, n in uses.items()}
            uses[k] = uses.get(k, 0) + 1
            times = min(left[j] // n for j, n in uses.items())
            spots = []
            for j, n in uses.items():
                for _ in range(n):
                    spots.append(begin[j])
                    begin[j] += times
                left[j] -= n * times
            cuts = sorted({0, times, *(c for p in spots for c in large.changes(p, p + times))})
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                offset = 0
                for p in spots:
                    length, rank = large.at(p + a)
                    plan.append((length, rank, rank + b - a, sequence + a, offset))
                    offset += length
                if offset < SEQUENCE_TOKENS:
                    insort(room, (SEQUENCE_TOKENS - offset, sequence + a, b - a))
            sequence += times
    for length in sorted((x for x in counts if x <= SMALL), reverse=True):
        rank = 0
        while rank < counts[length]:
            at = bisect_left(room, (length,))
            if at == len(room):
                many = -(-(counts[length] - rank) // (SEQUENCE_TOKENS // length))
                room.append((SEQUENCE_TOKENS, sequence, many))
                sequence += many
            free, where, many = room.pop(at)
            used = min(many, counts[length] - rank)
            plan.append((length, rank, rank + used, where, SEQUENCE_TOKENS - free))
            rank += used
            if used < many:
                insort(room, (free, where + used, many - used))
            if free > length:
                insort(room, (free - length, where, used))
    return plan


def pack_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """A place in a sequence of SEQUENCE_TOKENS tokens for every document (doc_id, text).

    A text's tokens are closed by END_OF_TEXT; a null text is empty. A longer document is cut into
    full pieces, of which the first takes the rest. Returns doc_id, piece, start (tokens before the
    piece), length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset.
    Rows that come twice take two places. `ranks_path` names the tokenizer's rank file, which every executor must be able to open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                ids, first = token_ids(part.column("text"), ranks_path)
                size = np.diff(first)
                pieces = -(-size // SEQUENCE_TOKENS)
                row = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = size[row] - (pieces[row] - 1 - piece) * SEQUENCE_TOKENS
                start = np.maximum(end - SEQUENCE_TOKENS, 0)
                spans = zip((first[row] + start).tolist(), (first[row] + end).tolist(), strict=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(row)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": start,
                        "length": end - start,
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, schema), "pieces")
    plan = plan_packing({r.length: r["count"] for r in pieces.groupBy("length").count().collect()})
    places = docs.sparkSession.createDataFrame(plan, "length long, first_rank long, stop_rank long, first_sequence long, offset long")
    ranked = running_total(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    found = ranked.join(F.broadcast(places), "length").where("rank >= first_rank and rank < stop_rank")
    return found.select(*pieces.columns, F.expr("first_sequence + rank - first_rank").alias("sequence_id"), "offset")
