"""Byte-level BPE: whole texts to token ids with their places in the text, and back.

A text is first cut into pieces: words, numbers and other signs with the space before them, English
endings such as 's, and white space. No pattern is matched. Every character has a class, and a class
turns what the piece so far is into what it is after the character. These turns can be chained in any
grouping, so the state at every character comes from one scan over blocks of characters side by side.
Each piece then gets its tokens by merging pairs of lowest rank; pieces met before are looked up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from pricetrail.llm.words import text_bytes, text_chunks

#: Classes of characters. GAP: white space before other white space or the text's end. EDGE, LEAD: the last
#: one before a word, LEAD if it is a space. ONE_LETTER, TWO_LETTERS: an apostrophe before such an ending.
LETTER, NUMBER, OTHER, GAP, EDGE, LEAD, ONE_LETTER, TWO_LETTERS = range(8)
#: What a piece is after a character: a run of one kind, a space that takes the next run in, an ending with
#: one or two letters to come, or over.
LETTERS, NUMBERS, OTHERS, GAPS, SPACE, ONE_TO_COME, TWO_TO_COME, OVER = range(8)
_RUN = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, GAP: GAPS, EDGE: OVER, LEAD: SPACE}

#: Endings that stand alone after an apostrophe.
ONE_LETTER_ENDINGS, TWO_LETTER_ENDINGS = "stmd", ("re", "ve", "ll")
#: Characters of a block that are scanned one after another, all blocks at once.
BLOCK = 256
#: Tokens of pieces that a process keeps; then it starts afresh.
CACHED_TOKENS = 1_500_000
#: Up to so many bytes a piece's neighbours are looked through for every merge, which is quicker than a heap.
SHORT_PIECE = 48


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class `kind`, and whether a piece begins with it."""
    if kind == LETTER and state in (ONE_TO_COME, TWO_TO_COME):
        return (OVER if state == ONE_TO_COME else ONE_TO_COME), False
    if kind in (ONE_LETTER, TWO_LETTERS):
        if state in (OTHERS, SPACE):
            return OTHERS, False
        return (ONE_TO_COME if kind == ONE_LETTER else TWO_TO_COME), True
    after = _RUN[kind]
    goes_on = kind in (LETTER, NUMBER, OTHER) and state in (after, SPACE) or kind == GAP and state == GAPS
    return after, not goes_on


@cache
def _turns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns that runs of characters can make of a state: each one's results, the turn of each class,
    and the table that chains two turns. A text's first character has a class 8 higher, as nothing before it counts."""
    kinds = [tuple(_step(state, kind)[0] for state in range(8)) for kind in range(8)]
    kinds += [(turn[OVER],) * 8 for turn in kinds]
    number = {turn: k for k, turn in enumerate(dict.fromkeys(kinds))}
    found = list(number)
    for turn in found:
        for kind in kinds:
            both = tuple(kind[state] for state in turn)
            if both not in number:
                number[both] = len(found)
                found.append(both)
    chained = [[number[tuple(second[state] for state in first)] for second in found] for first in found]
    return np.array(found, np.uint8), np.array([number[k] for k in kinds], np.int16), np.array(chained, np.int16)


_BEGINS = np.array([[_step(state, kind)[1] for kind in range(8)] for state in range(8)])


def _chain(turns: np.ndarray) -> np.ndarray:
    """For every place the turn that all up to it make together."""
    table = _turns()[2]
    size = len(table)
    blocks = -(-len(turns) // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.int16)
    grid[: len(turns)] = turns
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
    table = table.ravel()
    for k in range(1, BLOCK):
        grid[k] = table[grid[k - 1] * size + grid[k]]
    if blocks > 1:
        grid[:, 1:] = table[_chain(grid[-1])[:-1] * size + grid[:, 1:]]
    return grid.T.ravel()[: len(turns)]


@cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, GAP or OTHER for every code point, as the tokenizer's own library sees them."""
    points = np.delete(np.arange(0x110000, dtype="<u4"), np.s_[0xD800:0xE000])
    every = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (GAP, r"\s")):
        finder = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([k]): k for k in range(256)}, special_tokens={})
        found = bytes(finder.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return classes


def piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """First byte of every piece of the texts that lie end to end in `data`, each beginning at one of `at`."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(n + 2, bool)
    first[np.searchsorted(place, at)] = True
    first[n:] = True
    kind = character_classes()[points]
    white = kind == GAP
    before_word = white & ~np.append(white[1:], True) & ~first[1 : n + 1]
    kind[before_word] = EDGE
    kind[before_word & (points == ord(" "))] = LEAD

    marks = np.flatnonzero(points == ord("'"))
    marks = marks[~first[marks + 1]]
    after = points[marks + 1]
    kind[marks[np.isin(after, [ord(x) for x in ONE_LETTER_ENDINGS])]] = ONE_LETTER
    longer = ~first[marks + 2]
    marks, after = marks[longer], after[longer]
    for x, y in TWO_LETTER_ENDINGS:
        kind[marks[(after == ord(x)) & (points[marks + 2] == ord(y))]] = TWO_LETTERS

    results, turn_of, _ = _turns()
    state = results[_chain(turn_of[kind + 8 * first[:n]]), OVER]
    return place[_BEGINS[np.append(OVER, state[:-1]), kind] | first[:n]]


class BytePairs(dict):
    """Tokens of the pieces met so far in this process; a new piece is merged when it is looked up."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(zip(self.ranks.values(), self.ranks.keys()))
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.held = 0

    def __missing__(self, piece: bytes) -> tuple[int, ...]:
        self[piece] = tokens = self.merge(piece)
        self.held += len(tokens)
        return tokens

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The piece's tokens: of all neighbours, those whose union has the lowest rank merge first."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        size = len(piece)
        if size <= SHORT_PIECE:
            return self._merge_short(piece)
        end = list(range(1, size + 1))  # where the part that begins here ends; 0 once it is merged
        begin = list(range(-1, size))  # where the part that ends here begins
        begin[0] = -1
        pairs = [(ranks[piece[k : k + 2]], k, k + 1, k + 2) for k in range(size - 1) if piece[k : k + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, a, b, c = heappop(pairs)
            if end[a] != b or end[b] != c:
                continue
            end[a], end[b], begin[c] = c, 0, a
            if a:
                left = begin[a]
                if (rank := ranks.get(piece[left:c])) is not None:
                    heappush(pairs, (rank, left, a, c))
            if c < size and (rank := ranks.get(piece[a : end[c]])) is not None:
                heappush(pairs, (rank, a, c, end[c]))
        out, at = [], 0
        while at < size:
            out.append(ranks[piece[at : end[at]]])
            at = end[at]
        return tuple(out)

    def _merge_short(self, piece: bytes) -> tuple[int, ...]:
        rank, never = self.ranks.get, len(self.sizes)
        cut = list(range(len(piece) + 1))
        pairs = [rank(piece[k : k + 2], never) for k in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < never:
            k = pairs.index(lowest)
            del cut[k + 1], pairs[k]
            if k < len(pairs):
                pairs[k] = rank(piece[cut[k] : cut[k + 2]], never)
            if k:
                pairs[k - 1] = rank(piece[cut[k - 1] : cut[k + 1]], never)
        return tuple([self.ranks[piece[a:b]] for a, b in zip(cut, cut[1:])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, where each token ends in the joined bytes, and each text's first token."""
        data, at = text_bytes(texts)
        start = piece_starts(data, at[:-1][np.diff(at) > 0])
        whole = data.tobytes()
        if self.held > CACHED_TOKENS:
            self.clear()
            self.held = 0
        bounds = [*start.tolist(), len(whole)]
        parts = [self[whole[a:b]] for a, b in zip(bounds, bounds[1:])]
        ids = np.fromiter(chain.from_iterable(parts), np.int32)
        ends = np.cumsum(self.sizes[ids])
        return ids, ends, np.append(0, np.searchsorted(ends, at[1:], "right"))


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    """One for each process, as executors keep their Python processes for further tasks."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, ends) for every row of `docs` (doc_id, text), read by the rank file at `ranks_path`.

    `ends` says where each token ends in the text's UTF-8 bytes. Texts are never cut, however long; null and
    empty ones have no tokens. Names of control tokens in a text are ordinary text. Every row gives one row,
    repeated ones too, and other columns play no part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(ranks_path)
        for batch in batches:
            for part in text_chunks(batch):
                ids, ends, first = pairs.encode(part.column("text"))
                ends -= np.repeat(np.append(0, ends)[first[:-1]], np.diff(first))
                offsets = pa.array(first, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], names=["doc_id", "ids", "ends"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, ends array<int>")


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """`tokens` (doc_id, ids) with the bytes that the ids stand for as `data`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_byte_pairs(ranks_path).tokens.__getitem__
        for batch in batches:
            lists = batch.column("ids")
            values, first = lists.values.to_numpy(), lists.offsets.to_pylist()
            data = [b"".join(map(token, values[a:b].tolist())) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")
