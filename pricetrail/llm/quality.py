"""Quality rules: plain counts of a text, and how far its make-up lies from its language's.

A document is compared with a reference of each language by the Jensen-Shannon distance of two
histograms: classes of characters, and the language's most common words. References are counted over
all documents with a language. A document fails when even the nearest language is too far away. Texts
too short for a steady histogram are judged by their counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.words import Words, grouped, per_doc, span_hashes, split_words, text_bytes, text_chunks, window_hashes

#: Classes of bytes: small letters, capitals, digits, white space, sentence marks, other marks, other scripts' first bytes.
CLASSES = 7
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:!?'\"-()"]] = 4
_CLASS[192:] = 6
_CLASS[128:192] = CLASSES  # further bytes of a character, not counted
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COMMON_WORDS = 40
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.75

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_profile(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, each word's text and hash, and each text's histogram of character classes."""
    data, at = text_bytes(texts)
    words, kind = split_words(texts), _CLASS[data]
    return words, words.doc, words.hashes(), np.stack([per_doc(at, kind == k) for k in range(CLASSES)], axis=1)


def text_counts(texts: pa.Array, words: Words, doc: np.ndarray, hashes: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: its words, their code points, symbols, repeated lines, and words in repeated 5-word windows."""
    data, at = text_bytes(texts)
    n, kind = len(texts), _CLASS[data]
    newline = np.flatnonzero(data == 10)
    start, end = np.sort(np.append(at[:-1], newline + 1)), np.sort(np.append(at[1:], newline))
    solid = np.append(0, np.cumsum((kind != 3) & (kind != CLASSES)))
    full = solid[np.maximum(end, start)] > solid[start]
    start, end = start[full], end[full]
    owner = np.searchsorted(at, start, "right") - 1
    order, begins = grouped(owner, span_hashes(data, start, end), n)
    distinct = np.bincount(owner[order[begins]], minlength=n)

    first, keys = window_hashes(words, hashes, 5)
    order, begins = grouped(doc[first], keys, n)
    size = np.diff(np.append(begins, len(order)))
    again = first[order[np.repeat(size > 1, size)]]
    cover = np.bincount(again, minlength=len(doc) + 5) - np.bincount(again + 5, minlength=len(doc) + 5)
    return {
        "n_words": np.diff(words.first),
        "word_chars": classes.sum(axis=1) - classes[:, 3],
        "n_symbols": per_doc(at, _SYMBOL[data]),
        "n_dup_lines": np.bincount(owner, minlength=n) - distinct,
        "n_repeat_words": per_doc(words.first, np.cumsum(cover)[: len(doc)] > 0),
    }


@dataclass(frozen=True)
class References:
    """Per language the shares of character classes and of common words; one column of `words` per known hash."""

    hashes: np.ndarray
    classes: np.ndarray
    words: np.ndarray


def language_references(docs: DataFrame) -> References:
    """Counts character classes and the most common words of every language over all documents.

    Each piece of text first sums its own words, and Spark adds up these sums, so the result does not
    depend on how texts fall into pieces. What comes to the driver is one row per language and common word.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                coded = part.column("lang").dictionary_encode()
                _, doc, hashes, classes = text_profile(part.column("text"))
                code = coded.indices.to_numpy(zero_copy_only=False)
                for k, lang in enumerate(coded.dictionary.to_pylist()):
                    own = code == k
                    found, count = np.unique(hashes[own[doc]], return_counts=True)
                    keys = np.concatenate([np.arange(CLASSES), found.view(np.int64)])
                    values = np.concatenate([classes[own].sum(axis=0), count])
                    kinds = np.arange(len(keys)) >= CLASSES
                    yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(keys)), "is_word": kinds, "key": keys, "n": values})

    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    counted = (
        labelled.mapInArrow(pieces, "lang string, is_word boolean, key long, n long")
        .groupBy("lang", "is_word", "key")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "key"))
    rows = counted.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).collect()
    langs = sorted({r.lang for r in rows})
    hashes = np.unique(np.array([r.key for r in rows if r.is_word], np.int64).view(np.uint64))
    classes, words = np.zeros((len(langs), CLASSES)), np.zeros((len(langs), len(hashes)))
    for r in rows:
        table = words if r.is_word else classes
        at = np.searchsorted(hashes, np.int64(r.key).view(np.uint64)) if r.is_word else r.key
        table[langs.index(r.lang), at] = r.n
    return References(hashes, _shares(classes), _shares(words))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def nearest_distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to the nearest reference; 1 for a row without counts."""
    p, best = _shares(counts), np.ones(len(counts))
    for q in references:
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
        best = np.minimum(best, np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1)))
    return np.where(counts.sum(axis=1) > 0, best, 1)


def quality_verdicts(docs: DataFrame, references: References | None = None) -> DataFrame:
    """Counts, distances and verdict of every document of `docs` (doc_id, text, lang).

    `base_failed` marks fewer than 10 words, or more than a fifth of the words in repeated 5-word
    windows. `kept` also needs both distances within their limits, unless the text has fewer than
    MIN_WORDS words or there is no reference. A null text counts as empty and fails. Rows that come twice
    count twice in the references and get the same verdict.
    """
    refs = references or language_references(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words, doc, hashes, classes = text_profile(part.column("text"))
                counts = text_counts(part.column("text"), words, doc, hashes, classes)
                n, known = part.num_rows, len(refs.hashes)
                shown = np.zeros((n, known))
                if known:
                    at = np.minimum(np.searchsorted(refs.hashes, hashes), known - 1)
                    hit = refs.hashes[at] == hashes
                    shown = np.bincount(doc[hit] * known + at[hit], minlength=n * known).reshape(n, known)
                far_classes, far_words = nearest_distance(classes, refs.classes), nearest_distance(shown, refs.words)
                failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
                judged = (counts["n_words"] >= MIN_WORDS) & (known > 0)
                close = (far_classes <= MAX_CLASS_DISTANCE) & (far_words <= MAX_WORD_DISTANCE)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id")}
                    | {k: pa.array(v, pa.int64()) for k, v in counts.items()}
                    | {"base_failed": failed, "kept": ~failed & (close | ~judged)}
                    | {"class_distance": far_classes, "word_distance": far_words}
                )

    schema = f"doc_id long, {COUNTS}, base_failed boolean, kept boolean, class_distance double, word_distance double"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)
