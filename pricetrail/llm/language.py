"""Language identification by the nearest centroid.

A text is the TF-IDF vector of its letter trigrams, hashed to a fixed width and scaled to length one.
Each language has several centroids, clustered from a sample of labelled texts, as one language holds
several kinds of text. The nearest centroid by cosine names the language. A text that is far from every
centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.words import per_doc, text_bytes, text_chunks

WIDTH = 2048
#: Labelled texts that the centroids are fitted on, in equal parts for all languages.
SAMPLE_TEXTS = 4000
CENTROIDS = 4
#: A text is rejected below this share of the cosine that all but LOWEST of its language's texts with as many different trigrams reach.
LEAST_SHARE = 0.75
LOWEST = 0.01
#: Texts of a language that its limits are taken from, and the least number for a length to have a limit of its own.
LIMIT_TEXTS, LIMIT_LEAST = 400, 20
#: Limits for texts of LEAST_TRIGRAMS different trigrams or more, of twice as many, and so on.
LENGTHS = 7
#: Different trigrams without which a text is too short to be called far from every language.
LEAST_TRIGRAMS = 20
UNKNOWN = "und"

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
#: Rows whose vectors are held at once.
_ROWS = 512


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed trigrams of bytes, with small letters and one mark for all that is no letter."""
    data, at = text_bytes(texts)
    code = _LETTER[data].astype(np.uint32)
    code = code[:-2] | code[1:-1] << 8 | code[2:] << 16 if len(code) > 2 else np.zeros(0, np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))[: len(code)]
    inside = np.arange(len(code)) + 3 <= at[owner + 1]
    inside &= code != 0x202020
    place = code[inside] * np.uint32(0x9E3779B1) >> np.uint32(32 - WIDTH.bit_length() + 1)
    return np.bincount(owner[inside] * WIDTH + place, minlength=len(texts) * WIDTH).reshape(-1, WIDTH)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script; null holds none."""
    data, at = text_bytes(texts)
    plain = per_doc(at, (_LETTER[data] != 32) & (data < 128)) > 0
    for k in np.flatnonzero(~plain & (per_doc(at, data >= 128) > 0)):
        plain[k] = any(c.isalpha() for c in texts[int(k)].as_py())
    return plain


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of length one with the language of each, the weight of each trigram, and the least cosines.

    `limits` has a row for each centroid and a column for each of LENGTHS lengths.
    """

    langs: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number and cosine for each row of counts."""
        cosine = _unit(np.log1p(counts, dtype=np.float32) * self.weights) @ self.centroids.T
        return cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1)


def cluster(rows: np.ndarray, k: int, turns: int = 10) -> np.ndarray:
    """Centroids of rows of length one: k-means by cosine, begun with rows far from each other."""
    chosen = [0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(axis=1).argmin()))
    centroids = rows[chosen]
    for _ in range(turns):
        own = (rows @ centroids.T).argmax(axis=1)
        centroids = np.stack([_unit(rows[own == j].sum(axis=0)) if (own == j).any() else centroids[j] for j in range(len(centroids))])
    return centroids


def length_class(counts: np.ndarray) -> np.ndarray:
    """The column of `limits` for each row of counts; -1 for very short texts."""
    distinct = (counts > 0).sum(axis=1)
    return np.floor(np.log2(np.maximum(distinct, LEAST_TRIGRAMS / 2) / LEAST_TRIGRAMS)).astype(int).clip(max=LENGTHS - 1)


def least_cosines(counts: np.ndarray, centroids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each length the cosine below which a text is far from its language, whose texts have these counts.

    Shorter texts have lower cosines; they are made from longer ones by leaving out trigrams at random.
    """
    rng, counts = np.random.default_rng(3), counts[:LIMIT_TEXTS].astype(np.int64)
    size, rows, length = counts.sum(axis=1), [counts], LEAST_TRIGRAMS
    while (size > length).any():
        long = counts[size > length]
        rows.append(rng.binomial(long, length / long.sum(axis=1, keepdims=True)))
        length *= 2
    cosine = np.concatenate([(_unit(np.log1p(x, dtype=np.float32) * weights) @ centroids.T).max(axis=1) for x in rows])
    column, limits = np.concatenate([length_class(x) for x in rows]), np.zeros(LENGTHS)
    for k in range(LENGTHS):
        own = cosine[column == k]
        limits[k] = LEAST_SHARE * np.quantile(own, LOWEST) if len(own) >= LIMIT_LEAST else limits[max(k - 1, 0)]
    return limits


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fits centroids on about SAMPLE_TEXTS rows of `labelled` (doc_id, text, lang), picked by a hash of doc_id."""
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, WIDTH), np.float32), np.ones(WIDTH, np.float32), np.zeros((0, LENGTHS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_TEXTS / len(sizes) / n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, rows=_ROWS):
                counts = np.minimum(trigram_counts(part.column("text")), 60000).astype(np.uint16)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang": part.column("lang"), "counts": [r.tobytes() for r in counts]})

    rows = sorted(labelled.where(drawn).mapInArrow(vectors, "doc_id long, lang string, counts binary").collect())
    counts = np.stack([np.frombuffer(r.counts, np.uint16) for r in rows]) if rows else np.zeros((0, WIDTH), np.uint16)
    weights = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    scaled, lang = _unit(np.log1p(counts, dtype=np.float32) * weights), np.array([r.lang for r in rows])
    groups = {name: cluster(scaled[lang == name], CENTROIDS) for name in sorted(set(lang.tolist()))}
    limits = [np.tile(least_cosines(counts[lang == name], c, weights), (len(c), 1)) for name, c in groups.items()]
    return LanguageModel([name for name, c in groups.items() for _ in c], np.concatenate(list(groups.values())), weights, np.concatenate(limits))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred, score (cosine to the nearest centroid) and rejected added.

    Only `text` is looked at. A text far from all centroids is rejected unless it is very short. One that
    is null or has no letter gets UNKNOWN, score 0, and is rejected, as does every text when the model is
    empty. Columns of these names are replaced. Every row is judged by itself, also one that comes twice.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = pa.array([*model.langs, UNKNOWN])
        for batch in batches:
            for part in text_chunks(batch, rows=_ROWS):
                texts = part.column("text")
                known = has_letter(texts) & bool(model.langs)
                best, score, rejected = np.full(len(texts), len(model.langs)), np.zeros(len(texts)), ~known
                if known.any():
                    counts = trigram_counts(texts.filter(pa.array(known)))
                    best[known], score[known] = model.nearest(counts)
                    length = length_class(counts)
                    rejected[known] = (score[known] < model.limits[best[known], length]) & (length >= 0)
                added = [langs.take(pa.array(best)), pa.array(score), pa.array(rejected)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*names, "lang_pred", "score", "rejected"])

    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.select(*names).mapInArrow(predict, schema)
