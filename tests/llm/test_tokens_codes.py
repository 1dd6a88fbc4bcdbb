"""Tokens, token links and vector codes against the tokenizers' own libraries and brute force, on rows made up here."""

import base64
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from pricetrail.llm.byte_bpe import decode_ids, encode_texts, load_byte_pairs
from pricetrail.llm.groups import join_groups
from pricetrail.llm.storage import stored
from pricetrail.llm.token_links import align_texts, count_links, load_piece_units, merge_runs
from pricetrail.llm.vector_codes import SCALE, compress_vectors

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = "  \n\t'’stmdrevlaZ19!.-é漢　\xa0😀²٣́"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(files):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(files[0], "rb"))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    known = [None, "", " ", "a", "a ", "it's, they'll 're'd ''s", "<|endoftext|> <s>", "x\0y", "word " * 60_000, "ab" * 20_000, "same text", "same text"]
    return known + ["".join(rng.choices(SIGNS, k=rng.randrange(1, 40))) for _ in range(3000)]


def frame(spark, texts):
    # A column named as one that the operators make.
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


def test_ids_and_places_equal_the_library(spark, texts, files, library):
    encoded = encode_texts(frame(spark, texts), files[0])
    rows = {r.doc_id: r for r in encoded.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        ends = np.cumsum([len(library.decode_single_token_bytes(i)) for i in ids]).tolist()
        assert (rows[k].ids, rows[k].ends) == (ids, ends), text and text[:80]
    decoded = {r.doc_id: bytes(r.data) for r in decode_ids(encoded, files[0]).collect()}
    assert decoded == {k: (text or "").encode() for k, text in enumerate(texts)}


def brute_links(text, library, model, tokens_b):
    """Ids of both sides by group, and all linked pairs."""
    if not text:
        return [], []
    a, b, whole = library.encode_ordinary(" " + text), model.encode(text), (" " + text).encode()
    if b"".join(tokens_b[k] for k in b) != whole:
        return [], []
    ends_a = np.cumsum([len(library.decode_single_token_bytes(k)) for k in a]).tolist()
    ends_b = np.cumsum([len(tokens_b[k]) for k in b]).tolist()
    shared = sorted(set(ends_a) & set(ends_b))
    groups = [([], []) for _ in shared]
    for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
        for k, end in zip(ids, ends):
            groups[bisect_left(shared, end)][side].append(k)
    edges = sorted(set(ends_a) | set(ends_b))
    return groups, [(a[bisect_left(ends_a, e)], b[bisect_left(ends_b, e)]) for e in edges]


def test_links_of_two_tokenizers(spark, texts, files, library):
    model, tokens_b = sentencepiece.SentencePieceProcessor(model_file=files[1]), load_piece_units(files[1]).tokens
    texts = texts[:600]
    found = [brute_links(text, library, model, tokens_b) for text in texts]
    docs = Counter(pair for _, links in found for pair in set(links))
    best = {a: max(n for (x, _), n in docs.items() if x == a) for a in {a for a, _ in docs}}
    rows = {r.doc_id: r for r in count_links(stored(align_texts(frame(spark, texts), *files), "test")).collect()}
    assert len(rows) == len(texts)
    for k, (groups, links) in enumerate(found):
        row = rows[k]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(group[side]) for group in groups) for side in range(2))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(docs[pair] == best[pair[0]] for pair in links)
        assert row.count_sum == sum(docs[pair] for pair in links)


def test_merging_no_runs():
    assert merge_runs([]) == []


def brute_codes(rows, parts=4, entries=256, rounds=4):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(SCALE * np.array([r[1] for r in rows], float)).astype(int).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    distance = lambda k: ((whole[:, k][:, None] - books[k][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for k in range(parts):
            nearest = distance(k).argmin(axis=1)
            for entry in set(nearest.tolist()):
                books[k, entry] = whole[nearest == entry, k].sum(axis=0) // (nearest == entry).sum()
    found = [distance(k) for k in range(parts)]
    codes = {r[0]: ([int(f[i].argmin()) for f in found], int(sum(f[i].min() for f in found))) for i, r in enumerate(rows)}
    return codes, books


@pytest.mark.parametrize("n,spread", [(700, 1.0), (700, 0.004), (90, 30.0), (1, 1.0)])
def test_codes_are_the_nearest_entries(spark, n, spread):
    # Small spreads give many equal vectors and ties; few vectors give fewer entries than codes could name.
    rng = np.random.default_rng(n)
    rows = [(k * 3, (rng.normal(size=8) * spread).tolist(), "clash") for k in range(n)]
    odd = [None, [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("-inf")]]
    rows += [(-1 - k, vector, None) for k, vector in enumerate(odd)]
    table, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, entry string").repartition(3))
    want, brute_books = brute_codes([(k, v and [None if x is None else np.float32(x) for x in v]) for k, v, _ in rows])
    assert {r.vec_id: (r.codes, r.error) for r in table.collect()} == want and len(want) == n
    assert (books == brute_books).all() and {r.entry for r in table.collect()} == {"clash"}


def test_large_and_small_groups_join_alike(spark):
    keys = ["big"] * 3000 + [f"k{x}" for x in range(500)] + ["pair"] * 2 + [None]
    rows = stored(spark.createDataFrame(list(enumerate(keys)), "n long, key string"), "rows")
    groups = stored(rows.groupBy("key").agg(F.min("n").alias("low"), F.count("*").alias("group_size")), "groups")
    got = {r.n: (r.low, r.group_size) for r in join_groups(rows, groups, "key").collect()}
    assert got == {n: (keys.index(key), keys.count(key)) for n, key in enumerate(keys) if key}


def test_nothing_in_nothing_out(spark, files):
    docs = frame(spark, [None]).limit(0)
    assert encode_texts(docs, files[0]).isEmpty() and decode_ids(encode_texts(docs, files[0]), files[0]).isEmpty()
    assert count_links(stored(align_texts(docs, *files), "none")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert compress_vectors(vectors)[0].isEmpty()
    assert load_byte_pairs(files[0]).merge(b"") == ()
