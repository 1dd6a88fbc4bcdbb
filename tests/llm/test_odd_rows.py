"""Empty tables, very long texts and rows that come twice, all made up for these tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm.chat import PARTS, format_conversations
from pricetrail.llm.extraction import extract_pages
from pricetrail.llm.language import fit_languages, identify_languages
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_duplicates import near_duplicate_groups
from pricetrail.llm.packing import END_OF_TEXT, SEQUENCE_TOKENS, pack_documents
from pricetrail.llm.quality import quality_verdicts
from pricetrail.llm.search import top_matches
from pricetrail.llm.sharding import shard_documents
from pricetrail.llm.substrings import repeated_passages, without_passages

SCHEMA = "doc_id long, text string, lang string, source string"
LONG, STEP = 80_000, 100


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def languages(docs):
    return identify_languages(docs, fit_languages(docs))


@pytest.fixture(scope="module")
def long_docs(spark):
    """A long text, the same with every hundredth word changed, and short ones."""
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**9)}" for _ in range(LONG)]
    changed = [f"c{k}" if k % STEP == 0 else w for k, w in enumerate(words)]
    texts = [" ".join(words), " ".join(changed)] + [" ".join(words[k : k + 30]) for k in range(0, 300, 30)]
    return spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def test_groups_of_long_texts(long_docs):
    got = {r.doc_id: r for r in near_duplicate_groups(long_docs).collect()}
    assert [got[k].component_id for k in range(12)] == [0, 0, *range(2, 12)]
    assert got[0].n_shingles == got[1].n_shingles == LONG - 4


def test_passages_of_long_texts(long_docs):
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_passages(long_docs).collect()}
    assert got == {0: (LONG, 0), 1: (LONG, LONG - LONG // STEP)} | {k: (30, 0) for k in range(2, 12)}


def test_counts_of_long_texts(long_docs):
    got = {r.doc_id: r for r in quality_verdicts(long_docs).collect()}
    assert (got[0].n_words, got[0].n_repeat_words, got[0].n_dup_lines) == (LONG, 0, 0)
    assert {r.doc_id: r["size"] for r in mix_sources(long_docs)[0].collect()} == {k: LONG if k < 2 else 30 for k in range(12)}
    sizes = {r.doc_id: len(r.text.encode()) + 16 for r in long_docs.collect()}
    assert {r.doc_id: r["size"] for r in shard_documents(long_docs, 3).collect()} == sizes


def test_pieces_of_long_texts(long_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: np.array([*plain.encode(r.text, add_special_tokens=False).ids, END_OF_TEXT], "<u4") for r in long_docs.collect()}
    end = Counter()
    for r in sorted(pack_documents(long_docs, ranks()).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == end[r.doc_id] and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.length == SEQUENCE_TOKENS or r.piece == 0
        end[r.doc_id] += r.length
    assert end == {k: len(x) for k, x in ids.items()}


def test_a_long_page(spark):
    story = "\n".join(f"Part {k} of the story, as it was told, goes on." for k in range(20_000))
    page = "<nav><a href=/>Home</a></nav><article>" + "".join(f"<p>{line}" for line in story.split("\n")) + "</article>"
    got = extract_pages(spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")).collect()
    assert [tuple(r) for r in sorted(got)] == [(1, "u", story, len(story)), (2, None, "", 0)]


@pytest.mark.parametrize(
    "job",
    [
        repeated_passages, near_duplicate_groups, quality_verdicts, languages,
        lambda d: mix_sources(d)[0], lambda d: shard_documents(d, 3), lambda d: pack_documents(d, ranks()),
    ],
    ids=["passages", "groups", "quality", "languages", "mix", "shards", "packing"],
)
def test_rows_that_come_twice_count_twice(spark, job):
    """Both rows stay, with the same facts about their text."""
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(80)) for _ in range(30)] + [None, "", "one"]
    rows = [(k, t, "en", "s") for k, t in enumerate(texts)]
    twice = rows + rows[:5] + rows[-3:]
    got = Counter(r.doc_id for r in job(spark.createDataFrame(twice, SCHEMA).repartition(4)).collect())
    assert got == Counter(r[0] for r in twice)


def test_passages_are_cut_from_rows_that_come_twice(spark, long_docs):
    twice = long_docs.union(long_docs)
    left = Counter((r.doc_id, len(r.text.split())) for r in without_passages(twice, repeated_passages(twice)).collect())
    assert left == {(0, LONG): 2, (1, LONG // STEP): 2} | {(k, 30): 2 for k in range(2, 12)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert languages(docs).isEmpty() and pack_documents(docs, ranks()).isEmpty()
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_matches(vectors, F.col("vec_id") % 2 == 0, 5).isEmpty()
    turns = spark.createDataFrame([], f"conv_id long, turn long, role string, parts {PARTS}")
    assert format_conversations(turns).isEmpty()
