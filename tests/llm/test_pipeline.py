"""Every stage of the corpus pipeline, and the whole of it, on documents made up for these tests."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from pricetrail.llm.bitmaps import bitmap, rows_among
from pricetrail.llm.mixing import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COPIES, NEAR, SHARED, ODD = range(1000, 1020), range(2000, 2020), range(100, 110), range(3000, 3005)


@pytest.fixture(scope="module")
def rows():
    """Texts in two invented languages: single ones, copies, near copies, ones with a common passage, and odd ones."""
    rng = random.Random(12)
    lists = [["".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(400)] for letters in ("aeioulmnst", "aekgtruzsn", "абвгдежзиклмнопрст")]
    some = lambda k, n: rng.choices(lists[k % 2], k=n)
    texts = {k: some(k, rng.randrange(60, 400)) for k in range(300)}
    passage = some(0, 70)
    for k in SHARED:
        texts[k][20:20] = passage
    texts |= {k: texts[k - 1000] for k in COPIES} | {k: [*texts[k - 1980], "last"] for k in NEAR}
    out = {k: " ".join(words) for k, words in texts.items()}
    out |= dict(zip(ODD, [None, "", " \n", "12 345 !", " ".join(rng.choices(lists[2], k=300))]))
    return [(k, t, "ab"[k % 2] if k < 3000 else None, [None, "s1", "s2"][k % 3], None if t is None else len(t)) for k, t in out.items()]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_texts_of_no_known_language_go(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted(set(ids(docs)) - set(ODD))


def test_one_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(300), *ODD]


def test_one_of_rows_that_come_twice_stays(spark, docs):
    twice = docs.union(docs.where("doc_id % 10 = 0 or text is null"))
    assert ids(pipeline.keep_one_of_near_duplicates(spark, twice, "")) == [*range(300), *ODD]


def test_a_bitmap_parts_rows_without_loss(spark):
    rows = spark.range(1000)
    bits = bitmap(rows.where("id % 10 = 0"))
    inside, outside = ({r.id for r in rows_among(rows, bits, "id", inside=x).collect()} for x in (True, False))
    assert inside >= set(range(0, 1000, 10)) and not inside & outside and inside | outside == set(range(1000))


def test_only_repeated_passages_are_cut(spark, docs):
    single = docs.where(F.col("doc_id") < 300)
    cut = pipeline.remove_repeated_passages(spark, single, "")
    assert cut.columns == docs.columns
    before = {r.doc_id: r.text for r in single.collect()}
    for r in cut.collect():
        lost = 70 if r.doc_id in SHARED[1:] else 0
        assert len(WORD.findall(r.text)) == len(WORD.findall(before[r.doc_id])) - lost, r.doc_id
        assert r.n_chars == len(r.text)


def test_documents_come_as_often_as_the_mix_takes_them(spark, docs):
    mixed = pipeline.mix_by_weight(spark, docs, "")
    assert mixed.columns == docs.columns
    found = Counter(ids(mixed))
    for r in mix_sources(docs)[0].collect():
        times = r.taken / r["size"] if r["size"] else 0
        assert times - 1 < found[r.doc_id] < times + 1 or found[r.doc_id] == times


def test_whole_pipeline(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    packed = pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} <= set(range(300)) and len(packed) > 100
    ends = Counter()
    for r in packed:
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert {r.sequence_id: r.offset + r.length for r in sorted(packed, key=lambda r: r.offset)} == ends


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert pipeline.run(spark, scratch).isEmpty()
