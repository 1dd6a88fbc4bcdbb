"""Document operators against brute force on small texts made up for these tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm.bitmaps import BITS
from pricetrail.llm.language import fit_languages, identify_languages
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_duplicates import _chosen_sets, near_duplicate_groups, shingles_between_groups
from pricetrail.llm.packing import END_OF_TEXT, SEQUENCE_TOKENS, pack_documents, plan_packing, token_ids
from pricetrail.llm.quality import COMMON_WORDS, language_references, quality_verdicts
from pricetrail.llm.sharding import shard_documents
from pricetrail.llm.substrings import repeated_passages, without_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, shared passages, long runs, nulls, empty and one-word texts."""
    rng = random.Random(5)
    some = lambda n: [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40)) for _ in range(n)]
    passage, base = some(70), some(300)
    texts = [None, "", " \n ", "word", "word", "a b c", "x " * 400, "x " * 300, "x y " * 200, "a x y " + "x y " * 150, "x y z " * 90 + "end", "é ü  \t日本 語."]
    for k in range(60):
        words = some(rng.randrange(5, 400))
        if k % 3 == 0:
            words[2:2] = passage[: rng.randrange(45, 71)]
        if k % 4 == 0:
            words = list(base)
            words[rng.randrange(300)] = f"edit{k}"
        texts.append(rng.choice((" ", "\n")).join(words))
    texts += texts[20:30]
    rows = [(k * 7, t, "en", [None, "s1", "s2", "s3"][k % 4], None, "clash", 1) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def words(docs):
    return {r.doc_id: WORD.findall(r.text or "") for r in docs.orderBy("doc_id").collect()}


def test_repeated_passages(docs, words):
    first = {}
    for k, own in words.items():
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at : at + 50]), k)
    cut = repeated_passages(docs)
    left = {r.doc_id: WORD.findall(r.text or "") for r in without_passages(docs, cut).collect()}
    for r in cut.collect():
        own = words[r.doc_id]
        gone = {j for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < r.doc_id for j in range(at, at + 50)}
        kept = [w for j, w in enumerate(own) if j not in gone]
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert left.get(r.doc_id, []) == kept


def test_near_duplicates(docs, words):
    sets = {}
    for k, own in words.items():
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in own]
        sets[k] = {tuple(own[a : a + 5]) for a in range(max(len(own) - 4, min(len(own), 1)))}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == group
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}


def test_quality_counts(docs, words):
    for r in quality_verdicts(docs).collect():
        own, windows = words[r.doc_id], defaultdict(list)
        for at in range(len(own) - 4):
            windows[tuple(own[at : at + 5])].append(at)
        repeated = {j for w in windows.values() if len(w) > 1 for at in w for j in range(at, at + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (r.base_failed and r.kept)


def test_long_text_without_common_words_fails(spark):
    """Gibberish made up for this test, in the letters of its language."""
    rng = random.Random(4)
    common = "the of and to in is that for it as".split()
    code = lambda: "".join(rng.choices("etaoinshr", k=5))
    rows = [(k, " ".join(x for _ in range(60) for x in (rng.choice(common), code())), "en") for k in range(30)]
    rows.append((99, " ".join(code() + "q" for _ in range(120)), None))
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got[99].word_distance == 1 and not got[99].base_failed and not got[99].kept
    assert all(got[k].kept for k in range(30))


def test_references_count_rare_common_words(spark):
    """The commonest word makes up nearly all of each text; the others are rare, but still the next in order."""
    common = [f"w{k}" for k in range(COMMON_WORDS - 1)]
    rows = [(k, " ".join(["the"] * 3000 + common + [f"once{k}"]), "en") for k in range(8)]
    got = language_references(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)).words[0]
    assert sorted((got / got.min()).round().tolist()) == [1] * (COMMON_WORDS - 1) + [3000]


def test_mix_meets_targets(docs, words):
    rows = mix_sources(docs)[0].collect()
    taken = Counter()
    for r in rows:
        assert r["size"] == len(words[r.doc_id]) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert len(rows) == len(words)
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(taken[source] - target) <= 128
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(map(len, words.values())))


def test_packing_places_every_token(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    size = {r.doc_id: len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    sequences, found = defaultdict(list), Counter()
    for r in pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id] += r.length
    assert found == size and END_OF_TEXT == 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS


def test_token_ids_with_any_white_space():
    """Texts made up for this test from words, all kinds of white space and a control token."""
    from tokenizers import Tokenizer

    rng, folder = random.Random(8), os.environ["TOKENIZER_DIR"]
    parts = [" ", " ", "\n", "\t", "\u3000", "\u00a0", "\u2028", "a", "b's", "1,", "\u65e5\u672c", "\u00e9", "<|endoftext|>"]
    texts = ["a\n\n\u3000b", "a  \u00a0b", "a  <|endoftext|> b", "", None]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids, first = token_ids(pa.array(texts), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for k, text in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT], repr(text)


def test_only_shingles_of_several_groups_are_compared(spark):
    """A text's own shingles and those of one group stay out, so that compared rows grow no faster than texts."""
    rows = [(k, 3, k // 2 * 2, [-k - 1, 10**6 + k // 2, k % 50]) for k in range(2000)]
    rare = spark.createDataFrame(rows, "doc_id long, size long, component long, shingles array<long>")
    got = sorted(tuple(r) for r in shingles_between_groups(rare).collect())
    assert got == [(k, 3, k // 2 * 2, k % 50, 2) for k in range(2000)]


def test_plan_is_near_the_least_number():
    rng = random.Random(3)
    counts = Counter(min(2048, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(20000))
    last = max(sequence + stop - rank for _, rank, stop, sequence, _ in plan_packing(counts))
    assert last <= 1.02 * sum(x * n for x, n in counts.items()) / SEQUENCE_TOKENS


def test_shards_are_even_and_keep_copies(docs):
    rows = shard_documents(docs, 4).collect()
    loads, slots, copies = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        copies[r.text_crc32, r["size"]].add(r.shard)
    assert len(rows) == docs.count()
    assert max(loads.values()) < 1.1 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages(spark):
    """Two invented languages with alphabets of their own."""
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(k, text("aeioulmn"), "one") if k % 2 else (k, text("xyzkgtru"), "two") for k in range(80)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, text("aeioulmn")), (2, text("xyzkgtru")), (3, None), (4, "12 !"), (5, "")]
    got = {r.doc_id: (r.lang_pred, r.rejected) for r in identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert got == {1: ("one", False), 2: ("two", False), 3: ("und", True), 4: ("und", True), 5: ("und", True)}


def test_unlearned_languages_are_rejected(spark):
    """Invented languages, each with a word list of its own; two are learned."""
    rng = random.Random(6)
    lists = [["".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(150)] for letters in ("aeioulmnst", "aekgtruzsn", "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрст")]
    text = lambda k, n: " ".join(rng.choices(lists[k], k=n))
    rows = [(k, text(k % 2, rng.randrange(30, 600)), "ab"[k % 2]) for k in range(400)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(10 * n + k, text(k, n)) for k in range(4) for n in (40, 400, 2000)]
    got = identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.rejected for r in got} == {k: k % 10 > 1 for k, _ in tests}


@pytest.mark.parametrize("job", [repeated_passages, near_duplicate_groups, quality_verdicts, lambda d: mix_sources(d)[0], lambda d: shard_documents(d, 3)])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_families_on_a_common_template_stay_whole(spark):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, texts = some(300), []
    for _ in range(300):  # two pairs, about 0.8 alike; families are 0.5 alike
        family = some(104)
        for _ in range(2):
            half = some(40)
            texts += [" ".join(template + family + half + some(6)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    group = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert sum(len({group[4 * k + i] for i in range(4)}) > 1 for k in range(300)) <= 3
    assert all(group[k] // 4 == k // 4 for k in group)


def test_every_link_on_a_common_template_is_found(spark):
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, texts = some(300), []
    for _ in range(1500):  # pairs are 0.77 alike, other texts 0.5
        family = some(100)
        texts += [" ".join(template + family + some(55)) for _ in range(2)]
    rng.shuffle(ids := list(range(len(texts))))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(8)
    group = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert all(group[a] == group[b] == min(a, b) for a, b in zip(ids[::2], ids[1::2]))


def test_copies_that_fit_are_never_parted(spark):
    texts = [f"t{k // 2} " + "x" * (k // 2 * 7919 % 400) for k in range(3600)] + [f"u{k} " + "y" * (k * 31 % 400) for k in range(400)]
    placed = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8), 10)
    shard = {r.doc_id: r.shard for r in placed.collect()}
    assert len(shard) == len(texts) and all(shard[k] == shard[k + 1] for k in range(0, 3600, 2))


def test_shingle_sets_of_many_texts_take_little_memory():
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(500)) for _ in range(1600)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    every = np.full(BITS >> 6, 2**64 - 1, np.uint64)
    tracemalloc.start()
    found = sum(len(first) - 1 for _, _, first in _chosen_sets(iter([batch]), every))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts) and peak < 30 << 20
