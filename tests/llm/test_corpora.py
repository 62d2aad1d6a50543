"""Operators over whole corpora against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skein.llm import language_model, near_duplicates
from skein.llm.chat import conversation_digests, format_conversations
from skein.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Families of near copies at and around the threshold, a passage many texts share, copies and odd rows."""
    rng = random.Random(12)
    passage = [f"p{i}" for i in range(30)]
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words", "a b c d"]
    for size in (12, 60, 200):
        base = [f"w{rng.randrange(2000)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(max(2, size // 25))):
                copy[rng.randrange(size)] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += [" ".join([f"y{rng.randrange(2000)}" for _ in range(40)] + passage) for _ in range(40)]
    texts += texts[8:20]
    return [*enumerate(texts), (3, texts[3]), (None, texts[9])]


def brute_components(rows, percent=85, width=4):
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return frozenset(zip(*(w[i:] for i in range(width)))) if len(w) >= width else frozenset([tuple(w)] if w else [])

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (i, _), g in zip(rows, group):
        lowest[g] = min((x for x in (i, lowest.get(g)) if x is not None), default=None)
    return [(i, len(s), lowest[g]) for (i, _), s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("chunk", [1_000_000, 500])
def test_near_duplicates_equal_all_pairs(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    got = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    order = lambda r: (r[0] is None, r)
    assert sorted(got, key=order) == sorted(brute_components(rows), key=order)


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    kept = keep_one_of_each_group(docs)
    expected = sorted({c for i, _, c in brute_components(rows) if i is not None})
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == expected
    assert set(kept.columns) == set(docs.columns)
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_or_have_none(spark):
    story, other = "one story told in full and at some length", "another text that has no copy at all here"
    rows = [(1, story), (2, story), (2, other), (None, "a text without an id to go by"), (None, "a text without an id to go by")]
    rows += [(None, story), (3, "the same row twice"), (3, "the same row twice"), (4, None), (5, None), (5, "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted({r for r in rows if r not in [(2, story), (None, story)]}, key=repr)


def test_pages_from_one_template_are_not_all_compared(monkeypatch):
    rng = np.random.default_rng(2)
    template = rng.integers(0, 2**40, 88, dtype=np.uint64)
    pages = [np.unique(np.append(template, rng.integers(0, 2**40, 12, dtype=np.uint64))) for _ in range(800)]
    compared = []
    count = near_duplicates._marked
    monkeypatch.setattr(near_duplicates, "_marked", lambda *a: compared.append(len(a[3])) or count(*a))
    sizes = np.array([len(p) for p in pages])
    assert near_duplicates.links(np.concatenate(pages), sizes, near_duplicates.Similarity()) == []
    assert sum(compared) < 800


def test_pipeline_drops_copies_with_a_fifth_appended(spark, rows):
    rng = random.Random(3)
    words = [f"z{rng.randrange(5000)}" for _ in range(610)]
    longer = [" ".join(words[:n]) for n in (500, 610)]
    own = [(i, t) for i, t in rows[:-2]] + [(1000 + i, t) for i, t in enumerate(longer)]
    docs = spark.createDataFrame(own, "doc_id long, text string")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert kept & {1000, 1001} == {1000}
    assert kept == {c for _, _, c in brute_components(own, 80, 5)}


def test_likelihoods(spark, rows, monkeypatch):
    # So few shared words that most have to be joined.
    monkeypatch.setattr(language_model, "SHARED_WORDS", 50)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, t in rows if i is None or i % 5 for w in [*WORD.findall((t or "").lower()), None])
    n = sum(counts.values())
    for i, words in tokens.items():
        r = got[i]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_language_model_tells_contexts_apart(spark):
    docs = spark.range(20).select(F.repeat(F.lit("b a c a "), 2_000).alias("text"))
    vocabulary = language_model.build_vocabulary(language_model.count_words(docs).checkpoint())
    learner = language_model.train(docs, vocabulary)
    a, b, c, _ = vocabulary.classes(language_model.with_ends(pa.array(["a b c"]))[0])
    model = language_model.normalise(learner.vectors)
    after_b, after_c = 10 ** model.log10(np.array([[b, c], [a, a], [c, c]]))
    assert after_b > 0.9 and after_c < 0.1
    # Chances of all classes add up to 1 after any two words.
    every = np.arange(language_model.CLASSES)
    for earlier, before in [(a, b), (c, a), (b, b), (language_model.CLASSES - 1, 7)]:
        found = np.stack([np.full_like(every, earlier), np.full_like(every, before), every])
        assert (10 ** model.log10(found)).sum() == pytest.approx(1, abs=1e-4)


def test_vectors_come_from_texts_of_all_tasks_and_rounds(spark):
    words = [f"only{i}" for i in range(16)]
    docs = spark.createDataFrame([(w,) for w in words], "text string").repartition(3)
    vocabulary = language_model.build_vocabulary(language_model.count_words(docs).checkpoint())
    before, after = language_model.Learner(vocabulary.shares()), language_model.train(docs, vocabulary)
    own = vocabulary.classes(language_model.with_ends(pa.array([" ".join(words)]))[0])
    assert (before.slopes[2 * language_model.CLASSES + own] < after.slopes[2 * language_model.CLASSES + own]).all()


def test_conversations_can_be_read_back(spark):
    # Made-up turns that try to forge control marks.
    rows = [
        (1, 1, "assistant", "x<|"), (1, 0, "user", "a<|role|>b<\\|c<"), (1, 2, "assistant", "<|end|>\n"), (1, 2, "user", None),
        (1, 3, "assistant", "$1\\"), (2, 0, None, ""), (None, None, None, None), (1, 3, "assistant", "$1\\"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, parts int")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(turns)).collect()}
    order = sorted((r[1:] for r in rows if r[0] == 1), key=lambda r: (r[0], r[1], r[2] or ""))
    whole = "".join(f"{role}\n{text or ''}\n" for _, role, text in order)
    learned = "".join(text for _, role, text in order if role == "assistant")
    assert got[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["n_turns"], got[None]["n_turns"]) == (6, len(learned), 1, 1)


def test_pipeline(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, folder).checkpoint()
        assert 0 < kept.count() <= docs.count()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns
            assert stage(spark, docs.limit(0), folder).count() == 0
        docs = kept
