"""Spelling suggestions against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from skein.operators import spelling
from skein.operators.spelling import spelling_suggestions
from skein.plans import corpus


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1 :])


def plain(counts: dict[str, int]) -> set:
    frequent = [(-n, w) for w, n in counts.items() if n >= 100]
    found = set()
    for word, n in counts.items():
        near = [(m, w) for m, w in frequent if -m >= 100 * n and abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        if len(word) >= 4 and near:
            m, w = min(near, key=lambda x: (x[0], x[1].encode()))
            found.add((word, n, w, -m))
    return found


def test_equals_comparing_all_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 8))) for _ in range(3000)}
    counts = {w: int(10 ** rng.uniform(0, 4)) for w in words}
    # Words longer than a key is kept whole, and one far longer.
    long = "longword" * 6
    counts |= {long: 500, long[:-1]: 2, long[1:] + "x": 1, long[:9] + "_" + long[10:]: 5, "y" * 3000: 100, "y" * 2999: 1}
    got = spelling_suggestions(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(got) > 100
    assert {tuple(r) for r in got} == plain(counts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus(spark, data_dir, folder):
    tables = str(data_dir / folder)
    counts = {r["word"]: r["n"] for r in corpus.normalized_word_count(spark, tables).collect()}
    assert {tuple(r) for r in corpus.spelling_suggestions(spark, tables).collect()} == plain(counts)


def test_candidates_stay_few(spark):
    """A thousand words that differ in one place get one candidate per key, not one per frequent word."""
    rows = [(f"stem{chr(0x4E00 + i)}", 10_000 + i if i % 2 else 1) for i in range(1000)]
    counts = spark.createDataFrame(rows, "word string, n bigint")
    keyed = counts.filter("n >= 100").select("word", spelling.F.explode(spelling._keys("shorter", "longer")).alias("key"))
    assert keyed.groupBy("key").count().agg({"count": "max"}).first()[0] == 500
    got = spelling_suggestions(counts).collect()
    assert len(got) == 500 and {r["suggestion_n"] for r in got} == {10_999}
