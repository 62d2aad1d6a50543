"""Mixing sources: targets, fixed sizes and odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from skein.llm.mixing import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share all words by weight; what a source can't use is shared again by the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        shares = {s: left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        above = {s for s in shares if shares[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return shares | {s: most * sizes[s] for s in full}
        full |= above


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), "big", "x") for i in range(600)]
    rows += [(1000 + i, "some words  here\n" * (i % 7), name, "x") for i in range(150) for name in ("a", "b", None, "é", "")]
    # Every source has a size of its own, by which results tell them apart.
    rows += [(2000 + i, "more " * i, name, "x") for i, name in enumerate(("b", None, "é", ""), start=1)]
    rows += [(None, "no id", "a", "x"), (1, None, "a", "x"), (2, "same row", "a", "x"), (2, "same row", "a", "x")]
    rows += [(3, "long " * 200_000, "long", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_sources_get_their_targets(documents):
    sizes = defaultdict(int)
    for r in documents.collect():
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    want = plain_targets(sizes)
    by_size = {sizes[s]: s for s in sizes}
    assert len(by_size) == len(sizes)
    got = mix_sources(documents).collect()
    assert len(got) == documents.count()
    taken = defaultdict(int)
    for r in got:
        source = by_size[r["source_size"]]
        assert r["target"] == pytest.approx(want[source])
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[source] += r["taken"]
    for source in set(sizes) - {"long"}:
        assert taken[source] == pytest.approx(want[source], rel=0.02, abs=9)


def test_reruns_agree_however_rows_lie(documents):
    rows = [sorted(map(tuple, mix_sources(d).collect()), key=repr) for d in (documents, documents.repartition(7))]
    assert rows[0] == rows[1]


def test_longer_documents_have_better_chances(spark):
    rows = [(i, "w " * (100 if i % 2 else 20), s) for i in range(1000) for s in ("a", "c")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1, 3)).collect()
    copies = lambda size: sum(r["copies"] for r in got if r["size"] == size and r["target"] < r["source_size"])
    assert copies(20) * 3 < copies(100)


def test_nothing_to_mix(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    empty = mix_sources(spark.createDataFrame([(1, None, "a"), (2, " ", None)], schema)).collect()
    assert {(r["doc_id"], r["taken"], r["target"]) for r in empty} == {(1, 0, 0.0), (2, 0, 0.0)}
