"""Phrase search from a saved index."""

from __future__ import annotations

import pytest

from skein.operators.phrases import BUCKETS, save_phrase_index, search_phrases

LINES = [
    ("a", 0, "one two  one two one"), ("a", 21, "two"), ("a", 25, None), ("a", 25, None), ("b", 0, " One two\tone two"),
    ("b", 17, "two two two"), ("b", 17, "two two two"), ("b", 29, ""), ("c", 0, "three " * 5000 + "one two"),
]
PHRASES = ["one two", "two two", "two  one two", "two", "", " ", "absent two", "one two"]


def plain(lines, phrases):
    found = set()
    for path, offset, line in lines:
        words = [w for w in (line or "").split(" ") if w]
        for phrase in phrases:
            asked = [w for w in phrase.split(" ") if w]
            places = range(len(words) - len(asked) + 1) if asked else []
            found |= {(phrase, path, offset, i + 1) for i in places if words[i : i + len(asked)] == asked}
    return found


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    lines = spark.createDataFrame(LINES, "path string, offset bigint, line string")
    path = save_phrase_index(lines.filter("path != 'c'"), str(tmp_path_factory.mktemp("index") / "index"))
    # Lines of a known file are added again, and those of a new one for the first time.
    return save_phrase_index(lines.filter("path != 'a'"), path)


def test_equals_a_scan(spark, index):
    got = [tuple(r) for r in search_phrases(spark, index, PHRASES).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(LINES, PHRASES)


def test_reads_only_the_buckets_of_its_words(spark, index):
    plan = search_phrases(spark, index, ["one two"])._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("]")[0]
    assert "bucket" in filters and filters.count(",") < BUCKETS // 8
    assert "In(word, [" in plan
