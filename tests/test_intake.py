"""Taking deliveries into a corpus, and pseudonyms in place of phone numbers."""

from __future__ import annotations

import pytest

from skein.operators.intake import STRETCH, count_words, intake_report, read_corpus, take_in
from skein.plans import traffic

LINES = "path string, offset bigint, line string"


def tables(spark, corpus):
    return {t: sorted(map(str, read_corpus(spark, corpus, t).drop("delivery").collect())) for t in ("lines", "rejects", "words")}


def test_deliveries_can_be_repeated_in_any_way(spark, scratch):
    old = spark.createDataFrame([("old", 0, "known word\x00"), ("old", 11, None)], LINES)
    new = spark.createDataFrame(
        [("a", 0, "known new"), ("a", 10, "new new\x85"), ("a", 19, None), ("b", 0, "new\tone"), ("b", 0, "new\tone"), ("c", 0, "")], LINES
    )
    corpus = take_in(old, str(scratch / "corpus"), "first", checked=False)
    take_in(new, corpus, "second")
    want = {("a", 3, 2, 1), ("b", 1, 0, 1), ("c", 1, 0, 0)}
    assert {tuple(r) for r in intake_report(spark, corpus, "second").collect()} == want
    before = tables(spark, corpus)
    assert len(before["lines"]) == 5 and len(before["rejects"]) == 2
    take_in(new, corpus, "second")  # as after a failure
    take_in(new.unionByName(old), corpus, "third")  # delivered once more
    assert tables(spark, corpus) == before
    take_in(spark.createDataFrame([("a", 30, "a later line")], LINES), corpus, "fourth")
    assert {tuple(r) for r in intake_report(spark, corpus, "fourth").collect()} == {("a", 1, 0, 3)}


def test_words_of_a_long_file_are_counted_in_as_many_tasks_as_asked(spark):
    rows = [("a", 0, "one two  one"), ("a", STRETCH - 1, "one"), ("a", STRETCH, "two"), ("b", 5 * STRETCH, "one"), ("b", 0, "")]
    words = count_words(spark.createDataFrame(rows, LINES), 37)
    assert {tuple(r) for r in words.collect()} == {("one", "a", 3), ("two", "a", 2), ("one", "b", 1)}
    assert words._jdf.queryExecution().executedPlan().toString().count(", 37), REPARTITION_BY_NUM") >= 2


def test_pseudonyms(spark, data_dir):
    # Made-up secrets.
    one, other = b"a secret of the test", b"another secret of it"
    folder = str(data_dir / "odd")
    key = lambda df: {(r["path"], r["offset"]): r["phone_id"] for r in df.collect()}
    first = key(traffic.pseudonymized_flow_log(spark, folder, one))
    assert first == key(traffic.pseudonymized_flow_log(spark, folder, one))
    assert not set(first.values()) & set(key(traffic.pseudonymized_flow_log(spark, folder, other)).values())
    phones = {(r["path"], r["offset"]): r["phone"] for r in traffic._events(spark, folder).collect()}
    assert first.keys() == phones.keys()
    pairs = {(phones[k], first[k]) for k in first}
    assert len(pairs) == len(set(phones.values())) == len(set(first.values()))
    with pytest.raises(ValueError, match="16 bytes"):
        traffic.pseudonymized_flow_log(spark, folder, b"short")


def test_secret_is_in_no_plan(spark, data_dir):
    secret = b"a secret of the test"  # made up
    plan = traffic.pseudonymized_flow_log(spark, str(data_dir / "odd"), secret)._jdf.queryExecution().toString()
    assert secret.decode() not in plan and secret.hex() not in plan.lower()
