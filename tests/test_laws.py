"""Laws the operators must keep on any input, checked on generated lines and partitionings."""

from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein import jobs
from skein.operators import lines as line_ops
from skein.operators import numbers, words
from skein.operators.records import LENIENT, parse_integers, valid

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
line_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab: \t\x0c\x0b,.é") + ["\U0001F600", "　"]), max_size=30),
)


def frame(spark, lines, partitions):
    return spark.createDataFrame([(f"f{i % 3}.txt", i, t) for i, t in enumerate(lines)], "path string, offset bigint, line string").repartition(partitions)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_word_laws(spark, lines, partitions):
    df = frame(spark, lines, partitions)
    ws = words.word_count(df, "whitespace")
    total_ws = words.words(df, "whitespace").count()
    assert ws.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] == total_ws
    sp = words.word_count(df, "spaces")
    # Routed outputs together are the unrouted count, each word in exactly one bucket.
    assert rows(words.word_count_by_length(df).drop("bucket"), "word", "n") == rows(sp, "word", "n")
    # Postings of the index add up to the space-split counts.
    tfc = words.term_file_counts(df)
    assert rows(tfc.groupBy("word").agg(F.sum("n").alias("n")), "word", "n") == rows(sp, "word", "n")
    # The result does not depend on how the input is partitioned.
    assert rows(words.word_count(frame(spark, lines, 1), "whitespace"), "word", "n") == rows(ws, "word", "n")


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_distinct_lines_is_idempotent(spark, lines, partitions):
    once = line_ops.distinct_lines(frame(spark, lines, partitions))
    twice = line_ops.distinct_lines(once)
    assert rows(once, "line") == rows(twice, "line") == sorted((t,) for t in set(lines) if t is not None)


numbers_text = st.one_of(st.integers(min_value=-(2**31), max_value=2**31 - 1).map(str), st.sampled_from(["0", "007", "-0", "x", ""]))


@SETTINGS
@given(st.lists(numbers_text, min_size=1, max_size=80), st.integers(min_value=1, max_value=7))
def test_positions_are_one_to_n(spark, texts, partitions):
    values = valid(parse_integers(frame(spark, texts, partitions)), LENIENT)
    numbered = numbers.sort_numbered(values)
    got = rows(numbered, "pos", "value")
    want = sorted(int(t) for t in texts if t and t.lstrip("+-").isdigit())
    assert [p for p, _ in got] == list(range(1, len(want) + 1))
    assert [v for _, v in got] == want


# ----------------------------------------------------------------------------- lenient mode of every parsing job

# Each case: a folder with good and malformed lines, the job, and the number of malformed lines.
LENIENT_CASES = {
    "sort_numbered": ("5\n 6\n7\n1.5\n\n", jobs.sort_numbered, 3),
    "average_scores": ("ann 5\nbo\nann\t4\ncy 9.5\ncy 3\n", jobs.average_scores, 3),
    "traffic_totals": ("r\tp1\tx\tx\tx\tx\t1\t2\t3\nshort\nr\tp2\tx\tx\tx\tx\t1\t-\t3\n\n", jobs.traffic_totals, 3),
    "traffic_totals_by_area": ("r\t13\tx\tx\tx\tx\t1\t2\t3\nr\t13500\tx\tx\tx\tx\t1\t2\t3\n", jobs.traffic_totals_by_area, 1),
    "traffic_sorted": ("a\tx\tx\tx\tx\tx\t9\nb\tx\n", jobs.traffic_sorted, 1),
    "grouped_report": ("1 2\na 1\n\n1 b\n3\n", jobs.grouped_report, 2),
}


@pytest.mark.parametrize("name", sorted(LENIENT_CASES))
def test_lenient_jobs_write_rejects(spark, scratch, name):
    text, job, bad = LENIENT_CASES[name]
    folder = scratch / "in"
    folder.mkdir()
    (folder / "data.txt").write_text(text, encoding="utf-8")
    rejects = scratch / "rejects"
    out = job(spark, str(folder), str(scratch / "out"), on_error=LENIENT, rejects=str(rejects))
    assert Path(out).exists()
    rejected = spark.read.parquet(str(rejects))
    assert rejected.count() == bad
    lines = text.split("\n")
    offsets = {sum(len(x.encode("utf-8")) + 1 for x in lines[:i]): line for i, line in enumerate(lines[:-1])}
    for r in rejected.collect():
        assert offsets[r["offset"]] == r["line"]
