"""Streaming jobs on small landing folders built here: restarts, replays and late lines."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.streaming import jobs, tables

UTC = dt.timezone.utc


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_sums_replay_adds_nothing_twice(spark, scratch):
    key, value = (StructType.fromDDL(c) for c in ("k string", "n bigint"))
    table = str(scratch / "totals")
    want: Counter[str] = Counter()
    for batch in range(5):
        counts = {"a": batch + 1, f"k{batch}": 10}
        deltas = spark.createDataFrame(list(counts.items()), "k string, n bigint")
        before = {p: p.stat().st_mtime_ns for p in (scratch / "totals").rglob("*.parquet")}
        for _ in range(1 + batch % 2):  # every other batch again, as after a failure
            tables.write_batch_partition(deltas, table, batch)
        assert all(p.stat().st_mtime_ns == t for p, t in before.items())  # earlier batches are left alone
        want.update(counts)
        got = tables.read_sums(spark, table, key, value).collect()
        assert sorted((r["k"], r["n"]) for r in got) == sorted(want.items())


def test_a_table_takes_batches_of_one_checkpoint_only(spark, scratch):
    landing, index = scratch / "landing", str(scratch / "index")
    land(spark, [("a", 0, "x y")], "path string, offset bigint, line string", landing)
    run(jobs.inverted_index_merge(spark, str(landing), index, str(scratch / "c1")))
    run(jobs.inverted_index_merge(spark, str(landing), index, str(scratch / "c1")))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run(jobs.inverted_index_merge(spark, str(landing), index, str(scratch / "c2")))
    assert jobs.read_term_file_counts(spark, index).count() == 2


def test_word_count_and_distinct_lines_over_text_files_with_restarts(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    waves = [{"a.txt": "x y\ny x\n"}, {"b.txt": "x\n\n z\tz\n"}, {"c.txt": "x y\n"}]
    counts, lines = str(scratch / "counts"), str(scratch / "lines")
    every_line: list[str] = []
    for wave in waves:
        for name, text in wave.items():
            (landing / name).write_text(text, encoding="utf-8")
            every_line += text.split("\n")[:-1]
        run(jobs.word_count_stream(spark, str(landing), counts, str(scratch / "cp_counts"), fmt="text"))
        run(jobs.distinct_lines_stream(spark, str(landing), lines, str(scratch / "cp_lines"), fmt="text"))
    want = Counter(w for line in every_line for w in line.replace("\t", " ").split())
    assert {r["word"]: r["n"] for r in spark.read.parquet(counts).collect()} == want
    emitted = [r["line"] for r in spark.read.parquet(lines).collect()]
    assert sorted(emitted) == sorted(set(every_line))


FLOW = "path string, offset bigint, line string, landed_at timestamp"


def flow_line(ms: int, phone: str, up: int, down: int) -> str:
    return "\t".join([str(ms), phone, "ap", "1.2.3.4", "h", "c", "1", str(up), str(down), "200"])


def test_flow_ingest_takes_each_line_once(spark, scratch):
    landing, table, rejects = scratch / "landing", str(scratch / "flow"), str(scratch / "rejects")
    t0 = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    file_a = [("a.log", 0, flow_line(1, "p", 1, 2), t0), ("a.log", 40, "broken", t0)]
    file_b = [("b.log", 0, flow_line(2, "q", 3, 4), t0 + dt.timedelta(hours=1))]
    for wave in (file_a, file_a + file_b, file_b):  # a and b both delivered twice, a twice in one wave
        land(spark, wave, FLOW, landing)
        run(jobs.flow_ingest_incremental(spark, str(landing), table, rejects, str(scratch / "cp")))
    got = sorted((r["path"], r["offset"], r["phone"], r["sum_flow"]) for r in jobs.read_flow_table(spark, table).collect())
    assert got == [("a.log", 0, "p", 3), ("b.log", 0, "q", 7)]
    bad = spark.read.parquet(rejects).select("path", "offset", "reason").distinct().collect()
    assert [tuple(r) for r in bad] == [("a.log", 40, "short")]


def test_flow_totals_stream_matches_batch(spark, scratch):
    landing, totals = scratch / "landing", str(scratch / "totals")
    t0 = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    waves = [
        [("a.log", 0, flow_line(1, "p", 1, 2), t0), ("a.log", 10, flow_line(2, "q", 5, 5), t0)],
        [("b.log", 0, flow_line(3, "p", 10, 20), t0), ("b.log", 0, flow_line(3, "p", 10, 20), t0)],
    ]
    for wave in waves:
        land(spark, wave, FLOW, landing)
        run(jobs.flow_totals_stream(spark, str(landing), totals, str(scratch / "rejects"), str(scratch / "cp")))
    got = {r["phone"]: (r["up_flow"], r["down_flow"], r["sum_flow"]) for r in jobs.read_flow_totals(spark, totals).collect()}
    assert got == {"p": (21, 42, 63), "q": (5, 5, 10)}


def test_volumes_of_a_line_may_add_up_past_64_bits(spark, scratch):
    landing, totals = scratch / "landing", str(scratch / "totals")
    at, most = dt.datetime(2026, 3, 2, tzinfo=UTC), 2**63 - 1
    lines = [flow_line(1, "p", most, 1), flow_line(2, "p", -most, 0)]
    land(spark, [("a.log", i, line, at) for i, line in enumerate(lines)], FLOW, landing)
    run(jobs.flow_totals_stream(spark, str(landing), totals, str(scratch / "rejects"), str(scratch / "cp")))
    assert [tuple(r) for r in jobs.read_flow_totals(spark, totals).collect()] == [("p", 0, 1, 1)]


def test_tables_are_empty_before_a_valid_line_lands(spark, scratch):
    landing, at = scratch / "landing", dt.datetime(2026, 3, 2, tzinfo=UTC)
    land(spark, [("a.log", 0, "broken", at), ("a.log", 7, None, at)], FLOW, landing)
    totals, table, index = (str(scratch / name) for name in ("totals", "table", "index"))
    run(jobs.flow_totals_stream(spark, str(landing), totals, str(scratch / "r1"), str(scratch / "c1")))
    run(jobs.flow_ingest_incremental(spark, str(landing), table, str(scratch / "r2"), str(scratch / "c2")))
    assert jobs.read_flow_totals(spark, totals).count() == jobs.read_flow_table(spark, table).count() == 0
    assert spark.read.parquet(str(scratch / "r1")).count() == 2
    land(spark, [("b.txt", 0, None)], "path string, offset bigint, line string", scratch / "texts")
    run(jobs.inverted_index_merge(spark, str(scratch / "texts"), index, str(scratch / "c3")))
    assert jobs.read_term_file_counts(spark, index).count() == 0


def test_hourly_traffic_drops_late_lines_and_closes_hours(spark, scratch):
    landing, out, state = scratch / "landing", str(scratch / "hours"), str(scratch / "state")
    hour = 3_600_000
    base = 1_772_400_000_000 - 1_772_400_000_000 % hour  # an hour boundary in March 2026
    t0 = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    waves = [
        [("1.log", 0, flow_line(base + 10, "p", 1, 1), t0)],
        # Lands later: its report time sets the frontier to base + 5h.
        [("2.log", 0, flow_line(base + 5 * hour, "p", 1, 1), t0 + dt.timedelta(minutes=1))],
        # Lands later still: base + 1.5h is 3.5h before the frontier (dropped); base + 2.5h is kept.
        [
            ("3.log", 0, flow_line(base + 3 * hour // 2, "p", 7, 7), t0 + dt.timedelta(minutes=2)),
            ("3.log", 80, flow_line(base + 5 * hour // 2, "p", 2, 2), t0 + dt.timedelta(minutes=2)),
        ],
    ]
    for wave in waves:
        land(spark, wave, FLOW, landing)
        run(jobs.hourly_traffic_stream(spark, str(landing), out, state, str(scratch / "cp")))
    closed = spark.read.parquet(out)
    hours_closed = sorted(r["hour"] for r in closed.select(F.unix_millis("hour").alias("hour")).collect())
    # Frontier base + 5h minus 3h closes every hour ending at or before base + 2h.
    assert hours_closed == [base]
    final = {
        (r["h"] - base) // hour: (r["lines"], r["up_flow"])
        for r in jobs.read_hourly_traffic(spark, out, state).select(F.unix_millis("hour").alias("h"), "lines", "up_flow").collect()
    }
    assert final == {0: (1, 1), 2: (1, 2), 5: (1, 1)}


def test_streaming_command_line(scratch):
    landing = scratch / "landing"
    landing.mkdir()
    (landing / "a.txt").write_text("x y x\n", encoding="utf-8")
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    args = [
        sys.executable, "-m", "skein.streaming", "word_count_stream",
        "--landing", str(landing), "--output", str(scratch / "counts"),
        "--checkpoint", str(scratch / "cp"), "--format", "text", "--master", "local[2]",
    ]
    done = subprocess.run(args, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(scratch / "counts")).to_pydict()
    assert dict(zip(table["word"], table["n"])) == {"x": 2, "y": 1}


def test_lines_of_a_file_may_arrive_out_of_order_and_twice(spark, scratch):
    landing, table, rejects = scratch / "landing", str(scratch / "flow"), str(scratch / "rejects")
    index = str(scratch / "index")
    landing.mkdir()
    line = "1\t13500000001\tm\t1.1.1.1\th\tc\t1\t5\t6\t200"
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    for offsets in ([300, 200], [100, 200], [0, 300], [400]):
        land(spark, [("a", o, line, at) for o in offsets], FLOW, landing)
    run(jobs.flow_ingest_incremental(spark, str(landing), table, rejects, str(scratch / "c1"), max_files_per_trigger=1))
    got = sorted(r["offset"] for r in jobs.read_flow_table(spark, table).collect())
    assert got == [0, 100, 200, 300, 400]
    run(jobs.inverted_index_merge(spark, str(landing), index, str(scratch / "c2"), max_files_per_trigger=1))
    assert {r["n"] for r in jobs.read_term_file_counts(spark, index).collect()} == {5}


def test_lines_that_landed_together_may_come_in_two_batches(spark, scratch):
    landing, out, state = scratch / "landing", str(scratch / "hours"), str(scratch / "state")
    landing.mkdir()
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    for i, ms in enumerate((50 * 3_600_000, 3_600_000)):
        land(spark, [("a", i, f"{ms}\t13500000001\tm\t1.1.1.1\th\tc\t1\t5\t6\t200", at)], FLOW, landing)
        run(jobs.hourly_traffic_stream(spark, str(landing), out, state, str(scratch / "cp")))
    assert jobs.read_hourly_traffic(spark, out, state).count() == 2


def check_batches_are_read_once(spark, start, schema, waves, landing, seen):
    """Each batch's files are scanned once, and its lines remembered in a file for each part of the memory."""
    for wave in waves:
        land(spark, wave, schema, landing)
        query = start()
        run(query)
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(wave)
    files = [p.parent for p in Path(seen).rglob("*.parquet")]
    assert files and len(files) == len(set(files))


def test_flow_ingest_reads_each_batch_once(spark, scratch):
    landing, table, rejects = str(scratch / "landing"), str(scratch / "flow"), str(scratch / "rejects")
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    waves = [[(name, i, flow_line(i, "p", 1, 2), at) for i in range(50)] for name in ("a.log", "b.log", "a.log")]
    waves[2].append(("a.log", 50, "broken", at))

    def start():
        return jobs.flow_ingest_incremental(spark, landing, table, rejects, str(scratch / "cp"))

    check_batches_are_read_once(spark, start, FLOW, waves, landing, f"{table}_seen")
    assert jobs.read_flow_table(spark, table).count() == 100
    assert [r["line"] for r in spark.read.parquet(rejects).collect()] == ["broken"]


def test_index_merge_reads_each_batch_once(spark, scratch):
    landing, index = str(scratch / "landing"), str(scratch / "index")
    waves = [[(name, i, "x y x") for i in range(50)] for name in ("a.txt", "b.txt", "a.txt")]
    waves[2] += [("a.txt", 50, "x"), ("a.txt", 50, "x"), ("a.txt", 51, None)]

    def start():
        return jobs.inverted_index_merge(spark, landing, index, str(scratch / "cp"))

    check_batches_are_read_once(spark, start, "path string, offset bigint, line string", waves, landing, f"{index}_seen")
    counts = {(r["word"], r["file"]): r["n"] for r in jobs.read_term_file_counts(spark, index).collect()}
    assert counts == {("x", "a.txt"): 101, ("y", "a.txt"): 50, ("x", "b.txt"): 100, ("y", "b.txt"): 50}
