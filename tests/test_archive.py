"""The archive of log lines: nothing lost, nothing twice, few files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from skein import jobs
from skein.sinks.archive import _placed, archive_lines, archive_report, pack_archive, read_archive

SCHEMA = "path string, offset bigint, line string, landed_at timestamp"


def landed(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 23, 59, tzinfo=dt.timezone.utc)


def rows(paths, day, lines=3):
    return [(p, 10 * i, "" if i == 1 else f"{p} line {i}", landed(day)) for p in paths for i in range(lines)]


def stored(spark, path):
    return sorted((r["path"], r["offset"], r["line"], r["day"].day) for r in read_archive(spark, path).collect())


def files(path):
    return sorted(str(p) for p in Path(path).glob("day=*/*.parquet"))


@pytest.fixture()
def archive(scratch):
    return str(scratch / "archive")


def test_archiving_again_changes_nothing(spark, archive):
    first = spark.createDataFrame(rows("abc", 2) + rows("c", 2) + rows("d", 3), SCHEMA).repartition(9)
    archive_lines(first, archive)
    want, before = stored(spark, archive), files(archive)
    assert want == sorted((p, o, line, t.day) for p, o, line, t in {*rows("abc", 2), *rows("d", 3)})
    assert len(before) == 2
    archive_lines(first, archive)
    assert stored(spark, archive) == want and files(archive) == before
    # A longer copy of a file that lands later only adds its new lines.
    archive_lines(spark.createDataFrame(rows("a", 4, lines=5), SCHEMA), archive)
    assert len(stored(spark, archive)) == len(want) + 2


def test_many_small_runs_are_packed(spark, archive):
    for i in range(7):
        archive_lines(spark.createDataFrame(rows([f"file {i}"], 2), SCHEMA), archive)
        assert len(files(archive)) <= 2
    assert len(stored(spark, archive)) == 21
    report = archive_report(read_archive(spark, archive)).collect()
    assert [(r["files"], r["lines"]) for r in report] == [(7, 21)]
    assert report[0]["bytes"] == sum(len(line) + 1 for _, _, line, _ in stored(spark, archive))


def test_large_days_get_several_files(spark, archive):
    # Otherwise Spark puts partitions of so little text together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        archive_lines(spark.createDataFrame(rows([f"f{i}" for i in range(200)], 2), SCHEMA), archive, file_bytes=1000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 2 <= len(files(archive)) <= 8
    before = stored(spark, archive)
    pack_archive(spark, archive)
    assert len(files(archive)) == 1 and stored(spark, archive) == before


def test_folder_of_files(spark, scratch, archive):
    folder = scratch / "in"
    folder.mkdir()
    (folder / "a.log").write_text("x\n\ny\n")
    jobs.archive_log(spark, str(folder), archive)
    (folder / "b.log").write_text("x\n")
    jobs.archive_log(spark, str(folder), archive)
    assert [(Path(p).name, offset, line) for p, offset, line, _ in stored(spark, archive)] == [
        ("a.log", 0, "x"), ("a.log", 2, ""), ("a.log", 3, "y"), ("b.log", 0, "x"),
    ]


def test_lines_of_an_archived_file_are_sorted_once(spark):
    """Each sort holds all lines that a task writes to one file."""
    schema = "path string, offset bigint, line string, landed_at timestamp, day date"
    placed = _placed(spark.createDataFrame([], schema), 1 << 30)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [day" in step and "offset" in step for step in plan.splitlines()) == 1
