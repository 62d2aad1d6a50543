"""File-to-file jobs on small hand-made folders: exact output bytes, strict and lenient parsing."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skein import jobs
from skein.operators.records import LENIENT, STRICT
from skein.sources.text_files import read_lines


def make_folder(root: Path, files: dict[str, str]) -> str:
    folder = root / "in"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("utf-8"))
    return str(folder)


def read_output(folder: str | Path) -> list[str]:
    """Lines of all part files of a text output, in part-file name order."""
    parts = sorted(p for p in Path(folder).iterdir() if p.name.startswith("part-"))
    out: list[str] = []
    for p in parts:
        out.extend(p.read_text(encoding="utf-8").splitlines())
    return out


def routed(folder: str | Path, column: str) -> dict[int, list[str]]:
    return {
        int(d.name.split("=")[1]): read_output(d) for d in sorted(Path(folder).iterdir()) if d.name.startswith(f"{column}=")
    }


WORDS = {"word.txt": "a the\nthe  spark\nThe\tspark\n\n a, a\U0001F600 \n"}


def test_word_count(spark, scratch):
    out = jobs.word_count(spark, make_folder(scratch, WORDS), str(scratch / "out"))
    assert read_output(out) == ["The\t1", "a\t1", "a,\t1", "a\U0001F600\t1", "spark\t2", "the\t2"]


def test_word_count_spaces(spark, scratch):
    out = jobs.word_count_spaces(spark, make_folder(scratch, WORDS), str(scratch / "out"))
    assert read_output(out) == ["The\tspark\t1", "a\t1", "a,\t1", "a\U0001F600\t1", "spark\t1", "the\t2"]


def test_word_count_by_length(spark, scratch):
    out = jobs.word_count_by_length(spark, make_folder(scratch, WORDS), str(scratch / "out"))
    assert routed(out, "bucket") == {
        0: ["The\tspark\t1", "a\U0001F600\t1", "the\t2"],
        1: ["a\t1"],
        2: ["a,\t1", "spark\t1"],
    }


def test_output_must_not_exist(spark, scratch):
    folder = make_folder(scratch, WORDS)
    (scratch / "out").mkdir()
    with pytest.raises(Exception):
        jobs.word_count(spark, folder, str(scratch / "out"))


def test_distinct_lines(spark, scratch):
    files = {"a.txt": "b 1\na 1\nb 1\n\n", "b.txt": "a 1\r\na 1 \nA 1"}
    out = jobs.distinct_lines(spark, make_folder(scratch, files), str(scratch / "out"))
    assert read_output(out) == ["", "A 1", "a 1", "a 1 ", "b 1"]


def test_inverted_index(spark, scratch):
    files = {"f1.txt": "red fox red\n", "f2.txt": "fox  den\nred\n"}
    out = jobs.inverted_index(spark, make_folder(scratch, files), str(scratch / "out"))
    assert read_output(out) == ["den\tf2.txt:1;", "fox\tf1.txt:1;f2.txt:1;", "red\tf1.txt:2;f2.txt:1;"]


def test_sort_numbered(spark, scratch):
    files = {"a.txt": "10\n2\n-3\n", "b.txt": "2\n+7\n007\n"}
    out = jobs.sort_numbered(spark, make_folder(scratch, files), str(scratch / "out"))
    assert read_output(out) == ["1\t-3", "2\t2", "3\t2", "4\t7", "5\t7", "6\t10"]


@pytest.mark.parametrize("bad", ["", " 12", "1.5", "2147483648", "１２"])
def test_sort_numbered_strict_fails(spark, scratch, bad):
    folder = make_folder(scratch, {"a.txt": f"1\n{bad}\n3\n"})
    with pytest.raises(Exception, match="malformed"):
        jobs.sort_numbered(spark, folder, str(scratch / "out"), on_error=STRICT)


def test_sort_numbered_lenient_writes_rejects(spark, scratch):
    folder = make_folder(scratch, {"a.txt": "10\n2\n\n 12\n-3\n"})
    out = jobs.sort_numbered(spark, folder, str(scratch / "out"), on_error=LENIENT)
    assert read_output(out) == ["1\t-3", "2\t2", "3\t10"]
    rejects = spark.read.parquet(str(scratch / "out_rejects")).orderBy("offset").collect()
    assert [(r["offset"], r["line"]) for r in rejects] == [(5, ""), (6, " 12")]
    assert all(r["path"].endswith("/a.txt") for r in rejects)


def test_average_scores(spark, scratch):
    files = {"math.txt": "ann 90\nbo 61\ncy -3\n", "art.txt": "ann  85 extra\nbo 60\ncy -4\n"}
    out = jobs.average_scores(spark, make_folder(scratch, files), str(scratch / "avg"))
    assert Path(out).parent == scratch
    assert Path(out).name.startswith("avg") and len(Path(out).name) == 17 and Path(out).name[3:].isdigit()
    assert read_output(out) == ["ann\t87", "bo\t60", "cy\t-3"]


@pytest.mark.parametrize("bad", ["", "ann", "ann\t90", "ann 9.5"])
def test_average_scores_strict_fails(spark, scratch, bad):
    folder = make_folder(scratch, {"a.txt": f"bo 1\n{bad}\n"})
    with pytest.raises(Exception, match="malformed"):
        jobs.average_scores(spark, folder, str(scratch / "out"))


TRAFFIC = {
    "1.txt": "r1\t13500000001\tx\tx\tx\tx\t4\t100\t200\n"
    "r2\t13500000001\tx\tx\tx\tx\t9\t1\t2\n"
    "r3\t13900000002\tx\tx\tx\tx\t4\t3\t300\n"
    "r4\t15000000003\tx\tx\t\tx\t1\t5\t600\t70\n"
}


def test_traffic_totals(spark, scratch):
    out = jobs.traffic_totals(spark, make_folder(scratch, TRAFFIC), str(scratch / "out"))
    assert read_output(out) == [
        "13500000001\t101\t202\t303",
        "13900000002\t3\t300\t303",
        "15000000003\t600\t70\t670",
    ]


def test_traffic_totals_by_area(spark, scratch):
    out = jobs.traffic_totals_by_area(spark, make_folder(scratch, TRAFFIC), str(scratch / "out"))
    assert routed(out, "area") == {
        0: ["13500000001\t101\t202\t303"],
        1: [],
        2: [],
        3: [],
        4: ["13900000002\t3\t300\t303"],
        5: ["15000000003\t600\t70\t670"],
    }


def test_traffic_sorted(spark, scratch):
    out = jobs.traffic_sorted(spark, make_folder(scratch, TRAFFIC), str(scratch / "out"))
    assert read_output(out) == ["r2\t9\t9\t18", "r4\t5\t5\t10", "r1\t4\t4\t8", "r3\t4\t4\t8"]


def test_traffic_area_short_phone_is_malformed(spark, scratch):
    folder = make_folder(scratch, {"1.txt": "r\t13\tx\tx\tx\tx\t4\t1\t2\n"})
    with pytest.raises(Exception, match="malformed"):
        jobs.traffic_totals_by_area(spark, folder, str(scratch / "out"))


def test_grouped_report(spark, scratch):
    files = {"file.txt": "10 5\n2 9\n\n2\n2\t-1 99\n10 5\n-4 3\n"}
    out = jobs.grouped_report(spark, make_folder(scratch, files), str(scratch / "out"))
    assert read_output(out) == ["-------", "-4\t3", "-------", "2\t-1", "2\t0", "2\t9", "-------", "10\t5", "10\t5"]


@pytest.mark.parametrize("bad", ["a 1", "1 b", "3000000000 1"])
def test_grouped_report_strict_fails(spark, scratch, bad):
    folder = make_folder(scratch, {"file.txt": f"1 2\n{bad}\n"})
    with pytest.raises(Exception, match="malformed"):
        jobs.grouped_report(spark, folder, str(scratch / "out"))


def test_parse_traffic_log_table(spark, scratch):
    folder = make_folder(scratch, {"1.txt": TRAFFIC["1.txt"] + "short\tline\n"})
    out = jobs.parse_traffic_log(spark, folder, str(scratch / "typed"), on_error=LENIENT)
    typed = spark.read.parquet(out)
    assert typed.columns == ["path", "offset", "phone", "up_flow", "down_flow", "sum_flow", "landed_at"]
    assert typed.count() == 4
    assert typed.filter("landed_at IS NULL OR offset IS NULL").count() == 0
    rejects = spark.read.parquet(str(scratch / "typed_rejects")).collect()
    assert [(r["reason"], r["line"]) for r in rejects] == [("short", "short\tline")]


def test_command_line(scratch):
    folder = make_folder(scratch, WORDS)
    out = scratch / "cli_out"
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    done = subprocess.run(
        [sys.executable, "-m", "skein", "word_count", folder, str(out), "--master", "local[2]"],
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert read_output(out) == ["The\t1", "a\t1", "a,\t1", "a\U0001F600\t1", "spark\t2", "the\t2"]


def test_command_line_query(scratch, data_dir):
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    out = scratch / "counts"
    done = subprocess.run(
        [sys.executable, "-m", "skein", "query", "word_count", str(data_dir / "sf0.001"), str(out), "--master", "local[2]"],
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.column_names == ["word", "n"] and table.num_rows > 0


@pytest.mark.parametrize("name", sorted(jobs.JOBS))
def test_jobs_on_an_empty_file(spark, scratch, name):
    folder = make_folder(scratch, {"empty.txt": ""})
    out = jobs.JOBS[name](spark, folder, str(scratch / "out"))
    assert Path(out).exists()
    if name.startswith("parse_"):
        assert spark.read.parquet(out).count() == 0
    elif name not in ("word_count_by_length", "traffic_totals_by_area"):
        assert read_output(out) == []


@pytest.mark.parametrize(
    ("job", "text", "columns", "rows", "bad"),
    [
        (jobs.parse_integers, "7\n-3\nx\n", ["value"], {(0, 7), (2, -3)}, 5),
        (jobs.parse_scores, "ann 90 ok\nbob\n", ["name", "score"], {(0, "ann", 90)}, 10),
        (jobs.parse_int_pairs, "1 2\n\n3\na 1\n", ["k", "v"], {(0, 1, 2), (5, 3, 0)}, 7),
    ],
)
def test_typed_tables_and_their_rejects(spark, scratch, job, text, columns, rows, bad):
    folder = make_folder(scratch, {"1.txt": text})
    with pytest.raises(Exception):
        job(spark, folder, str(scratch / "strict"))
    out = job(spark, folder, str(scratch / "out"), on_error="lenient")
    assert {tuple(r) for r in spark.read.parquet(out).select("offset", *columns).collect()} == rows
    assert [r["offset"] for r in spark.read.parquet(f"{out}_rejects").collect()] == [bad]


def test_existing_output_leaves_no_rejects(spark, scratch):
    folder = make_folder(scratch, {"1.txt": "7\nx\n"})
    (scratch / "out").mkdir()
    with pytest.raises(FileExistsError):
        jobs.sort_numbered(spark, folder, str(scratch / "out"), on_error="lenient")
    assert not (scratch / "out_rejects").exists()


def test_volumes_past_64_bits_do_not_fail_the_job(spark, scratch):
    huge = "r\t13500000001\tx\tx\tx\tx\t4\t9223372036854775807\t9\n"
    out = jobs.parse_traffic_log(spark, make_folder(scratch, {"1.txt": huge}), str(scratch / "out"))
    assert spark.read.parquet(out).count() == 1


def test_report_cards(spark, scratch):
    sheets = {"spring/math.txt": "ann 9\nbob 4\nann 6 good\ncem 7\n", "spring/art.txt": "bob 10\n", "fall/art.txt": "ann -3\nann -4\n"}
    for name, text in sheets.items():
        path = scratch / "grades" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    out = jobs.term_report_cards(spark, str(scratch / "grades"), str(scratch / "out"))
    cards = {tuple(r) for r in spark.read.json(out).selectExpr("term", "place", "name", "avg_score", "to_json(subjects)").collect()}
    assert cards == {
        ("spring", 1, "ann", 7, '[{"avg_score":7,"subject":"math"}]'),
        ("spring", 1, "bob", 7, '[{"avg_score":10,"subject":"art"},{"avg_score":4,"subject":"math"}]'),
        ("spring", 1, "cem", 7, '[{"avg_score":7,"subject":"math"}]'),
        ("fall", 1, "ann", -3, '[{"avg_score":-3,"subject":"art"}]'),
    }
    with pytest.raises(FileExistsError):
        jobs.term_report_cards(spark, str(scratch / "grades"), out)
    (scratch / "grades/fall/art.txt").write_text("ann\nann 5\n")
    with pytest.raises(Exception, match="malformed"):
        jobs.term_report_cards(spark, str(scratch / "grades"), str(scratch / "strict"))
    jobs.term_report_cards(spark, str(scratch / "grades"), str(scratch / "lenient"), on_error="lenient")
    assert [r["line"] for r in spark.read.parquet(str(scratch / "lenient_rejects")).collect()] == ["ann"]


def test_offsets_only_for_files_with_a_rejected_line(spark, scratch, monkeypatch):
    files = {"good.txt": "1\n2\n", "bad [1] {a,b} 50%+*.txt": "5\nfive\n", "also good.txt": "7\n"}
    folder = make_folder(scratch, files)
    read: list[list[str]] = []

    def recorded(spark, paths, **options):
        if options.get("with_offset"):
            read.append(paths)
        return read_lines(spark, paths, **options)

    monkeypatch.setattr(jobs, "read_lines", recorded)
    out = jobs.sort_numbered(spark, folder, str(scratch / "out"), on_error=LENIENT)
    assert read_output(out) == ["1\t1", "2\t2", "3\t5", "4\t7"]
    assert len(read) == 1 and len(read[0]) == 1 and "good" not in read[0][0]
    rejects = spark.read.parquet(f"{out}_rejects").collect()
    assert [(r["path"].rsplit("/", 1)[1], r["offset"], r["line"]) for r in rejects] == [("bad [1] {a,b} 50%+*.txt", 2, "five")]
