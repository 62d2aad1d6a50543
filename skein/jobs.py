"""File-to-file batch jobs: read every text file of an input folder, write a new output folder.

Each job refuses an existing output folder.  Jobs that parse numbers take
``on_error``: ``"strict"`` fails the job on the first malformed line,
``"lenient"`` leaves malformed lines out and writes them, with their file path
and byte offset, to a reject folder (``<output>_rejects`` unless given).

Run them from Python, or from a shell::

    python -m skein word_count <input folder> <output folder>
    python -m skein sort_numbered <input folder> <output folder> --lenient
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from skein.operators import grades, numbers, pairs, records, traffic, words
from skein.operators import lines as line_ops
from skein.operators.records import AREA_PREFIXES, LENIENT, OTHER_AREA, STRICT
from skein.sinks.archive import archive_lines
from skein.sinks.tables import write_table
from skein.sinks.text import exists, run_stamp, write_routed_tsv, write_sorted_lines, write_sorted_tsv
from skein.sources.text_files import literal_path, read_lines
from skein.streaming.jobs import FLOW_TABLE, REJECTS

TRAFFIC_COLUMNS = ["phone", "up_flow", "down_flow", "sum_flow"]
#: Areas that always get an output, even without phones.
AREAS = sorted({*AREA_PREFIXES.values(), OTHER_AREA})

#: Files with malformed lines that are read at a time.
REJECT_FILES = 5_000

_PLACE = [StructField("path", StringType(), False), StructField("offset", LongType(), False)]
INTEGER_TABLE = StructType([*_PLACE, StructField("value", IntegerType(), False)])
SCORE_TABLE = StructType([*_PLACE, StructField("name", StringType(), False), StructField("score", IntegerType(), False)])
PAIR_TABLE = StructType([*_PLACE, StructField("k", IntegerType(), False), StructField("v", IntegerType(), False)])


def _rejects_path(output: str, rejects: str | None) -> str:
    return rejects if rejects else output.rstrip("/") + "_rejects"


def _parsed_lines(
    spark: SparkSession,
    input_dir: str,
    parse: Callable[[DataFrame], DataFrame],
    on_error: str,
    output: str,
    rejects: str | None,
    with_offset: bool = False,
    with_landed_at: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Parse the input lines; in lenient mode also write the malformed ones with path and offset."""
    if on_error not in (STRICT, LENIENT):
        raise ValueError(f"on_error must be {STRICT!r} or {LENIENT!r}")
    # Before any work: rejects written beside an output that can't be written would block the next run.
    for path in [output, *([_rejects_path(output, rejects)] if on_error == LENIENT else [])]:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")
    parsed = parse(
        read_lines(spark, input_dir, with_offset=with_offset, with_landed_at=with_landed_at, recursive=recursive)
    )
    if on_error == LENIENT:
        _write_rejects(parsed, parse, _rejects_path(output, rejects), with_offset)
    return records.valid(parsed, on_error)


def _write_rejects(parsed: DataFrame, parse: Callable[[DataFrame], DataFrame], path: str, with_offset: bool) -> None:
    """Write the malformed lines of ``parsed`` with their offsets.

    Offsets take a pass over all lines of a file.  Where the job itself has no use for them,
    only the files that hold a malformed line are read for that, some thousand at a time.
    """
    if with_offset:
        write_table(records.rejected(parsed), path, REJECTS)
        return
    spark = parsed.sparkSession
    write_table(spark.createDataFrame([], REJECTS), path, REJECTS)
    found = records.rejected(parsed, ["path"]).distinct().toLocalIterator()
    while files := [literal_path(r["path"]) for r in islice(found, REJECT_FILES)]:
        write_table(records.rejected(parse(read_lines(spark, files, with_offset=True))), path, REJECTS, mode="append")


# ----------------------------------------------------------------------------- text jobs


def word_count(spark: SparkSession, input_dir: str, output: str) -> str:
    """``word<TAB>n`` lines sorted by word, tokens split on white space."""
    counts = words.word_count(read_lines(spark, input_dir, with_path=False), "whitespace")
    return write_sorted_tsv(counts, output, ["word", "n"], ["word"])


def word_count_spaces(spark: SparkSession, input_dir: str, output: str) -> str:
    """``word<TAB>n`` lines sorted by word, tokens split on runs of spaces only."""
    counts = words.word_count(read_lines(spark, input_dir, with_path=False), "spaces")
    return write_sorted_tsv(counts, output, ["word", "n"], ["word"])


def word_count_by_length(spark: SparkSession, input_dir: str, output: str, buckets: int = 3) -> str:
    """Space-split word counts in one output per length bucket (``bucket=N``), each sorted by word."""
    counts = words.word_count_by_length(read_lines(spark, input_dir, with_path=False), buckets)
    return write_routed_tsv(counts, output, "bucket", ["word", "n"], ["word"])


def inverted_index(spark: SparkSession, input_dir: str, output: str) -> str:
    """``word<TAB>file:n;file:n;`` lines sorted by word."""
    index = words.inverted_index(words.term_file_counts(read_lines(spark, input_dir)))
    return write_sorted_tsv(index, output, ["word", "postings"], ["word"])


def distinct_lines(spark: SparkSession, input_dir: str, output: str) -> str:
    """Each distinct line once, sorted in byte order."""
    unique = line_ops.distinct_lines(read_lines(spark, input_dir, with_path=False))
    return write_sorted_lines(unique, output, "line", ["line"])


# ----------------------------------------------------------------------------- parsing jobs


def sort_numbered(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """``pos<TAB>value`` lines: every integer ascending, numbered from one."""
    values = _parsed_lines(spark, input_dir, records.parse_integers, on_error, output, rejects)
    return write_sorted_tsv(numbers.sort_numbered(values), output, ["pos", "value"], ["pos"])


def average_scores(
    spark: SparkSession, input_dir: str, output_prefix: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """``name<TAB>avg_score`` lines sorted by name, in ``<output_prefix><yyyyMMddHHmmss>``; returns that folder.

    The run's time stamp is appended to the prefix as is: ``/out/avg`` gives
    ``/out/avg20260309120000``, ``/out/avg/`` a folder inside ``/out/avg``.
    """
    output = f"{output_prefix}{run_stamp()}"
    scores = _parsed_lines(spark, input_dir, records.parse_scores, on_error, output, rejects)
    return write_sorted_tsv(grades.average_scores(scores), output, ["name", "avg_score"], ["name"])


def term_report_cards(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """Report cards as JSON lines in one output per term (``term=<term>``), best students first.

    The input folder holds one folder per term with one file per subject.
    """
    scores = _parsed_lines(spark, input_dir, records.parse_scores, on_error, output, rejects, recursive=True)
    order = ["term", "place", "name"]
    cards = grades.term_report_cards(scores).repartitionByRange(*order).sortWithinPartitions(*order)
    cards.select("term", "place", "name", "avg_score", "subjects").write.partitionBy("term").json(output)
    return output


def archive_log(spark: SparkSession, input_dir: str, archive: str) -> str:
    """Add all lines of the folder's log files to an archive of few large files per landing day.

    The archive may exist already.  Files that it holds are left out, so a run can be repeated.
    """
    return archive_lines(read_lines(spark, input_dir, with_offset=True, with_landed_at=True), archive)


def traffic_totals(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """``phone<TAB>up<TAB>down<TAB>sum`` lines sorted by phone."""
    recs = _parsed_lines(spark, input_dir, records.parse_traffic_log, on_error, output, rejects)
    return write_sorted_tsv(traffic.traffic_totals(recs), output, TRAFFIC_COLUMNS, ["phone"])


def traffic_totals_by_area(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """Per-phone totals in one output per area (``area=N``), each sorted by phone."""
    recs = _parsed_lines(
        spark, input_dir, lambda df: records.with_area(records.parse_traffic_log(df)), on_error, output, rejects
    )
    return write_routed_tsv(traffic.traffic_totals_by_area(recs), output, "area", TRAFFIC_COLUMNS, ["phone"], AREAS)


def traffic_sorted(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """Log records (id at field 0, volumes at field 6) by descending total, not aggregated."""
    recs = _parsed_lines(spark, input_dir, lambda df: records.parse_traffic_log(df, 0, 6, 6), on_error, output, rejects)
    return write_sorted_tsv(traffic.traffic_sorted(recs), output, TRAFFIC_COLUMNS, ["pos"])


def phones_by_total(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """Per-phone totals by descending total, then phone."""
    recs = _parsed_lines(spark, input_dir, records.parse_traffic_log, on_error, output, rejects)
    ranked = traffic.phones_by_total(traffic.traffic_totals(recs))
    return write_sorted_tsv(ranked, output, TRAFFIC_COLUMNS, ["pos"])


def grouped_report(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """Integer pairs by (k, v), each group of k after a line of seven hyphens."""
    parsed = _parsed_lines(
        spark, input_dir, lambda df: records.parse_int_pairs(df).filter(~F.col("blank")), on_error, output, rejects
    )
    return write_sorted_lines(pairs.grouped_report(parsed), output, "line", ["pos"])


def parse_traffic_log(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """A typed parquet table of the log lines: ``path, offset, phone, volumes, landed_at``.

    ``landed_at`` is the modification time of the line's file.
    """
    recs = _parsed_lines(
        spark, input_dir, records.parse_traffic_log, on_error, output, rejects, with_offset=True, with_landed_at=True
    )
    return write_table(recs, output, FLOW_TABLE)


def parse_integers(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """A typed parquet table of integer lines: ``path, offset, value``."""
    parsed = _parsed_lines(spark, input_dir, records.parse_integers, on_error, output, rejects, with_offset=True)
    return write_table(parsed, output, INTEGER_TABLE)


def parse_scores(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """A typed parquet table of grade lines: ``path, offset, name, score``."""
    parsed = _parsed_lines(spark, input_dir, records.parse_scores, on_error, output, rejects, with_offset=True)
    return write_table(parsed, output, SCORE_TABLE)


def parse_int_pairs(
    spark: SparkSession, input_dir: str, output: str, on_error: str = STRICT, rejects: str | None = None
) -> str:
    """A typed parquet table of integer pairs: ``path, offset, k, v``; blank lines are skipped."""
    parsed = _parsed_lines(
        spark,
        input_dir,
        lambda df: records.parse_int_pairs(df).filter(~F.col("blank")),
        on_error,
        output,
        rejects,
        with_offset=True,
    )
    return write_table(parsed, output, PAIR_TABLE)


JOBS: dict[str, Callable[..., str]] = {
    "word_count": word_count,
    "word_count_spaces": word_count_spaces,
    "word_count_by_length": word_count_by_length,
    "inverted_index": inverted_index,
    "distinct_lines": distinct_lines,
    "sort_numbered": sort_numbered,
    "average_scores": average_scores,
    "term_report_cards": term_report_cards,
    "archive_log": archive_log,
    "traffic_totals": traffic_totals,
    "traffic_totals_by_area": traffic_totals_by_area,
    "traffic_sorted": traffic_sorted,
    "phones_by_total": phones_by_total,
    "grouped_report": grouped_report,
    "parse_traffic_log": parse_traffic_log,
    "parse_integers": parse_integers,
    "parse_scores": parse_scores,
    "parse_int_pairs": parse_int_pairs,
}

PARSING_JOBS = {
    "sort_numbered",
    "average_scores",
    "term_report_cards",
    "traffic_totals",
    "traffic_totals_by_area",
    "traffic_sorted",
    "phones_by_total",
    "grouped_report",
    "parse_traffic_log",
    "parse_integers",
    "parse_scores",
    "parse_int_pairs",
}
