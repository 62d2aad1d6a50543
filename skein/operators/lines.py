"""Line-level operators: exact and normalized deduplication, repeated-line reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.unicode import collapse_white_space, fold_case

# Control characters (U+0000 to U+001F, U+007F to U+009F) other than tab, vertical tab and form feed.
CONTROL = r"[\x00-\x08\x0A\x0D-\x1F\x7F-\x9F]"


#: Bytes of text in the lines that one task takes.
TASK_BYTES = 16 << 20


def task_count(lines: DataFrame) -> int:
    """Number of tasks that ``lines`` are worth, so that a task's memory doesn't grow with the input."""
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def is_invalid(line: Column) -> Column:
    """Whether a line is null or holds control characters."""
    return line.isNull() | line.rlike(CONTROL)


def invalid_lines(lines: DataFrame) -> DataFrame:
    """``path, offset, line`` of lines that are null or hold control characters, each place once.

    Rows equal in (path, offset) are copies.  Only invalid ones are shuffled to merge them.
    """
    invalid = lines.filter(is_invalid(F.col("line")))
    return invalid.select("path", "offset", "line").dropDuplicates(["path", "offset"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``line``: each distinct non-null line once, compared byte for byte."""
    return lines.select("line").filter(F.col("line").isNotNull()).distinct()


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``line, copies, files``: lines held by two or more rows, with their number of distinct paths.

    Two aggregates instead of a distinct count: ``(line, path)`` first, which
    map-side combines boilerplate repeated inside a file, then ``line``.
    """
    per_file = lines.filter(F.col("line").isNotNull()).groupBy("line", "path").agg(F.count(F.lit(1)).alias("c"))
    per_line = per_file.groupBy("line").agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("files"))
    return per_line.filter(F.col("copies") >= 2)


def normalized_distinct_lines(lines: DataFrame) -> DataFrame:
    """``norm_line, copies``: lines equal after Unicode folding and white-space collapsing.

    Exact duplicates are merged first on the JVM, so the folding step runs once
    per distinct line.
    """
    exact = lines.filter(F.col("line").isNotNull()).groupBy("line").agg(F.count(F.lit(1)).alias("c"))
    normed = exact.select(collapse_white_space(fold_case(F.col("line"))).alias("norm_line"), "c")
    return normed.filter(F.length("norm_line") > 0).groupBy("norm_line").agg(F.sum("c").alias("copies"))
