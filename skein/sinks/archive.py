"""An archive of raw log lines: few large files per landing day, each line once.

Logs arrive as many small files, which are slow to list and to read.  The archive keeps
their lines, blank and malformed ones included, in folders by the UTC day on which they
landed.  Lines are known by file and offset, so archiving files again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.traffic import utc_day_of_timestamp
from skein.sinks.text import exists

#: Text in one archived file, about.
FILE_BYTES = 1 << 30
_SCHEMA = "path string, offset bigint, line string, landed_at timestamp, day date"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``path, offset, line, landed_at, day`` of all archived lines; filters on ``day`` skip other folders."""
    return spark.read.schema(_SCHEMA).parquet(path)


def _line_bytes() -> F.Column:
    return F.coalesce(F.octet_length("line"), F.lit(0)) + 1


def _placed(lines: DataFrame, file_bytes: int) -> DataFrame:
    """``lines`` dealt to as many archived files per day as their text needs; copies of a line are merged.

    All lines of a source file go to one archived file.  Merging copies needs no further
    shuffle or sort, since it works on rows that already lie together in order; a task
    holds the text of one archived file once.
    """
    files = F.ceil(F.sum(_line_bytes()) / file_bytes).alias("files")
    placed = lines.join(lines.groupBy("day").agg(files), "day").withColumn("part", F.pmod(F.xxhash64("path"), F.col("files")))
    return (
        placed.repartition("day", "part")
        .sortWithinPartitions("day", "part", "path", "offset")
        .dropDuplicates(["day", "part", "path", "offset"])
        .select("path", "offset", "line", "landed_at", "day")
    )


def _write(lines: DataFrame, path: str, mode: str, file_bytes: int) -> None:
    placed = _placed(lines, file_bytes)
    placed.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def archive_lines(lines: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> str:
    """Add ``lines`` (path, offset, line, landed_at) to the archive in ``path``, which may not exist yet.

    Days that have gathered many small files over several runs are packed anew.
    """
    spark = lines.sparkSession
    new = lines.select("path", "offset", "line", "landed_at", utc_day_of_timestamp(F.col("landed_at")).alias("day"))
    if exists(spark, path):
        # Most files are new, so few of their lines have to be looked up, or none.
        held = read_archive(spark, path).select("path", "offset")
        again = held.join(lines.select("path").distinct(), "path", "left_semi")
        new = new.join(again, ["path", "offset"], "left_anti")
    _write(new, path, "append", file_bytes)
    pack_archive(spark, path, file_bytes)
    return path


def pack_archive(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the days that have more than twice as many files as their text needs.

    A day's folder is replaced once its new files are complete.
    """
    lines = read_archive(spark, path)
    files = lines.groupBy("day", F.col("_metadata.file_path").alias("file")).agg(F.sum(_line_bytes()).alias("bytes"))
    days = files.groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.ceil(F.sum("bytes") / file_bytes).alias("needed"))
    crowded = [r["day"] for r in days.filter(F.col("files") > 2 * F.col("needed")).select("day").collect()]
    if crowded:
        _write(lines.filter(F.col("day").isin(crowded)), path, "overwrite", file_bytes)


def archive_report(archived: DataFrame) -> DataFrame:
    """``day, files, lines, bytes`` per landing day: source files, their lines, and the size of their text."""
    per_file = archived.groupBy("day", "path").agg(F.count(F.lit(1)).alias("lines"), F.sum(_line_bytes()).alias("bytes"))
    return per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")
    )
