"""Taking delivered text files into a corpus and its word index.

A corpus is a folder of three tables, each split by delivery: ``lines``, ``rejects`` and
``words``, the occurrences of each word in each file.  Lines are known by file and offset,
so a file delivered again adds nothing.  A delivery that broke off can be repeated under
its name: it replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import space_tokens
from skein.operators.lines import is_invalid, task_count
from skein.sinks.text import exists

#: Lines whose offsets are in the same stretch of a file are counted together.
STRETCH = 1 << 20

_LINES = "path string, offset bigint, line string, delivery string"
_WORDS = "word string, path string, n bigint, delivery string"


def read_corpus(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Table ``lines``, ``rejects`` or ``words`` of a corpus, with the ``delivery`` that each row came with."""
    return spark.read.schema(_WORDS if table == "words" else _LINES).parquet(f"{corpus}/{table}")


def _write(rows: DataFrame, corpus: str, table: str, delivery: str) -> None:
    (
        rows.withColumn("delivery", F.lit(delivery))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery")
        .parquet(f"{corpus}/{table}")
    )


def _known(paths: DataFrame, corpus: str, delivery: str) -> DataFrame | None:
    """``path, offset`` of the lines that other deliveries brought from the files in ``paths``."""
    known = None
    for table in ("lines", "rejects"):
        if exists(paths.sparkSession, f"{corpus}/{table}"):
            held = read_corpus(paths.sparkSession, corpus, table).filter(F.col("delivery") != delivery)
            held = held.select("path", "offset").join(paths, "path", "left_semi")
            known = held if known is None else known.unionByName(held)
    return known


def count_words(lines: DataFrame, tasks: int) -> DataFrame:
    """``word, path, n``: occurrences of each word in each file.

    Words are counted by stretches of a file first, then by file, in ``tasks`` tasks each time.
    """
    stretch = F.floor(F.col("offset") / STRETCH).alias("stretch")
    together = lines.select("path", stretch, "line").repartition(tasks, "path", "stretch")
    words = together.select("path", "stretch", space_tokens("line").alias("words"))
    words = words.select("path", "stretch", F.explode("words").alias("word"))
    parts = words.groupBy("path", "stretch", "word").agg(F.count(F.lit(1)).alias("n"))
    return parts.select("word", "path", "n").repartition(tasks, "word", "path").groupBy("word", "path").agg(F.sum("n").alias("n"))


def take_in(lines: DataFrame, corpus: str, delivery: str, *, checked: bool = True) -> str:
    """Add ``lines`` (path, offset, line) to the folder ``corpus`` as the delivery of that name.

    Null lines and lines with control characters are set apart as rejects, unless
    ``checked`` is off.  Returns the folder.
    """
    spark = lines.sparkSession
    rows = lines.select("path", "offset", "line")
    known = _known(lines.select("path").distinct(), corpus, delivery)
    if known is not None:
        rows = rows.join(known, ["path", "offset"], "left_anti")
    rejected = is_invalid(F.col("line")) if checked else F.lit(False)
    _write(rows.filter(rejected).dropDuplicates(["path", "offset"]), corpus, "rejects", delivery)
    tasks = task_count(lines)
    accepted = rows.filter(~rejected).repartition(tasks, "path", "offset")
    _write(accepted.dropDuplicates(["path", "offset"]), corpus, "lines", delivery)
    taken = read_corpus(spark, corpus, "lines").filter(F.col("delivery") == delivery)
    _write(count_words(taken, tasks), corpus, "words", delivery)
    return corpus


def intake_report(spark: SparkSession, corpus: str, delivery: str) -> DataFrame:
    """``path, lines, rejected, new_words`` for each file that brought lines with a delivery.

    ``new_words`` counts the file's words that no other delivery holds.
    """
    mine = F.col("delivery") == delivery
    places = read_corpus(spark, corpus, "lines").filter(mine).select("path", F.lit(0).alias("rejected"))
    places = places.unionByName(read_corpus(spark, corpus, "rejects").filter(mine).select("path", F.lit(1).alias("rejected")))
    words = read_corpus(spark, corpus, "words")
    new = words.filter(mine).join(words.filter(~mine).select("word").distinct(), "word", "left_anti")
    new = new.groupBy("path").agg(F.count(F.lit(1)).alias("new_words"))
    files = places.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.sum("rejected").alias("rejected"))
    return files.join(new, "path", "left").select(
        "path", "lines", "rejected", F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words")
    )
