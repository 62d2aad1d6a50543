"""Phrase search in a saved index of word positions.

The index holds one row per word occurrence, in as many buckets as it was written with.
All occurrences of a word lie in its bucket, sorted by word, so a search reads the buckets
of its own words and skips most of each.  A bucket is written by several tasks, as a very
frequent word would otherwise burden one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import SPACE_TOKEN
from skein.operators.words import tokenize

#: Buckets of a new index, and parts in which each of them is written.
BUCKETS, PARTS = 64, 4


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def save_phrase_index(lines: DataFrame, path: str, split: str = "spaces") -> str:
    """Add the places of all words of ``lines`` (path, offset, line) to the index in ``path``.

    Lines may be added again: a place found twice is still one place.
    """
    places = tokenize(lines, split).withColumn("bucket", _bucket(F.col("word")))
    part = F.pmod(F.xxhash64("path"), F.lit(PARTS))
    (
        places.repartition("bucket", part)
        .sortWithinPartitions("bucket", "word", "path", "offset")
        .write.mode("append")
        .partitionBy("bucket")
        .parquet(path)
    )
    return path


def search_phrases(spark: SparkSession, index: str, phrases: Sequence[str]) -> DataFrame:
    """``phrase, path, offset, idx``: every place where a phrase's words follow one another in a line.

    ``idx`` is the 1-based place of the first word.  Words are parted by any number of
    spaces, in phrases as in lines.  Phrases without words are found nowhere.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    words = asked.select("phrase", F.regexp_extract_all("phrase", F.lit(SPACE_TOKEN), 0).alias("words")).select(
        "phrase", F.size("words").alias("length"), F.posexplode("words").alias("ahead", "word")
    )
    # The phrases are an argument, so their words are few; with them as literals Spark prunes buckets before it reads.
    known = [r.asDict() for r in words.withColumn("bucket", _bucket(F.col("word"))).collect()]
    places = spark.read.schema("word string, path string, offset long, idx int, bucket int").parquet(index)
    places = places.filter(F.col("bucket").isin({r["bucket"] for r in known}) & F.col("word").isin({r["word"] for r in known}))
    starts = places.join(F.broadcast(words), "word").select(
        "phrase", "length", "path", "offset", (F.col("idx") - F.col("ahead")).alias("idx"), "ahead"
    )
    # One sum of different places tells whether all words are there; repeated places are merged first.
    met = starts.distinct().groupBy("phrase", "length", "path", "offset", "idx").agg(F.count(F.lit(1)).alias("met"))
    return met.filter(F.col("met") == F.col("length")).select("phrase", "path", "offset", "idx")
