"""Likely misspellings: rare words one edit away from a far more frequent one.

Words aren't compared with each other.  Two words are one edit apart exactly where they
share a key: the word without one character, together with the place of that character
(a replacement), or one word whole and the other without a character (an insertion or a
deletion).  Of the frequent words with a key only the most frequent can be suggested, so
each key of a rare word leads to one candidate at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import checkpoint_root

#: Longer keys are moved as digests.
_SHORT = 32


def _keys(whole: str, without_one: str) -> Column:
    """Keys of ``word``: one for each character left out, under its place and ``without_one``, and the word as ``whole``."""
    length = F.length("word")

    def key(kind: Column, text: Column) -> Column:
        return F.concat(kind, F.lit(":"), F.when(F.length(text) <= _SHORT, text).otherwise(F.md5(text)))

    def left_out(place: Column) -> Column:
        return F.concat(F.substring("word", F.lit(1), place - 1), F.substring("word", place + 1, length))

    places = F.sequence(F.lit(1), length)
    return F.concat(
        F.transform(places, lambda i: key(i.cast("string"), left_out(i))),
        F.array_distinct(F.transform(places, lambda i: key(F.lit(without_one), left_out(i)))),
        F.array(key(F.lit(whole), F.col("word"))),
    )


def spelling_suggestions(counts: DataFrame, ratio: int = 100, least_length: int = 4) -> DataFrame:
    """``word, n, suggestion, suggestion_n`` for words with a neighbour that is ``ratio`` times as frequent.

    ``counts`` has ``word`` and ``n``.  Neighbours are one inserted, deleted or replaced
    character away, and may be shorter than ``least_length``, the fewest characters of a
    word that is looked up.  The most frequent neighbour is suggested, ties by byte order.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint(eager=True)
    frequent = counts.filter(F.col("n") >= ratio).withColumn("key", F.explode(_keys("shorter", "longer")))
    best = frequent.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("minus_n"), F.col("word"))).alias("best"))
    rare = counts.filter(F.length("word") >= least_length).withColumn("key", F.explode(_keys("longer", "shorter")))
    candidates = rare.join(best, "key").filter(-F.col("best.minus_n") >= F.col("n") * ratio)
    found = candidates.groupBy("word", "n").agg(F.min("best").alias("best"))
    return found.select("word", "n", F.col("best.word").alias("suggestion"), (-F.col("best.minus_n")).alias("suggestion_n"))
