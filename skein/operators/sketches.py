"""Approximate aggregates with stated error bounds: distinct counts and frequent words.

Both are built-in sketches that are merged from partial ones of fixed size, so
neither the vocabulary nor one frequent word makes a task large.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.words import words


def approx_distinct_words(lines: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """``distinct_words``: HyperLogLog++ estimate of the distinct white-space tokens."""
    return words(lines, "whitespace").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def approx_top_words(lines: DataFrame, report_share: float = 0.001, error_share: float = 0.0001) -> DataFrame:
    """``word, n``: tokens holding at least ``report_share`` of all tokens, counts within ``error_share``.

    A word is reported when its estimate reaches ``report_share - error_share``
    of the total, so no word at ``report_share`` is missed, and no word below
    ``report_share - 2 * error_share`` appears.
    """
    floor = report_share - error_share
    # A frequent-items sketch with room for m words errs by at most 3.5 / m of the total.
    tracked = math.ceil(3.5 / error_share)
    # Estimates are never too low by themselves, and add up to little more than the total.
    most = math.ceil(2 / floor)
    top = words(lines, "whitespace").agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    found = top.select("total", F.inline("top"))
    return found.filter(F.col("count") >= F.col("total") * floor).select(F.col("item").alias("word"), F.col("count").alias("n"))
