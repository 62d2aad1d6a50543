"""Operators over parsed integers: numbered sort, dense ranks, exact quantiles, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.ordering import collapse_copies, nearest_rank_columns, number_rows, weighted_positions


def sort_numbered(values: DataFrame) -> DataFrame:
    """``pos, value``: every value in ascending order, numbered 1..N; equal values take consecutive numbers."""
    numbered = number_rows(values.select("value"), ["value"], [F.asc("value")])
    return numbered.select("pos", "value")


def dense_ranked_numbers(values: DataFrame) -> DataFrame:
    """``value, rank, copies``: each distinct value with its dense rank."""
    counted = collapse_copies(values.select("value"), ["value"])
    positioned, _, _ = weighted_positions(counted, [F.asc("value")], weight=None)
    return positioned.select("value", F.col("pos_end").alias("rank"), "copies")


def number_quantiles(values: DataFrame) -> DataFrame:
    """``count_values, min_value, p25, p50, p75, max_value`` with nearest-rank quartiles."""
    counted = collapse_copies(values.select("value"), ["value"])
    positioned, total, _ = weighted_positions(counted, [F.asc("value")])
    picks = nearest_rank_columns("value", total, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return positioned.agg(
        F.lit(total).cast("bigint").alias("count_values"), F.min("value").alias("min_value"), *picks, F.max("value").alias("max_value")
    )


def number_histogram(values: DataFrame, width: int = 1000) -> DataFrame:
    """``bucket, n, min_value, max_value`` with ``bucket = floor(value / width)``."""
    v = F.col("value").cast("bigint")
    bucket = ((v - F.pmod(v, F.lit(width))) / width).cast("bigint")
    return values.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
