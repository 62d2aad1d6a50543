"""Operators over integer pairs ``(k, v)``: secondary sort, grouped report, per-key statistics.

Order within a key is found with the distributed numbering of
:mod:`skein.operators.ordering` on ``(k, v)``, so a key that holds a tenth of all
pairs is spread over many ranges rather than sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ordering import collapse_copies, expand_positions, positions_within, weighted_positions

SEPARATOR = "-------"


def secondary_sort(pairs: DataFrame) -> DataFrame:
    """``k, v, seq``: pairs grouped by k, v ascending inside each group, seq 1..m per group."""
    counted = collapse_copies(pairs.select("k", "v"), ["k", "v"])
    positioned, _, max_copies = positions_within(counted, "k", [F.asc("v")])
    return expand_positions(positioned, max_span=max_copies).select("k", "v", F.col("pos").alias("seq"))


def smallest_values_per_key(pairs: DataFrame, n: int = 3) -> DataFrame:
    """``k, seq, v``: the ``n`` smallest values of each key, duplicates kept.

    Each task sends at most ``n`` distinct values per key, however many pairs a key has.
    """
    counted = collapse_copies(pairs.select("k", "v"), ["k", "v"])
    by_value = Window.partitionBy("k").orderBy("v")
    head = counted.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= n)
    end = F.sum("copies").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = head.withColumn("pos_end", end).withColumn("pos_start", F.col("pos_end") - F.col("copies") + 1)
    cut = placed.filter(F.col("pos_start") <= n).withColumn("pos_end", F.least("pos_end", F.lit(n).cast("bigint")))
    return expand_positions(cut, max_span=n).select("k", F.col("pos").cast("int").alias("seq"), "v")


def grouped_report(pairs: DataFrame) -> DataFrame:
    """``pos, line``: a separator line before each group, then ``k<TAB>v`` per pair, in (k, v) order."""
    counted = collapse_copies(pairs.select("k", "v"), ["k", "v"]).withColumn("tag", F.lit(1))
    headers = counted.groupBy("k").agg(F.lit(0).alias("tag")).select(
        "k", F.lit(0).alias("v"), F.lit(1).cast("bigint").alias("copies"), "tag"
    )
    rows = counted.unionByName(headers)
    positioned, _, max_copies = weighted_positions(rows, [F.asc("k"), F.asc("tag"), F.asc("v")])
    text = F.when(F.col("tag") == 0, F.lit(SEPARATOR)).otherwise(
        F.concat(F.col("k").cast("string"), F.lit("\t"), F.col("v").cast("string"))
    )
    lines = positioned.select("pos_start", "pos_end", text.alias("line"))
    return expand_positions(lines, max_span=max_copies).select("pos", "line")


def pair_group_stats(pairs: DataFrame) -> DataFrame:
    """``k, pairs, distinct_v, min_v, max_v`` per first value."""
    per_v = collapse_copies(pairs.select("k", "v"), ["k", "v"])
    return per_v.groupBy("k").agg(
        F.sum("copies").alias("pairs"),
        F.count(F.lit(1)).alias("distinct_v"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
    )
