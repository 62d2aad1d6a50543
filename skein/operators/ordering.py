"""Global order and numbering without a single-partition bottleneck.

A window with no ``PARTITION BY`` (or ``zipWithIndex`` after a sort) funnels
every row through one task.  Here numbering is composed from distributed steps:

1. Rows tied on the whole order are identical, so they are first collapsed into
   one row with a ``copies`` weight (a hash aggregate with map-side combine; a
   value held by a third of all rows becomes one row).
2. The distinct rows are cut into ranges of the whole order, so rows that share
   its first column still spread over many ranges.  They are checkpointed with
   the number of their range, so the passes below see the same ranges.
3. Per-range totals become the ranges' offsets on the driver: one row per range,
   whose number is a setting and does not follow the data.
4. A running sum of ``copies`` inside each range plus its offset gives every
   distinct row its first and last position.
5. Rows are expanded back into their copies; a row with very many copies is
   first cut into fixed-size chunks that are spread over tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import checkpoint_root

EXPAND_CHUNK = 1 << 20


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``columns`` with its number of ``copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


class Positions(NamedTuple):
    """Rows with ``pos_start``/``pos_end``, the total weight, and the largest weight of one row."""

    frame: DataFrame
    total: int
    max_weight: int


def in_ranges(rows: DataFrame, order_by: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``rows`` with ``_range``, a number that never decreases along ``order_by``.

    There are ``ranges`` ranges of about equally many rows, by default as many as
    the session's shuffle partitions.
    """
    n = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *order_by).withColumn("_range", F.spark_partition_id())


def _running_sum(weight: Column, order_by: Sequence[Column], *within: str) -> Column:
    window = Window.partitionBy("_range", *within).orderBy(*order_by)
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def weighted_positions(
    distinct_rows: DataFrame,
    order_by: Sequence[Column],
    weight: str | None = "copies",
    ranges: int | None = None,
) -> Positions:
    """Add ``pos_start`` and ``pos_end``: the first and last 1-based position of each row in order.

    ``distinct_rows`` must hold no two rows tied on ``order_by``; each row stands
    for ``weight`` consecutive positions (1 when ``weight`` is None).  Returns the
    frame, the total weight and the largest weight.
    """
    spark = distinct_rows.sparkSession
    checkpoint_root(spark)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    ranged = in_ranges(distinct_rows, order_by, ranges).checkpoint(eager=True)
    totals = ranged.groupBy("_range").agg(F.sum(w).alias("total"), F.max(w).alias("largest")).collect()
    offsets, running = [], 0
    for row in sorted(totals, key=lambda r: r["_range"]):
        offsets.append((row["_range"], running))
        running += row["total"]
    offset_table = spark.createDataFrame(offsets, "_range int, _offset bigint")
    positioned = (
        ranged.join(F.broadcast(offset_table), "_range")
        .withColumn("pos_end", F.col("_offset") + _running_sum(w, order_by))
        .withColumn("pos_start", F.col("pos_end") - w + 1)
        .drop("_range", "_offset")
    )
    return Positions(positioned, running, max((row["largest"] for row in totals), default=0))


def positions_within(
    distinct_rows: DataFrame, group: str, order_by: Sequence[Column], ranges: int | None = None
) -> Positions:
    """Like :func:`weighted_positions`, with positions that start anew for each value of ``group``.

    Rows are ordered by ``group`` ascending, then ``order_by``.  A group that holds many
    rows covers many ranges.  Only a range's first group can have begun in an earlier one,
    so a single number per range says how far that group has come.
    """
    spark = distinct_rows.sparkSession
    checkpoint_root(spark)
    ranged = in_ranges(distinct_rows, [F.asc(group), *order_by], ranges).checkpoint(eager=True)
    per_group = ranged.groupBy("_range", group).agg(F.sum("copies").alias("total"), F.max("copies").alias("largest"))
    ends = per_group.groupBy("_range").agg(
        F.min(group).alias("first"),
        F.max(group).alias("last"),
        F.max_by("total", group).alias("last_total"),
        F.sum("total").alias("total"),
        F.max("largest").alias("largest"),
    ).collect()
    carried, open_group, begun = 0, None, []
    for row in sorted(ends, key=lambda r: r["_range"]):
        before = carried if row["first"] == open_group else 0
        begun.append((row["_range"], row["first"], before))
        carried = row["last_total"] + (before if row["first"] == row["last"] else 0)
        open_group = row["last"]
    kind = distinct_rows.schema[group].dataType.simpleString()
    begun_table = spark.createDataFrame(begun, f"_range int, _first {kind}, _before bigint")
    before = F.when(F.col(group) == F.col("_first"), F.col("_before")).otherwise(0)
    positioned = (
        ranged.join(F.broadcast(begun_table), "_range")
        .withColumn("pos_end", before + _running_sum(F.col("copies"), order_by, group))
        .withColumn("pos_start", F.col("pos_end") - F.col("copies") + 1)
        .drop("_range", "_first", "_before")
    )
    return Positions(positioned, sum(r["total"] for r in ends), max((r["largest"] for r in ends), default=0))


def expand_positions(df: DataFrame, chunk: int = EXPAND_CHUNK, max_span: int | None = None) -> DataFrame:
    """One row per position ``pos`` from ``pos_start`` to ``pos_end`` of every row.

    Rows spanning more than ``chunk`` positions are cut into chunks first and
    the chunks spread round-robin, so no task expands one huge run alone.
    When ``max_span`` (the most positions one row covers) is known to be below
    ``chunk``, rows are expanded in place.  Otherwise the input is checkpointed
    once, so finding long runs and expanding them do not recompute it.
    """
    span = F.col("pos_end") - F.col("pos_start")
    if max_span is not None and max_span < chunk:
        return df.withColumn("pos", F.explode(F.sequence("pos_start", "pos_end"))).drop("pos_start", "pos_end")
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    small = df.filter(span < chunk).withColumn("pos", F.explode(F.sequence("pos_start", "pos_end")))
    if df.filter(span >= chunk).isEmpty():
        return small.drop("pos_start", "pos_end")
    chunks = (
        df.filter(span >= chunk)
        .withColumn("_chunk", F.explode(F.sequence("pos_start", "pos_end", F.lit(chunk).cast("bigint"))))
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    big = chunks.withColumn(
        "pos", F.explode(F.sequence("_chunk", F.least(F.col("_chunk") + (chunk - 1), F.col("pos_end"))))
    ).drop("_chunk")
    return small.unionByName(big).drop("pos_start", "pos_end")


def number_rows(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column], ranges: int | None = None
) -> DataFrame:
    """Number all rows 1..N in ``order_by`` order as ``pos``; rows tied on the whole order must be identical.

    ``columns`` are the output columns; together they determine the order.
    """
    distinct_rows = collapse_copies(df, columns)
    positioned, _, max_copies = weighted_positions(distinct_rows, order_by, ranges=ranges)
    return expand_positions(positioned, max_span=max_copies).drop("copies")


def nearest_rank(q: float, total: int) -> int:
    """``ceil(q * total)`` computed exactly (0.99 * 100 is 99, not 100), at least 1."""
    return max(1, math.ceil(Fraction(str(q)) * total))


def nearest_rank_columns(value: str, total: int, quantiles: dict[str, float]) -> list[Column]:
    """Aggregates picking, for each named q, the value whose positions cover ``ceil(q * total)``."""
    out = []
    for name, q in quantiles.items():
        t = nearest_rank(q, total)
        out.append(F.min(F.when((F.col("pos_start") <= t) & (F.col("pos_end") >= t), F.col(value))).alias(name))
    return out
