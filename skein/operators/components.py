"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "file_a", dst: str = "file_b") -> DataFrame:
    """``node, component`` where ``component`` is the smallest node of its connected component.

    Every edge is replaced step by step until each node is tied to the smallest node of
    its component.  In a first step all larger neighbours of a node move to the smallest
    node it knows; in a second one its smaller neighbours do.  Paths shrink by a factor
    each time, so even long chains settle in few rounds, and a node's neighbours are
    never gathered in one place.  Only nodes of an edge are returned.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    tied = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
        .checkpoint(eager=True)
    )
    state = None
    while True:
        moved = _tie_smaller(_tie_larger(tied)).checkpoint(eager=True)
        # A round that changes nothing ends with the same edges.
        seen = moved.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("to", "node"))
        ).first()
        tied = moved
        if seen == state:
            break
        state = seen
    inner = tied.where(F.col("node") != F.col("to"))
    roots = inner.select(F.col("to").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return inner.select("node", F.col("to").alias("component")).unionByName(roots)


def _tie_larger(tied: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours, and itself, to its smallest neighbour."""
    both = tied.unionByName(tied.select(F.col("to").alias("node"), F.col("node").alias("to")))
    lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    return (
        both.where(F.col("to") >= F.col("node"))
        .join(lowest, "node")
        .select(F.col("to").alias("node"), F.col("low").alias("to"))
        .unionByName(lowest.select("node", F.col("low").alias("to")))
        .where(F.col("node") != F.col("to"))
        .distinct()
    )


def _tie_smaller(tied: DataFrame) -> DataFrame:
    """Tie each node's smaller neighbours, and itself, to the smallest of them."""
    lowest = tied.groupBy("node").agg(F.min("to").alias("low"))
    return (
        tied.join(lowest, "node")
        .select(F.col("to").alias("node"), F.col("low").alias("to"))
        .unionByName(lowest.select("node", F.col("low").alias("to")))
        .where(F.col("node") != F.col("to"))
        .distinct()
    )
