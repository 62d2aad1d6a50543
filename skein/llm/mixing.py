"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words.  A document's expected number of copies follows
from its source's share and its length: short fragments count for less.  Its whole copies
are certain.  For the fraction that is left, documents are ranked by random odds divided
by inclusion odds, and a source takes them in that order until its words are used up, so
samples have a fixed size although documents have different chances.

Random numbers come from the document itself, so reruns agree.  Orders are cut into
ranges, and a source that holds most documents covers many of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ordering import positions_within, weighted_positions
from skein.session import checkpoint_root

#: Words: runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Shorter documents are expected less often, in proportion to their length.
FULL_LENGTH = 100
#: Parts that a source's documents are spread over where they meet a figure of their source.
_SPREAD = 32


def _weighted_sources(words: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source, source_size, target`` from the words of each source.

    Weights repeat along the sources' order.  What a source can't use, since it is
    taken at most ``most`` times, goes to the others by weight.
    """
    numbered = weighted_positions(words, [F.asc("source")], weight=None).frame
    repeating = F.array(*[F.lit(float(w)) for w in weights])
    sources = numbered.select(
        "source", "source_size", F.get(repeating, ((F.col("pos_end") - 1) % len(weights)).cast("int")).alias("weight")
    ).checkpoint(eager=True)
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    a_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * a_weight > limit
        open_weight, used, now_full = sources.agg(
            F.sum(F.when(~above, F.col("weight"))), F.sum(F.when(above, limit)), F.count(F.when(above, 1))
        ).first()
        if now_full == full or not open_weight:
            return sources.select("source", "source_size", F.least(F.col("weight") * a_weight, limit).alias("target"))
        a_weight, full = (total - (used or 0)) / open_weight, now_full


def _plan(levels: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """For each source and length: certain copies, the chance of one more, and the words left for these.

    ``levels`` has the words of each source by document length up to ``FULL_LENGTH``, so a
    source has few rows here.  Copies grow with the length, up to ``most``, at the rate that
    makes their words add up to the source's target.
    """
    sources = _weighted_sources(levels.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    so_far = Window.partitionBy("source").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    source = Window.partitionBy("source")
    rest = F.col("target") - most * (F.col("source_size") - F.sum("words").over(so_far))
    in_proportion = F.sum(F.col("level") * F.col("words")).over(so_far)
    return (
        levels.join(sources, "source")
        # Lengths above this one get all copies they can; the highest such rate is the one that fits.
        .withColumn("rate", F.when(in_proportion > 0, rest / in_proportion))
        .withColumn("rate", F.coalesce(F.max("rate").over(source), F.lit(0.0)))
        .withColumn("expected", F.round(F.least(F.lit(float(most)), F.col("rate") * F.col("level")), 9))
        .withColumn("certain", F.floor("expected"))
        .withColumn("chance", F.col("expected") - F.col("certain"))
        .withColumn("room", F.col("target") - F.sum(F.col("certain") * F.col("words")).over(source))
        .select("source", "level", "source_size", "target", "certain", "chance", "room")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    *,
    most: int = 3,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken``: how often the mix takes each document.

    ``size`` counts words, ``target`` is what the source should give, and ``taken`` is
    ``copies * size``.  Sources are ordered by name, null last, and ``weights`` repeat along
    them.  No document is taken more than ``most`` times.

    One row per input row: repeated ids are documents of their own, and equal rows have equal
    chances.  Texts without words, and null ones, are taken 0 times.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    name = F.col(source_col).cast("string")
    sized = documents.select(
        F.col(id_col).alias("doc_id"),
        # Named sources come before the one without a name.
        F.when(name.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), name)).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
    ).checkpoint(eager=True)
    sized = sized.withColumn("level", F.least("size", F.lit(FULL_LENGTH)))
    levels = sized.groupBy("source", "level").agg(F.sum("size").alias("words")).checkpoint(eager=True)
    planned = sized.join(_plan(levels, weights, most), ["source", "level"])

    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = uniform / (1 - uniform) * (1 - F.col("chance")) / F.col("chance")
    drawn = F.col("chance") > 0
    ranked = positions_within(
        planned.withColumn("rank", F.when(drawn, odds)).withColumn("copies", F.when(drawn, F.col("size")).otherwise(0)),
        "source",
        [F.asc_nulls_last("rank"), F.asc("draw"), F.asc("size"), F.asc("doc_id")],
    ).frame
    fits = drawn & (F.col("pos_end") <= F.col("room"))
    used = ranked.groupBy("source").agg(F.coalesce(F.max(F.when(fits, F.col("pos_end"))), F.lit(0)).alias("used"))
    # The last document is the one that comes nearest to the words still missing.
    missing = F.col("room") - F.col("used")
    last = (
        ranked.where(drawn & ~fits)
        .withColumn("part", F.col("pos_end") % _SPREAD)
        .join(used.withColumn("part", F.explode(F.array(*map(F.lit, range(_SPREAD))))), ["source", "part"])
        .where(F.col("size") < 2 * missing)
        .groupBy("source", "part")
        .agg(F.min(F.struct(F.abs(missing - F.col("size")).alias("off"), "pos_end")).alias("best"))
        .groupBy("source")
        .agg(F.min("best")["pos_end"].alias("last"))
    )
    once_more = fits | (drawn & F.coalesce(F.col("pos_end") == F.col("last"), F.lit(False)))
    copies = (F.col("certain") + once_more.cast("long")).alias("copies")
    return (
        ranked.drop("copies")
        .join(last, "source", "left")
        .select("doc_id", "size", "source_size", "target", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
