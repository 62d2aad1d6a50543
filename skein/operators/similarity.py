"""File similarity over word sets: an exact Jaccard join, duplicate clusters and banded MinHash.

Comparing every pair of files is quadratic, so the exact join uses prefix
filtering: order each file's words by global rarity (fewest files first); two
sets with Jaccard similarity >= t must share a word among the first
``|s| - ceil(t * |s|) + 1`` words of each.

Many pairs that share a rare word, or a MinHash band, are not alike.  A sketch of each
file tells them apart before any words are compared: one bit per bin of hashed words,
set if the bin holds an odd number of them.  Two files differ in at least as many words
as their sketches differ in bits, so no similar pair is lost.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import base_name, tokens
from skein.operators.components import connected_components
from skein.session import checkpoint_root

#: A sketch has ``PARTS`` rows of ``len(BITS)`` numbers with 64 bits each.
PARTS = 4
BITS = [f"s{i}" for i in range(32)]


def file_word_sets(lines: DataFrame, split: str = "spaces") -> DataFrame:
    """``file, word``: the distinct tokens of each file (base names merge)."""
    per_line = lines.select(base_name("path").alias("file"), tokens("line", split).alias("t"))
    return per_line.select("file", F.explode("t").alias("word")).distinct()


def file_sketches(sets: DataFrame) -> DataFrame:
    """``file, part, size, s0, s1, ...``: words of each file by part, and which bins hold an odd number of them."""
    h = F.xxhash64("word")
    place = F.shiftright(h, 6).bitwiseAND(F.lit(len(BITS) - 1))
    hashed = sets.select("file", F.pmod(F.shiftright(h, 16), F.lit(PARTS)).alias("part"), place.alias("place"), F.expr("shiftleft(1L, int(xxhash64(word) & 63))").alias("bit"))
    odd = [F.bit_xor(F.when(F.col("place") == i, F.col("bit")).otherwise(F.lit(0).cast("bigint"))).alias(s) for i, s in enumerate(BITS)]
    return hashed.groupBy("file", "part").agg(F.count(F.lit(1)).alias("size"), *odd)


def _whole(sketches: DataFrame) -> DataFrame:
    """``file, size, s0, s1, ...``: the parts of each sketch laid over one another."""
    return sketches.groupBy("file").agg(F.sum("size").alias("size"), *(F.bit_xor(s).alias(s) for s in BITS))


def _differing_bits(a: str, b: str) -> Column:
    """Bits that differ between the sketches of the rows named ``a`` and ``b``."""
    return F.expr(" + ".join(f"bit_count({a}.{s} ^ {b}.{s})" for s in BITS))


def _may_be_similar(bits: Column, size_a: Column, size_b: Column, t: Fraction) -> Column:
    """Whether files that differ in at least ``bits`` words can have a similarity of ``t``."""
    return bits * (t.denominator + t.numerator) <= (size_a + size_b) * (t.denominator - t.numerator)


def _paired(keyed: DataFrame, keys: list[str], t: Fraction, also: Column | None = None) -> DataFrame:
    """``file_a, file_b, size_a, size_b``: files that share ``keys`` and may be similar by size and sketch."""
    size_a, size_b = F.col("a.size"), F.col("b.size")
    near = F.col("a.file") < F.col("b.file")
    near &= (size_b * t.denominator >= size_a * t.numerator) & (size_a * t.denominator >= size_b * t.numerator)
    if also is not None:
        near &= also
    near &= _may_be_similar(_differing_bits("a", "b"), size_a, size_b, t)
    for key in keys:
        near &= F.col(f"a.{key}") == F.col(f"b.{key}")
    return keyed.alias("a").join(keyed.alias("b"), near).select(
        F.col("a.file").alias("file_a"), F.col("b.file").alias("file_b"), size_a.alias("size_a"), size_b.alias("size_b")
    ).distinct()


def similar_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``file_a, file_b, jaccard`` for every pair of files with Jaccard similarity >= ``threshold``.

    ``file_a`` is the smaller name in byte order.  The comparison is exact: the
    threshold is taken as a fraction and checked with integer arithmetic.
    """
    # The sets are read for sketches, rarity, prefixes and verification.
    checkpoint_root(sets.sparkSession)
    sets = sets.checkpoint(eager=True)
    return _similar_pairs(sets, file_sketches(sets).checkpoint(eager=True), threshold)


def _similar_pairs(sets: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs of the files that have ``sketches``; ``sets`` may hold others."""
    t = Fraction(str(threshold))
    num, den = t.numerator, t.denominator
    # A word's hash stands for it here: words that share one only bring more pairs to verify.
    hashed = sets.select("file", F.xxhash64("word").alias("word"))
    rarity = hashed.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    order = Window.partitionBy("file").orderBy("df", "word")
    ranked = hashed.join(rarity, "word").withColumn("r", F.row_number().over(order))
    prefix_len = F.col("size") - F.expr(f"(size * {num} + {den - 1}) div {den}") + 1
    # Words of one file alone count for the places of others, but pair nothing.
    prefix = ranked.join(_whole(sketches), "file").filter((F.col("r") <= prefix_len) & (F.col("df") > 1)).drop("df")
    # Files whose first common word stands at these places share no more than it and what follows.
    most = F.least(F.col("a.size") - F.col("a.r"), F.col("b.size") - F.col("b.r")) + 1
    enough = most * (num + den) >= (F.col("a.size") + F.col("b.size")) * num
    return _verified(_paired(prefix, ["word"], t, enough), sets, sketches, t)


def _verified(candidates: DataFrame, sets: DataFrame, sketches: DataFrame, t: Fraction) -> DataFrame:
    """``file_a, file_b, jaccard`` of the candidate pairs (with both sizes) whose similarity is at least ``t``.

    Whole sketches are compared first, then the words of the pairs that are left.
    """
    pair = ["file_a", "file_b", "size_a", "size_b"]
    bits = (
        candidates.join(sketches.alias("a"), F.col("file_a") == F.col("a.file"))
        .join(sketches.alias("b"), (F.col("file_b") == F.col("b.file")) & (F.col("a.part") == F.col("b.part")))
        .select(*pair, _differing_bits("a", "b").alias("bits"))
    )
    close = bits.groupBy(*pair).agg(F.sum("bits").alias("bits"))
    close = close.filter(_may_be_similar(F.col("bits"), F.col("size_a"), F.col("size_b"), t)).select(*pair).checkpoint(eager=True)
    # Cached first: Spark then knows the table's size, and if it is small leaves the words of other files in place.
    compared = close.select(F.explode(F.array("file_a", "file_b")).alias("file")).distinct().persist()
    compared.count()
    sets = sets.join(compared, "file", "left_semi").checkpoint(eager=True)
    compared.unpersist()
    xa, xb = sets.alias("xa"), sets.alias("xb")
    common = (
        close.join(xa, F.col("file_a") == F.col("xa.file"))
        .join(xb, (F.col("file_b") == F.col("xb.file")) & (F.col("xa.word") == F.col("xb.word")))
        .groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("common"))
    )
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    return common.filter(F.col("common") * t.denominator >= union * t.numerator).select(
        "file_a", "file_b", (F.col("common") / union).alias("jaccard")
    )


def duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """``file, cluster, size`` for files linked by chains of similar pairs."""
    comps = connected_components(pairs)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("file"), F.col("component").alias("cluster"), "size"
    )


def similar_clusters(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``file, cluster, size`` for files linked by chains of word sets with Jaccard similarity >= ``threshold``.

    Of files with equal word sets one is compared and the others are tied to it, so
    many copies of a file add a link each, not one for every two of them.
    """
    checkpoint_root(sets.sparkSession)
    sets = sets.checkpoint(eager=True)
    digest = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("word")), F.sum(F.xxhash64("word", F.lit(1)).cast("decimal(38,0)"))]
    digests = sets.groupBy("file").agg(*(d.alias(f"d{i}") for i, d in enumerate(digest)))
    lead = digests.groupBy("d0", "d1", "d2").agg(F.min("file").alias("lead"))
    tied = digests.join(lead, ["d0", "d1", "d2"]).select("file", "lead").checkpoint(eager=True)
    leads = tied.where("file = lead").select("file")
    sketches = file_sketches(sets).join(leads, "file", "left_semi").checkpoint(eager=True)
    links = _similar_pairs(sets, sketches, threshold).select("file_a", "file_b")
    copies = tied.where("file != lead").select(F.col("lead").alias("file_a"), F.col("file").alias("file_b"))
    return duplicate_clusters(links.unionByName(copies))


def min_hash_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``file, size, band, key``: one key per band of ``rows`` MinHash values of a file's word set.

    Two files share a band's key with probability J ** rows for Jaccard similarity J.
    """
    hashed = sets.select("file", F.xxhash64("word").alias("h"))
    least = [F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(bands * rows)]
    signatures = hashed.groupBy("file").agg(F.count(F.lit(1)).alias("size"), *least)
    keys = F.array(*(F.xxhash64(*(f"m{i}" for i in range(b * rows, (b + 1) * rows))) for b in range(bands)))
    return signatures.select("file", "size", keys.alias("keys")).select("file", "size", F.posexplode("keys").alias("band", "key"))


def similar_pairs_approx(sets: DataFrame, min_jaccard: float = 0.7, bands: int = 20, rows: int = 5) -> DataFrame:
    """``file_a, file_b, jaccard``: pairs that share a MinHash band and have Jaccard similarity >= ``min_jaccard``.

    With 20 bands of 5 values, a pair at similarity 0.9 is missed about twice in 10^8,
    and of pairs at 0.13 fewer than one in a thousand is compared.  Compared pairs get
    their exact similarity.
    """
    # Read for signatures, sketches and the comparison.
    checkpoint_root(sets.sparkSession)
    sets = sets.checkpoint(eager=True)
    sketches = file_sketches(sets).checkpoint(eager=True)
    keyed = min_hash_bands(sets, bands, rows).drop("size").join(_whole(sketches), "file")
    t = Fraction(str(min_jaccard))
    return _verified(_paired(keyed, ["band", "key"], t), sets, sketches, t)
