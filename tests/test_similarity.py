"""Similar files: sketches leave few pairs to compare word by word, and lose none that are alike."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

from pyspark.sql import functions as F

from skein.operators import similarity


def _table(spark, sets):
    return spark.createDataFrame([(f, w) for f, words in sets.items() for w in words], "file string, word string")


def test_files_sharing_one_word_are_not_compared(spark):
    sets = {f"f{i:02}": {"shared", *(f"w{i}-{j}" for j in range(60))} for i in range(40)}
    sets["copy"] = sets["f00"] - {"w0-1"}
    sketches = similarity._whole(similarity.file_sketches(_table(spark, sets)))
    pairs = similarity._paired(sketches.withColumn("word", F.lit("shared")), ["word"], Fraction(4, 5)).collect()
    assert [(r["file_a"], r["file_b"], r["size_a"], r["size_b"]) for r in pairs] == [("copy", "f00", 60, 61)]


def test_pairs_and_clusters_around_the_threshold(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    sets = {}
    for i in range(24):
        size = draw.choice((1, 4, 9, 90, 360))
        words = set(base[:size])
        for w in draw.sample(sorted(words), size // draw.choice((5, 9, 10, 18))):
            words.remove(w)
            words.add(f"{w}-{i % 3}")
        sets[f"f{i:02}"] = words
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if common * 5 >= union * 4:
            want[a, b] = common / union
    table = _table(spark, sets)
    assert {(r["file_a"], r["file_b"]): r["jaccard"] for r in similarity.similar_pairs(table).collect()} == want
    clusters = {r["file"]: r["cluster"] for r in similarity.similar_clusters(table).collect()}
    assert set(clusters) == {f for pair in want for f in pair}
    assert all(clusters[a] == clusters[b] for a, b in want)


def test_only_words_of_files_with_alike_sketches_are_compared(spark):
    sets = {f"f{i:02}": {"shared", *(f"w{i}-{j}" for j in range(60))} for i in range(20)}
    sets["copy"] = sets["f00"] - {"w0-1"}
    pairs = similarity.similar_pairs(_table(spark, sets))
    leaves = pairs._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert max(leaves.apply(i).rdd().count() for i in range(leaves.size())) == len(sets["copy"]) + len(sets["f00"])
    assert [tuple(r) for r in pairs.collect()] == [("copy", "f00", 60 / 61)]
