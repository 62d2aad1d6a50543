"""Connected components and clusters of similar files."""

from __future__ import annotations

import random

from skein.operators.components import connected_components
from skein.operators.similarity import similar_clusters


def components(spark, edges):
    df = spark.createDataFrame(edges, "file_a long, file_b long")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_long_chain_settles(spark):
    ids = list(range(501))
    random.Random(3).shuffle(ids)
    assert components(spark, list(zip(ids, ids[1:]))) == dict.fromkeys(ids, 0)


def test_separate_groups_and_repeated_edges(spark):
    assert components(spark, [(5, 3), (3, 5), (9, 5), (7, 8), (4, 4)]) == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7}
    assert components(spark, []) == {}


def test_equal_files_join_the_cluster_of_one_of_them(spark):
    words = {"a": "pqrstuvwxy", "b": "pqrstuvwxy", "c": "pqrstuvwx", "d": "klm", "e": "klm", "f": "z"}
    sets = spark.createDataFrame([(f, w) for f, ws in words.items() for w in ws], "file string, word string")
    got = {r["file"]: (r["cluster"], r["size"]) for r in similar_clusters(sets, 0.8).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}
