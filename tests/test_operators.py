"""Operators checked against brute-force Python on small inputs built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skein.operators import ordering, pairs, similarity, sketches, traffic
from skein.sources.text_files import read_lines, read_lines_with_file


# ----------------------------------------------------------------------------- reading text files


def test_offsets_across_split_blocks(spark, scratch):
    rng = random.Random(3)
    folder = scratch / "in"
    folder.mkdir()
    expected = {}
    for f in range(3):
        lines = ["".join(rng.choice("ab é😀\t") for _ in range(rng.randint(0, 40))) for _ in range(200)]
        (folder / f"f{f}.txt").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
        off = 0
        for line in lines:
            expected[(f"f{f}.txt", off)] = line
            off += len(line.encode("utf-8")) + 1
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        df = read_lines(spark, str(folder), with_offset=True)
        assert df.rdd.getNumPartitions() > 3
        got = {(Path(r["path"]).name, r["offset"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_file_names_are_decoded(spark, scratch):
    folder = scratch / "in"
    folder.mkdir()
    for name in ("a b.txt", "c+d.txt", "e%41.txt"):
        (folder / name).write_text("x\n", encoding="utf-8")
    got = sorted(r["file"] for r in read_lines_with_file(spark, str(folder)).collect())
    assert got == ["a b.txt", "c+d.txt", "e%41.txt"]


# ----------------------------------------------------------------------------- global numbering


def test_number_rows_many_ranges_and_hot_value(spark):
    rng = random.Random(5)
    # A third of the rows hold one value, the rest are spread out.
    values = [7] * 3000 + [rng.randint(-50, 50) for _ in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "value int")
    numbered = ordering.number_rows(df, ["value"], [F.asc("value")], ranges=10)
    got = sorted((r["pos"], r["value"]) for r in numbered.collect())
    assert got == list(enumerate(sorted(values), start=1))


def test_equal_totals_spread_over_many_ranges(spark):
    df = spark.range(4000).select(F.lit(5).alias("total"), F.col("id"))
    ranged = ordering.in_ranges(df, [F.desc("total"), F.asc("id")], ranges=16)
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert len(sizes) >= 12 and max(sizes) < 1000


def test_positions_within_groups_that_cover_many_ranges(spark):
    rng = random.Random(6)
    # One key holds half of all pairs, so it covers whole ranges; others begin and end inside one.
    pairs = [(3, rng.randint(-300, 300)) for _ in range(1500)] + [(rng.randint(0, 40), rng.randint(-9, 9)) for _ in range(1500)]
    counted = ordering.collapse_copies(spark.createDataFrame(pairs, "k int, v int"), ["k", "v"])
    for ranges in (1, 7, 60):
        positioned = ordering.positions_within(counted, "k", [F.asc("v")], ranges=ranges)
        assert positioned.total == len(pairs)
        got = sorted((r["k"], r["pos"], r["v"]) for r in ordering.expand_positions(positioned.frame).collect())
        want = []
        for k in sorted({k for k, _ in pairs}):
            want += [(k, i, v) for i, v in enumerate(sorted(v for key, v in pairs if key == k), start=1)]
        assert got == want


def test_expand_positions_chunks_large_runs(spark):
    df = spark.createDataFrame([(1, 1, 10), (2, 11, 11), (3, 12, 30)], "id int, pos_start bigint, pos_end bigint")
    got = sorted((r["pos"], r["id"]) for r in ordering.expand_positions(df, chunk=4).collect())
    assert got == [(p, 1) for p in range(1, 11)] + [(11, 2)] + [(p, 3) for p in range(12, 31)]


def test_nearest_rank_is_exact():
    assert ordering.nearest_rank(0.99, 100) == 99
    assert ordering.nearest_rank(0.5, 7) == 4
    assert ordering.nearest_rank(0.25, 1) == 1


def test_secondary_sort_and_report_with_hot_key(spark):
    rng = random.Random(9)
    rows = [(1, rng.randint(-5, 5)) for _ in range(400)] + [(rng.randint(-3, 3), rng.randint(-2**31, 2**31 - 1)) for _ in range(200)]
    rows += [(-(2**31), 2**31 - 1), (2**31 - 1, -(2**31))]
    df = spark.createDataFrame(rows, "k int, v int")
    ordered = sorted(rows)
    want_seq = []
    for k, grp in itertools.groupby(ordered, key=lambda r: r[0]):
        want_seq += [(k, v, i) for i, (_, v) in enumerate(grp, start=1)]
    got = sorted((r["k"], r["v"], r["seq"]) for r in pairs.secondary_sort(df).collect())
    assert got == sorted(want_seq)

    want_lines = []
    for k, grp in itertools.groupby(ordered, key=lambda r: r[0]):
        want_lines.append("-------")
        want_lines += [f"{k}\t{v}" for _, v in grp]
    report = sorted((r["pos"], r["line"]) for r in pairs.grouped_report(df).collect())
    assert [line for _, line in report] == want_lines
    assert [p for p, _ in report] == list(range(1, len(want_lines) + 1))


def test_smallest_values_per_key(spark):
    rows = [(1, 5), (1, 2), (1, 2), (1, 9), (1, 1), (2, 3), (3, 4), (3, 4)]
    got = sorted(tuple(r) for r in pairs.smallest_values_per_key(spark.createDataFrame(rows, "k int, v int"), 3).collect())
    assert got == [(1, 1, 1), (1, 2, 2), (1, 3, 2), (2, 1, 3), (3, 1, 4), (3, 2, 4)]


# ----------------------------------------------------------------------------- traffic sessions and spikes


def test_traffic_sessions_gap_rule(spark):
    gap = 1_800_000
    times = [0, gap, 2 * gap, 3 * gap + 1, 3 * gap + 1, 10 * gap, 10 * gap + 5]
    rows = [("p", t, 1, 10) for t in times] + [("q", 5, 1, 1)]
    df = spark.createDataFrame(rows, "phone string, report_ms bigint, up_flow bigint, down_flow bigint")
    got = sorted(
        (r["phone"], r["lines"], r["down_flow"], r["session_end"] - r["session_start"])
        for r in traffic.traffic_sessions(df, gap).collect()
    )
    assert got == sorted(
        [
            ("p", 3, 30, dt.timedelta(milliseconds=2 * gap)),
            ("p", 2, 20, dt.timedelta(0)),
            ("p", 2, 20, dt.timedelta(milliseconds=5)),
            ("q", 1, 1, dt.timedelta(0)),
        ]
    )


# ----------------------------------------------------------------------------- similarity


def brute_force_pairs(sets: dict[str, set[str]], t: float) -> dict[tuple[str, str], float]:
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if union and inter / union >= t - 1e-12 and inter * 5 >= 4 * union:
            out[(a, b)] = inter / union
    return out


def made_up_sets(n_files: int, seed: int) -> dict[str, set[str]]:
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(300)]
    sets = {}
    for i in range(n_files):
        base = set(rng.sample(vocab, rng.randint(1, 40)))
        sets[f"f{i:03d}.txt"] = base
        if rng.random() < 0.4:
            near = set(base)
            for w in rng.sample(sorted(near), min(len(near), rng.randint(0, 3))):
                near.discard(w)
            near |= set(rng.sample(vocab, rng.randint(0, 2)))
            sets[f"g{i:03d}.txt"] = near or {"w0"}
    return sets


def test_similar_pairs_matches_brute_force(spark):
    sets = made_up_sets(60, 1)
    df = spark.createDataFrame([(f, w) for f, ws in sets.items() for w in ws], "file string, word string")
    got = {(r["file_a"], r["file_b"]): r["jaccard"] for r in similarity.similar_pairs(df, 0.8).collect()}
    want = brute_force_pairs(sets, 0.8)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_duplicate_clusters_are_components(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "d"), ("x", "y")]
    df = spark.createDataFrame(edges, "file_a string, file_b string")
    got = {r["file"]: (r["cluster"], r["size"]) for r in similarity.duplicate_clusters(df).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3),
        "d": ("d", 3), "e": ("d", 3), "f": ("d", 3),
        "x": ("x", 2), "y": ("x", 2),
    }


def test_similar_pairs_approx_bounds(spark):
    sets = made_up_sets(60, 2)
    df = spark.createDataFrame([(f, w) for f, ws in sets.items() for w in ws], "file string, word string")
    got = {(r["file_a"], r["file_b"]): r["jaccard"] for r in similarity.similar_pairs_approx(df).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert (a, b) in got
        if j < 0.5:
            assert (a, b) not in got
        if (a, b) in got:
            assert abs(got[(a, b)] - j) <= 0.1 * j


# ----------------------------------------------------------------------------- sketches


def test_few_unlike_files_share_a_band(spark):
    rng = random.Random(9)
    # Any two of these sets have a similarity of about 0.14.
    rows = [(f"f{i:03}", f"w{w}") for i in range(120) for w in rng.sample(range(400), 100)]
    keyed = similarity.min_hash_bands(spark.createDataFrame(rows, "file string, word string"), 20, 5)
    met = Counter((r["band"], r["key"]) for r in keyed.collect())
    assert sum(n * (n - 1) // 2 for n in met.values()) < 0.02 * 120 * 119 / 2


def test_top_words_among_more_words_than_the_sketch_holds(spark):
    rng = random.Random(4)
    # A heavy tail: most of the words occur once, so the sketch has to forget many.
    common = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(200_000)]
    tokens = common + [f"once{i}" for i in range(200_000)]
    rng.shuffle(tokens)
    lines = [(" ".join(tokens[i : i + 100]),) for i in range(0, len(tokens), 100)]
    df = spark.createDataFrame(lines, "line string").repartition(4)
    found = {r["word"]: r["n"] for r in sketches.approx_top_words(df).collect()}
    true = Counter(tokens)
    assert all(w in found for w, c in true.items() if c >= 0.001 * len(tokens))
    assert all(true[w] >= 0.0008 * len(tokens) for w in found)
    assert all(abs(n - true[w]) <= 0.0001 * len(tokens) for w, n in found.items())


def test_approx_distinct_words_within_two_percent(spark):
    lines = [(" ".join(f"t{i * 7 + j}" for j in range(7)),) for i in range(3000)]
    est = sketches.approx_distinct_words(spark.createDataFrame(lines, "line string")).first()["distinct_words"]
    assert abs(est - 21000) <= 0.02 * 21000


def test_approx_flow_quantiles_rank_error(spark):
    rng = random.Random(8)
    vals = [rng.randint(0, 10**9) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "down_flow bigint")
    row = traffic.approx_flow_quantiles(df).first()
    ordered = sorted(vals)
    n = len(vals)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        target = math.ceil(q * n)
        lo = ordered.index(row[name]) + 1
        hi = n - ordered[::-1].index(row[name])
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_number_rows_with_a_range_for_every_two_rows(spark):
    values = [(i * 7919) % 3001 - 1500 for i in range(3001)] + [0] * 50
    df = spark.createDataFrame([(v,) for v in values], "value int")
    numbered = ordering.number_rows(df, ["value"], [F.asc("value")], ranges=1500)
    got = sorted((r["pos"], r["value"]) for r in numbered.collect())
    assert got == list(enumerate(sorted(values), start=1))
