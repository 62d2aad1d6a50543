"""Queries without reference SQL, checked on the test tables against brute-force Python."""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from skein.plans import corpus, grades, traffic

FOLDERS = ["sf0.01", "odd"]
WS_TOKEN = re.compile(r"[^ \t\n\r\f]+")
WHITE_SPACE = re.compile("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def table(data_dir, folder, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{data_dir / folder / name}.parquet')").fetchall()


def fold(text: str) -> str:
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())


def strip_punct(word: str) -> str:
    i, j = 0, len(word)
    while i < j and unicodedata.category(word[i]).startswith("P"):
        i += 1
    while j > i and unicodedata.category(word[j - 1]).startswith("P"):
        j -= 1
    return word[i:j]


def word_sets(data_dir, folder) -> dict[str, set[str]]:
    sets: dict[str, set[str]] = defaultdict(set)
    for path, line in table(data_dir, folder, "corpus_lines", "path, line"):
        if line is not None:
            sets[path.rsplit("/", 1)[-1]].update(t for t in line.split(" ") if t)
    return {f: s for f, s in sets.items() if s}


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalized_word_count(spark, data_dir, folder):
    want = Counter()
    for (line,) in table(data_dir, folder, "corpus_lines", "line"):
        for tok in WS_TOKEN.findall(line or ""):
            w = strip_punct(fold(tok))
            if w:
                want[w] += 1
    got = {r["word"]: r["n"] for r in corpus.normalized_word_count(spark, str(data_dir / folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalized_distinct_lines(spark, data_dir, folder):
    want = Counter()
    for (line,) in table(data_dir, folder, "corpus_lines", "line"):
        if line is None:
            continue
        norm = WHITE_SPACE.sub(" ", fold(line)).strip(" ")
        if norm:
            want[norm] += 1
    got = {r["norm_line"]: r["copies"] for r in corpus.normalized_distinct_lines(spark, str(data_dir / folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ambiguous_names(spark, data_dir, folder):
    by_fold: dict[str, Counter] = defaultdict(Counter)
    for (line,) in table(data_dir, folder, "grade_lines", "line"):
        toks = [t for t in line.split(" ") if t]
        if len(toks) >= 2 and re.fullmatch(r"[+-]?[0-9]+", toks[1]) and -(2**31) <= int(toks[1]) < 2**31:
            by_fold[fold(toks[0])][toks[0]] += 1
    want = {
        f: (sorted(c, key=lambda s: s.encode("utf-8")), sum(c.values())) for f, c in by_fold.items() if len(c) >= 2
    }
    got = {r["folded"]: (r["spellings"], r["grades"]) for r in grades.ambiguous_names(spark, str(data_dir / folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_similar_files_and_clusters(spark, data_dir, folder):
    sets = word_sets(data_dir, folder)
    want = {}
    for a, b in itertools.combinations(sorted(sets, key=lambda s: s.encode("utf-8")), 2):
        inter, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if inter * 5 >= union * 4:
            want[(a, b)] = inter / union
    got = {(r["file_a"], r["file_b"]): r["jaccard"] for r in corpus.similar_files(spark, str(data_dir / folder)).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)

    parent = {f: f for pair in want for f in pair}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in want:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for f in parent:
        members[find(f)].append(f)
    want_clusters = {f: (min(m), len(m)) for m in members.values() for f in m}
    got_clusters = {
        r["file"]: (r["cluster"], r["size"]) for r in corpus.duplicate_file_clusters(spark, str(data_dir / folder)).collect()
    }
    assert got_clusters == want_clusters


@pytest.mark.parametrize("folder", FOLDERS)
def test_similar_files_approx_bounds(spark, data_dir, folder):
    sets = word_sets(data_dir, folder)
    got = {(r["file_a"], r["file_b"]): r["jaccard"] for r in corpus.similar_files_approx(spark, str(data_dir / folder)).collect()}
    assert len(got) == len(set(got))
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert (a, b) in got
        if j < 0.5:
            assert (a, b) not in got
        if (a, b) in got:
            assert abs(got[(a, b)] - j) <= 0.1 * j


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_sketches(spark, data_dir, folder):
    counts = Counter(t for (line,) in table(data_dir, folder, "corpus_lines", "line") for t in WS_TOKEN.findall(line or ""))
    est = corpus.approx_distinct_words(spark, str(data_dir / folder)).first()["distinct_words"]
    assert abs(est - len(counts)) <= 0.02 * len(counts)
    total = sum(counts.values())
    top = {r["word"]: r["n"] for r in corpus.approx_top_words(spark, str(data_dir / folder)).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in top
        if c < 0.0005 * total:
            assert w not in top
    for w, n in top.items():
        assert abs(n - counts[w]) <= 0.0001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_traffic_sketches(spark, data_dir, folder):
    tables = str(data_dir / folder)
    exact = {r["area"]: r["phones"] for r in traffic.area_subtotals(spark, tables).collect()}
    est = {r["area"]: r["phones"] for r in traffic.approx_distinct_phones_per_area(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[a] - exact[a]) <= 0.02 * exact[a] for a in exact)

    downs = sorted(r["down_flow"] for r in traffic.parse_traffic_log_table(spark, tables).select("down_flow").collect())
    n = len(downs)
    row = traffic.approx_flow_quantiles(spark, tables).first()
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(downs) if v == row[name]]
        assert positions and min(abs(p - target) for p in positions) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_mixtures_follow_word_sets(spark, data_dir, folder):
    """Near-copies of a file get nearly its mixture; files in general get different mixtures."""
    tables = str(data_dir / folder)
    topics = {r["file"]: (r["topic"], r["weights"]) for r in corpus.topic_model(spark, tables).collect()}
    assert set(topics) == set(word_sets(data_dir, folder))
    for topic, weights in topics.values():
        assert math.isclose(sum(weights), 1.0, rel_tol=1e-6)
        assert weights[topic] == max(weights)

    def l1(a, b):
        return sum(abs(x - y) for x, y in zip(topics[a][1], topics[b][1]))

    files = sorted(topics)
    spread = [l1(a, b) for a, b in itertools.combinations(files, 2)]
    near = [l1(r["file_a"], r["file_b"]) for r in corpus.similar_files(spark, tables).collect()]
    assert sum(spread) / len(spread) > 0.3
    assert near and max(near) < 0.25 * sum(spread) / len(spread)


@pytest.mark.parametrize("folder", FOLDERS)
def test_phone_segments_explain_most_variance(spark, data_dir, folder):
    """Every phone gets a segment, and segments hold most of the spread of the standardized features."""
    tables = str(data_dir / folder)
    seg = traffic.phone_segments(spark, tables).collect()
    phones = {r["phone"] for r in traffic.hourly_traffic(spark, tables).select("phone").distinct().collect()}
    assert {r["phone"] for r in seg} == phones and len(seg) == len(phones)
    feats = [
        [
            math.log1p(r["lines"]),
            math.log1p(max(r["up_flow"], 0)),
            math.log1p(max(r["down_flow"], 0)),
            r["night_share"],
            float(r["active_hours"]),
            math.log1p(r["hosts"]),
        ]
        for r in seg
    ]
    cols = list(zip(*feats))
    means = [sum(c) / len(c) for c in cols]
    sds = [math.sqrt(sum((x - m) ** 2 for x in c) / max(len(c) - 1, 1)) or 1.0 for c, m in zip(cols, means)]
    z = [[(x - m) / sd for x, m, sd in zip(row, means, sds)] for row in feats]
    total = sum(sum(v * v for v in row) for row in z)
    within = 0.0
    for s_id in {r["segment"] for r in seg}:
        members = [row for row, r in zip(z, seg) if r["segment"] == s_id]
        centre = [sum(c) / len(members) for c in zip(*members)]
        within += sum(sum((v - c) ** 2 for v, c in zip(row, centre)) for row in members)
    assert len({r["segment"] for r in seg}) > 1
    assert within / total < 0.6


def test_topic_terms_rank_words_of_the_corpus(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    rows = corpus.topic_terms(spark, tables).collect()
    vocabulary = {
        strip_punct(t.lower())
        for (line,) in table(data_dir, "sf0.01", "corpus_lines", "line")
        for t in WS_TOKEN.findall(line or "")
    }
    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append((r["rank"], r["weight"], r["word"]))
    assert len(by_topic) == 8
    for terms in by_topic.values():
        terms.sort()
        assert [rank for rank, _, _ in terms] == list(range(1, 11))
        weights = [w for _, w, _ in terms]
        assert weights == sorted(weights, reverse=True)
        assert all(word in vocabulary for _, _, word in terms)


@pytest.mark.parametrize(
    "query, columns",
    [
        (traffic.hourly_traffic, ["phone", "hour", "lines"]),
        (traffic.late_arrivals, ["day", "lines", "late_lines"]),
        (traffic.phone_activity, ["phone", "first_seen", "active_days"]),
        (traffic.usage_spikes, ["phone", "day"]),
    ],
)
def test_time_results_do_not_depend_on_the_session_zone(spark, data_dir, query, columns):
    def instants(df):
        cols = [
            F.unix_micros(F.col(c)).alias(c) if dict(df.dtypes)[c] == "timestamp"
            else F.date_diff(F.col(c), F.lit("1970-01-01")).alias(c) if dict(df.dtypes)[c] == "date"
            else F.col(c)
            for c in columns
        ]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    tables = str(data_dir / "sf0.01")
    before = instants(query(spark, tables))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = instants(query(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
