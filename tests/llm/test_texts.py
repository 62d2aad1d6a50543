"""Row-wise text operators against plain versions, libraries and exact round trips."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skein.llm import pieces, queries, token_counts, url_filter
from skein.llm.compression import quality_by_compression
from skein.llm.decontamination import drop_contaminated, find_contamination
from skein.llm.grades import grade, train_grades
from skein.llm.licenses import license_scan, strongest
from skein.llm.ragged import split_words
from skein.llm.url_filter import Rule, judge_urls, split_name

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts that are hard to split: none, blank, long, mixed scripts and special strings.
ODD = [
    None, "", " ", "\n\n", "a", "aaaaaaa", "it's  don't", "x" * 3000, "ab " * 400, "a\nb c\na\n \na\n",
    "<|endoftext|>a <|endoftext|>", "▁a ▁", "  ñandú 😀\u0085 x ½ ١٢", "same words here " * 30,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    noise = ["".join(chr(rng.choice([rng.randrange(1, 128), rng.randrange(160, 0x3000)])) for _ in range(60)) for _ in range(60)]
    return ODD + noise


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "made up") for i, t in enumerate(texts)] + [(None, "no id", "made up"), (0, None, "made up")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def test_words_and_hashes(texts):
    words = split_words(pa.array(texts))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert found == [w for t in texts for w in WORD.findall(t or "")]
    assert len(set(words.hashes().tolist())) == len(set(found))


def plain_quality(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_quality_counts(docs):
    rows = docs.select("text", quality_by_compression("text").alias("q")).collect()
    for r in rows:
        assert tuple(r["q"])[:6] == plain_quality(r["text"]), r["text"]
        assert not (r["q"]["base_failed"] and r["q"]["kept"])


def test_compression_rejects_noise_and_repetition(spark):
    rng = random.Random(1)
    syllables = ["ka", "to", "mi", "ren", "sol", "u", "bra", "ste", "lin", "o", "wen", "da"]
    prose = " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(900))
    noise = " ".join("".join(chr(rng.randrange(33, 0x2000)) for _ in range(9)) for _ in range(900))
    same = " ".join(f"{w}{i % 7}" for i in range(300) for w in ("aaaaaaaa", "bbbbbbbb", "cccccccc"))
    df = spark.createDataFrame([("prose", prose), ("noise", noise), ("same", same)], "name string, text string")
    kept = {r["name"]: r["kept"] for r in df.select("name", quality_by_compression("text")["kept"].alias("kept")).collect()}
    assert kept == {"prose": True, "noise": False, "same": False}


def test_token_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in docs.select("text", token_counts.token_count(spark, "text", path).alias("n")).collect():
        assert r["n"] == len(library.encode(r["text"] or "", add_special_tokens=False)), r["text"]


def test_pieces_restore_every_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = docs.select("text", pieces.encode_pieces(spark, "text", path).alias("ids"))
    for r in encoded.select("text", pieces.decode_pieces(spark, "ids", path).alias("back")).collect():
        assert r["back"] == (r["text"] or "")


def test_document_pieces_are_decoded(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = queries.document_pieces(spark, str(scratch)).collect()
    assert len(rows) == docs.count() and all(r["restored"] for r in rows)


def test_pieces_have_the_highest_score():
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {vocabulary.spelled[int(i)].as_py().decode(): s for i, s in zip(vocabulary.ids, vocabulary.scores)}
    of = dict(zip(vocabulary.ids.tolist(), vocabulary.scores))
    for word in ("▁international", "▁hello", "▁▁x", "thth"):
        text = word.replace("▁", " ")
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[a] + score.get(text[a:end], -np.inf) for a in range(end))
        ids = np.frombuffer(pieces.encode_words([word], vocabulary)[0], dtype=np.int32)
        assert sum(of[i] for i in ids.tolist()) == pytest.approx(best[-1])


def test_long_words_are_cut_like_short_ones(monkeypatch):
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["international" * 70, "xñ😀the" * 90, "a" * 401]
    found = [ids.tolist() for ids in pieces.Encoder(vocabulary).encode(texts)]
    monkeypatch.setattr(pieces, "_ROWS", 37)
    assert found == [ids.tolist() for ids in pieces.Encoder(vocabulary).encode(texts)]
    monkeypatch.setattr(pieces, "_LONGEST", 10_000)
    assert found == [ids.tolist() for ids in pieces.Encoder(vocabulary).encode(texts)]


def test_license_scan(spark):
    text = "GNU General Public License, version 3. CC-BY-NC 4.0; mit license\nMIT LICENSE gnu general public licenses"
    df = spark.createDataFrame([(text,), (None,), ("x" * 99,)], "text string")
    found, none, other = (r["s"] for r in df.select(license_scan("text").alias("s")).collect())
    assert found["n_words"] == 19
    assert [(p["label"], p["first_word"]) for p in found["phrases"]] == [("gpl", 0), ("cc-by", 6), ("mit", 11), ("mit", 13)]
    assert [d["label"] for d in found["detections"]] == ["gpl-3.0", "cc-by-nc"]
    assert (none["n_words"], none["phrases"], other["n_words"], other["detections"]) == (0, [], 1, [])


def test_overlapping_detections():
    found = [("low", 10, 0, 9), ("high", 50, 2, 6), ("inside", 10, 3, 5), ("beside", 10, 5, 12)]
    assert [x[0] for x in strongest(found)] == ["high", "beside"]


def test_short_benchmark_texts_are_found_whole(spark):
    items = spark.createDataFrame([(1, "six words make one short question"), (2, "seven words also make one short question")], "item_id int, text string")
    texts = ["Well: six words make one short question!", "six words make one short answer", "so seven words also make one short question", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(documents, items).collect()}
    assert found == {(0, 1), (2, 2)}


def test_contamination_survives_replaced_words(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(500)}" for _ in range(40)]
    changed = [w if i % 9 else "other" for i, w in enumerate(words)]
    around = " ".join(f"v{rng.randrange(500)}" for _ in range(60))
    rows = [(1, f"{around} {' '.join(changed)} {around}"), (2, around), (3, None), (4, ""), (None, " ".join(words).upper())]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item long")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["first_word"] for r in find_contamination(documents, items).collect()}
    assert found.keys() == {(1, 7), (None, 7)} and found[1, 7] in (60, 61)
    assert {r["doc_id"] for r in drop_contaminated(documents, items).collect()} == {2, 3, 4}
    assert find_contamination(documents, items.limit(0)).count() == 0


def test_url_rules_and_words(spark):
    rules = (Rule("org", "/", "allow"), Rule("a.org", "/x/", "block"), Rule("com", "/de/", "block"))
    urls = [
        "http://B.a.ORG/x/1", "https://a.org/y", "http://aa.org/x/", "http://www.cheap-pills.net/1?x=/", "none", None,
        "http://news.net/de/", "http://s.com/de/#", "http://cheappills.net/2", *[f"http://news{i}.net/en/{i}" for i in range(30)],
    ]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, score int")
    got = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(9)] == [
        ("a.org/x/", "block"), ("org/", "allow"), ("org/", "allow"), (None, "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), ("com/de/", "block"), (None, "block"),
    ]
    assert (got[0]["host"], got[0]["path"], got[5]["host"], got[4]["path"]) == ("b.a.org", "/x/1", "", "")


def test_rare_url_words_count(spark, monkeypatch):
    # Made-up hosts; "xanax" and "gardentools" are rarer than the words that every task gets.
    urls = [
        "http://xanax-shop.example/a", "http://gardentools.example/b", "http://x.example/gardentools/",
        *[f"http://news-{w}.example/{w}/{i}" for i in range(9) for w in ("daily", "world", "sports")],
    ]
    pages = spark.createDataFrame([(i % 20, u) for i, u in enumerate([*urls, None])], "page_id long, url string")
    fields = ("page_id", "host", "path", "verdict", "words")
    whole, few = [], []
    for got, most in ((whole, 100_000), (few, 3)):
        monkeypatch.setattr(url_filter, "MAX_WORDS", most)
        got += sorted(((*(r[f] for f in fields), round(r["score"], 9)) for r in judge_urls(pages, ()).collect()), key=str)
    assert few == whole and len(few) == len(urls) + 1
    assert {r[3] for r in few if r[1] == "xanax-shop.example"} == {"block"}
    assert ["gardentools", "example", "b"] in [r[4] for r in few]


def test_split_name():
    shares = {"cheap": -2.0, "pills": -2.0, "pill": -2.5, "heap": -3.0}
    assert split_name("cheappills", shares, -9.0) == ["cheap", "pills"]
    assert split_name("", shares, -9.0) == []


def test_grades_of_held_out_texts(spark):
    rng = random.Random(6)
    # Made-up words: "bad" ones mark grade 0, "so" ones grade 1.
    rows = []
    for i in range(900):
        rated = i % 3
        mark = {0: ["bad1", "bad2"], 1: ["so1", "so2"], 2: []}[rated]
        rows.append((i, " ".join(rng.sample([f"w{rng.randrange(300)}" for _ in range(40)] + mark, 40 + len(mark))), rated))
    documents = spark.createDataFrame([*rows, (None, None, 2), (5000, "", 2)], "doc_id long, text string, grade int")
    ratings = documents.where("doc_id < 600").select("doc_id", "grade")
    model = train_grades(documents, ratings.unionByName(ratings.limit(5)), 3)
    held = documents.where("doc_id >= 600 and text != ''").select("grade", grade(documents, "text", model).alias("g"))
    right = held.select(F.avg((F.round("g.expected_grade") == F.col("grade")).cast("int"))).first()[0]
    assert right > 0.95
    assert np.all(np.diff(model.thresholds) > 0)
    empty = train_grades(documents, ratings.limit(0), 3)
    assert documents.select(grade(documents, "text", empty).alias("g")).where("g.tail is null").count() == 0
