"""Token alignment against a plain version over whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from skein.llm import alignment
from skein.llm.queries import vocabulary

# Made-up texts: none, blank, spaces everywhere, special strings, the space mark, mixed scripts, a long one.
TEXTS = [
    None, "", " ", "  ", "a ", "a  b ", "x▁y", "<|endoftext|> <s> </s>", "a\n\nb  \n c", "😀😀 é", "a b", "abc abc abc  ",
    "\x00 z", " lead", "tail   ", "antidisestablishmentarianism ½ ١٢ 東京都", "the same words here " * 20_000, "y" * 5_000,
]


def overlap(a: int, b: int, c: int, d: int) -> bool:
    return a < d and c < b


def plain_alignment(rows):
    """Rows of ``align_tokens`` for (id, text) pairs, token by token."""
    a_path, b_path = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    by_bytes = Tokenizer.from_file(a_path)
    by_bytes.encode_special_tokens = True
    by_pieces = sentencepiece.SentencePieceProcessor(model_file=b_path)
    with open(a_path, encoding="utf-8") as file:
        spelled = alignment.byte_tokens(file.read()).to_pylist(), alignment.piece_tokens(by_pieces).to_pylist()
    found = []
    for i, text in rows:
        ids = (by_bytes.encode(" " + text, add_special_tokens=False).ids, by_pieces.encode(text)) if text else ([], [])
        if text and any(b"".join(s[t] for t in side) != (" " + text).encode() for s, side in zip(spelled, ids)):
            ids = [], []
        spans = []
        for side, s in zip(ids, spelled):
            end, spans_of_side = 0, []
            for t in side:
                spans_of_side.append((end, end := end + len(s[t]), t))
            spans.append(spans_of_side)
        shared = {s[1] for s in spans[0]} & {s[1] for s in spans[1]}
        groups, links, j = [], [], 0
        for side, s in enumerate(spans):
            number = 0
            for begin, end, t in s:
                if len(groups) <= number:
                    groups.append(([], []))
                groups[number][side].append(str(t))
                number += end in shared
        for begin, end, t in spans[0]:
            while j and spans[1][j - 1][1] > begin:
                j -= 1
            while j < len(spans[1]) and spans[1][j][0] < end:
                if overlap(begin, end, *spans[1][j][:2]):
                    links.append((t, spans[1][j][2]))
                j += 1
        text_of_groups = ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups)
        digest = hashlib.sha256(text_of_groups.encode()).hexdigest() if groups else ""
        found.append((i, len(ids[0]), len(ids[1]), len(groups), links, digest))
    counts = Counter(link for row in found for link in row[4])
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [
        (*row[:4], len(row[4]), sum(counts[k] == most[k[1]] for k in row[4]), sum(counts[k] for k in row[4]), row[5])
        for row in found
    ]


def aligned(documents):
    got = alignment.align_tokens(documents, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    return sorted(map(tuple, got.collect()), key=repr)


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(TEXTS), (3, "a repeated id"), (3, "a repeated id"), (None, "no id")]


def test_matches_a_plain_version(spark, rows):
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    assert aligned(documents) == sorted(plain_alignment(rows), key=repr)


def test_counts_from_many_shared_tables(spark, rows, monkeypatch):
    monkeypatch.setattr(alignment, "SHARED", 20)
    monkeypatch.setattr(alignment, "COUNTED", 10)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert aligned(documents) == sorted(plain_alignment(rows), key=repr)


def test_no_documents(spark):
    assert aligned(spark.createDataFrame([], "doc_id long, text string")) == []
