"""Token counts of texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and every distinct pre-token is merged once.
Merging is rank-synchronous: the symbols of all pre-tokens lie in one array, and
each step applies to every pre-token its own lowest-ranked pair at once.  What
is left of a pre-token when no pair has a rank is its number of tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skein.llm.ragged import slices

#: Pre-tokens of byte-level BPE: contractions, letters, digits, other signs, white space.
PRE_TOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct pre-tokens remembered by a task before it starts afresh.
REMEMBERED = 200_000
_NO_RANK = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Merges:
    """Merge rules as arrays: sorted pair codes with the rank and the result of each."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    special: tuple[str, ...]


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_merges(path: str) -> Merges:
    """Read a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = spec["model"]["vocab"]
    byte_ids = np.zeros(256, dtype=np.int64)
    for letter, byte in _byte_letters().items():
        byte_ids[byte] = ids[letter]
    pairs, results = [], []
    for merge in spec["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        pairs.append(ids[left] << 32 | ids[right])
        results.append(ids[left + right])
    codes = np.array(pairs, dtype=np.int64)
    order = np.argsort(codes)
    special = tuple(t["content"] for t in spec["added_tokens"] if t["special"])
    return Merges(byte_ids, codes[order], order, np.array(results, dtype=np.int64)[order], special)


def merged_lengths(words: list[bytes], merges: Merges) -> np.ndarray:
    """Number of tokens of each pre-token."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    symbols = merges.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    done = np.minimum(lengths, 1)
    while len(symbols) > 1:
        codes = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(merges.pairs, codes), len(merges.pairs) - 1)
        known = (merges.pairs[at] == codes) & (owner[:-1] == owner[1:])
        ranks = np.append(np.where(known, merges.ranks[at], _NO_RANK), _NO_RANK)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        size = np.diff(np.append(first, len(owner)))
        lowest = np.minimum.reduceat(ranks, first)
        done[owner[first]] = size
        chosen = (ranks == np.repeat(lowest, size)) & (ranks != _NO_RANK)
        # Of overlapping pairs, as in "aaa", every other one counts from the left.
        place = np.flatnonzero(chosen)
        if len(place) == 0:
            break
        new_run = np.diff(place, prepend=-2) != 1
        run_start = place[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
        place = place[(place - run_start) % 2 == 0]
        symbols[place] = merges.results[at[place]]
        stays = np.repeat(lowest != _NO_RANK, size)
        stays[place + 1] = False
        symbols, owner = symbols[stays], owner[stays]
        # What shrank to one symbol is finished.
        single = np.bincount(owner, minlength=1)[owner] == 1 if len(owner) else np.zeros(0, bool)
        done[owner[single]] = 1
        symbols, owner = symbols[~single], owner[~single]
    return done


class Counter:
    """Counts tokens of texts and remembers the distinct pre-tokens it has merged."""

    def __init__(self, merges: Merges) -> None:
        self._merges = merges
        self._cut = regex.compile(PRE_TOKENS)
        self._special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None
        self._known: dict[str, int] = {}

    def _pre_tokens(self, text: str) -> tuple[Iterable[str], int]:
        if self._special is None or not any(s in text for s in self._merges.special):
            return self._cut.findall(text), 0
        parts = self._special.split(text)
        return list(chain.from_iterable(self._cut.findall(p) for p in parts)), len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        cut = [self._pre_tokens(text) for text in texts]
        new = set().union(*(words for words, _ in cut))
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(new.difference(self._known))
        if new:
            self._known.update(zip(new, merged_lengths([w.encode() for w in new], self._merges).tolist(), strict=True))
        known = self._known.__getitem__
        return [sum(map(known, words)) + special for words, special in cut]


def token_count(spark: SparkSession, text: Column | str, vocabulary: str) -> Column:
    """Number of tokens of ``text`` under the byte-level BPE file ``vocabulary``.

    Counts equal those of the ``tokenizers`` library without added begin or end
    tokens.  Null and empty texts have 0 tokens.  The file is read once, where the
    query is built; tasks get its merge rules, whose size does not depend on the data.
    """
    merges = spark.sparkContext.broadcast(load_merges(vocabulary))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(merges.value)
        for texts in batches:
            found: list[int] = []
            for part in slices(texts):
                found += counter.count([text or "" for text in part.to_pylist()])
            yield pa.array(found, pa.int64())

    return counted(text)
