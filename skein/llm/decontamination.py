"""Finding benchmark passages in training texts, with some words replaced.

A spaced seed is a mask over a short window of words: only words at its marked
positions are hashed, so a replaced word elsewhere doesn't hide a match.  Seeds of
all benchmark texts are joined with those of every window of every document.  Around
each hit the two texts are laid side by side and the best stretch with few
differing words is measured; long enough stretches are reported.

The benchmark is searched in blocks of a fixed size.  Each is sent to all tasks and
costs one pass over the documents, so a benchmark of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.licenses import WORD_BYTES
from skein.llm.ragged import mix, runs, slices, split_words

#: Positions of a window that must agree.  Each mask forgives replacements at other places.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7, 8), (0, 1, 4, 6, 9, 10))
#: Benchmark bytes searched in one pass over the documents.
BLOCK_BYTES = 32_000_000

_SEPARATORS = np.frombuffer(WORD_BYTES, dtype=np.uint8) == 0x20
_MIXERS = mix(np.arange(1, 65))

OVERLAPS = "array<struct<item: int, first_word: int, last_word: int, same_words: int>>"


@dataclass(frozen=True)
class Limits:
    """What counts as an overlap.

    ``min_same`` words must agree, or all but a tenth of a shorter benchmark text but
    never fewer than ``shortest_item``, which the shortest mask needs.  A stretch ends where differing words outweigh agreeing ones by ``penalty`` to one.
    """

    min_same: int = 13
    penalty: float = 2.0
    shortest_item: int = 6


@dataclass(frozen=True)
class Index:
    """Seeds of benchmark texts, sorted by hash, and the words they come from."""

    words: np.ndarray
    first: np.ndarray
    numbers: np.ndarray
    seeds: tuple[tuple[np.ndarray, np.ndarray], ...]
    maybe: np.ndarray


def _seeds(words: np.ndarray, first: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Window starts and their hashes under a mask."""
    at = runs(first, mask[-1] + 1)
    total = np.zeros(len(at), dtype=np.uint64)
    for place in mask:
        total += words[at + place] * (_MIXERS[place] | np.uint64(1))
    return at, total ^ (total >> np.uint64(31))


def build_index(texts: pa.Array, numbers: np.ndarray, masks: tuple[tuple[int, ...], ...] = MASKS) -> Index:
    """Index benchmark texts; ``numbers`` are reported for them."""
    split = split_words(texts, _SEPARATORS, lower=True)
    words, found, maybe = split.hashes(), [], np.zeros(1 << 22, dtype=bool)
    for mask in masks:
        at, seeds = _seeds(words, split.first, mask)
        order = np.argsort(seeds, kind="stable")
        found.append((seeds[order], at[order]))
        maybe[seeds & np.uint64(len(maybe) - 1)] = True
    return Index(words, split.first, numbers, tuple(found), maybe)


def _hits(words: np.ndarray, first: np.ndarray, index: Index, masks: tuple[tuple[int, ...], ...]) -> np.ndarray:
    """Distinct alignments of a text with a benchmark text that share a seed: text, item, shift."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for mask, (seeds, places) in zip(masks, index.seeds, strict=True):
        at, own = _seeds(words, first, mask)
        near = index.maybe[own & np.uint64(len(index.maybe) - 1)]
        at, own = at[near], own[near]
        low, high = np.searchsorted(seeds, own, side="left"), np.searchsorted(seeds, own, side="right")
        count = high - low
        mine = np.repeat(at, count)
        other = places[np.arange(int(count.sum())) + np.repeat(low - np.cumsum(count) + count, count)]
        text = np.searchsorted(first, mine, side="right") - 1
        item = np.searchsorted(index.first, other, side="right") - 1
        found.append(np.stack([text, item, (mine - first[text]) - (other - index.first[item])], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _stretch(same: np.ndarray, penalty: float) -> tuple[int, int]:
    """Start and end of the stretch in which agreeing words most outweigh differing ones."""
    total = np.concatenate(([0.0], np.cumsum(np.where(same, 1.0, -penalty))))
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    return int(np.argmin(total[: end + 1])), end


def overlaps(
    texts: pa.Array, index: Index, limits: Limits = Limits(), masks: tuple[tuple[int, ...], ...] = MASKS
) -> list[list[dict]]:
    """For each text, its overlaps with the indexed benchmark texts, in order of place."""
    split = split_words(texts, _SEPARATORS, lower=True)
    words, first = split.hashes(), split.first
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for text, item, shift in _hits(words, first, index, masks).tolist():
        mine = words[first[text] : first[text + 1]]
        other = index.words[index.first[item] : index.first[item + 1]]
        begin, end = max(0, shift), min(len(mine), shift + len(other))
        same = mine[begin:end] == other[begin - shift : end - shift]
        a, b = _stretch(same, limits.penalty)
        count = int(same[a:b].sum())
        if count >= min(limits.min_same, max(limits.shortest_item, 0.9 * len(other))):
            found[text].append(
                {
                    "item": int(index.numbers[item]),
                    "first_word": begin + a,
                    "last_word": begin + b - 1,
                    "same_words": count,
                }
            )
    return [sorted(some, key=lambda x: (x["first_word"], x["item"], x["last_word"])) for some in found]


def _blocks(benchmark: DataFrame, text_col: str, block_bytes: int) -> Iterator[pa.Array]:
    """The benchmark's distinct texts in blocks of about ``block_bytes``."""
    texts = benchmark.select(F.col(text_col).alias("text")).where(F.length("text") > 0).distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes)
    for i in range(n):
        block = texts.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).orderBy("text")
        yield block.toArrow().column("text").combine_chunks()


def benchmark_overlaps(
    text: Column | str,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    limits: Limits = Limits(),
    block_bytes: int = BLOCK_BYTES,
) -> list[tuple[Column, pa.Array]]:
    """For each block of the benchmark: a column with a text's overlaps, and the block's texts.

    ``item`` is the number of a text within its block.  Words are runs of ASCII letters
    and digits and non-ASCII characters, in lower case.  Null and empty texts have no
    overlaps, and neither have texts with fewer words than a mask spans.
    """
    spark = benchmark.sparkSession

    def search(items: pa.Array) -> Column:
        index = spark.sparkContext.broadcast(build_index(items, np.arange(len(items))))

        @F.arrow_udf(OVERLAPS)
        def searched(texts: pa.Array) -> pa.Array:
            rows: list[list[dict]] = []
            for part in slices(texts):
                rows += overlaps(part, index.value, limits)
            return pa.array(rows, _OVERLAPS_TYPE)

        return searched(text)

    return [(search(items), items) for items in _blocks(benchmark, text_col, block_bytes)]


_OVERLAPS_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item", "first_word", "last_word", "same_words")])
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    limits: Limits = Limits(),
) -> DataFrame:
    """One row per overlap: document id, benchmark item id, first and last word, and agreeing words.

    Documents without an overlap have no row.  Repeated documents are each reported,
    and a benchmark text that several items share is reported for each of them.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("item_text")).distinct()
    parts = []
    for column, texts in benchmark_overlaps("text", benchmark, text_col=text_col, limits=limits):
        names = spark.createDataFrame(
            pa.table({"item": pa.array(range(len(texts)), pa.int32()), "item_text": texts.cast(pa.string())})
        )
        hits = rows.select("doc_id", F.inline(column))
        parts.append(hits.join(names.join(items, "item_text").drop("item_text"), "item").drop("item"))
    if not parts:
        return rows.join(items, F.lit(False)).select(
            "doc_id", "item_id", *(F.lit(0).alias(c) for c in ("first_word", "last_word", "same_words"))
        )
    return reduce(DataFrame.unionByName, parts).select("doc_id", "item_id", "first_word", "last_word", "same_words")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", limits: Limits = Limits()
) -> DataFrame:
    """The documents without any overlap, with all their columns."""
    for column, _ in benchmark_overlaps(F.col(text_col), benchmark, text_col=text_col, limits=limits):
        documents = documents.where(F.size(column) == 0)
    return documents
