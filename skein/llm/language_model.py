"""Scoring texts with a log-bilinear language model.

The model predicts a class of words from the two words before, and a word from its
class.  Each frequent word is a class of its own; the others share classes by how
they are spelled.  A context's vector is the sum of two learned vectors, one per
word, and a class scores by its product with that vector.

The vectors learn by noise-contrastive estimation: to tell the class that stands in
a text from classes drawn by their shares alone.  This needs no sum over all classes,
so a step costs the same however many there are.  Tasks learn from their own texts,
all of them, and meet in the mean of their vectors after each round.

Scores are normalised.  The exponent of a sum of two products is a product of
exponents, so one matrix product gives the normaliser of every possible context.

Word counts cover all training texts as well.  Counts of the most frequent words go to every
task; the other words of a text are joined with the table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.ragged import Words, mix, slices, split_words, sums
from skein.session import checkpoint_root

#: Classes by spelling, and frequent words that are classes of their own (with the end of a text).
SPELLED, FREQUENT = 256, 3840
CLASSES = FREQUENT + SPELLED
#: Words whose counts every task gets, at most.
SHARED_WORDS = 1_000_000
#: Numbers in a class's vector, apart from its bias.
SIZE = 24
#: Words learned from in one step, and classes drawn as noise for each step.
STEP, NOISE = 512, 64
#: Rounds of training; each takes its share of every task's texts.
ROUNDS = 4
#: How far a step goes at first.
RATE = 0.2
#: What is added to each word's count.
ADDED = 0.1
#: Key of the end of a text.
END = 0


def word_keys(words: Words) -> np.ndarray:
    """Positive 64-bit keys of words; the last 8 bits are the class by spelling."""
    if not len(words.start):
        return np.empty(0, dtype=np.int64)
    first, last = words.data[words.start].astype(np.uint64), words.data[words.end - 1].astype(np.uint64)
    spelling = mix(first * np.uint64(256) + last) & np.uint64(SPELLED - 1)
    return ((words.hashes() >> np.uint64(1)) & ~np.uint64(SPELLED - 1) | spelling).astype(np.int64)


def with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, with an end after each text, and where each text starts."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    keys = np.full(int(first[-1]), END, dtype=np.int64)
    keys[np.arange(len(words.start)) + words.owner()] = word_keys(words)
    return keys, first


def count_words(texts: DataFrame) -> DataFrame:
    """``key, n``: how often each word occurs in the column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(at, weights=np.concatenate([n for _, n in held])).astype(np.int64)

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(np.unique(with_ends(part)[0], return_counts=True))
                if sum(len(k) for k, _ in held) > 2_000_000:
                    held = [merged()]
                    if len(held[0][0]) > 1_000_000:
                        yield pa.record_batch(list(map(pa.array, held.pop())), names=["key", "n"])
        if held:
            yield pa.record_batch(list(map(pa.array, merged())), names=["key", "n"])

    return texts.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Totals of all words, and keys and counts of the most frequent ones, sorted by key."""

    tokens: int
    types: int
    keys: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    frequent_class: np.ndarray
    mass: np.ndarray

    def classes(self, keys: np.ndarray) -> np.ndarray:
        """Class of each word: its own one, or the one of its spelling."""
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        own = self.frequent[at] == keys
        return np.where(own, self.frequent_class[at], FREQUENT + (keys & (SPELLED - 1)))

    def shares(self) -> np.ndarray:
        """Share of each class in all training tokens; 0 for classes without a word."""
        n = np.zeros(CLASSES)
        seen = np.isin(self.frequent, self.keys)
        n[self.frequent_class] = ADDED
        n[self.frequent_class[seen]] += self.counts[np.searchsorted(self.keys, self.frequent[seen])]
        n[FREQUENT:] = self.mass
        return n / n.sum()


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Summarise word counts in arrays of bounded size."""
    steps = F.floor(F.log2("n") * 16)
    by_spelling, by_step = F.col("key").bitwiseAND(SPELLED - 1), {}
    mass = np.full(SPELLED, ADDED)
    tokens = types = 0
    grouped = counts.groupBy(by_spelling.alias("spelling"), steps.alias("step"))
    for row in grouped.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        by_step[row["step"]] = by_step.get(row["step"], 0) + row["words"]
        mass[row["spelling"]] += row["n"] + ADDED * row["words"]
        tokens, types = tokens + row["n"], types + row["words"]
    # The lowest step from which on all words fit into the shared table.
    limit, room = max(by_step, default=0) + 1, SHARED_WORDS
    while by_step.get(limit - 1, 0) <= room and limit > 0:
        limit -= 1
        room -= by_step.get(limit, 0)
    table = counts.where(steps >= limit).toArrow()
    keys, n = table["key"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    ranked = np.lexsort((keys, -n))
    top = np.unique(np.append(keys[ranked[: FREQUENT - 1]], END))
    counted = np.isin(keys, top)
    np.subtract.at(mass, keys[counted] & (SPELLED - 1), n[counted] + ADDED)
    return Vocabulary(int(tokens), int(types), keys, n, top, np.arange(len(top)), np.maximum(mass, ADDED))


def triples(keys: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Classes of each word and of the two before it; ends stand before a text."""
    own = vocabulary.classes(keys)
    end = int(vocabulary.classes(np.array([END]))[0])
    before = np.concatenate(([end], own[:-1]))
    earlier = np.concatenate(([end, end], own[:-2]))[: len(own)]
    earlier[first[:-1]] = end
    return np.stack([earlier, before[: len(own)], own])


class Learner:
    """Vectors of all classes, as the earlier word, as the word before and as the predicted one.

    The three tables lie one below the other.  The last column holds the predicted
    class's bias, which starts as the logarithm of its share; contexts have a fixed 1 or 0 there.
    """

    def __init__(self, shares: np.ndarray, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (3 * CLASSES, SIZE + 1)).astype(np.float32)
        self.vectors[:, SIZE] = np.repeat([0, 1], [CLASSES, 2 * CLASSES])
        self.log_share = np.log(np.maximum(shares, 1e-20)).astype(np.float32)
        self.vectors[2 * CLASSES :, SIZE] = self.log_share
        self.cumulative = np.cumsum(shares)
        # Mean square of each vector's slopes so far, added up; steps shrink with its root.
        self.slopes = np.ones(3 * CLASSES, dtype=np.float32)
        self.place = np.zeros(3 * CLASSES, dtype=np.int64)

    def step(self, found: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Learn from some triples; returns the rows of the vectors that changed."""
        drawn = np.minimum(np.searchsorted(self.cumulative, rng.random(NOISE)), CLASSES - 1)
        earlier, before, target = found[0], found[1] + CLASSES, found[2] + 2 * CLASSES
        context = self.vectors[earlier] + self.vectors[before]
        true, noise = self.vectors[target], self.vectors[drawn + 2 * CLASSES]
        # Chances that the text's class is taken for noise, and noise for the text's class.
        missed = _logistic(math.log(NOISE) + self.log_share[found[2]] - np.einsum("ij,ij->i", context, true))[:, None]
        fooled = _logistic(context @ noise.T - math.log(NOISE) - self.log_share[drawn])
        on_context = missed * true - fooled @ noise
        on_context[:, SIZE] = 0
        rows = np.concatenate((earlier, before, target, drawn + 2 * CLASSES))
        slopes = np.concatenate((on_context, on_context, missed * context, -fooled.T @ context))
        # Slopes of one vector are added up at the place where it stands last.
        places = np.arange(len(rows))
        self.place[rows] = places
        last = self.place[rows]
        cells = last[:, None] * (SIZE + 1) + np.arange(SIZE + 1)
        total = np.bincount(cells.ravel(), slopes.ravel(), slopes.size).astype(np.float32).reshape(slopes.shape)
        kept = np.flatnonzero(last == places)
        total, changed = total[kept], rows[kept]
        self.slopes[changed] += np.einsum("ij,ij->i", total, total) / (SIZE + 1)
        self.vectors[changed] += RATE * total / np.sqrt(self.slopes[changed, None])
        return changed


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 80)))


#: Vectors handled at a time: in a message from a task to the mean, and in the normalisers.
_BLOCK = 512


def train(texts: DataFrame, vocabulary: Vocabulary) -> Learner:
    """Learn class vectors from the column ``text``, each text once.

    After each round a vector becomes the mean over all tasks that changed it, weighted
    by the steps in which they did.  Only sums of fixed size reach the driver.
    """
    learner = Learner(vocabulary.shares())
    context = texts.sparkSession.sparkContext
    words = context.broadcast(vocabulary)
    numbered = texts.select("text", (F.monotonically_increasing_id() % ROUNDS).alias("round"))
    for now in range(ROUNDS):
        shared = context.broadcast(learner)

        def learned(batches: Iterator[pa.RecordBatch], now: int = now, shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            own, steps = deepcopy(shared.value), np.zeros(3 * CLASSES, dtype=np.float32)
            rng = np.random.default_rng((now, TaskContext.get().partitionId()))
            for batch in batches:
                for part in slices(batch.column(0)):
                    found = triples(*with_ends(part), words.value)
                    for i in range(0, found.shape[1], STEP):
                        steps[own.step(found[:, i : i + STEP], rng)] += 1
            weighted = np.column_stack((own.vectors, own.slopes, np.ones_like(steps))) * steps[:, None]
            for i in range(0, len(steps) if steps.any() else 0, _BLOCK):
                yield pa.record_batch([pa.array([i]), pa.array([weighted[i : i + _BLOCK].tobytes()])], names=["first", "sums"])

        parts = numbered.where(F.col("round") == now).select("text").mapInArrow(learned, "first long, sums binary")
        merged = parts.repartition(3 * CLASSES // _BLOCK, "first").mapInArrow(_add_up, "first long, sums binary")
        for row in merged.collect():
            sums = np.frombuffer(row["sums"], dtype=np.float64).reshape(-1, SIZE + 3)
            changed = np.flatnonzero(sums[:, -1])
            mean = sums[changed] / sums[changed, -1:]
            learner.vectors[row["first"] + changed] = mean[:, : SIZE + 1]
            learner.slopes[row["first"] + changed] = mean[:, SIZE + 1]
        shared.destroy()
    return learner


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for first, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[first] = total.get(first, 0.0) + np.frombuffer(sums, dtype=np.float32).astype(np.float64)
    for first, sums in total.items():
        yield pa.record_batch([pa.array([first]), pa.array([sums.tobytes()])], names=["first", "sums"])


@dataclass(frozen=True)
class Model:
    """Class vectors, and the logarithms of the normalisers of all pairs of words."""

    vectors: np.ndarray
    normaliser: np.ndarray

    def log10(self, found: np.ndarray) -> np.ndarray:
        """Log10 probability of the last class of each triple, given the other two."""
        a, b, c = found
        context = self.vectors[a] + self.vectors[CLASSES + b]
        scores = np.einsum("ij,ij->i", context, self.vectors[2 * CLASSES + c])
        return (scores.astype(float) - self.normaliser[a, b]) / np.log(10)


def normalise(vectors: np.ndarray) -> Model:
    """Sum the exponents of all classes' scores for every context, some earlier words at a time."""
    earlier, before, target = vectors.reshape(3, CLASSES, -1)
    second = before @ target.T
    most = second.max(axis=1)
    second -= most[:, None]
    np.exp(second, out=second)
    normaliser = np.empty((CLASSES, CLASSES), dtype=np.float32)
    for i in range(0, CLASSES, _BLOCK):
        first = earlier[i : i + _BLOCK] @ target.T
        top = first.max(axis=1, keepdims=True)
        total = np.exp(first - top) @ second.T
        normaliser[i : i + _BLOCK] = np.log(np.maximum(total, 1e-37)) + top + most
    return Model(vectors, normaliser)


_PARTS = "row long, n_tokens long, n_known long, base double, model double, key long, times long"


def score_texts(
    documents: DataFrame, held_out: Column, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score all texts with a model that learns from those that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one
    row per document.  Tokens are words without ASCII white space, with A-Z in lower case,
    and one end per text.  ``base_score`` is the log10 probability under word shares
    alone, with 0.1 added to each count and one word for all unseen ones; ``score`` is
    the model's.  Null counts as an empty text, whose only token is its end.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    training = rows.where(~F.col("held_out"))
    counts = count_words(training).checkpoint(eager=True)
    vocabulary = build_vocabulary(counts)
    model = normalise(train(training, vocabulary).vectors)
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, learned = shared.value
        logs, mass = np.log10(words.counts + ADDED), np.log10(words.mass)
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                numbers = batch.column("row").slice(done, len(part)).to_numpy()
                own = [batch.column(name).slice(done, len(part)) for name in ("doc_id", "held_out")]
                done += len(part)
                keys, first = with_ends(part)
                found = triples(keys, first, words)
                at = np.minimum(np.searchsorted(words.keys, keys), len(words.keys) - 1)
                here = words.keys[at] == keys if len(words.keys) else np.zeros(len(keys), bool)
                log = np.where(here, logs[at], 0.0) if len(words.keys) else np.zeros(len(keys))
                spelled = found[2] >= FREQUENT
                by_model = learned.log10(found) + np.where(spelled, log - mass[keys & (SPELLED - 1)], 0.0)
                owner = np.repeat(numbers, np.diff(first))[~here]
                rare = keys[~here]
                order = np.lexsort((rare, owner))
                rare, owner = rare[order], owner[order]
                new = np.flatnonzero((np.diff(rare, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
                times = np.diff(np.append(new, len(rare)))
                nothing = np.zeros(len(new))
                columns = (
                    (numbers, owner[new]),
                    (np.diff(first), nothing),
                    (sums(here, first), nothing),
                    (sums(log, first), nothing),
                    (sums(by_model, first), nothing),
                    # Keys of their own keep the texts' rows spread out in the join.
                    (-1 - numbers, rare[new]),
                    (np.zeros(len(numbers)), times),
                )
                kinds = (np.int64, np.int64, np.int64, np.float64, np.float64, np.int64, np.int64)
                yield pa.record_batch(
                    [pa.array(np.concatenate(c).astype(k)) for c, k in zip(columns, kinds, strict=True)]
                    + [pa.concat_arrays([x, pa.nulls(len(new), x.type)]) for x in own],
                    names=[*(field.split()[0] for field in _PARTS.split(", ")), "doc_id", "held_out"],
                )

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    kind = rows.schema["doc_id"].dataType.simpleString()
    parts = numbered.mapInArrow(scored, f"{_PARTS}, doc_id {kind}, held_out boolean")
    log = F.when(F.col("times") > 0, F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).otherwise(0.0)
    totals = (
        parts.join(counts, "key", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
            F.sum(F.col("base") + log).alias("base"),
            F.sum(F.col("model") + log).alias("score"),
        )
    )
    per_token = float(np.log10(vocabulary.tokens + ADDED * (vocabulary.types + 1)))
    return totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * per_token).alias("base_score"),
        "score",
    )
