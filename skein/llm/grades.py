"""Quality grades of texts from an ordinal regression.

Grades are ordered but not evenly spaced.  A cumulative-link model has one weight per
text feature, shared by all grades, and one threshold between each grade and the next:
the chance of more than grade j is ``sigmoid(features . weights - threshold[j])``.
It gives an expected grade and the chance to reach a given grade, by which texts are
selected.

Features are hashes of a text's distinct words, and of the last characters of its
tokens, which tell prose from tables, symbols and shouting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.licenses import WORD_BYTES
from skein.llm.ragged import SPACES, mix, slices, split_words, sums

#: Rated texts used for training, in expectation; drawn by a hash of their id.
SAMPLE = 10_000
_WORD_ENDS = np.frombuffer(WORD_BYTES, dtype=np.uint8) == 0x20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature hashes of each text, and where each text's features start."""
    words = split_words(texts, _WORD_ENDS, lower=True)
    tokens = split_words(texts, SPACES)
    ends = np.zeros(len(tokens.end), dtype=np.uint64)
    for back in range(1, 4):
        inside = tokens.end - back >= tokens.start
        ends = ends << np.uint64(8) | np.where(inside, tokens.data[np.maximum(tokens.end - back, 0)], 0).astype(np.uint64)
    found = np.concatenate([words.hashes(), mix(ends)])
    owner = np.concatenate([words.owner(), tokens.owner()])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


@dataclass(frozen=True)
class GradeModel:
    """Weights of hashed features, sorted by hash, and rising thresholds between grades."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text and threshold, the chance of a grade above it."""
        found, first = features(texts)
        return self.above_features(found, first)

    def above_features(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The same, for features already taken from the texts."""
        total = np.zeros(len(first) - 1)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            total = sums(np.where(self.keys[at] == found, self.weights[at], 0.0), first)
        return _sigmoid(total[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit(
    found: np.ndarray,
    first: np.ndarray,
    grades: np.ndarray,
    n_grades: int,
    *,
    min_texts: int = 8,
    steps: int = 120,
    rate: float = 0.1,
    penalty: float = 2.0,
) -> GradeModel:
    """Fit by gradient steps on the likelihood of all grades.

    Features of fewer than ``min_texts`` texts are left out.  A weight leaves 0 only
    where it explains more than ``penalty`` texts, which keeps out words that occur in
    a few texts of one grade by chance.  Thresholds are kept in
    order by learning the first one and the logarithms of the gaps.
    """
    keys, at, count = np.unique(found, return_inverse=True, return_counts=True)
    used = count >= min_texts
    number = np.cumsum(used) - 1
    stays = used[at]
    columns = number[at[stays]]
    owner = np.repeat(np.arange(len(grades)), np.diff(first))[stays]
    starts = np.searchsorted(owner, np.arange(len(grades) + 1))
    share = np.array([(grades > j).mean() if len(grades) else 0.5 for j in range(n_grades - 1)]).clip(0.01, 0.99)
    cuts = np.maximum.accumulate(np.log((1 - share) / share) + 1e-3 * np.arange(n_grades - 1))
    values = np.concatenate([np.zeros(int(used.sum())), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    n = int(used.sum())
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if len(grades) else 1):
        weights, thresholds = values[:n], _thresholds(values[n:])
        total = sums(weights[columns], starts)
        above = np.hstack([np.ones((len(grades), 1)), _sigmoid(total[:, None] - thresholds), np.zeros((len(grades), 1))])
        rows = np.arange(len(grades))
        high, low = above[rows, grades], above[rows, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
        pull = slope_high - slope_low
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades, -slope_high)
        np.add.at(by_threshold, grades + 1, slope_low)
        inner = by_threshold[1:-1]
        tail = np.cumsum(inner[::-1])[::-1]
        slope = np.concatenate(
            [
                np.bincount(columns, weights=np.repeat(pull, np.diff(starts)), minlength=n),
                tail[:1],
                tail[1:] * np.exp(values[n + 1 :]),
            ]
        ) / len(grades)
        pressure = slope[:n] - np.sign(weights) * penalty / len(grades)
        idle = np.sign(slope[:n]) * np.maximum(np.abs(slope[:n]) - penalty / len(grades), 0)
        slope[:n] = np.where(weights == 0, idle, pressure)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        moved = values + rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        moved[:n][moved[:n] * weights < 0] = 0.0
        values = moved
    kept = values[:n] != 0
    return GradeModel(keys[used][kept], values[:n][kept], _thresholds(values[n:]))


def _thresholds(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([values[:1], np.exp(values[1:])]))


def train_grades(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    sample: int = SAMPLE,
) -> GradeModel:
    """Fit on a sample of about ``sample`` rated documents.

    A document with several ratings counts with its lowest one; ratings without an id
    or grade are left out.  Without any rated document, every grade is equally far
    from being reached: the model has no weights.
    """
    rated = (
        ratings.select(F.col(id_col).alias("doc_id"), F.col(grade_col).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    total = rated.count()
    place = F.pmod(F.xxhash64("doc_id", F.lit(71)), F.lit(1_000_000))
    drawn = rated.where(place < int(min(1.0, sample / max(total, 1)) * 1_000_000))

    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = [features(part) for part in slices(texts)]
        sizes = np.concatenate([[0], *(np.diff(first) for _, first in parts)])
        found = np.concatenate([np.empty(0, np.uint64), *(f for f, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(found.view(np.int64)))

    # The sample has a fixed size, so the documents need no shuffle.
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "grade", hashed("text").alias("found")).toArrow()
    rows = rows.combine_chunks()
    # A fixed order makes the sums, and so the model, the same in every run.
    rows = rows.take(np.argsort(rows["doc_id"].to_numpy(), kind="stable")) if rows.num_rows else rows
    lists = rows["found"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if rows.num_rows else np.empty(0, np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) if rows.num_rows else np.empty(0, np.uint64)
    first = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return fit(flat, first, rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade(documents: DataFrame, text: Column | str, model: GradeModel) -> Column:
    """Struct of ``expected_grade`` and ``tail``, the chance of the highest grade.

    Null and empty texts have no features and get the grade that the thresholds alone imply.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("expected_grade double, tail double")
    def graded(texts: pa.Array) -> pa.Array:
        parts = [shared.value.above(part) for part in slices(texts)]
        above = np.concatenate(parts) if parts else np.empty((0, len(shared.value.thresholds)))
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(above[:, -1])], names=["expected_grade", "tail"]
        )

    return graded(text)
