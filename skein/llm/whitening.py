"""Whitening embeddings by an eigendecomposition that grows vector by vector.

1. Each task keeps the spectrum of the vectors it has seen.  A new vector, centred on the
   running mean, adds a rank-one term.  The new eigenvalues are the roots of a secular
   equation; directions that the vector doesn't touch, and equal eigenvalues, drop out of
   it beforehand (deflation).
2. Spectra are merged in groups, again by successive rank-one updates: one for each
   eigenvector of the other spectrum, and one for the distance between the means.
3. A Rayleigh-Ritz step over all vectors refines the result.  Tasks add up products of the
   centred vectors in the merged basis, where the covariance is almost diagonal, and a
   last small eigendecomposition gives components to double precision.

Vectors are turned into integers first, so means and distances from them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import checkpoint_root

#: An entry c becomes the integer floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries of this size and above count as infinite: they would not fit into integers.
_LARGEST = 2.0**40
#: Partial results merged by one task.
_MERGED = 16
#: Vectors worked on at a time.
_ROWS = 10_000
_EPS = np.finfo(float).eps


# ----------------------------------------------------------------------------- rank-one updates


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, one above each pole.

    Poles ascend and weights are positive.  Returns the number of the pole nearest to each
    root and the root's distance from it, so that differences to poles stay exact.
    """
    k = len(poles)
    total = weights.sum()
    gaps = np.append(np.diff(poles), total)
    if k == 1:
        return np.zeros(1, dtype=np.int64), gaps
    number = np.arange(k)
    middle = poles[:, None] - poles - gaps / 2
    right = 1 + (weights[:, None] / middle).sum(axis=0) < 0
    right[-1] = False
    nearest = number + right
    from_pole = poles[:, None] - poles[nearest]
    low = np.where(right, -gaps / 2, 0.0)
    high = np.where(right, 0.0, np.where(number == k - 1, gaps, gaps / 2))
    x = (low + high) / 2
    below = (number[:, None] <= number).astype(float)
    for _ in range(60):
        apart = from_pole - x
        terms = weights[:, None] / apart
        value = 1 + terms.sum(axis=0)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        found = np.abs(value) <= 4 * _EPS * k * (1 + np.abs(terms).sum(axis=0))
        if found.all():
            break
        slopes = terms / apart
        left_slope = np.einsum("ij,ij->j", slopes, below)
        right_slope = slopes.sum(axis=0) - left_slope
        # Two poles, one on either side, stand for the whole sum; the last root has only one.
        p, q = apart[number, number], np.append(apart[number[:-1] + 1, number[:-1]], 1.0)
        a = (p + q) * value - p * q * (left_slope + right_slope)
        b, c = p * q * value, value - p * left_slope - q * right_slope
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = p[-1] * value[-1] / (value[-1] - p[-1] * left_slope[-1])
            moved = x + step
        inside = (moved > low) & (moved < high)
        x = np.where(found, x, np.where(inside, moved, (low + high) / 2))
    return nearest, x


@dataclass
class Spectrum:
    """Count, exact sums, mean and scatter matrix of some vectors; the last as eigenvalues and eigenvectors."""

    count: int
    total: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims, np.int64), np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector of integers."""
        self.count += 1
        distance = vector - self.mean
        self.total += vector
        if self.count > 1:
            self.update(distance, (self.count - 1) / self.count)
        self.mean = self.mean + distance / self.count

    def merge(self, other: Spectrum) -> Spectrum:
        """Take in all vectors of another spectrum."""
        count = self.count + other.count
        distance = other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.update(vector, value)
        self.update(distance, self.count * other.count / count)
        self.total = self.total + other.total
        self.mean = self.mean + distance * (other.count / count)
        self.count = count
        return self

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight * vector * vector'`` to the scatter matrix."""
        along = vector @ self.vectors
        power = float(along @ along) * weight
        if power == 0:
            return
        small = 8 * _EPS * max(float(self.values[-1]), power)
        equal = np.diff(self.values) <= small
        if equal.any():
            self._gather(along, equal)
        touched = np.abs(along) * np.sqrt(power * weight) > small
        if not touched.any():
            return
        poles = self.values[touched]
        nearest, beyond = secular_roots(poles, weight * along[touched] ** 2)
        apart = poles[:, None] - poles[nearest] - beyond
        # These weights have exactly the computed roots, which keeps eigenvectors orthogonal.
        k = len(poles)
        between = poles[:, None] - poles
        between[np.arange(k), np.arange(k)] = 1.0
        ratios = apart / between
        fitted = np.sqrt(np.abs(ratios.prod(axis=1)))
        turned = np.copysign(fitted, along[touched])[:, None] / apart
        turned /= np.sqrt((turned * turned).sum(axis=0))
        self.vectors[:, touched] = self.vectors[:, touched] @ turned
        self.values[touched] = poles[nearest] + beyond
        if (self.values[1:] < self.values[:-1]).any():
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _gather(self, along: np.ndarray, equal: np.ndarray) -> None:
        """Turn eigenvectors of equal eigenvalues so that only one of them meets the new vector."""
        edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False])).astype(np.int8)))
        for a, b in zip(edges[::2], edges[1::2] + 1, strict=True):
            mirror = along[a:b].copy()
            length = np.sqrt(mirror @ mirror)
            if length == 0:
                continue
            sign = 1.0 if mirror[-1] >= 0 else -1.0
            mirror[-1] += sign * length
            block = self.vectors[:, a:b]
            self.vectors[:, a:b] = block - np.outer(block @ mirror, mirror * (2 / (mirror @ mirror)))
            along[a:b] = 0
            along[b - 1] = -sign * length


# ----------------------------------------------------------------------------- vectors and partial results


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The length of each usable vector, else 0, and all usable vectors by length, as integers."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    first = np.cumsum(lengths) - lengths
    wrong = np.concatenate(([0], np.cumsum(~(np.abs(flat) < _LARGEST))))
    lengths = np.where(wrong[first + lengths] > wrong[first], 0, lengths)
    found = {}
    for dims in np.unique(lengths[lengths > 0]).tolist():
        rows = flat[first[lengths == dims][:, None] + np.arange(dims)]
        found[dims] = np.floor(rows * SCALE).astype(np.int64) + SHIFT
    return lengths, found


def _parts(column: pa.Array) -> Iterator[pa.Array]:
    for i in range(0, len(column), _ROWS):
        yield column.slice(i, _ROWS)


def _merge_all(parts: DataFrame, merged: Callable[[list[bytes], int], bytes]) -> DataFrame:
    """Merge partial results of equal ``dims``, a few at a time, until one row is left for each."""
    while True:
        parts = parts.checkpoint(eager=True)
        if parts.agg(F.max("part")).first()[0] in (None, 0):
            return parts

        def merge(group: pa.Table) -> pa.Table:
            group = group.sort_by("part")
            dims, part = group["dims"][0].as_py(), group["part"][0].as_py() // _MERGED
            return pa.Table.from_batches([_part_row(dims, part, pc.sum(group["n"]).as_py(), merged(group["data"].to_pylist(), dims))])

        group = F.floor(F.col("part") / _MERGED)
        parts = parts.groupBy("dims", group).applyInArrow(merge, parts.schema)


def _pack(*arrays: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(a).tobytes() for a in arrays)


def _packed_spectrum(s: Spectrum) -> bytes:
    return _pack(np.array([s.count]), s.total, s.mean, s.values, s.vectors)


def _spectrum(data: bytes, dims: int) -> Spectrum:
    whole = np.frombuffer(data, np.int64, dims + 1)
    rest = np.frombuffer(data, np.float64, offset=8 * (dims + 1)).copy()
    return Spectrum(int(whole[0]), whole[1:].copy(), rest[:dims], rest[dims : 2 * dims], rest[2 * dims :].reshape(dims, dims))


def _part_row(dims: int, part: int, n: int, data: bytes) -> pa.RecordBatch:
    values = [pa.array([dims], pa.int32()), pa.array([part], pa.int32()), pa.array([n]), pa.array([data], pa.binary())]
    return pa.record_batch(values, names=["dims", "part", "n", "data"])


_PART = "dims int, part int, n long, data binary"


def _spectra(vectors: DataFrame) -> DataFrame:
    """The spectrum of each partition's vectors, by their length."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectra: dict[int, Spectrum] = {}
        for batch in batches:
            for column in _parts(batch.column(0)):
                for dims, rows in whole_vectors(column)[1].items():
                    spectrum = spectra.setdefault(dims, Spectrum.empty(dims))
                    for row in rows:
                        spectrum.add(row)
        for dims, spectrum in spectra.items():
            yield _part_row(dims, TaskContext.get().partitionId(), spectrum.count, _packed_spectrum(spectrum))

    return vectors.mapInArrow(seen, _PART)


@dataclass(frozen=True)
class Whitener:
    """Directions of most variance, and what it takes to scale vectors along them.

    ``components`` are unit columns by falling ``variances``; those without variance are
    left out.  ``total`` and ``count`` give the exact mean.
    """

    count: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    whole_variance: float
    identity_error: float = 0.0

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times each vector's distance from the mean, exact."""
        return rows * self.count - self.total

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Vectors along the components, each with a variance of 1."""
        return (self.distances(rows) / self.count) @ (self.components / np.sqrt(self.variances))


def _products(vectors: DataFrame, dims: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the products ``y' * y`` over all vectors of length ``dims``, where y is the projected vector."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            for column in _parts(batch.column(0)):
                rows = whole_vectors(column)[1].get(dims)
                if rows is not None:
                    y = project(rows)
                    total, n = y.T @ y if total is None else total + y.T @ y, n + len(y)
        if total is not None:
            yield _part_row(dims, TaskContext.get().partitionId(), n, _pack(total))

    def merged(parts: list[bytes], dims: int) -> bytes:
        return _pack(reduce(np.add, (np.frombuffer(p) for p in parts)))

    data = _merge_all(vectors.mapInArrow(added, _PART), merged).first()["data"]
    flat = np.frombuffer(bytes(data))
    return flat.reshape(int(np.sqrt(len(flat))), -1)


def fit_whitener(vectors: DataFrame, components: int = 8) -> Whitener | None:
    """Learn the ``components`` directions of most variance from the only column of ``vectors``.

    Vectors that are null, empty, or hold null or non-finite entries are left out.  Where
    lengths differ, the most frequent one counts, and the larger of equally frequent ones.
    Returns None where no vector is left.
    """
    checkpoint_root(vectors.sparkSession)

    def merged(parts: list[bytes], dims: int) -> bytes:
        return _packed_spectrum(reduce(Spectrum.merge, (_spectrum(p, dims) for p in parts)))

    chosen = _merge_all(_spectra(vectors), merged).orderBy(F.desc("n"), F.desc("dims")).first()
    if chosen is None:
        return None
    dims = chosen["dims"]
    spectrum = _spectrum(bytes(chosen["data"]), dims)
    basis, count, total = spectrum.vectors, spectrum.count, spectrum.total
    scatter = _products(vectors, dims, lambda rows: ((rows * count - total) / count) @ basis)
    values, turned = np.linalg.eigh(scatter / count)
    whole = float(values.sum())
    top = [i for i in range(dims - 1, -1, -1) if values[i] > dims * _EPS * whole][:components]
    if not top:
        return Whitener(count, total, np.zeros((dims, 0)), np.zeros(0), whole)
    found = Whitener(count, total, basis @ turned[:, top], values[top], whole)
    covariance = _products(vectors, dims, found.whiten) / count
    error = float(np.abs(covariance - np.eye(len(top))).max())
    return Whitener(count, total, found.components, found.variances, whole, error)


def _squares(distances: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row."""
    largest = max(int(distances.max(initial=0)), -int(distances.min(initial=0)))
    if largest**2 * distances.shape[1] < 2**63:
        return pa.array((distances * distances).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(d * d for d in row) for row in distances.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 8, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: one row per vector and component.

    ``deviation`` is the squared distance from the mean, times ``n`` squared, exact.
    ``explained`` is the component's part of the whole variance, and ``identity_error`` how far
    the covariance of the whitened vectors is from the identity.

    Vectors are chosen as in :func:`fit_whitener`; others get no rows.  Equal vectors and
    repeated ids each count and get rows of their own.  Vectors that are all alike have no
    component, and so no rows.  Other columns are ignored.
    """
    columns = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"))
    kind = columns.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fitted = fit_whitener(columns.select("v"), components)
    if fitted is None or not len(fitted.variances):
        return columns.sparkSession.createDataFrame([], schema)
    dims, k = fitted.components.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), _ROWS):
                part = batch.slice(i, _ROWS)
                lengths, by_length = whole_vectors(part.column(1))
                if dims not in by_length:
                    continue
                found = by_length[dims]
                used = np.repeat(np.flatnonzero(lengths == dims), k)
                each = np.repeat(np.arange(len(found)), k)
                yield pa.record_batch(
                    [
                        part.column(0).take(pa.array(used)),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(found))),
                        pa.array(np.full(len(used), fitted.count)),
                        _squares(fitted.distances(found)).take(pa.array(each)),
                        pa.array(fitted.whiten(found).ravel()),
                        pa.array(np.tile(fitted.variances / fitted.whole_variance, len(found))),
                        pa.array(np.full(len(used), fitted.identity_error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return columns.mapInArrow(rows, schema)
