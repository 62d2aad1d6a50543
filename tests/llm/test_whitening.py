"""Whitening: rank-one updates and results against plain linear algebra."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from skein.llm.whitening import Spectrum, secular_roots, whiten


def spectrum(rows) -> Spectrum:
    found = Spectrum.empty(rows.shape[1])
    for row in rows:
        found.add(row)
    return found


def scatter(rows):
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred


CASES = {
    "spread": lambda rng: rng.integers(-900, 900, (300, 12)) + 100_000,
    "few values": lambda rng: rng.integers(0, 2, (200, 6)),
    "two directions": lambda rng: rng.integers(0, 99, (80, 2)) @ rng.integers(-5, 5, (2, 9)),
    "one dimension": lambda rng: rng.integers(0, 99, (50, 1)),
    "repeated": lambda rng: np.repeat(rng.integers(0, 99, (3, 5)), 40, axis=0),
    "all alike": lambda rng: np.full((20, 4), 7),
}


@pytest.mark.parametrize("case", CASES)
def test_updates_and_merges_keep_the_scatter_matrix(case):
    rows = CASES[case](np.random.default_rng(5))
    for found in (spectrum(rows), reduce(Spectrum.merge, map(spectrum, np.array_split(rows, 5)))):
        size = max(np.abs(scatter(rows)).max(), 1)
        assert np.abs(found.vectors * found.values @ found.vectors.T - scatter(rows)).max() < 1e-11 * size
        assert np.abs(found.vectors.T @ found.vectors - np.eye(rows.shape[1])).max() < 1e-11
        assert found.count == len(rows) and (found.total == rows.sum(axis=0)).all()


def test_roots_of_close_poles():
    poles = np.array([0, 1e-12, 1, 1 + 1e-13, 5.0])
    weights = np.array([1e-9, 1, 1e-3, 2, 1e-14])
    nearest, beyond = secular_roots(poles, weights)
    roots = np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights)))
    assert np.allclose(poles[nearest] + beyond, roots, rtol=1e-14, atol=1e-14)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(400, 10)) @ rng.normal(size=(10, 10))).astype(np.float32).tolist()
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] + [0.0] * 9, [1.0, 2.0], [1e30] * 10]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:1])] + [(None, vectors[1], "x"), (1, vectors[2], "x")]
    rows += [(1000 + i, v, "x") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(20)
    got = whiten(frame, 8).collect()

    used = [r for r in rows if r[1] and len(r[1]) == 10 and r[1] not in odd[2:]]
    x = np.floor(np.array([r[1] for r in used]) * 1024).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(scatter(x) / n)
    white = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    distance = ((n * x - total) ** 2).sum(axis=1)
    assert len(got) == 8 * n
    for c in range(8):
        mine = [r for r in got if r["component"] == c + 1]
        want = sorted(zip([str(r[0]) for r in used], distance.tolist(), np.abs(white[:, c]).tolist()))
        found = sorted((str(r["vec_id"]), int(r["deviation"]), abs(r["whitened"])) for r in mine)
        assert [f[:2] for f in found] == [w[:2] for w in want]
        assert np.allclose([f[2] for f in found], [w[2] for w in want], atol=1e-9)
        signs = {round(r["whitened"] / 1e-6) for r in mine}
        assert min(signs) < 0 < max(signs)
        assert mine[0]["explained"] == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)
    assert {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
