"""Whitened vectors against NumPy and exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from cinder.llm import whitening
from cinder.sources.tables import load_table
from tests.conftest import data_folder


def expected(rows):
    """Ids and whole numbers of usable rows, each different vector once, and the exact covariance."""
    kept = [(i, [int(np.floor(64 * np.float64(c))) + 1_000_000 for c in v]) for i, v in rows
            if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    fitted = sorted({tuple(x) for _, x in kept})
    n, width = len(fitted), len(fitted[0])
    means = [Fraction(sum(column), n) for column in zip(*fitted, strict=True)]
    centred = np.array([[float(x - m) for x, m in zip(row, means, strict=True)] for row in fitted])
    return kept, n, means, centred.T @ centred / n, width


def check(found, rows):
    kept, n, means, matrix, width = expected(rows)
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1], vectors[:, ::-1]
    size = min(16, int((values > 1e-9).sum()))
    assert len(found) == len(kept) * size
    assert {r.n for r in found} == {n}
    assert {r.component for r in found} == set(range(1, size + 1))
    assert max(r.identity_error for r in found) < 1e-9
    by_key = {}
    for r in found:
        by_key.setdefault((r.vec_id, r.component), []).append(r)
    signs = {}
    for i, x in kept:
        centred = [a - m for a, m in zip(x, means, strict=True)]
        deviation = int(sum((n * c) ** 2 for c in centred))
        for k in range(size):
            row = by_key[i, k + 1][0]
            value = float(np.dot(np.array(centred, float), vectors[:, k]) / np.sqrt(values[k]))
            signs.setdefault(k, np.sign(value * row.whitened) or None)
            assert row.whitened * (signs[k] or 1) == pytest.approx(value, abs=1e-6)
            assert row.deviation == deviation
            assert row.explained == pytest.approx(values[k] / np.trace(matrix), rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_vectors(spark, scale):
    folder = data_folder(scale)
    rows = [(r.vec_id, r.embedding) for r in load_table(spark, folder, "embeddings").collect()]
    check(whitening.whitened_embeddings(spark, folder).collect(), rows)


def test_copies_odd_entries_and_clashing_columns(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(c) for c in rng.normal(size=3) * [5, 2, 1]]) for i in range(40)]
    rows += [(100 + i, rows[0][1]) for i in range(30)]
    rows += [(200, None), (201, [1.0, None, 1.0]), (202, [float("nan"), 0.0, 1.0]), (203, [float("inf"), 0.0, 1.0])]
    docs = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<double>, n string, x int")
    check(whitening.whiten(docs).collect(), rows)


def test_large_entries_stay_exact(spark):
    rows = [(i, [3e9 * (i % 7) + i, 2e9 * (i % 3), float(i)]) for i in range(50)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    kept, n, means, _, _ = expected(rows)
    exact = {i: int(sum((n * (a - m)) ** 2 for a, m in zip(x, means, strict=True))) for i, x in kept}
    assert {r.vec_id: r.deviation for r in found} == {i: d if d < 1 << 63 else None for i, d in exact.items()}
    assert max(r.identity_error for r in found) < 1e-4


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
