"""Whitening against a full eigendecomposition, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm.whitening import bidiagonalise, fit_whitening, whitened


def _leading(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred)
    return np.sqrt(np.maximum(values[::-1][:k], 0)), vectors[:, ::-1][:, :k].T


def _bidiagonal(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    centred = rows - rows.mean(axis=0)

    def product(p):
        along = centred @ p
        return np.append(along @ centred, along @ along)

    return bidiagonalise(product, rows.shape[1], np.sqrt((centred ** 2).sum()), k)


@pytest.mark.parametrize("kind", ["plain", "steep", "copied columns", "constant columns", "few rows", "far from zero"])
def test_components_equal_eigenvectors(kind):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((300, 24))
    if kind == "steep":
        rows *= np.logspace(0, -6, 24)
    elif kind == "copied columns":
        rows = np.hstack([rows[:, :9]] * 3)
    elif kind == "constant columns":
        rows[:, :12] = 5
    elif kind == "few rows":
        rows = rows[:10]
    elif kind == "far from zero":
        rows += 1e5
    components, values = _bidiagonal(rows, 8)
    expected, vectors = _leading(rows, 8)
    assert np.allclose(values, expected, rtol=1e-9)
    assert np.allclose(np.abs((components * vectors).sum(axis=1)), 1, rtol=0, atol=1e-12)


def test_equal_variances_are_all_found():
    _, values = _bidiagonal(np.vstack([np.diag([9.0, 9, 9, 5, 5, 1, 1, 1])] * 3 + [-np.diag([9.0, 9, 9, 5, 5, 1, 1, 1])] * 3), 8)
    assert np.allclose(values ** 2 / 6, [81, 81, 81, 25, 25, 1, 1, 1])


def test_whitened_table_with_odd_vectors(spark, docs):
    """Incomplete vectors, repeated rows and one of another length; the ids are made up."""
    rng = np.random.default_rng(4)
    rows = (rng.standard_normal((200, 12)) * np.arange(1, 13)).round(3)
    rows[50:60] = rows[0]
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows.tolist() + odd)], "id long, v array<double>, n int").repartition(3)
    model = fit_whitening(table.select("v"), 5)
    got = {r.id: r.w for r in table.withColumn("w", whitened(F.col("v"), model)).collect()}
    assert sum(w is None for w in got.values()) == len(odd) and model.n == 200
    values, vectors = _leading(rows, 5)
    expected = (rows - rows.mean(axis=0)) @ vectors.T / values * np.sqrt(200)
    white = np.array([got[i] for i in range(200)])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values ** 2 / ((rows - rows.mean(axis=0)) ** 2).sum())


def test_tables_without_spread_or_rows(spark, docs):
    same = spark.createDataFrame([([1, 2, 3],)] * 4, "v array<int>")
    model = fit_whitening(same)
    assert model.n == 4 and model.sums == [4, 8, 12] and len(model.components) == 0
    assert [r.w for r in same.select(whitened(F.col("v"), model).alias("w")).collect()] == [[]] * 4
    assert fit_whitening(spark.createDataFrame([(None,)], "v array<float>")) is None
