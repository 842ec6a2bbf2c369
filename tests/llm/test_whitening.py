"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from decklens.llm import eigen, jobs, whitening


def matrices():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    of = lambda values: turn @ np.diag(values) @ turn.T
    x = rng.normal(size=(90, 40))
    return {"sample": x.T @ x, "repeated": of([5.0] * 20 + [1.0] * 20), "near": of([5 + 1e-9 * i for i in range(40)]),
            "steep": of(10.0 ** -np.arange(40)), "zero": np.zeros((6, 6)), "single": np.array([[3.0]])}


@pytest.mark.parametrize("name", matrices())
def test_leading_eigenpairs(name):
    matrix = matrices()[name]
    values, vectors = eigen.leading_eigenpairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1][:16]
    scale = max(expected[0], 1e-300)
    assert np.abs(values - expected).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * scale


def test_whitened_vectors_equal_the_plain_computation(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(v) for v in rng.normal(size=20) * np.arange(1, 21)]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0] * 19 + [None]), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [1.0])]
    vectors += [(None, vectors[0][1]), vectors[5], vectors[5]]
    table = spark.createDataFrame([(i, v, "clash") for i, v in vectors + odd], "vec_id long, embedding array<double>, x string")
    rows = whitening.whiten_embeddings(spark, table).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 16 * len(vectors) and set(rows["n"]) == {300}
    rows, vectors = rows.drop_duplicates(), [*vectors[:300], vectors[300]]
    grid = np.floor(np.array([v for _, v in vectors]) * 64).astype(int)
    fit = np.unique(grid, axis=0)
    centred = fit - fit.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / 300)
    order = np.argsort([np.inf if i is None else i for i, _ in vectors], kind="stable")
    expected = ((grid - fit.mean(axis=0)) @ parts[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))[order]
    assert np.abs(np.abs(rows["whitened"].to_numpy().reshape(-1, 16)) - np.abs(expected)).max() < 1e-9
    deviation = [sum(int(v) ** 2 for v in 300 * x - fit.sum(axis=0)) for x in grid[order]]
    assert [int(d) for d in rows["deviation"][::16]] == deviation
    assert np.allclose(rows["explained"][:16], values[::-1][:16] / values.sum()) and rows["identity_error"].max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten_embeddings(spark, table).count() == 0
    assert whitening.whiten_embeddings(spark, table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 7.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten_embeddings(spark, line).collect()} == {1}


def test_all_stored_embeddings(spark, medium_dir):
    rows = jobs.whitened_embeddings(spark, medium_dir).toPandas()
    assert rows["identity_error"].max() < 1e-4 and (rows.groupby("vec_id").size() == 16).all()
