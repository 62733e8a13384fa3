"""Whitening against a plain eigenvalue decomposition."""

import numpy as np
import pytest

from ledgerlens.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, deviation string, v string"


def solved(rows):
    """Squared singular values of some rows, and their directions, by the module's solver."""
    d = rows.shape[1]
    diagonal, upper, right = W.bidiagonal(np.linalg.qr(np.vstack([rows, np.zeros((d, d))]), mode="r"))
    squares = W.squared_singular_values(diagonal, upper)
    rank = int((squares > 1e-24 * squares[0]).sum())
    return squares, right @ W.right_vectors(diagonal, upper, squares[:rank])


R = np.random.default_rng(3)
TURN = np.linalg.qr(R.standard_normal((40, 40)))[0]


@pytest.mark.parametrize("rows", [
    R.standard_normal((200, 40)), R.standard_normal((200, 40)) * 2.0 ** -np.arange(40), R.standard_normal((200, 3)) @ R.standard_normal((3, 40)),
    R.standard_normal((5, 40)), np.eye(20), np.diag(np.repeat([5.0, 3, 3, 1], 10)) @ TURN, R.standard_normal((9, 1)), np.zeros((4, 3))],
    ids=["random", "graded", "rank three", "few rows", "identity", "repeated values", "one column", "zeros"])
def test_solver_finds_values_and_directions(rows):
    squares, directions = solved(rows)
    known = np.linalg.svd(rows, compute_uv=False) ** 2
    assert np.allclose(squares[:len(known)], known[:len(squares)], rtol=1e-13, atol=1e-13 * known[0])
    assert np.allclose(directions.T @ directions, np.eye(directions.shape[1]), atol=1e-11)
    assert np.allclose(rows.T @ rows @ directions, directions * squares[:directions.shape[1]], atol=1e-13 * max(known[0], 1))


def test_whitened_vectors_are_uncorrelated(spark):
    rows = [(i, (R.standard_normal(6) * [5, 4, 3, 2, 1, 0]).tolist(), "x", "y") for i in range(400)]
    odd = [(900, None, "", ""), (901, [], "", ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "", ""), (903, [float("nan")] * 6, "", ""),
           (904, [float("inf")] * 6, "", ""), (905, [1.0, 2.0], "", ""), rows[7]]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    fitted = W.fit(vectors, components=8)
    got = W.whiten(vectors, fitted).orderBy("vec_id").collect()
    whole = sorted([*rows, rows[7]])
    assert [r["vec_id"] for r in got] == [r[0] for r in whole] and got[0]["v"] == "y"
    x = np.floor(64 * np.array([r[1] for r in whole], np.float32).astype(float)).astype(int) + W.SHIFT
    assert [r["deviation"] for r in got] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    w = np.array([r["whitened"] for r in got])
    assert w.shape[1] == 5  # the last dimension does not vary
    assert np.abs(w.T @ w / len(w) - np.eye(5)).max() < 1e-10 and W.identity_error(vectors, fitted) < 1e-10
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(np.abs(w), np.abs((x - x.mean(0)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])), atol=1e-9)
    assert np.allclose(fitted.explained, values[:0:-1] / values.sum())


def test_tables_without_anything_to_whiten(spark, tmp_path):
    for name, rows in {"none": [], "null": [(1, None)], "same": [(1, [2.0, 2.0]), (2, [2.0, 2.0])]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert W.embedding_components(spark, str(tmp_path / name)).count() == 0
