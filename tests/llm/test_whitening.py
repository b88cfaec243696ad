"""Whitening against the covariance of all made-up vectors at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from proscenium.llm.whitening import rank_one_update, whiten


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_updates_keep_the_eigendecomposition(size):
    draw = np.random.default_rng(size)
    values, vectors, sums = np.zeros(size), np.eye(size), np.zeros((size, size))
    for i in range(120):
        row = draw.normal(size=size) * np.geomspace(1e4, 1e-3, size)
        row = [row, np.round(row), np.zeros(size), np.eye(size)[i % size], row * (np.arange(size) % 2)][i % 5]
        values, vectors = rank_one_update(values, vectors, row)
        sums += np.outer(row, row)
    assert np.abs(vectors * values @ vectors.T - sums).max() < 1e-12 * np.abs(sums).max()
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12
    assert (np.diff(values) >= 0).all()


def test_whitened_vectors_equal_a_full_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 3).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist())] * 200
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] + [0.0] * 5), (1004, []), (1005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit(1)).repartition(5)
    found = whiten(table).toPandas()
    assert len(found) == 4 * len(rows) and set(found["vec_id"]) == {k for k, _ in rows}
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    deviation = dict(zip([k for k, _ in rows], ((len(fit) * x - fit.sum(0)) ** 2).sum(1)))
    assert (found["n"] == len(fit)).all() and (found["deviation"] == found["vec_id"].map(deviation)).all()
    for c in range(1, 5):
        own = found[found["component"] == c].drop_duplicates("vec_id").set_index("vec_id")["whitened"]
        expected = (x[:400] - fit.mean(0)) @ directions[:, -c] / np.sqrt(values[-c])
        got = own.loc[np.arange(400)].to_numpy()
        assert np.abs(got * np.sign(got @ expected) - expected).max() < 1e-9
        assert found[found["component"] == c]["explained"].iloc[0] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_flat_and_empty_tables(spark):
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = {(r.vec_id, r.component): r.whitened for r in whiten(flat).collect()}
    assert [found[i, 2] for i in (1, 2, 3)] == [None] * 3
    assert abs(found[1, 1]) == pytest.approx(1) and found[1, 1] == found[3, 1] == -found[2, 1]
    assert whiten(flat.limit(1)).count() == 2
    assert whiten(flat.where("false")).collect() == []
