"""Whitening against a plain eigendecomposition."""

import numpy as np
import pytest

from starcast.llm.whitening import (add_row, apply_whitening, fit_whitening, identity_error, merge, usable_vectors,
                                    whitened_embeddings)


def scatter(x):
    centred = x - x.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize("kind", ["plain", "few rows", "repeated rows", "one row", "equal rows"])
def test_spectra_follow_rows_and_merge(kind):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(200, 12)) * np.arange(1, 13) + 1e6
    x = {"plain": x, "few rows": x[:5], "repeated rows": x[draw.integers(0, 4, 200)], "one row": x[:1],
         "equal rows": np.repeat(x[:1], 9, axis=0)}[kind]
    parts = []
    for rows in (x, x[:len(x) // 2], x[len(x) // 2:]):
        s = None
        for row in rows:
            s = add_row(s, row)
        parts.append(s)
    found = [parts[0], merge(parts[1], parts[2])] if parts[1] else parts[:1]
    expected = scatter(x)
    for s in found:
        assert s.n == len(x)
        np.testing.assert_allclose(s.vectors.T @ s.vectors, np.eye(12), atol=1e-12)
        np.testing.assert_allclose(s.vectors * s.values @ s.vectors.T, expected, atol=1e-9 * max(np.trace(expected), 1e3))


def test_components_are_uncorrelated(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(9000, 6)) @ draw.normal(size=(6, 6)) + 500
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, v array<double>").repartition(5)
    fitted = fit_whitening(frame, "v", 6, 4)
    whitened = apply_whitening(frame, "v", fitted)
    assert identity_error(whitened, "whitened", fitted) < 1e-9
    values, vectors = np.linalg.eigh(scatter(x) / len(x))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-10)
    got = np.array([r.whitened for r in whitened.orderBy("id").collect()])
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    np.testing.assert_allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 0.0]),
            (6, [float("inf"), 0.0]), (7, [1.0]), (8, []), (None, [0.0, 5.0])]
    frame = spark.createDataFrame(rows, "id long, v array<float>")
    usable, dims = usable_vectors(frame, "v")
    assert dims == 2 and sorted(str(r.id) for r in usable.collect()) == ["1", "2", "2", "None"]
    assert usable_vectors(frame.limit(0), "v")[1] == 0
    same = frame.where("id = 2")
    fitted = fit_whitening(same, "v", 2, 2)
    assert [r.whitened for r in apply_whitening(same, "v", fitted).collect()] == [[], []]


def test_embeddings_table(spark, tmp_path):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(60, 5)).astype(np.float32)
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())],
                                  "vec_id long, embedding array<float>, label int")
    frame.write.parquet(f"{tmp_path}/full/embeddings.parquet")
    frame.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    found = whitened_embeddings(spark, f"{tmp_path}/full").orderBy("vec_id", "component").toPandas()
    steps = np.floor(x.astype(float) * 64).astype(int) + 1000000
    away = 60 * steps - steps.sum(axis=0)
    assert found.deviation.to_numpy()[::5].tolist() == (away * away).sum(axis=1).tolist()
    assert len(found) == 300 and set(found.n) == {60} and found.identity_error.max() < 1e-9
    np.testing.assert_allclose(found.explained.to_numpy()[:5].sum(), 1)
    empty = whitened_embeddings(spark, f"{tmp_path}/none")
    assert empty.count() == 0 and empty.columns == found.columns.tolist()
