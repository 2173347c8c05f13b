"""Category PCA against a dense numpy eigendecomposition of the same indicators."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcast.operators.categories import category_multi_hot, category_pca, fit_category_pca, largest_eigenpairs
from starcast.plans import reports


def _numpy_pca(tables_dir):
    t = pq.read_table(f"{tables_dir}/businesses.parquet",
                      columns=["business_id", "categories", "line_no"]).to_pandas()
    tokens = [("" if c is None else c).split(", ") for c in t.categories]
    vocab = sorted({x for ts in tokens for x in ts})
    pos = {v: i for i, v in enumerate(vocab)}
    x = np.zeros((len(t), len(vocab)))
    for r, ts in enumerate(tokens):
        for tok in ts:
            x[r, pos[tok]] = 1.0
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order]
    for j in range(v.shape[1]):
        mag = np.abs(v[:, j])
        first = int(np.argmax(mag >= mag.max() * (1 - 1e-12)))
        if v[first, j] < 0:
            v[:, j] = -v[:, j]
    return t, tokens, pos, x, w, v, np.trace(cov)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_pca_matches_numpy(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    t, tokens, pos, x, w, v, total = _numpy_pca(tables_dir)
    k = 8
    var = reports.category_pca_variance(spark, tables_dir).orderBy("k").toPandas()
    assert np.allclose(var.variance.values, w[:k], atol=1e-9)
    assert np.allclose(var.ratio.values, w[:k] / total, atol=1e-9)
    assert (np.diff(var.ratio.values) <= 1e-12).all()
    present = reports.category_multi_hot(spark, tables_dir).toPandas().set_index("line_no")
    for r, row in t.iterrows():
        assert list(present.loc[row.line_no, "present"]) == sorted({pos[s] for s in tokens[r]})
    latest = t.sort_values("line_no").groupby("business_id").tail(1)
    expected = (x[latest.index] - x.mean(0)) @ v[:, :k]
    got = (reports.category_pca(spark, tables_dir).toPandas().set_index("business_id")
           .loc[latest.business_id][[f"cat{i}" for i in range(1, 9)]].values)
    for j in range(k):
        others = np.delete(w, j)
        if np.all(np.abs(others - w[j]) > 1e-6 * max(abs(w[j]), 1e-12)):
            assert np.abs(got[:, j] - expected[:, j]).max() < 1e-8


def test_a_vocabulary_beyond_what_a_driver_decomposes(spark):
    rows = spark.range(70000).selectExpr("id AS line_no", "concat('b', id) AS business_id",
                                         "concat('c', lpad(id, 6, '0'), ', shared') AS categories")
    got = category_multi_hot(rows).agg(F.sum(F.element_at("present", 1)), F.sum(F.element_at("present", 2)),
                                       F.count("*")).first()
    assert tuple(got) == (69999 * 35000, 70000 * 70000, 70000)


@pytest.mark.parametrize("size,rows", [(600, 3000), (600, 12), (40, 100)])
def test_eigenpairs_of_a_matrix_that_is_only_multiplied(size, rows):
    draw = np.random.default_rng(1)
    cov = np.cov((draw.random((rows, size)) < 0.3 * draw.random(size) ** 8).astype(float), rowvar=False)
    values, vectors = largest_eigenpairs(lambda x: cov @ x, size, 8, dense_size=10)
    w, v = np.linalg.eigh(cov)
    assert np.allclose(values, w[::-1][:8], atol=1e-12)
    apart = np.diff(w)[::-1][:8] > 1e-6       # equal eigenvalues leave their vectors free
    near = np.r_[True, apart[:-1]] & apart
    assert np.allclose(np.abs((vectors * v[:, ::-1][:, :8]).sum(axis=0))[near], 1, atol=1e-9)


def test_pca_of_a_vocabulary_beyond_a_full_matrix(spark):
    n = 70000
    rows = spark.range(n).selectExpr("id AS line_no", "concat('b', id) AS business_id",
                                     "concat('c', id, IF(id % 2 = 0, ', even', ''), IF(id % 5 = 0, ', five', '')) AS categories")
    model = fit_category_pca(rows, k=2)
    assert np.allclose(model.variances, [0.25, 0.16], atol=1e-4)
    assert model.total_variance == pytest.approx(0.25 + 0.16 + 1, abs=1e-4)
    cat1 = category_pca(rows.limit(10), k=2).count()
    assert cat1 == 10
