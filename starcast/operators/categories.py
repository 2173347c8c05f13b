"""Category vocabulary, multi-hot indicators and their PCA compression.

Positions come from a join with the vocabulary table (distinct category
tokens in code-point order), so a vocabulary of any size works. For the PCA, Spark
counts how many records hold each two categories together. Only the vocabulary and
these counts reach the driver, which finds the leading eigenvectors of the covariance
without ever building it as a full matrix. Scores are sums of the loadings that are
joined to each business's categories.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import category_tokens
from starcast.operators.ids import dense_codes
from starcast.operators.latest import latest_by_key

DENSE_SIZE = 1024      # up to here a full eigendecomposition takes about a second
STEPS = 20             # products with the covariance before the basis is cut back
RESTARTS = 500
TOLERANCE = 1e-13      # of an eigenvector's residual, relative to the largest eigenvalue


def tokens_per_record(businesses: DataFrame) -> DataFrame:
    """(line_no, business_id, tokens) for every business record."""
    return businesses.select("line_no", "business_id",
                             category_tokens("categories").alias("tokens"))


def category_vocabulary(businesses: DataFrame) -> DataFrame:
    """(category, position, n_records): distinct tokens in code-point order."""
    counted = (tokens_per_record(businesses)
               .select(F.explode(F.array_distinct("tokens")).alias("category"))
               .groupBy("category").agg(F.count(F.lit(1)).alias("n_records")))
    coded = dense_codes(counted.select(F.lit(0).alias("_g"), "category"), "_g", "category",
                        code="position")
    return (counted.join(coded.drop("_g"), "category")
            .select("category", F.col("position").cast("int"), "n_records"))


def collect_vocabulary(vocabulary: DataFrame) -> tuple[list[str], list[int]]:
    """Tokens ordered by position and their record counts."""
    rows = vocabulary.orderBy("position").collect()
    return [r["category"] for r in rows], [r["n_records"] for r in rows]


def with_positions(records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``records`` with ``present``, the ascending vocabulary positions of ``tokens``, in its place.

    ``vocabulary`` holds (category, position); tokens outside it are left out. The other columns
    must tell the records apart.
    """
    keys = [c for c in records.columns if c != "tokens"]
    return (records.select(*keys, F.explode_outer(F.array_distinct("tokens")).alias("category"))
            .join(vocabulary.select("category", "position"), "category", "left")
            .groupBy(*keys).agg(F.array_sort(F.collect_list("position")).alias("present")))


def category_multi_hot(businesses: DataFrame) -> DataFrame:
    """(line_no, business_id, present): positions of each record's tokens."""
    return with_positions(tokens_per_record(businesses), category_vocabulary(businesses))


@dataclass
class CategoryPCA:
    """A fitted category compression.

    ``loadings`` is V x k (column j is component j, sign-fixed), ``means``
    the indicator column means, ``variances`` the k largest eigenvalues of
    the covariance (divisor rows - 1) and ``total_variance`` their full sum.
    """

    vocabulary: list[str]
    means: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float
    n_rows: int

    @property
    def k(self) -> int:
        return self.loadings.shape[1]

    def score_columns(self, present: str = "present", prefix: str = "cat"):
        """Score expressions ``cat1..catk``: (x - means) . component.

        ``present`` holds (position, loadings) of each category that is 1, by position.
        """
        shifts = self.means @ self.loadings

        def dot(j: int):
            return F.aggregate(present, F.lit(0.0), lambda total, p: total + F.get(p["loadings"], F.lit(j)))

        return [(dot(j) - F.lit(float(shifts[j]))).alias(f"{prefix}{j + 1}") for j in range(self.k)]


def _fix_signs(loadings: np.ndarray) -> np.ndarray:
    out = loadings.copy()
    for j in range(out.shape[1]):
        mag = np.abs(out[:, j])
        top = mag.max()
        if top == 0.0:
            continue
        first = int(np.argmax(mag >= top * (1.0 - 1e-12)))
        if out[first, j] < 0:
            out[:, j] = -out[:, j]
    return out


def category_pairs(businesses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(a, b, n): how many records hold the categories at positions a <= b together."""
    kinds = (tokens_per_record(businesses).groupBy(F.array_sort(F.array_distinct("tokens")).alias("kinds"))
             .agg(F.count(F.lit(1)).alias("records")))
    present = with_positions(kinds.withColumn("tokens", F.col("kinds")), vocabulary)
    return (present.select("records", "present", F.explode("present").alias("a"))
            .select("records", "a", F.explode("present").alias("b")).where("a <= b")
            .groupBy("a", "b").agg(F.sum("records").alias("n")))


def largest_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int,
                       dense_size: int = DENSE_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``multiply`` gives the matrix times some columns. Large matrices are only multiplied: block
    Krylov steps build an orthonormal basis, which is cut back to its best vectors and extended
    again until the eigenvectors are exact.
    """
    width = 2 * k
    if size <= max(dense_size, 4 * width):
        values, vectors = np.linalg.eigh(multiply(np.eye(size)))
        return values[::-1][:k], vectors[:, ::-1][:, :k]
    steps = min(STEPS, size // width - 1)
    start = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    for _ in range(RESTARTS):
        blocks, images = [start], []
        for _ in range(steps):
            images.append(multiply(blocks[-1]))
            new = images[-1]
            for _ in range(3):     # again after scaling, for directions that had nearly vanished
                for block in blocks:
                    new = new - block @ (block.T @ new)
                new = np.linalg.qr(new)[0]
            blocks.append(new)
        basis, image = np.hstack(blocks[:-1]), np.hstack(images)
        inner = basis.T @ image
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1][:width], mix[:, ::-1][:, :width]
        start = basis @ mix
        residual = np.linalg.norm((image @ mix - start * values)[:, :k], axis=0).max()
        if residual <= TOLERANCE * abs(values[0]) * np.sqrt(size):
            return values[:k], start[:, :k]
        start = np.linalg.qr(start)[0]
    raise ArithmeticError(f"eigenvectors are not exact after {RESTARTS} restarts: residual {residual}")


def fit_category_pca(businesses: DataFrame, k: int = 8) -> CategoryPCA:
    """Fit on the indicators of every business record (repeats included)."""
    vocab, counts = collect_vocabulary(category_vocabulary(businesses))
    size = len(vocab)
    n_rows = businesses.count()
    counts_arr = np.asarray(counts, dtype=float)
    means = counts_arr / n_rows if n_rows else np.zeros(size)
    if n_rows > 1:
        col_var = counts_arr * (n_rows - counts_arr) / (n_rows * (n_rows - 1.0))
    else:
        col_var = np.zeros(size)
    total = float(col_var.sum())
    k_fit = min(k, size)
    loadings = np.zeros((size, k))
    variances = np.zeros(k)
    if k_fit > 0 and n_rows > 1 and total > 0:
        positions = businesses.sparkSession.createDataFrame(
            [(c, i) for i, c in enumerate(vocab)], "category string, position int")
        together = category_pairs(businesses, positions).toArrow()
        a, b, n = (together[c].to_numpy() for c in ("a", "b", "n"))
        apart = a != b
        row, column = np.concatenate([a, b[apart]]), np.concatenate([b, a[apart]])
        n = np.concatenate([n, n[apart]]).astype(float)

        def covariance_times(x: np.ndarray) -> np.ndarray:
            product = np.stack([np.bincount(row, n * x[column, j], size) for j in range(x.shape[1])], axis=1)
            return (product - n_rows * np.outer(means, means @ x)) / (n_rows - 1)

        values, vectors = largest_eigenpairs(covariance_times, size, k_fit)
        loadings[:, :k_fit] = _fix_signs(vectors)
        variances[:k_fit] = values
        # Components beyond the rank carry no variance: score them 0.
        dead = variances <= total * 1e-12
        variances[dead] = 0.0
        loadings[:, dead] = 0.0
    return CategoryPCA(vocab, means, loadings, variances, total, n_rows)


def category_pca_scores(businesses: DataFrame, model: CategoryPCA) -> DataFrame:
    """(business_id, cat1..catk) from each business's latest record."""
    latest = latest_by_key(businesses.select("business_id", "categories", "line_no"),
                           ["business_id"])
    loadings = businesses.sparkSession.createDataFrame(
        [(c, i, w) for i, (c, w) in enumerate(zip(model.vocabulary, model.loadings.tolist(), strict=True))],
        "category string, position int, loadings array<double>")
    found = F.when(F.col("position").isNotNull(), F.struct("position", "loadings"))
    present = (latest.select("business_id", F.explode(F.array_distinct(category_tokens("categories"))).alias("category"))
               .join(loadings, "category", "left")
               .groupBy("business_id").agg(F.array_sort(F.collect_list(found)).alias("present")))
    return present.select("business_id", *model.score_columns("present"))


def category_pca(businesses: DataFrame, k: int = 8) -> DataFrame:
    return category_pca_scores(businesses, fit_category_pca(businesses, k))


def category_pca_variance(businesses: DataFrame, k: int = 8) -> DataFrame:
    """(k, variance, ratio) for each fitted component."""
    model = fit_category_pca(businesses, k)
    spark = businesses.sparkSession
    rows = [(j + 1, float(model.variances[j]),
             float(model.variances[j] / model.total_variance) if model.total_variance > 0
             else 0.0) for j in range(k)]
    return spark.createDataFrame(rows, "k int, variance double, ratio double")
