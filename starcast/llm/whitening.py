"""Whitening of vectors: uncorrelated components of unit variance.

The covariance's eigenvectors are learned in one pass. Each task keeps the eigendecomposition of
the scatter of the rows seen so far; a new row is a centred rank-one change of it. The changed
eigenvalues are the roots of the secular equation, one between each two neighbouring old ones.
Directions that the row doesn't touch, and all but one of each group of equal eigenvalues, are
deflated: they stay as they are. The tasks' spectra are then merged by the same rank-one changes,
some at a time, until one is left.

A second pass refines the result (Rayleigh-Ritz): all rows are projected on the learned basis, and
the small covariance of the projections, summed over the cluster, is decomposed once more. Only
matrices of the vectors' own dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.llm.components import stored

TASK_ROWS = 4096    # rows that one task learns from
MERGE = 16          # spectra that one task merges
NEGLIGIBLE = 1e-14  # of the largest eigenvalue


@dataclass
class Spectrum:
    """Count, mean and eigendecomposition of the scatter (sum of centred squares) of some rows."""

    n: int
    mean: np.ndarray
    values: np.ndarray    # rising
    vectors: np.ndarray   # one column each


def _roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """Roots of 1 + sum(z2 / (d - x)) = 0 as differences (d[j] - x[i]) in row i; d rises strictly."""
    n = len(d)
    upper = np.append(d[1:], d[-1] + z2.sum())
    middle = (d + upper) / 2
    # Distances are taken from the nearer pole, so that close roots keep their digits.
    at_middle = 1 + (z2 / (d - middle[:, None])).sum(axis=1)
    near = np.where((at_middle >= 0) | (np.arange(n) == n - 1), np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    poles = d - d[near][:, None]
    low, high = d - d[near], upper - d[near]
    low, high = np.where(at_middle < 0, middle - d[near], low), np.where(at_middle >= 0, middle - d[near], high)
    x = (low + high) / 2
    left, all_ = np.tri(n), np.ones(n)
    ends = np.append(d[1:], np.inf) - d[near]
    for _ in range(60):
        gaps = poles - x[:, None]
        terms = z2 / gaps
        slopes = terms / gaps
        value = 1 + terms @ all_
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # Each side of the root is replaced by one pole with the same value and slope.
        a, b = d - d[near] - x, ends - x
        s = np.einsum("ij,ij->i", slopes, left)
        t = slopes @ all_ - s
        with np.errstate(all="ignore"):
            s2, t2 = s * a * a, np.where(np.isinf(b), 0, t * b * b)
            rest = value - s * a - np.where(np.isinf(b), 0, t * b)
            # rest + s2 / (a - y) + t2 / (b - y) = 0
            flat = np.isinf(b)
            b_ = np.where(flat, 0, b)
            p, q = rest * (a + b_) + s2 + t2, rest * a * b_ + s2 * b_ + t2 * a
            root = np.sqrt(np.maximum(p * p - 4 * rest * q, 0))
            y = np.where(flat, a + s2 / rest, np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * rest)))
        # The step squares the error, so after a short one the root is exact.
        short = np.abs(y) <= 1e-8 * np.abs(x)
        inside = (x + y > low) & (x + y < high)
        x = np.where(inside, x + y, np.where(short, x, (low + high) / 2))
        if short.all():
            break
    return poles - x[:, None]


def rank_one_change(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding the outer product of ``v`` with itself."""
    z = vectors.T @ v
    limit = NEGLIGIBLE * max(values[-1], z @ z)
    if limit == 0:
        return values, vectors
    # Equal eigenvalues: turn their vectors so that one of them takes all of v.
    starts = np.flatnonzero(np.append(True, np.diff(values) > limit))
    if len(starts) < len(values):
        vectors = vectors.copy()
        for a, b in zip(starts, np.append(starts[1:], len(values)), strict=True):
            length = np.linalg.norm(z[a:b])
            if b - a > 1 and length > 0:
                mirror = z[a:b].copy()
                mirror[0] += length if mirror[0] >= 0 else -length
                mirror /= np.linalg.norm(mirror)
                vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
                z[a:b] = 0
                z[a] = vectors[:, a] @ v
    touched = z * z > limit * 1e-2
    first = np.zeros(len(values), bool)
    first[starts] = True
    touched &= first
    if not touched.any():
        return values, vectors
    d, w = values[touched], z[touched]
    gaps = _roots(d, w * w)                      # d[j] - root[i]
    roots = d - np.diagonal(gaps)
    # Weights for which these roots are exact keep the new vectors orthogonal.
    spread = d[None, :] - d[:, None]             # d[j] - d[i]
    np.fill_diagonal(spread, 1)
    ratio = -gaps.T                              # root[j] - d[i]
    exact = np.diagonal(ratio) * np.prod(np.where(np.eye(len(d), dtype=bool), 1, ratio / spread), axis=1)
    turned = np.copysign(np.sqrt(np.abs(exact)), w) / gaps
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[touched] = roots
    new_vectors[:, touched] = vectors[:, touched] @ turned.T
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


def add_row(s: Spectrum | None, row: np.ndarray) -> Spectrum:
    if s is None:
        return Spectrum(1, row, np.zeros(len(row)), np.eye(len(row)))
    away = row - s.mean
    values, vectors = rank_one_change(s.values, s.vectors, away * np.sqrt(s.n / (s.n + 1)))
    return Spectrum(s.n + 1, s.mean + away / (s.n + 1), values, vectors)


def merge(s: Spectrum, other: Spectrum) -> Spectrum:
    n, away = s.n + other.n, other.mean - s.mean
    values, vectors = rank_one_change(s.values, s.vectors, away * np.sqrt(s.n / n * other.n))
    for size, direction in zip(other.values, other.vectors.T, strict=True):
        if size > 0:
            values, vectors = rank_one_change(values, vectors, direction * np.sqrt(size))
    return Spectrum(n, s.mean + away * (other.n / n), values, vectors)


_SPECTRUM = "slot long, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def _record(slot: int, s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"slot": slot, "n": s.n, "mean": s.mean.tolist(),
                                        "eigenvalues": s.values.tolist(),
                                        "eigenvectors": s.vectors.ravel().tolist()}])


def _spectrum(row: dict) -> Spectrum:
    size = len(row["mean"])
    return Spectrum(row["n"], np.array(row["mean"]), np.array(row["eigenvalues"]),
                    np.array(row["eigenvectors"]).reshape(size, size))


def _blocks(batches: Iterator[pa.RecordBatch], column: str, dims: int, rows: int = 4096):
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, part[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _learn(vectors: DataFrame, dims: int, n: int) -> Spectrum:
    """One spectrum of all ``n`` rows, merged ``MERGE`` at a time."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        s = None
        for _, x in _blocks(batches, "v", dims):
            for row in x:
                s = add_row(s, row)
        if s is not None:
            yield _record(TaskContext.get().partitionId(), s)

    def merged(table: pa.Table) -> pa.Table:
        s = None
        for row in table.sort_by("slot").to_pylist():
            s = _spectrum(row) if s is None else merge(s, _spectrum(row))
        return pa.Table.from_batches([_record(table["slot"][0].as_py() // MERGE, s)])

    # An update costs far more than moving its row, so rows are dealt out evenly first.
    dealt = vectors.repartition(-(-n // TASK_ROWS))
    spectra = stored(dealt.mapInArrow(rows, _SPECTRUM), "spectra")
    while spectra.agg(F.max("slot")).first()[0] > 0:
        spectra = stored(spectra.groupBy(F.floor(F.col("slot") / MERGE).alias("g"))
                         .applyInArrow(merged, _SPECTRUM), "spectra")
    return _spectrum(spectra.first().asDict())


def _moments(vectors: DataFrame, dims: int, n: int, origin: np.ndarray, basis: np.ndarray):
    """Mean and covariance (divisor n) of (row - origin) times basis, over all ``n`` rows."""
    size = basis.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, x in _blocks(batches, "v", dims):
            y = (x - origin) @ basis
            total[0] += y.sum(axis=0)
            total[1:] += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "s"])

    total = np.zeros((size + 1) * size)
    for row in vectors.mapInArrow(sums, "i long, s double").groupBy("i").agg(F.sum("s").alias("s")).collect():
        total[row.i] = row.s
    total = total.reshape(size + 1, size) / n
    return total[0], total[1:] - np.outer(total[0], total[0])


@dataclass
class Whitening:
    """A fitted whitening; component i is column i of ``weights``, by falling ``variances``."""

    n: int
    origin: np.ndarray
    shift: np.ndarray        # of the projections, so that the mean is exact
    weights: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance if len(self.variances) else self.variances


def fit_whitening(rows: DataFrame, column: str, dims: int, components: int) -> Whitening | None:
    """Learn from ``column`` (arrays of ``dims`` finite numbers) of all rows; None if there are none.

    Components without variance are left out, so there may be fewer than asked for.
    """
    vectors = rows.select(F.col(column).cast("array<double>").alias("v"))
    n = vectors.count()
    if n == 0:
        return None
    learned = _learn(vectors, dims, n)
    basis, _ = np.linalg.qr(learned.vectors[:, ::-1])
    middle, covariance = _moments(vectors, dims, n, learned.mean, basis)
    variances, turned = np.linalg.eigh(covariance)
    variances, turned = variances[::-1], turned[:, ::-1]
    # Smaller variances are rounding errors of the sums or of the mean.
    least = max(variances[0] * 1e-12, (1e-14 * np.abs(learned.mean).max()) ** 2)
    kept = min(int((variances > least).sum()), components)
    scale = np.sqrt(variances[:kept])
    return Whitening(n, learned.mean, middle @ turned[:, :kept] / scale, basis @ turned[:, :kept] / scale,
                     variances[:kept], float(np.trace(covariance)))


def apply_whitening(rows: DataFrame, column: str, fitted: Whitening, out: str = "whitened") -> DataFrame:
    """``rows`` with ``out``, the array of whitened components."""
    dims, size = fitted.weights.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, column, dims):
            y = (x - fitted.origin) @ fitted.weights - fitted.shift
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * size, pa.int32()), y.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, out])

    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, column: str, fitted: Whitening) -> float:
    """Largest absolute entry of the covariance of ``column`` minus the identity."""
    size = len(fitted.variances)
    vectors = whitened.select(F.col(column).alias("v"))
    _, covariance = _moments(vectors, size, fitted.n, np.zeros(size), np.eye(size))
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def usable_vectors(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite numbers and the table's usual length, with that length.

    The usual length is the most frequent one, the larger of two that tie; vectors of another
    length have no place in the same space. Length 0: there is nothing to learn from.
    """
    v = F.col(column).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = rows.where(v.isNotNull() & finite)
    sizes = rows.groupBy(F.size(column).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = 0 if sizes is None else sizes.dims
    return rows.where((F.size(column) == dims) & (F.size(column) > 0)), dims


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """Whitened components of the embeddings, kept as whole 64ths from an origin of one million.

    ``deviation`` is the vector's squared distance from the mean, times n squared: exact, or null
    if it doesn't fit a long.
    """
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    rows, dims = usable_vectors(table, "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1000000)
    rows = rows.select("vec_id", steps.alias("x"))
    fitted = fit_whitening(rows, "x", dims, components) if dims else None
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = rows.select(*[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(dims)]).first()
    whitened = apply_whitening(rows, "x", fitted)
    error = identity_error(whitened, "whitened", fitted)
    away = F.zip_with("x", F.lit(list(sums)).cast("array<long>"), lambda x, s: x * F.lit(fitted.n) - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = F.lit(fitted.explained.tolist())
    return (whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(explained, F.col("i") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
