"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms; its hash is
the axis, with sign, that it then lies closest to. Two rotations make a table's
bucket. Each vector also goes to the buckets with the second-closest axis of one
rotation (multiprobe), so close vectors on two sides of a border still meet. All
pairs that meet in a bucket are verified by their cosine in double precision.

Equal vectors are joined into one class first. Large buckets are cut into tiles of
bounded size that different tasks compare. Only counts and a spanning tree leave a
tile, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.llm.batches import whole_groups
from starcast.llm.components import connected_components, local_roots, stored

MIN_COSINE = 0.98
TABLES = 10
SEED = 17
TILE_ROWS = 2048
PROBES = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x


def cross_polytope_buckets(x: np.ndarray, tables: int = TABLES, seed: int = SEED) -> np.ndarray:
    """Bucket numbers of each row of ``x``: ``PROBES`` for each table, home first."""
    rows, dims = x.shape
    width = 1 << max(1, (dims - 1).bit_length())
    random = np.random.default_rng([seed, dims])
    padded = np.zeros((rows, width))
    padded[:, :dims] = x
    every = np.arange(rows)
    found = np.empty((rows, tables * PROBES), np.int64)
    for table in range(tables):
        axes = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width)) / np.sqrt(width)
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[every, near[:, 0]]) < np.abs(turned[every, near[:, 1]])
            near[swap] = near[swap][:, ::-1]
            axes.append(2 * near + (np.take_along_axis(turned, near, 1) < 0))
        (a, a2), (b, b2) = axes[0].T, axes[1].T
        for probe, (p, q) in enumerate(((a, b), (a2, b), (a, b2))):
            found[:, table * PROBES + probe] = (table * 2 * width + p) * 2 * width + q
    return found


def _tile_links(table: pa.Table, min_cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(id, linked vectors counted here, spanning-tree parent) for each tile."""
    tile = table["tile"].to_numpy()
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    home, bucket = table["home"].to_numpy(), table["bucket"].to_numpy()
    vectors, buckets = table["vector"].combine_chunks(), table["buckets"].combine_chunks()
    edges = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if end - start < 2:
            continue
        x = vectors.slice(start, end - start).flatten().to_numpy().astype(np.float64).reshape(end - start, -1)
        codes = buckets.slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
        norm = np.sqrt(np.einsum("ij,ij->i", x, x))
        own = home[start:end]
        one = np.arange(end - start) if own.min() == own.max() else np.flatnonzero(own == own.min())
        two = one if own.min() == own.max() else np.flatnonzero(own == own.max())
        a, b = np.nonzero((x[one] @ x[two].T) / (norm[one][:, None] * norm[two]) >= min_cosine)
        a, b = one[a], two[b]
        a, b = a[keep := (a < b) if two is one else slice(None)], b[keep]
        if not len(a):
            continue
        # A pair may meet in several buckets; the first common one counts it.
        counted = np.empty(len(a), bool)
        for at in range(0, len(a), 20_000):
            left, right = codes[a[at:at + 20_000]], codes[b[at:at + 20_000]]
            first = np.full(len(left), np.iinfo(np.int64).max)
            for p in range(0, left.shape[1], PROBES):
                for i in range(p, p + PROBES):
                    for j in range(p, p + PROBES):
                        first = np.where(left[:, i] == right[:, j], np.minimum(first, left[:, i]), first)
            counted[at:at + 20_000] = first == bucket[start]
        weight = copies[start:end]
        links = (np.bincount(a[counted], weight[b[counted]], end - start)
                 + np.bincount(b[counted], weight[a[counted]], end - start)).astype(np.int64)
        root = local_roots(end - start, a, b)
        told = np.flatnonzero((links > 0) | (root != np.arange(end - start)))
        yield ids[start:end][told], links[told], ids[start:end][root[told]]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES,
                           id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """(``id_col``, n_links, component_id, kept) for every row.

    Vectors with one label link at a cosine of ``min_cosine`` or more. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id that
    links lead to. A null label, a null or zero vector, and one with null or non-finite
    components link with nothing, nor do vectors of different lengths. Ids are integers;
    a row with a null id has null as its component and isn't kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = (rows.where("usable").groupBy("label", "vector")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    classes = stored(classes, "vector-classes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                lengths = batch["vector"].value_lengths().to_numpy()
                for dims in np.unique(lengths).tolist():
                    part = batch.filter(pa.array(lengths == dims))
                    x = part["vector"].flatten().to_numpy().reshape(-1, dims)
                    x = x / np.abs(x).max(axis=1, keepdims=True)
                    codes = cross_polytope_buckets(x, tables)
                    lists = pa.ListArray.from_arrays(
                        np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32), codes.ravel())
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "buckets"])

    schema = T.StructType([*classes.schema.fields, T.StructField("buckets", T.ArrayType(T.LongType()))])
    placed = stored(classes.mapInArrow(hashed, schema), "vector-buckets")
    posted = placed.select("id", "label", F.size("vector").alias("dims"),
                           F.explode(F.array_distinct("buckets")).alias("bucket"))
    key = ["label", "dims", "bucket"]
    sizes = posted.groupBy(*key).count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / TILE_ROWS).cast("int"))
    # A bucket of n blocks has a tile for each pair of blocks; a row goes to n tiles.
    spread = (posted.join(sizes, key)
              .withColumn("home", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "home", "bucket", F.xxhash64(*key, F.least("home", "other"),
                                                         F.greatest("home", "other")).alias("tile"))
              .join(placed.select("id", "copies", "vector", "buckets"), "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            for ids, links, parents in _tile_links(table, min_cosine):
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids, links, parents)],
                                                 ["id", "links", "parent"])

    found = stored(spread.repartition("tile").sortWithinPartitions("tile")
                   .mapInArrow(compare, "id long, links long, parent long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    linked = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "vector", F.coalesce("component", "id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = (rows.where("usable").join(linked, ["label", "vector"])
              .select("id", "n_links", "component_id")
              .unionByName(rows.where("not usable").select(
                  "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))))
    return joined.select(F.col("id").alias(id_col), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components over the whole embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
