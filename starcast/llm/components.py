"""Connected components of a graph given as an edge table.

Alternating star contractions: every node's larger neighbours move to its smallest
neighbour, then every node and its smaller neighbours do. Each round is two
aggregations and two joins, which split a hub's edges over tasks, and is stored in
the shared folder, so a lost executor costs one round at most. The number of rounds
grows with the logarithm of the number of nodes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back: cuts lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), both of one sortable type.

    ``component`` is the smallest node that links lead to. Repeated edges and loops
    change nothing; edges with a null end are left out; no edges give no rows.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("to")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = (both.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = (large.join(least, "node").where("to != least")
                 .select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .unionByName(least.select("node", F.col("least").alias("to"))).distinct())
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)


def local_roots(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Smallest reachable position of each of ``n`` positions, given linked pairs."""
    root = np.arange(n)
    if not len(one):
        return root
    a, b = np.concatenate([one, two]), np.concatenate([two, one])
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    while True:
        found = root.copy()
        found[a[starts]] = np.minimum(root[a[starts]], np.minimum.reduceat(root[b], starts))
        found = found[found]
        if (found == root).all():
            return root
        root = found
