"""Merkle manifest of a table: which rows it holds, provable row by row.

Every row is a leaf, a digest over its named fields. Leaves of one group (a language, say)
form a tree in which up to ``FANOUT`` neighbours have one parent; the groups' roots form the
tree of the whole table in the same way.

The log keeps the nodes in postorder, the order in which they are completed: a node follows its
last child. Builders are aligned: each takes the leaves of one subtree of ``LEVELS`` levels and
appends that whole subtree as one entry. Their roots are the leaves of the next floor of
builders, until one is left. As every subtree before a node is complete, the node's position
follows from its level and index alone (``position``), so proofs read siblings by address
instead of rebuilding or searching the tree. No builder holds more than FANOUT ** LEVELS leaves,
however large a group is.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.operators.ids import dense_codes
from starcast.session import materialize, work_dir

FANOUT = 8
LEVELS = 4

STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def row_digest(*fields: str | F.Column) -> F.Column:
    """SHA-256 (lowercase hex) of the fields: each its UTF-8 length, a colon and its text; ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def position(level: int, index: np.ndarray | int, leaves: int) -> np.ndarray | int:
    """Postorder position of a node in a tree of ``leaves`` leaves.

    Before the node lie its last leaf, all earlier leaves, the subtrees that these completed,
    and its own ``level`` descendants that end at that leaf.
    """
    last = np.minimum((np.asarray(index) + 1) * FANOUT ** level, leaves) - 1
    return last + sum(last // FANOUT ** k for k in range(1, _height(leaves) + 1)) + level


def append_subtree(leaves: list[str], height: int) -> list[str]:
    """The nodes of one subtree in the order in which they are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height)]
    for i, node in enumerate(leaves, start=1):
        log.append(node)
        for run in waiting:
            run.append(node)
            if len(run) < FANOUT and i < len(leaves):
                break
            node = sha256("".join(run).encode()).hexdigest()
            run.clear()
            log.append(node)
    return log


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** levels))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the rank by (``at``, ``digest``) in the tree, and ``size``, the tree's leaves."""
    rest = [c for c in leaves.columns if c != "tree"]
    # Equal rows may stand in any order; the last part spreads them over tasks.
    order = F.struct("at", "digest", F.monotonically_increasing_id().alias("row"))
    placed = dense_codes(leaves.select("tree", order.alias("order_"), *rest), "tree", "order_", code="place",
                         carry=tuple(rest)).drop("order_")
    return placed.join(placed.groupBy("tree").agg(F.count("*").alias("size")), "tree")


@dataclass
class MerkleLog:
    """A written log: one entry per builder, in one folder per floor."""

    leaves: DataFrame         # tree, place, size, digest and the columns that came with the leaves
    floors: list[DataFrame]   # tree, block, size, leaves, nodes (the subtree in postorder)
    levels: int               # of one builder's subtree

    def is_top(self) -> F.Column:
        """Whether an entry is the top of its tree."""
        return F.col("size") <= FANOUT ** self.levels

    def roots(self) -> DataFrame:
        """(tree, root) of every tree."""
        tops = [f.where(self.is_top()).select("tree", F.element_at("nodes", -1).alias("root"))
                for f in self.floors]
        out = tops[0]
        for top in tops[1:]:
            out = out.unionByName(top)
        return out


def build_log(leaves: DataFrame, path: str, levels: int = LEVELS) -> MerkleLog:
    """Write the trees over ``leaves`` (tree, at, digest, ...) below ``path``, a new folder.

    ``tree`` may not be null. Leaves ascend by ``at`` (nulls first), equal ones by digest.
    """
    spark = leaves.sparkSession
    numbered = materialize(_numbered(leaves))
    nodes, log = numbered.select("tree", "place", "size", "digest"), MerkleLog(numbered, [], levels)

    def append(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        height = min(_height(table["size"][0].as_py()), levels)
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "size": table["size"][:1],
                         "leaves": pa.array([len(table)]),
                         "nodes": pa.array([append_subtree(table["digest"].to_pylist(), height)])})

    while True:
        entries = _in_blocks(nodes, levels).groupBy("tree", "block").applyInArrow(
            append, "tree string, block long, size long, leaves long, nodes array<string>")
        floor = f"{path}/floor={len(log.floors)}"
        entries.write.parquet(floor)
        log.floors.append(spark.read.schema(entries.schema).parquet(floor))
        nodes = log.floors[-1].where(~log.is_top()).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / FANOUT ** levels).alias("size"),
            F.element_at("nodes", -1).alias("digest"))
        if nodes.isEmpty():
            return log


def _siblings(wanted: pa.Table, entry: pa.Table, levels: int) -> pa.Table:
    """Adds to each wanted leaf of one builder the steps from it to the top, this entry's ones first."""
    if not len(wanted):
        return wanted.append_column("steps", pa.array([], pa.list_(pa.struct(dict.fromkeys(STEP.names, pa.string())))))
    leaves, above = entry["leaves"][0].as_py(), entry["above"][0].as_py() or []
    height = min(_height(entry["size"][0].as_py()), levels)
    nodes = entry["nodes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    before, after = [s["before"] for s in above], [s["after"] for s in above]
    index = wanted["place"].to_numpy() % FANOUT ** levels
    steps = np.empty((len(index), height + len(above)), np.int64)
    steps[:, height:] = np.arange(len(above))
    for level in range(height):
        count = -(-leaves // FANOUT ** level)
        digests = nodes[position(level, np.arange(count), leaves)]
        steps[:, level] = len(before) + index // FANOUT ** level
        for i in range(count):
            run = i - i % FANOUT
            before.append("".join(digests[run:i]))
            after.append("".join(digests[i + 1:run + FANOUT]))
    chosen = pa.array(steps.ravel())
    flat = pa.StructArray.from_arrays([pa.array(before, pa.string()).take(chosen),
                                       pa.array(after, pa.string()).take(chosen)], ["before", "after"])
    offsets = pa.array(np.arange(len(index) + 1) * steps.shape[1], pa.int32())
    return wanted.append_column("steps", pa.ListArray.from_arrays(offsets, flat))


def prove(log: MerkleLog, above: DataFrame | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """The wanted rows of ``log.leaves`` (all by default) with ``steps``, their proof.

    A step holds the digests to the left and to the right of the node in its run of siblings;
    hashing left, node and right gives the parent. ``above`` (tree, steps) continues the proofs of
    a tree beyond its root.
    """
    rest, levels = None, log.levels
    for floor in range(len(log.floors) - 1, -1, -1):
        entries = log.floors[floor]
        tops = entries.where(log.is_top())
        tops = (tops.withColumn("above", F.lit(None).cast(T.ArrayType(STEP))) if above is None else
                tops.join(above.select("tree", F.col("steps").alias("above")), "tree"))
        if rest is not None:
            below = entries.where(~log.is_top())
            tops = tops.unionByName(below.join(rest.select("tree", F.col("place").alias("block"),
                                                           F.col("steps").alias("above")), ["tree", "block"]))
        if floor:
            leaves = log.floors[floor - 1].where(~log.is_top()).select(
                "tree", F.col("block").alias("place"))
        else:
            leaves = log.leaves if wanted is None else wanted
        leaves = _in_blocks(leaves, levels)
        schema = T.StructType([*leaves.schema.fields, T.StructField("steps", T.ArrayType(STEP))])
        rest = (leaves.groupBy("tree", "block").cogroup(tops.groupBy("tree", "block"))
                .applyInArrow(lambda wanted, entry: _siblings(wanted, entry, levels), schema))
    return rest.drop("block")


def fold(leaf: F.Column, steps: F.Column) -> F.Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def grouped_manifest(rows: DataFrame, group: str, order: str, digest: str = "digest",
                     levels: int = LEVELS) -> DataFrame:
    """Each row's place in the manifest of all rows: ``subroot``, ``root`` and the proof ``steps``.

    Rows of one ``group`` form a tree, by rising ``order``; the groups follow one another in the
    order of their UTF-8 bytes, null first. All columns of ``rows`` are kept. Repeated rows are
    leaves of their own; a null ``order`` sorts first; an empty table gives no rows.
    """
    spark = rows.sparkSession
    path = work_dir(spark, "merkle-log")
    # '0' for null and '1' before other names keep null first and apart from any text.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    groups = build_log(rows.select(tree.alias("tree"), F.col(order).alias("at"), F.col(digest).alias("digest"),
                                   F.struct("*").alias("row")), f"{path}/groups", levels)
    roots = groups.roots()
    table = build_log(roots.select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("root").alias("digest")),
                      f"{path}/table", levels)
    top = table.roots().first()
    above = prove(table).select(F.col("at").alias("tree"), "steps")
    return (prove(groups, above).join(roots.withColumnRenamed("root", "subroot"), "tree")
            .select("row.*", "subroot", F.lit(None if top is None else top.root).alias("root"), "steps"))


def document_fields(**changed: F.Column) -> list[F.Column]:
    """The fields that a document's digest covers, some of them replaced."""
    return [changed.get(name, F.col(name)) for name in ("doc_id", "source", "lang", "n_chars", "text")]


def verified_manifest(rows: DataFrame, fields: list[F.Column], presented: list[F.Column], group: str,
                      order: str, levels: int = LEVELS) -> DataFrame:
    """Build the manifest over ``fields`` and verify the ``presented`` fields against it.

    Returns, for each row, ``order``, its leaf, its group's root and the table's root, the digest of
    its proof, and the root that its presented fields lead to; ``verified`` if that is the right one.
    """
    leaves = rows.select(F.col(order), F.col(group).alias("group_"), row_digest(*fields).alias("leaf"),
                         row_digest(*presented).alias("presented"))
    siblings = F.transform("steps", lambda s: F.concat(s["before"], s["after"]))
    return (grouped_manifest(leaves, "group_", order, "leaf", levels)
            .withColumn("folded_root", fold(F.col("presented"), F.col("steps")))
            .select(order, "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
