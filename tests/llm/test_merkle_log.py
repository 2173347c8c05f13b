"""The manifest against a tree built level by level."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm.merkle_log import append_subtree, document_fields, position, verified_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_over(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 64, 65, 71, 512, 600])
def test_positions_follow_from_level_and_index(count):
    tree = tree_over([digest(str(i)) for i in range(count)])
    log = append_subtree(tree[0], len(tree) - 1)
    assert len(log) == sum(map(len, tree))
    for level, nodes in enumerate(tree):
        assert [log[p] for p in position(level, np.arange(len(nodes)), count)] == nodes


def proof(tree, index):
    out = []
    for nodes in tree[:-1]:
        run = index - index % 8
        out += nodes[run:index] + nodes[index + 1:run + 8]
        index //= 8
    return out


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 4])    # 1: several floors of builders for few rows
def test_every_row_is_proven_by_its_siblings(spark, levels):
    rows = [(i, "web", ["en", None, "de", "", "é"][min(i % 13, 4)], i % 7, f"Text {i} ü") for i in range(150)]
    rows += [(None, None, "fr", None, None), (900, "x", "fr", 0, ""), (900, "x", "fr", 0, ""), (901, "x", "fr", 0, "A")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("root", F.lit("a column of the same name"))
    text = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = verified_manifest(docs, document_fields(), document_fields(text=text), "lang", "doc_id", levels).collect()
    leaves = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        leaves.setdefault(r[2], []).append((r, digest("".join(map(field, r)))))
    names = sorted(leaves, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: tree_over([d for _, d in leaves[k]]) for k in names}
    top = tree_over([trees[k][-1][0] for k in names])
    expected = []
    for at, k in enumerate(names):
        for i, (r, leaf) in enumerate(leaves[k]):
            changed = r[0] is not None and r[0] % 3 == 0 and r[4] != r[4].lower()
            expected.append((str(r[0]), leaf, trees[k][-1][0], top[-1][0],
                             digest("".join(proof(trees[k], i) + proof(top, at))), not changed))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(expected)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_an_empty_table_has_no_leaves(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert verified_manifest(docs, document_fields(), document_fields(), "lang", "doc_id").count() == 0
