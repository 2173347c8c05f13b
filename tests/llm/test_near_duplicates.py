"""Fingerprint and vector groups against all pairs."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from starcast.llm.components import connected_components, local_roots
from starcast.llm.fingerprint_dedup import fingerprint_links, near_duplicate_texts, simhash
from starcast.llm.vector_dedup import near_duplicate_vectors


def test_simhash_counts_every_shingle():
    text = "The cat\tsat on The cat sat on the mat"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode()) == expected
    assert simhash(b"One Two") == xxh64_intdigest("one two", 42)
    assert simhash(b" \n ") == 0


def test_links_join_what_all_pairs_join(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(50)}
    for _ in range(1500):  # a dense cloud around one fingerprint and some chains
        base = draw.choice(sorted(values))
        values.add(base ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(12))
    values = np.array(sorted(values), np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    expected = local_roots(len(values), a, b)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    groups = {r.node: r.component for r in connected_components(fingerprint_links(frame)).collect()}
    mine = [groups.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(mine, expected.tolist()))) == len(set(mine)) == len(set(expected.tolist()))


def test_text_groups_take_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(3, long), (7, long), (7, long), (5, None), (4, ""), (9, "other words entirely"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", docs_noise())
    found = near_duplicate_texts(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, 3), (3, 3), (4, 4), (5, 4), (7, 3), (7, 3), (9, 9)]
    assert near_duplicate_texts(docs.limit(0)).count() == 0


def docs_noise():
    from pyspark.sql import functions as F
    return F.lit("a column of the same name")


def test_vectors_link_like_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 16))
    vectors = [(i, (centres[i % 30] + draw.normal(size=16) * 0.12).tolist(), i % 2) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1], 0) for i in range(5)]  # equal vectors
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, vectors[0][1], None),
           (2004, [1.0, None], 0), (2005, vectors[0][1][:8], 0), (None, vectors[0][1], 0)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    x, labels = np.array([v for _, v, _ in vectors]), np.array([n for *_, n in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    root = local_roots(len(x), *np.nonzero(linked))
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    assert len(found) == len(vectors) + len(odd)
    total = sum(found[i].n_links for i, *_ in vectors)
    assert 0.99 * (linked.sum() - len(x)) <= total <= linked.sum() - len(x)
    assert found[1003].component_id == found[0].component_id == 0 == vectors[root[400]][0]
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(2000, 2006))
    assert found[None].n_links == 0 and not found[None].kept
