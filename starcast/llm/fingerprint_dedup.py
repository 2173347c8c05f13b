"""Near-duplicate texts by SimHash and an inverted index of positional bytes.

A fingerprint has eight positional bytes. Two fingerprints that differ in at most k
bits differ in at most k bytes, so the guaranteed minimum of equal positional bytes
is 8 - k. The index posts every distinct fingerprint under each choice of 8 - k
positions with their bytes. Two fingerprints meet in a posting list exactly when
their tally of equal positional bytes reaches the minimum; no list of a single,
common byte is ever read. Members of a list can differ only in k bytes, so it holds
at most 256^k fingerprints however many texts there are. Links are verified by bit
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from starcast.llm.batches import row_slices
from starcast.llm.components import connected_components, local_roots, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII blanks. With too few words the whole
    sequence is the only shingle. Each occurrence counts. A bit is 1 if more than
    half the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]].tolist()
    width = min(shingle_words, len(words))
    ends = (ends - 1).tolist()[width - 1:]
    counts, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, BLOCK):
        hashes = np.array([xxh64_intdigest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id_col``, fingerprint long) for every row; a null text counts as empty."""
    source = docs.select(F.col(id_col).alias("id"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, "text"):
                found = np.array([simhash(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))],
                                                 ["id", "fingerprint"])

    schema = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])
    return source.mapInArrow(compute, schema).withColumnRenamed("id", id_col)


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


def _within(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct ``values`` that differ in few bits."""
    ones, twos = [], []
    if len(values) <= 512:
        for shift in range(1, len(values)):
            hit = np.flatnonzero(np.bitwise_count(values[shift:] ^ values[:-shift]) <= max_bits)
            ones.append(hit)
            twos.append(hit + shift)
        return np.concatenate(ones), np.concatenate(twos)
    # A long list: look up each value's possible neighbours, not every pair.
    order = np.argsort(values)
    ranked = values[order]
    differ = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << b for b in range(64) if differ >> b & 1]
    for n in range(1, max_bits + 1):
        for chosen in combinations(bits, n):
            wanted = ranked ^ np.uint64(sum(chosen))
            at = np.minimum(np.searchsorted(ranked, wanted), len(ranked) - 1)
            hit = np.flatnonzero((ranked[at] == wanted) & (ranked < wanted))
            ones.append(order[hit])
            twos.append(order[at[hit]])
    return np.concatenate(ones), np.concatenate(twos)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect the fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``. Each posting list gives a tree over
    its linked members, so edges stay in proportion to the fingerprints.
    """
    choices = [F.struct(F.lit(i).alias("choice"),
                        F.col("fingerprint").bitwiseAND(F.lit(_mask(p))).alias("bytes"))
               for i, p in enumerate(combinations(range(8), 8 - max_bits))]
    lists = (distinct.select("fingerprint", F.explode(F.array(*choices)).alias("key"))
             .groupBy("key.choice", "key.bytes").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            values = members.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(members.value_lengths().to_numpy())
            ones, twos = [], []
            for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
                own = values[start:end]
                if end - start == 2:
                    if int(own[0] ^ own[1]).bit_count() <= max_bits:
                        ones.append(own[:1])
                        twos.append(own[1:])
                    continue
                root = local_roots(len(own), *_within(own, max_bits))
                moved = np.flatnonzero(root != np.arange(len(own)))
                ones.append(own[moved])
                twos.append(own[root[moved]])
            if ones:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (ones, twos)], ["a", "b"])

    return lists.mapInArrow(verify, "a long, b long")


def near_duplicate_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every row.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id`` is the
    smallest id that links lead to. Texts without words have fingerprint 0 and link
    like any other. Repeated rows keep one row each; a row with a null id keeps its
    row and links others, but never names a component unless all its ids are null.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    components = connected_components(fingerprint_links(groups, max_bits))
    merged = (groups.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    merged = stored(merged, "fingerprint-groups")
    named = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = merged.join(named, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash groups over the whole documents table."""
    found = near_duplicate_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
