"""Removing byte strings that occurred before, with two-stage suffix sorting.

Every window of ``length`` bytes that also starts earlier in the corpus is removed.
All windows can't be sorted in one place, so each gets a key that equal windows share:
the smallest hash of the short strings inside it. Neighbouring windows mostly have the
same key and travel together as one piece; pieces whose key occurs only once have no
equal anywhere and stay behind.

Each task sorts the suffixes of its pieces in two stages: suffixes smaller than their
successor are sorted directly, the others are induced by scanning the buckets of first
bytes. Neighbours in that order with a common prefix of ``length`` are equal windows,
of which the earliest stays.

Keys with very many pieces are first spread over tasks by document; what is a repeat
there is settled, and only the rest meets again. Exact copies of a whole document are
settled by their digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.batches import row_slices, whole_groups
from starcast.llm.components import stored

LENGTH = 100
SLICE_BYTES = 1 << 20
SORT_WINDOWS = 400_000
SORT_BYTES = 1 << 21  # of pieces sorted at once
SPREAD_WINDOWS = 1 << 18  # a key with more windows is first spread over tasks


def window_keys(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of each window of ``length`` bytes, the least hash of its inner strings, and
    whether the inner string that it begins with has that hash."""
    inner = 1 << max(0, (length // 3).bit_length() - 1)
    width = length - inner + 1
    keys = text.astype(np.uint64) + np.uint64(1)
    step, base = 1, 0x9E3779B97F4A7C15
    while step < inner:
        keys = keys[:-step] * np.uint64(base) + keys[step:]
        step, base = step * 2, base * base % (1 << 64)
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys >>= np.uint64(16)
    inner_keys = keys
    step = 1
    while step * 2 <= width:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    keys = np.minimum(keys[:len(keys) - (width - step)], keys[width - step:])
    return keys, keys == inner_keys[:len(keys)]


def pieces_of(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text number, key, first window, number of windows, recurs) of all pieces, in order.

    Equal windows of one piece have its key at different places, so the first of these
    places drops out between them: ``recurs`` tells such pieces.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if not len(texts) or ends[-1] < length:
        return (np.zeros(0, np.int64),) * 5
    keys, at_front = window_keys(np.frombuffer(b"".join(texts), np.uint8), length)
    starts = ends - sizes
    valid = np.zeros(len(keys) + 1, np.int8)
    whole = sizes >= length
    np.add.at(valid, starts[whole], 1)
    np.add.at(valid, ends[whole] - length + 1, -1)
    valid = np.cumsum(valid[:-1]) > 0
    new = np.r_[True, (keys[1:] != keys[:-1]) | (valid[1:] != valid[:-1])]
    new[starts[whole]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(keys)])
    recurs = np.add.reduceat(np.r_[False, at_front[:-1]] & ~new, first, dtype=np.int64) > 0
    first, count, recurs = first[valid[first]], count[valid[first]], recurs[valid[first]]
    owner = np.searchsorted(ends, first, side="right")
    return owner, keys[first].astype(np.int64), first - starts[owner], count, recurs


def two_stage_order(text: np.ndarray, chosen: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` by the ``depth`` bytes from there, ties in any order.

    ``chosen`` marks the positions wanted. Others that the second stage needs are
    sorted along and left out. The last ``depth`` + 1 positions can't be chosen.
    """
    rise = np.sign(text[1:].astype(np.int16) - text[:-1])
    told = np.where(rise != 0, np.arange(len(rise)), len(rise))
    told = np.minimum.accumulate(told[::-1])[::-1]
    smaller = np.r_[rise, 1][told] > 0  # than the successor
    # a larger suffix needs its successors up to the next smaller one
    stop = np.where(smaller, np.arange(len(smaller)), len(smaller) - 1)
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    where = np.flatnonzero(chosen[:len(smaller)])
    needed = np.zeros(len(smaller) + 1, np.int64)
    np.add.at(needed, where, 1)
    np.add.at(needed, stop[where] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0
    induced = needed & ~smaller
    direct = np.flatnonzero(needed & smaller)
    padded = np.r_[text, np.zeros(depth, np.uint8)]
    direct = direct[np.argsort(prefixes(padded, direct, depth), kind="stable")]
    begins = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = []
        scan = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(scan):  # runs of one byte induce within their own bucket
            bucket.append(scan)
            before = scan[scan > 0] - 1
            scan = before[induced[before] & (text[before] == byte)]
        bucket.append(direct[begins[byte]:begins[byte + 1]])
        full = np.concatenate(bucket)
        if not len(full):
            continue
        order.append(full)
        before = full[full > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            found, at = np.unique(text[before], return_index=True)
            for target, part in zip(found.tolist(), np.split(before, at[1:])):
                waiting[target].append(part)
    order = np.concatenate(order) if order else direct
    return order[chosen[order]]


def prefixes(padded: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` bytes from each position, as fixed-length strings."""
    return np.lib.stride_tricks.sliding_window_view(padded, depth)[at].view(f"S{depth}").ravel()


def repeated_windows(pieces: list[bytes], length: int) -> np.ndarray:
    """For all windows of ``pieces`` in a row: whether an equal one comes before."""
    text = np.frombuffer(b"".join(pieces) + bytes(2), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    change = np.zeros(len(text) + 1, np.int64)
    starts = np.cumsum(sizes) - sizes
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes - length + 1, -1)
    chosen = np.cumsum(change[:-1]) > 0
    order = two_stage_order(text, chosen, length)
    repeated = np.zeros(len(text), bool)
    padded = np.r_[text, np.zeros(length, np.uint8)]
    for at in range(0, len(order), SORT_WINDOWS):  # the common prefix of neighbours
        part = order[max(0, at - 1):at + SORT_WINDOWS]
        strings = prefixes(padded, part, length)
        repeated[part[1:]] = strings[1:] == strings[:-1]
    new = np.flatnonzero(~repeated[order])
    if len(order):
        first = np.minimum.reduceat(order, new)
        repeated[order] = True
        repeated[first] = False
    return repeated[chosen]


def _runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of runs of true flags; no run crosses a break."""
    begin = flags & np.r_[True, ~flags[:-1]]
    begin[breaks] |= flags[breaks]
    start = np.flatnonzero(begin)
    group = np.cumsum(begin) - 1
    return start, np.bincount(group[flags], minlength=len(start)) if len(start) else start


def _settle(pieces: DataFrame, length: int) -> DataFrame:
    """Compare pieces within each partition.

    Returns (id, start, windows, piece, key): runs of repeated windows with a null piece,
    and the rest as smaller pieces.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _key_blocks(batches):
            table = without_repeated_rows(table.sort_by([("id", "ascending"), ("start", "ascending")]))
            ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
            keys, texts = table["key"].to_numpy(), table["piece"].to_pylist()
            repeated = repeated_windows(texts, length)
            counts = np.array([len(t) - length + 1 for t in texts])
            breaks = np.cumsum(counts) - counts
            for found in (True, False):
                at, windows = _runs(repeated == found, breaks)
                owner = np.searchsorted(breaks, at, side="right") - 1
                offset = at - breaks[owner]
                rest = (None if found else
                        [texts[o][s:s + n + length - 1] for o, s, n in zip(owner.tolist(), offset.tolist(), windows.tolist())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner]), pa.array(starts[owner] + offset), pa.array(windows.astype(np.int64)),
                     pa.nulls(len(at), pa.binary()) if found else pa.array(rest, pa.binary()), pa.array(keys[owner])],
                    ["id", "start", "windows", "piece", "key"])

    return pieces.mapInArrow(settle, "id long, start long, windows long, piece binary, key long")


def without_repeated_rows(table: pa.Table) -> pa.Table:
    """Each place once, from pieces sorted by place: repeated rows of a document bring theirs again."""
    ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
    return table.filter(pa.array(np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1])]))


def _key_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks of whole keys, of about ``SORT_BYTES``, from batches sorted by key."""
    held, size = [], 0
    for table in whole_groups(batches, "key"):
        keys = table["key"].to_numpy()
        ends = np.cumsum(pc.binary_length(table["piece"]).to_numpy())
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        block = np.r_[0, ends][edges] // SORT_BYTES
        edges = edges[np.r_[True, block[1:-1] != block[:-2], True]]
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = table.slice(start, end - start)
            held.append(part)
            size += int(ends[end - 1] - (ends[start - 1] if start else 0))
            if size >= SORT_BYTES:
                yield pa.concat_tables(held)
                held, size = [], 0
    if held:
        yield pa.concat_tables(held)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(``id_col``, n_bytes, n_removed, n_spans, kept) for every row; kept is binary.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a
    document with a smaller id, or before in the same one. Strings are judged on the
    input and never cross documents. Null texts count as empty. Repeated rows count
    as one document and are cut alike. Ids are integers, and different texts have different
    ones; rows with a null id are returned whole and compared with nothing.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, "text", SLICE_BYTES):
                owner, key, start, windows, recurs = pieces_of(batch["text"].to_pylist(), length)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(owner)), pa.array(key), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(recurs.astype(bool))],
                    ["id", "key", "start", "windows", "recurs"])

    named = source.where("id is not null")
    placed = (named.mapInArrow(locate, "id long, key long, start int, windows int, recurs boolean"))
    digests = stored(named.where(F.octet_length("text") >= length).select("id", F.sha2("text", 256).alias("digest")),
                     "text-digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first_id"))
    copies = stored(digests.join(firsts, "digest").where("id != first_id").select("id").distinct(), "text-copies")
    shared = stored(placed.groupBy("key").agg(F.max("recurs").alias("recurs"), F.count("*").alias("n"), F.sum("windows").alias("size"))
                    .where("recurs or n > 1").select("key", "size"), "shared-keys")
    wanted = (placed.join(shared, "key").join(copies, "id", "left_anti")
              .groupBy("id").agg(F.collect_list(F.struct("key", "start", "windows", "size")).alias("pieces")))
    # Both joins read the same shuffled texts, as they are parts of one query.
    cut = (named.join(wanted, "id").select("id", "text", F.explode("pieces").alias("p"))
           .select("id", "p.key", "p.size", F.col("p.start").cast("long").alias("start"),
                   F.expr(f"substring(text, p.start + 1, p.windows + {length - 1})").alias("piece")))
    shares = F.ceil(F.col("size") / SPREAD_WINDOWS)
    spread = _settle(cut.where(F.col("size") > SPREAD_WINDOWS)
                     .repartition("key", F.pmod(F.xxhash64("id"), shares)).sortWithinPartitions("key")
                     .drop("size"), length)
    rest = cut.where(F.col("size") <= SPREAD_WINDOWS).drop("size").unionByName(
        spread.where("piece is not null").select("id", "key", "start", "piece"))
    settled = _settle(rest.repartition("key").sortWithinPartitions("key"), length)
    repeats = (settled.where("piece is null").unionByName(spread.where("piece is null"))
               .groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
               .unionByName(copies.withColumn("repeats", F.expr(
                   "array(struct(0L as start, cast(null as bigint) as windows))"))))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, "text"):
                rows = [cut_text(text, repeats, length) for text, repeats in
                        zip(batch["text"].to_pylist(), batch["repeats"].to_pylist())]
                sizes, removed, spans, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    unnamed = source.where("id is null").withColumn("repeats", F.lit(None).cast(repeats.schema["repeats"].dataType))
    return (named.join(repeats, "id", "left").unionByName(unnamed)
            .mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def cut_text(text: bytes, repeats: list[dict] | None, length: int) -> tuple[int, int, int, bytes]:
    """Size, bytes removed, spans removed and the rest, given runs of repeated windows."""
    if not repeats:
        return len(text), 0, 0, text
    kept, at, removed, spans = [], 0, 0, 0
    for start, windows in sorted((r["start"], r["windows"]) for r in repeats):
        end = len(text) if windows is None else start + windows + length - 1
        if start > at or not spans:
            kept.append(text[at:start])
            spans += 1
            removed += end - start
        elif end > at:
            removed += end - at
        at = max(at, end)
    kept.append(text[at:])
    return len(text), removed, spans, b"".join(kept)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the whole documents table without its repeated strings."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
