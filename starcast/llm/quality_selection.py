"""Selecting good documents by importance resampling.

Two generative models over hashed n-grams, one of wanted (target) and one of other
(raw) labelled texts, give each document a log importance weight: the sum, over its
distinct n-grams, of how much likelier each is in wanted text. Gumbel top-k draws k
documents without replacement in proportion to their tempered weights; k is the
number of documents whose weight passes the threshold calibrated on held-out labels,
so the corpus itself sets how many stay.

N-grams are single words, word pairs and signs: what is left of a run of characters
without its small letters and digits, so that they tell its form. Log ratios are smoothed
and shrink as the evidence for them does, so a few labels already give rare words a
weight, and words that chance explains get none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.llm.batches import row_slices
from starcast.llm.components import stored

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000  # labelled documents that the models are fitted on, at most
CHANCE = 8.0  # deviance that the most telling of many n-grams reach by chance
FOLDS = 5
TEMPERATURE = 0.05
SEED = 11
WANTED_LABELS = "quality = 1 and toxic = 0"

# For words, capitals become small letters and ASCII signs become blanks.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_CAPITALS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"A" * 26)
_NO_SIGNS = b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256))


def ngram_buckets(text: bytes) -> np.ndarray:
    """Distinct hash buckets of a text's words, word pairs and signs."""
    words = np.array([crc32(w) for w in text.translate(_PLAIN).split()], np.uint64)
    signs = np.array([crc32(w, 1) for w in set(text.translate(_CAPITALS, _NO_SIGNS).split())], np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(20)
    found = np.concatenate([words, signs, pairs]) % np.uint64(BUCKETS)
    return np.unique(found).astype(np.int64)


def copy_marks(text: bytes) -> tuple[int, int]:
    """Two min-hashes over the text's word pairs, which most near copies share."""
    words = np.array([crc32(w) for w in text.translate(_PLAIN).split()] or [0], np.uint64)
    pairs = words * np.uint64(0x9E3779B97F4A7C15) + np.r_[words[1:], words[:1]]
    return tuple(int((pairs * np.uint64(odd) >> np.uint64(2)).min())
                 for odd in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of each bucket, and the log weight from which documents count as wanted."""

    log_ratios: np.ndarray
    threshold: float


def log_ratios(wanted: np.ndarray, other: np.ndarray, n_wanted: int, n_other: int) -> np.ndarray:
    """Smoothed log of target over raw probability by bucket, shrunk by its evidence.

    The evidence is the deviance of a bucket's counts from an even spread over all
    documents; the share of it that chance explains is taken off the ratio. Ratios above
    one count as one: however much good prose a document has, it doesn't make up for what
    marks unwanted text.
    """
    ratio = np.log((wanted + 0.5) / (n_wanted + 1) * (n_other + 1) / (other + 0.5))
    both, total = np.maximum(wanted + other, 1), n_wanted + n_other
    deviance = 2 * sum(n * np.log(np.maximum(n, 1) * total / (both * max(of, 1)))
                       for n, of in ((wanted, n_wanted), (other, n_other)))
    return np.minimum(ratio, 0.0) * np.maximum(0.0, 1 - CHANCE / np.maximum(deviance, CHANCE))


def score_texts(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                also: tuple[str, ...] = ()) -> DataFrame:
    """(``id_col``, log_weight, *also) for every row; a text without words weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # BUCKETS numbers
    source = docs.select(F.col(id_col).alias("id"), *also,
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("scored_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = shared.value
        for whole in batches:
            for batch in row_slices(whole, "scored_text"):
                weights = [float(ratios[ngram_buckets(t)].sum()) for t in batch["scored_text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(weights, pa.float64()), *(batch[c] for c in also)],
                    ["id", "log_weight", *also])

    schema = T.StructType([source.schema["id"], T.StructField("log_weight", T.DoubleType()),
                           *(source.schema[c] for c in also)])
    return source.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def fit_importance_model(docs: DataFrame, labels: DataFrame, wanted: Column, id_col: str = "doc_id",
                         text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> ImportanceModel:
    """Fit both models on at most ``sample_rows`` labelled documents, drawn by id hash.

    ``wanted`` is a condition over ``labels``; rows where it or the id is null are left
    out. Near copies in the sample count once, or their words would mark other texts. The
    threshold is placed by the weights that each fifth of the sample gets from a model of
    the rest, so that few labels suffice. With one class missing every document weighs 0
    and passes.
    """
    sample = (labels.select(F.col(id_col).alias("sampled"), wanted.alias("wanted")).na.drop()
              .dropDuplicates(["sampled"])
              .orderBy(F.xxhash64("sampled", F.lit(SEED)), "sampled").limit(sample_rows))
    texts = (docs.join(F.broadcast(sample), F.col(id_col) == F.col("sampled"))
             .select("sampled", F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), "wanted"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, "text"):
                marks = zip(*map(copy_marks, batch["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, marks)],
                                                 [*batch.schema.names, "mark_1", "mark_2"])

    marked = T.StructType([*texts.schema, T.StructField("mark_1", T.LongType()), T.StructField("mark_2", T.LongType())])
    # by a mark, so that copies are held out together
    labelled = stored(texts.mapInArrow(mark, marked)
                      .withColumn("fold", F.pmod(F.xxhash64("mark_1"), F.lit(FOLDS))), "labelled-texts")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FOLDS, 2, BUCKETS + 1), np.int32)  # the last place counts documents
        for whole in batches:
            for batch in row_slices(whole, "text"):
                for text, kind, fold in zip(*(batch[c].to_pylist() for c in ("text", "wanted", "fold"))):
                    counts[fold, int(kind), ngram_buckets(text)] += 1
                    counts[fold, int(kind), BUCKETS] += 1
        counts = counts.ravel()
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(counts[place])], ["place", "n"])

    tallied = (labelled.dropDuplicates(["wanted", "mark_1"]).dropDuplicates(["wanted", "mark_2"])
               .select("text", "wanted", "fold")
               .mapInArrow(tally, "place int, n int")
               .groupBy("place").agg(F.sum("n").cast("int").alias("n")).toArrow())
    counts = np.zeros(FOLDS * 2 * (BUCKETS + 1), np.int32)
    counts[tallied["place"].to_numpy()] = tallied["n"].to_numpy()
    del tallied
    counts = counts.reshape(FOLDS, 2, BUCKETS + 1)
    total = counts.sum(axis=0)
    if not total[:, BUCKETS].all():
        return ImportanceModel(np.zeros(BUCKETS), 0.0)

    def ratios(n: np.ndarray) -> np.ndarray:
        return log_ratios(n[1, :-1], n[0, :-1], int(n[1, -1]), int(n[0, -1]))

    held = [score_texts(labelled.where(F.col("fold") == fold), ratios(total - counts[fold]), "sampled", also=("wanted",))
            .select("log_weight", "wanted").toPandas() for fold in range(FOLDS)]
    weights, kinds = (np.concatenate([h[c].to_numpy() for h in held]) for c in ("log_weight", "wanted"))
    return ImportanceModel(ratios(total), best_threshold(weights.astype(float), kinds.astype(bool)))


def best_threshold(weights: np.ndarray, wanted: np.ndarray) -> float:
    """The weight that splits held-out documents with the highest balanced accuracy."""
    if wanted.all() or not wanted.any():
        return 0.0
    order = np.argsort(weights, kind="stable")
    weights, wanted = weights[order], wanted[order]
    rejected_other = np.cumsum(~wanted) / (~wanted).sum()
    kept_wanted = 1 - np.cumsum(wanted) / wanted.sum()
    gain = np.where(np.r_[weights[1:] > weights[:-1], True], rejected_other + kept_wanted, -1)
    at = int(gain.argmax())
    return float((weights[at] + weights[min(at + 1, len(weights) - 1)]) / 2)


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest number of the only column, by narrowing a histogram.

    Each pass returns at most 4096 counts.
    """
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while True:
        width = (high - low) / 4096
        if width <= 0 or low + width == low:
            return low
        part = values.where(F.col(name).between(low, high))
        bins = (part.groupBy(F.least(F.floor((F.col(name) - low) / width), F.lit(4095)).alias("bin"))
                .agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in bins:
            if k <= row["n"]:
                break
            k -= row["n"]
        if row["low"] == row["high"]:
            return row["low"]
        low, high = row["low"], row["high"]
        if k == 1:
            return high


def select_by_importance(docs: DataFrame, model: ImportanceModel, id_col: str = "doc_id",
                         text_col: str = "text", temperature: float = TEMPERATURE,
                         seed: int = SEED) -> DataFrame:
    """(``id_col``, log_weight, kept) for every row.

    The draw depends on id and seed alone, so a task that runs again draws the same.
    Rows tied with the k-th all stay; repeated rows share their fate. If nothing
    passes the threshold nothing is kept.
    """
    draw = (F.xxhash64(id_col, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    scored = stored(score_texts(docs, model.log_ratios, id_col, text_col)
                    .withColumn("draw", F.col("log_weight") / temperature - F.log(-F.log(draw))),
                    "importance-weights")
    k = scored.where(F.col("log_weight") >= model.threshold).count()
    cut = kth_largest(scored.select("draw"), k) if k else math.inf
    return scored.select(id_col, "log_weight", (F.col("draw") >= cut).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight and fate of every document; wanted are good ones that aren't toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_importance_model(docs, labels, F.expr(WANTED_LABELS))
    return select_by_importance(docs, model)
