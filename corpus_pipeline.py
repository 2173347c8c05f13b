"""From raw documents to token ids in five stages.

Each stage takes what the one before kept and returns the columns of documents; the
last returns token ids. ``run`` stores every stage's result in the shared folder, so
a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.benchmark_leaks import find_leaks
from starcast.llm.byte_tokens import TOKENIZER_FILE, encode_texts, tokenizer_path
from starcast.llm.components import stored
from starcast.llm.fingerprint_dedup import near_duplicate_texts
from starcast.llm.line_templates import drop_recurring_lines
from starcast.llm.quality_selection import WANTED_LABELS, fit_importance_model, select_by_importance


def _only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose doc_id is (or, with left_anti, isn't) among ``ids``."""
    named = ids.select(F.col("doc_id").alias("named"))
    return docs.join(named, F.col("doc_id").eqNullSafe(F.col("named")), how)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the importance model accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_importance_model(docs, labels, F.expr(WANTED_LABELS))
    return _only(docs, select_by_importance(docs, model).where("kept"))


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without lines that recur across the corpus."""
    cut = drop_recurring_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    groups = near_duplicate_texts(docs)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _only(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "left_anti")


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    tokenizer = tokenizer_path(TOKENIZER_FILE)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_texts(texts, tokenizer, also=(F.xxhash64("text").alias("text_hash"),), decoded_col="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        (F.xxhash64("decoded") == F.col("text_hash")).alias("decodes_exactly"))


STAGES = [
    ("keep good documents", keep_good_documents),
    ("cut boilerplate lines", cut_boilerplate_lines),
    ("keep one of each near-duplicate group", keep_one_of_each_group),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode for training", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
