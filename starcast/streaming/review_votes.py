"""Review-vote totals per business, kept current from a stream of reviews.

Reviews land as Parquet files in ``loaded_at`` order. The stream drops
redelivered reviews with streaming deduplication on ``review_id`` (kept in
the state store for good, since a copy may arrive in any later batch),
keeps running counts and sums per business in a stateful aggregation and
emits, per micro-batch, the totals of the businesses that changed (update
mode). Each batch's changes are appended to the stored vote table under
its batch id; the current table is the latest change per business. A
batch replayed after a restart writes the same totals again, so the
current table is unaffected. State lives with the checkpoint; on a large
cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.activity import VOTES
from starcast.operators.upsert import path_exists
from starcast.sources.schemas import REVIEWS

CHANGES_SCHEMA = ("business_id string, n_reviews bigint, useful_sum bigint, useful_n bigint, "
                  "funny_sum bigint, funny_n bigint, cool_sum bigint, cool_n bigint, "
                  "batch_id bigint")


def start_review_votes_stream(spark: SparkSession, landing_dir: str, store: str,
                              checkpoint: str, files_per_trigger: int = 1,
                              available_now: bool = True):
    stream = (spark.readStream.schema(REVIEWS)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))
    aggs = [F.count(F.lit(1)).alias("n_reviews")]
    for v in VOTES:
        aggs += [F.sum(v).alias(f"{v}_sum"), F.count(v).alias(f"{v}_n")]
    totals = (stream.select("review_id", "business_id", *VOTES)
              .dropDuplicates(["review_id"])
              .groupBy("business_id").agg(*aggs))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(f"{store}/changes"))

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_votes(spark: SparkSession, store: str) -> DataFrame:
    """The stored vote table: latest totals per business, with sums and means."""
    path = f"{store}/changes"
    if path_exists(spark, path):
        changes = spark.read.schema(CHANGES_SCHEMA).parquet(path)
    else:
        changes = spark.createDataFrame([], CHANGES_SCHEMA)
    cols = ["n_reviews"] + [f"{v}_{s}" for v in VOTES for s in ("sum", "n")]
    latest = (changes.groupBy("business_id")
              .agg(F.max_by(F.struct(*cols), "batch_id").alias("t"))
              .select("business_id", "t.*"))
    out = [F.col("business_id"), F.col("n_reviews")]
    for v in VOTES:
        out += [F.coalesce(F.col(f"{v}_sum"), F.lit(0)).cast("long").alias(f"b_{v}_sum"),
                F.when(F.col(f"{v}_n") > 0, F.col(f"{v}_sum") / F.col(f"{v}_n"))
                .cast("double").alias(f"b_{v}_avg")]
    return latest.select(*out)


def run_review_votes_stream(spark: SparkSession, landing_dir: str, store: str,
                            checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    query = start_review_votes_stream(spark, landing_dir, store, checkpoint, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_votes(spark, store)
