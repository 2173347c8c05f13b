"""Daily review counts per business with a lateness allowance.

A review is judged in ``loaded_at`` order: its watermark is the largest
``date`` among reviews loaded strictly earlier, minus the allowance
(72 hours by default); it is late when its ``date`` falls before that
watermark. Counts per (business_id, day) keep late rows out of ``n`` and
report them in ``n_late``. Redelivered reviews (same review_id) count once.

``daily_review_counts`` computes this exactly for a whole table. The
watermark belongs to a moment of loading: the largest date per distinct
``loaded_at`` is accumulated over these moments (``operators.running``) and
joined back to the reviews.

``start_exact_daily_counts_stream`` runs the same definition as a stream of
review files: the largest date seen so far is the only state carried
between micro-batches, counts are appended per batch under a commit
protocol, and a day is closed (its ``n`` emitted) once the watermark passes
its end.

``daily_review_counts_stream`` is Spark's built-in form: the event-time
watermark advances per micro-batch rather than per row, a one-day tumbling
window is emitted in append mode once the watermark passes its end, and the
rows dropped as too late are counted in the query progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.running import totals_before
from starcast.operators.upsert import path_exists
from starcast.sources.schemas import REVIEWS
from starcast.sources.tables import as_tables


def late_flags(reviews: DataFrame, allowance_hours: float = 72.0, prior_max=None) -> DataFrame:
    """Distinct reviews with ``watermark`` and ``late``.

    ``prior_max`` is the largest date of reviews loaded before all of these
    (the state a stream carries from earlier micro-batches), or None.
    """
    # Redelivered reviews are identical rows: keep one of each.
    once = reviews.select("review_id", "business_id", "date", "loaded_at").distinct()
    loads = once.groupBy("loaded_at").agg(F.max("date").alias("latest"))
    before = totals_before(loads, [], ["loaded_at"], {"earlier": ("max", "latest")})
    allowance = F.expr(f"INTERVAL {int(round(allowance_hours * 3600))} SECONDS")
    prior = F.lit(prior_max).cast("timestamp_ntz")
    return (once.join(before.select("loaded_at", (F.greatest(prior, "earlier") - allowance).alias("watermark")),
                      "loaded_at")
            .withColumn("late", F.coalesce(F.col("date") < F.col("watermark"), F.lit(False))))


def daily_review_counts(reviews: DataFrame, allowance_hours: float = 72.0) -> DataFrame:
    flagged = late_flags(reviews, allowance_hours)
    return (flagged.groupBy("business_id", F.to_date("date").alias("day"))
            .agg(F.count(F.when(~F.col("late"), F.lit(1))).alias("n"),
                 F.count(F.when(F.col("late"), F.lit(1))).alias("n_late")))


def daily_review_counts_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_review_counts(as_tables(spark, base_dir).reviews)


DAILY_REVIEW_COUNTS_WATERMARKED_SQL = """
WITH once AS (
  SELECT review_id, any_value(business_id) AS business_id, any_value(date) AS date,
         any_value(loaded_at) AS loaded_at
  FROM reviews GROUP BY review_id),
per_load AS (SELECT loaded_at, max(date) AS md FROM once GROUP BY loaded_at),
wm AS (
  SELECT loaded_at, max(md) OVER (ORDER BY loaded_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 72 HOUR AS wm
  FROM per_load),
j AS (SELECT o.*, coalesce(o.date < w.wm, false) AS late FROM once o JOIN wm w USING (loaded_at))
SELECT business_id, CAST(date AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS n, count(*) FILTER (WHERE late) AS n_late
FROM j GROUP BY business_id, CAST(date AS DATE)
"""


def daily_review_counts_stream(spark: SparkSession, landing_dir: str, checkpoint: str,
                               query_name: str, allowance_hours: int = 72,
                               files_per_trigger: int = 1):
    """Start the streaming count over review files landing in ``landing_dir``.

    Output goes to an in-memory table named ``query_name`` in append mode:
    a (business_id, day) row is emitted once the watermark passes the end of
    its day. Rows dropped as too late are reported by Spark in
    ``lastProgress['stateOperators'][0]['numRowsDroppedByWatermark']``.
    """
    stream = (spark.readStream.schema(REVIEWS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    # Spark's watermark needs a timestamp with a zone; days are then read back in the same zone.
    counts = (stream.withColumn("date", F.col("date").cast("timestamp")).withWatermark("date", f"{allowance_hours} hours")
              .dropDuplicatesWithinWatermark(["review_id"])
              .groupBy("business_id", F.window("date", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select("business_id", F.to_date(F.col("w.start")).alias("day"), "n"))
    return (counts.writeStream.outputMode("append").format("memory").queryName(query_name)
            .option("checkpointLocation", checkpoint).start())


_COMMITS = "batch_id bigint, attempt string, max_date timestamp_ntz"


def _committed(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/commits"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _COMMITS)
    return spark.read.schema(_COMMITS).parquet(path)


def _summed(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("business_id", "day")
            .agg(F.sum("n").cast("long").alias("n"), F.sum("n_late").cast("long").alias("n_late")))


def _of_committed(spark: SparkSession, store: str, table: str, commits: DataFrame) -> DataFrame:
    return spark.read.parquet(f"{store}/{table}").join(commits.select("batch_id", "attempt"),
                                                       ["batch_id", "attempt"], "left_semi")


def exact_counts(spark: SparkSession, store: str) -> DataFrame:
    """(business_id, day, n, n_late) summed over the committed micro-batches."""
    return _summed(_of_committed(spark, store, "counts", _committed(spark, store)))


def closed_days(spark: SparkSession, store: str) -> DataFrame:
    """(business_id, day, n) of the days that the watermark has passed, each once and final."""
    return _of_committed(spark, store, "closed", _committed(spark, store)).select("business_id", "day", "n")


def start_exact_daily_counts_stream(spark: SparkSession, landing_dir: str, store: str,
                                    checkpoint: str, allowance_hours: float = 72.0,
                                    files_per_trigger: int = 1, available_now: bool = True):
    """Daily counts with the per-row watermark, as a stream of review files.

    Each landing file must cover a ``loaded_at`` range after those of the
    files before it (files arrive in load order). The only state carried
    between micro-batches is the largest ``date`` seen so far, kept in the
    commit records; inside a batch the per-row watermark is the same
    partitioned prefix maximum as in ``late_flags``. Review ids counted by
    committed batches are kept (``seen``), so a review delivered again in a
    later file counts once. Each batch appends its
    per-(business, day) counts under a fresh attempt id and then commits; a
    replayed batch that already committed is skipped. Days whose end the
    watermark has passed are written with their final ``n`` under the same
    attempt (later rows for them are all late and only raise ``n_late``), so
    a stop at any point neither loses nor repeats a closed day.
    """
    stream = (spark.readStream.schema(REVIEWS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    allowance = F.expr(f"INTERVAL {int(round(allowance_hours * 3600))} SECONDS")

    def batch(df: DataFrame, batch_id: int) -> None:
        import uuid as _uuid
        commits = _committed(spark, store)
        if commits.where(F.col("batch_id") == batch_id).count():
            return
        prior = commits.where(F.col("batch_id") < batch_id).agg(F.max("max_date")).first()[0]
        df = df.select("review_id", "business_id", "date", "loaded_at")
        if path_exists(spark, f"{store}/seen"):
            df = df.join(_of_committed(spark, store, "seen", commits).select("review_id"), "review_id", "left_anti")
        attempt = "a" + _uuid.uuid4().hex

        def write(rows: DataFrame, table: str) -> None:
            (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
             .write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{store}/{table}"))

        df = df.persist()
        batch_max = df.agg(F.max("date")).first()[0]
        write(df.select("review_id").distinct(), "seen")
        write(late_flags(df, allowance_hours, prior_max=prior).groupBy("business_id", F.to_date("date").alias("day"))
              .agg(F.count(F.when(~F.col("late"), F.lit(1))).alias("n"),
                   F.count(F.when(F.col("late"), F.lit(1))).alias("n_late")), "counts")
        df.unpersist()
        new_max = max([d for d in (prior, batch_max) if d is not None], default=None)
        done = spark.createDataFrame([(batch_id, attempt, new_max)], _COMMITS)
        before = F.lit(prior).cast("timestamp_ntz") - allowance
        now = F.lit(new_max).cast("timestamp_ntz") - allowance
        day_end = F.date_add("day", 1).cast("timestamp_ntz")
        counted = _summed(_of_committed(spark, store, "counts", commits.unionByName(done)))
        write(counted.where((day_end <= now) & (F.lit(prior).isNull() | (day_end > before)))
              .select("business_id", "day", "n"), "closed")
        done.write.mode("append").parquet(f"{store}/commits")

    writer = (stream.writeStream.foreachBatch(batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_exact_daily_counts_stream(spark: SparkSession, landing_dir: str, store: str,
                                  checkpoint: str, allowance_hours: float = 72.0,
                                  files_per_trigger: int = 1) -> DataFrame:
    query = start_exact_daily_counts_stream(spark, landing_dir, store, checkpoint,
                                            allowance_hours, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return exact_counts(spark, store)
