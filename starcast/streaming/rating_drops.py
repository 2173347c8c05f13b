"""Streaming upsert of delivered rating files.

Delivered files land in a folder as Parquet rows (drop_id, arrived_at,
line_no, line), one file per delivery. The file source picks them up in
arrival (modification-time) order; a file that arrives after files with
larger drop ids simply comes later. A micro-batch takes all waiting files,
up to ``FILES_PER_TRIGGER``, as each one has to look up what is committed
already. It goes through ``apply_drops``, the same commit protocol as the
batch ingest job, so a micro-batch replayed after a restart from the
checkpoint is skipped or re-applied to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.upsert import apply_drops, compact
from starcast.sources.schemas import RATING_DROPS

FILES_PER_TRIGGER = 1000


def start_rating_drops_stream(spark: SparkSession, landing_dir: str, store: str,
                              checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER,
                              available_now: bool = True):
    """Start the stream; with ``available_now`` it stops once the folder is drained."""
    stream = (spark.readStream.schema(RATING_DROPS)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        apply_drops(batch, store)

    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_rating_drops_stream(spark: SparkSession, landing_dir: str, ratings: DataFrame,
                            store: str, checkpoint: str) -> DataFrame:
    """Drain the landing folder and return the upserted ratings, written as the next snapshot."""
    query = start_rating_drops_stream(spark, landing_dir, store, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return compact(ratings, store)
