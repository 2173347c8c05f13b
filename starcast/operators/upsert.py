"""Upserting delivered rating files into the ratings table.

A drop store is a folder with three append-only tables, each partitioned
by ``drop_id`` and ``attempt``:

- ``applied``     the valid lines of each drop
- ``quarantine``  the invalid lines with their reason
- ``log``         one commit record per applied drop, written last

Applying a drop writes its lines under a fresh attempt id (a letter then
hex digits, so partition discovery always reads it as text), then commits it
in the log. Readers only see committed attempts, so a run stopped between
(or within) drops leaves nothing half-applied: the restart sees the drop as
pending, writes a new attempt and commits that one. What is new is decided by
line, so a drop may arrive in parts, and lines delivered twice count once: the
result never depends on how many runs applied the drops. Nothing is ever
deleted or rewritten in place.

The current ratings: per (user_id, business_id) the latest valid drop line
by (arrived_at, drop_id, line_no) wins over every base rating; otherwise
the base rating with the largest line_no. ``compact`` writes them as a
snapshot that keeps each pair's winning order key, cut into buckets by a hash
of the pair. The next snapshot only rewrites buckets that newer drops or base
ratings touch; for all others it names the files of earlier ones.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.sources.rating_lines import classify_lines

LOG_SCHEMA = "drop_id bigint, attempt string, arrived_at timestamp, n_lines bigint, " \
             "committed_at timestamp"
APPLIED_SCHEMA = "user_id string, business_id string, stars double, arrived_at timestamp, " \
                 "line_no bigint, drop_id bigint, attempt string"
QUARANTINE_SCHEMA = "line_no bigint, line string, reason string, drop_id bigint, attempt string"

LINES_PER_FILE = 1_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed_attempts(spark: SparkSession, store: str) -> DataFrame:
    """(drop_id, attempt): every committed attempt; a drop that came in parts has several."""
    return _read(spark, f"{store}/log", LOG_SCHEMA).select("drop_id", "attempt").distinct()


def _known_lines(spark: SparkSession, store: str, drops: DataFrame) -> DataFrame:
    """(drop_id, line_no) of the committed lines, valid or not, of the drops named."""
    attempts = committed_attempts(spark, store).join(drops, "drop_id", "left_semi")
    key = ["drop_id", "attempt", "line_no"]
    lines = (_read(spark, f"{store}/applied", APPLIED_SCHEMA).select(key)
             .unionByName(_read(spark, f"{store}/quarantine", QUARANTINE_SCHEMA).select(key)))
    return lines.join(attempts, ["drop_id", "attempt"], "left_semi").drop("attempt")


def apply_drops(lines: DataFrame, store: str) -> int:
    """Apply every line that is not committed yet; returns how many drops had such lines."""
    spark = lines.sparkSession
    known = _known_lines(spark, store, lines.select("drop_id").distinct())
    attempt = "a" + uuid.uuid4().hex
    classified = (classify_lines(lines).join(known, ["drop_id", "line_no"], "left_anti")
                  .withColumn("attempt", F.lit(attempt))
                  # a drop's lines together: otherwise every task writes a file for every drop
                  .repartition("drop_id", F.floor(F.col("line_no") / LINES_PER_FILE)).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        (classified.where(F.col("reason").isNull())
         .select("user_id", "business_id", "stars", "arrived_at", "line_no", "drop_id",
                 "attempt")
         .write.mode("append").partitionBy("drop_id", "attempt").parquet(f"{store}/applied"))
        (classified.where(F.col("reason").isNotNull())
         .select("line_no", "line", "reason", "drop_id", "attempt")
         .write.mode("append").partitionBy("drop_id", "attempt")
         .parquet(f"{store}/quarantine"))
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        log = (classified.groupBy("drop_id")
               .agg(F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_lines"))
               .select("drop_id", F.lit(attempt).alias("attempt"), "arrived_at", "n_lines",
                       F.lit(now).cast(T.TimestampType()).alias("committed_at"))).persist()
        n = log.count()
        if n:
            log.write.mode("append").partitionBy("drop_id", "attempt").parquet(f"{store}/log")
        log.unpersist()
    finally:
        classified.unpersist()
    return n


def committed_lines(spark: SparkSession, store: str, attempts: DataFrame | None = None) -> DataFrame:
    """Valid lines of the committed attempts, or of those given."""
    # the attempts first: files of an attempt are there before its record
    attempts = committed_attempts(spark, store) if attempts is None else attempts
    applied = _read(spark, f"{store}/applied", APPLIED_SCHEMA)
    return applied.join(attempts, ["drop_id", "attempt"], "left_semi")


def quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    """(drop_id, line_no, line, reason), once for each invalid line."""
    attempts = committed_attempts(spark, store)
    q = _read(spark, f"{store}/quarantine", QUARANTINE_SCHEMA)
    return (q.join(attempts, ["drop_id", "attempt"], "left_semi")
            .select("drop_id", "line_no", "line", "reason").distinct())


def _keyed_base(ratings: DataFrame) -> DataFrame:
    epoch = F.lit(_dt.datetime(1970, 1, 1)).cast(T.TimestampType())
    return ratings.select("user_id", "business_id", "stars", F.lit("base").alias("source"),
                          F.struct(F.lit(0).alias("p"), epoch.alias("a"),
                                   F.lit(-1).cast("long").alias("d"),
                                   F.col("line_no").cast("long").alias("l")).alias("k"))


def _keyed_drops(drop_lines: DataFrame) -> DataFrame:
    return drop_lines.select("user_id", "business_id", "stars", F.lit("drop").alias("source"),
                             F.struct(F.lit(1).alias("p"), F.col("arrived_at").alias("a"),
                                      F.col("drop_id").cast("long").alias("d"),
                                      F.col("line_no").cast("long").alias("l")).alias("k"))


def _latest_keyed(keyed: DataFrame) -> DataFrame:
    """One row per pair with the largest key, keeping the key (merging is associative)."""
    return (keyed.groupBy("user_id", "business_id")
            .agg(F.max_by(F.struct("stars", "source", "k"), "k").alias("w"))
            .select("user_id", "business_id", "w.stars", "w.source", "w.k"))


def merge_ratings(ratings: DataFrame, drop_lines: DataFrame) -> DataFrame:
    """(user_id, business_id, stars, source): drops beat base rows, latest wins.

    One hash aggregate over both inputs; the ordering key puts every drop
    line after every base row.
    """
    return _latest_keyed(_keyed_base(ratings).unionByName(_keyed_drops(drop_lines))) \
        .drop("k")


SNAPSHOT_DROPS = "drop_id bigint, drop_attempt string, version bigint, attempt string"
SNAPSHOT_BUCKETS = "bucket int, folder string, version bigint, attempt string"
SNAPSHOT_COMMITS = "version bigint, attempt string, buckets int, base_line bigint, committed_at timestamp"
SNAPSHOT_ROWS = ("user_id string, business_id string, stars double, source string, "
                 "k struct<p:int,a:timestamp,d:bigint,l:bigint>")
ROWS_PER_BUCKET = 2_000_000


@dataclass
class Snapshot:
    """The latest committed snapshot of a store."""

    store: str
    version: int
    buckets: int
    base_line: int                # largest line_no of the base ratings it holds
    folders: dict[int, str]       # of each bucket that has rows
    drops: DataFrame              # drop_id, attempt it holds

    def rows(self, spark: SparkSession, buckets: set[int]) -> DataFrame:
        paths = [f"{self.store}/snapshots/{self.folders[b]}" for b in sorted(buckets & set(self.folders))]
        return spark.read.schema(SNAPSHOT_ROWS).parquet(*paths) if paths else spark.createDataFrame([], SNAPSHOT_ROWS)


def _snapshot(spark: SparkSession, store: str) -> Snapshot | None:
    last = (_read(spark, f"{store}/snapshot_commits", SNAPSHOT_COMMITS)
            .orderBy(F.desc("version"), "attempt").first())
    if last is None:
        return None
    pick = (F.col("version") == last["version"]) & (F.col("attempt") == last["attempt"])
    listed = _read(spark, f"{store}/snapshot_buckets", SNAPSHOT_BUCKETS).where(pick).collect()
    drops = _read(spark, f"{store}/snapshot_drops", SNAPSHOT_DROPS).where(pick) \
        .select("drop_id", F.col("drop_attempt").alias("attempt"))
    return Snapshot(store, last["version"], last["buckets"], last["base_line"],
                    {r["bucket"]: r["folder"] for r in listed}, drops)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id", "business_id"), F.lit(buckets)).cast("int")


def _pending(ratings: DataFrame, store: str, snap: Snapshot | None, attempts: DataFrame | None = None) -> DataFrame:
    """What the snapshot doesn't hold yet: later base ratings and newer drop lines."""
    lines = committed_lines(ratings.sparkSession, store, attempts)
    if snap is not None:
        ratings = ratings.where(F.col("line_no") > snap.base_line)
        lines = lines.join(snap.drops, ["drop_id", "attempt"], "left_anti")
    return _keyed_base(ratings).unionByName(_keyed_drops(lines))


def _merged_with_keys(pending: DataFrame, snap: Snapshot | None) -> tuple[set[int], DataFrame]:
    """The buckets that ``pending`` touches, and their merged rows."""
    if snap is None:
        return set(), _latest_keyed(pending)
    touched = {r["b"] for r in pending.select(_bucket(snap.buckets).alias("b")).distinct().collect()}
    return touched, _latest_keyed(pending.unionByName(snap.rows(pending.sparkSession, touched)))


def current_ratings(ratings: DataFrame, store: str) -> DataFrame:
    """The upserted ratings: the latest snapshot merged with what came after it.

    That is every drop line committed since, and every base rating whose line_no lies beyond
    those already held, so ratings added to the base table later count as well.
    """
    spark = ratings.sparkSession
    snap = _snapshot(spark, store)
    touched, merged = _merged_with_keys(_pending(ratings, store, snap), snap)
    if snap is not None:
        merged = merged.unionByName(snap.rows(spark, set(snap.folders) - touched))
    return merged.drop("k")


def compact(ratings: DataFrame, store: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Write the merged ratings as the next snapshot and return it.

    The drop attempts to include are listed first and only those are merged; a drop
    committed meanwhile is left to the next snapshot. Rows and lists are written under a
    fresh attempt and become visible with the commit record, written last. The first
    snapshot fixes the number of buckets, about one for ``rows_per_bucket`` rows.
    """
    spark = ratings.sparkSession
    snap = _snapshot(spark, store)
    version, attempt = (0 if snap is None else snap.version + 1), "a" + uuid.uuid4().hex

    def add(rows: DataFrame, table: str) -> None:
        (rows.withColumn("version", F.lit(version).cast("long")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("version", "attempt").parquet(f"{store}/{table}"))

    add(committed_attempts(spark, store).select("drop_id", F.col("attempt").alias("drop_attempt")), "snapshot_drops")
    listed = _read(spark, f"{store}/snapshot_drops", SNAPSHOT_DROPS) \
        .where((F.col("version") == version) & (F.col("attempt") == attempt)) \
        .select("drop_id", F.col("drop_attempt").alias("attempt"))
    pending = _pending(ratings, store, snap, listed)
    buckets = -(-pending.count() // rows_per_bucket) or 1 if snap is None else snap.buckets
    last_line = ratings.agg(F.max("line_no")).first()[0]
    base_line = max(-1 if snap is None else snap.base_line, -1 if last_line is None else last_line)
    _, merged = _merged_with_keys(pending, snap)
    (merged.withColumn("bucket", _bucket(buckets)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{store}/snapshots/{attempt}"))
    written = spark.read.schema(SNAPSHOT_ROWS + ", bucket int").parquet(f"{store}/snapshots/{attempt}")
    folders = ({} if snap is None else snap.folders) | {
        r["bucket"]: f"{attempt}/bucket={r['bucket']}" for r in written.select("bucket").distinct().collect()}
    add(spark.createDataFrame(sorted(folders.items()), "bucket int, folder string"), "snapshot_buckets")
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version, attempt, buckets, base_line, now)], SNAPSHOT_COMMITS) \
        .write.mode("append").parquet(f"{store}/snapshot_commits")
    return Snapshot(store, version, buckets, base_line, folders, listed).rows(spark, set(folders)).drop("k")
