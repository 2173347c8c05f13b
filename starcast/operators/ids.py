"""Distinct ids, the id universe and dense integer codes.

Dense codes are numbered in ascending code-point order of the id without a
global single-partition window: ids are range-partitioned and sorted, each
row takes its position inside its partition, and a small table of
per-partition counts (one row per partition, not per id) supplies the
offsets. The codes therefore do not depend on how the input was
partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.session import materialize

ENTITIES = {"user": "user_id", "business": "business_id"}


def distinct_ids(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """(source, entity, id, n_rows) for the users and businesses of both tables."""
    parts = []
    for source, df in (("ratings", ratings), ("pairs", pairs)):
        for entity, col in ENTITIES.items():
            parts.append(df.groupBy(F.col(col).alias("id"))
                         .agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(source).alias("source"), F.lit(entity).alias("entity"),
                                 "id", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_ids(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """(entity, id, in_ratings, in_pairs, n_ratings, n_pairs): every id of either table.

    Each source is pre-aggregated per id before the union, so the final
    aggregate only merges one row per (source, id).
    """
    counted = distinct_ids(ratings, pairs)
    return (counted.groupBy("entity", "id").agg(
        F.coalesce(F.sum(F.when(F.col("source") == "ratings", F.col("n_rows"))), F.lit(0))
        .cast("long").alias("n_ratings"),
        F.coalesce(F.sum(F.when(F.col("source") == "pairs", F.col("n_rows"))), F.lit(0))
        .cast("long").alias("n_pairs"))
        .withColumn("in_ratings", F.col("n_ratings") > 0)
        .withColumn("in_pairs", F.col("n_pairs") > 0))


def id_universe(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    return entity_ids(ratings, pairs).select("entity", "id", "in_ratings", "in_pairs")


def dense_codes(keys: DataFrame, group: str, value: str, code: str = "code",
                num_partitions: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Number the distinct ``value`` of each ``group`` from 0 in ascending order.

    ``keys`` must already be distinct on (group, value); ``carry`` columns ride
    along unchanged. The range-partitioned, sorted copy is checkpointed so
    that sampled range boundaries and row positions are computed once.
    """
    spark = keys.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (keys.repartitionByRange(n, group, value)
              .sortWithinPartitions(group, value)
              .select(group, value, *carry, F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_pos")))
    ranged = materialize(ranged)
    # One row per (partition, group): bounded by the partition count.
    stats = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_pid", group, "_offset", "_first")),
                        ["_pid", group])
            .select(group, value, *carry, (F.col("_offset") + F.col("_pos") - F.col("_first"))
                    .cast("long").alias(code)))


def encode_ids(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """(entity, id, code): dense codes over the ids of ratings and pairs."""
    ids = None
    for entity, col in ENTITIES.items():
        part = (ratings.select(F.col(col).alias("id"))
                .unionByName(pairs.select(F.col(col).alias("id")))
                .distinct().select(F.lit(entity).alias("entity"), "id"))
        ids = part if ids is None else ids.unionByName(part)
    return dense_codes(ids, "entity", "id")


def attach_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``uid`` and ``bid`` to rows holding user_id and business_id.

    Left joins: an id missing from ``codes`` gets a null code.
    """
    users = codes.where(F.col("entity") == "user").select(
        F.col("id").alias("user_id"), F.col("code").alias("uid"))
    businesses = codes.where(F.col("entity") == "business").select(
        F.col("id").alias("business_id"), F.col("code").alias("bid"))
    return rows.join(users, "user_id", "left").join(businesses, "business_id", "left")


def decode_ids(coded: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace ``uid``/``bid`` with the ids they encode (equi-joins on the code)."""
    users = codes.where(F.col("entity") == "user").select(
        F.col("code").alias("uid"), F.col("id").alias("user_id"))
    businesses = codes.where(F.col("entity") == "business").select(
        F.col("code").alias("bid"), F.col("id").alias("business_id"))
    return (coded.join(users, "uid", "left").join(businesses, "bid", "left")
            .drop("uid", "bid"))
