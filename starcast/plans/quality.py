"""Input checks that run before the feature build.

``load_side_tables`` reads the six side tables with their declared schemas
(maps stay maps; a record of the wrong type fails the run) and reports row
and id counts. ``validate_inputs_job`` counts rule violations per table;
counts never fail the build, only malformed records do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.schemas import SIDE_TABLES, TABLES
from starcast.sources.tables import Tables, as_tables

LOAD_SIDE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {first}) AS n_ids, "
    f"count(*) FILTER (WHERE {first} IS NULL) AS n_null_first FROM {name}"
    for name, first in ((n, TABLES[n].fieldNames()[0]) for n in SIDE_TABLES))


def load_side_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    t = Tables(spark, base_dir, fmt)
    out = None
    for name in SIDE_TABLES:
        df = getattr(t, name)
        first = df.columns[0]
        part = df.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct(first).alias("n_ids"),
                      F.count(F.when(F.col(first).isNull(), F.lit(1))).alias("n_null_first")) \
            .select(F.lit(name).alias("table_name"), "n_rows", "n_ids", "n_null_first")
        out = part if out is None else out.unionByName(part)
    return out


def valid_since(c: Column) -> Column:
    """member_since is digits-dash-digits-dash-digits and a real calendar date."""
    return c.rlike(r"^[0-9]+-[0-9]+-[0-9]+$") & F.try_to_date(c, "y-M-d").isNotNull()


def _count(name: str, rule: str, df: DataFrame, cond: Column | None = None) -> DataFrame:
    n = F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))
    return df.agg(n.cast("long").alias("n")).select(F.lit(name).alias("table_name"),
                                                     F.lit(rule).alias("rule"), "n")


def _repeated_ids(name: str, df: DataFrame, key: str) -> DataFrame:
    per_id = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return _count(name, "repeated_id", per_id, F.col("c") > 1)


def _orphans(name: str, df: DataFrame, business_ids: DataFrame,
             user_ids: DataFrame | None) -> DataFrame:
    keys = ["business_id"] + (["user_id"] if user_ids is not None else [])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    j = per_key.join(business_ids.withColumn("_b", F.lit(True)), "business_id", "left")
    orphan = F.col("_b").isNull()
    if user_ids is not None:
        j = j.join(user_ids.withColumn("_u", F.lit(True)), "user_id", "left")
        orphan = orphan | F.col("_u").isNull()
    return j.agg(F.coalesce(F.sum(F.when(orphan, F.col("c"))), F.lit(0)).cast("long")
                 .alias("n")).select(F.lit(name).alias("table_name"),
                                     F.lit("orphan").alias("rule"), "n")


def validate_inputs(businesses: DataFrame, users: DataFrame, checkins: DataFrame,
                    reviews: DataFrame, tips: DataFrame, photos: DataFrame) -> DataFrame:
    business_ids = businesses.select("business_id").distinct()
    user_ids = users.select("user_id").distinct()
    votes_null = F.col("useful").isNull() | F.col("funny").isNull() | F.col("cool").isNull()
    repeated_rows = (reviews.agg((F.count(F.lit(1)) - F.count_distinct("review_id"))
                                 .cast("long").alias("n"))
                     .select(F.lit("reviews").alias("table_name"),
                             F.lit("repeated_row").alias("rule"), "n"))
    parts = [
        _repeated_ids("businesses", businesses, "business_id"),
        _repeated_ids("users", users, "user_id"),
        _repeated_ids("checkins", checkins, "business_id"),
        _count("users", "bad_since", users, ~F.coalesce(valid_since(F.col("member_since")),
                                                        F.lit(False))),
        repeated_rows,
        _count("reviews", "null_votes", reviews, votes_null),
        _orphans("reviews", reviews, business_ids, user_ids),
        _orphans("tips", tips, business_ids, user_ids),
        _orphans("photos", photos, business_ids, None),
        _orphans("checkins", checkins, business_ids, None),
        _count("businesses", "null_categories", businesses, F.col("categories").isNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_inputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return validate_inputs(t.businesses, t.users, t.checkins, t.reviews, t.tips, t.photos)


VALIDATE_INPUTS_JOB_SQL = """
SELECT 'businesses' AS table_name, 'repeated_id' AS rule, count(*) AS n FROM (
  SELECT business_id FROM businesses GROUP BY business_id HAVING count(*) > 1)
UNION ALL SELECT 'users', 'repeated_id', count(*) FROM (
  SELECT user_id FROM users GROUP BY user_id HAVING count(*) > 1)
UNION ALL SELECT 'checkins', 'repeated_id', count(*) FROM (
  SELECT business_id FROM checkins GROUP BY business_id HAVING count(*) > 1)
UNION ALL SELECT 'users', 'bad_since', count(*) FILTER (WHERE member_since IS NULL
  OR NOT regexp_full_match(member_since, '[0-9]+-[0-9]+-[0-9]+')
  OR try_strptime(member_since, '%Y-%m-%d') IS NULL) FROM users
UNION ALL SELECT 'reviews', 'repeated_row', count(*) - count(DISTINCT review_id) FROM reviews
UNION ALL SELECT 'reviews', 'null_votes',
  count(*) FILTER (WHERE useful IS NULL OR funny IS NULL OR cool IS NULL) FROM reviews
UNION ALL SELECT 'reviews', 'orphan', count(*) FILTER (
  WHERE business_id NOT IN (SELECT business_id FROM businesses)
     OR user_id NOT IN (SELECT user_id FROM users)) FROM reviews
UNION ALL SELECT 'tips', 'orphan', count(*) FILTER (
  WHERE business_id NOT IN (SELECT business_id FROM businesses)
     OR user_id NOT IN (SELECT user_id FROM users)) FROM tips
UNION ALL SELECT 'photos', 'orphan', count(*) FILTER (
  WHERE business_id NOT IN (SELECT business_id FROM businesses)) FROM photos
UNION ALL SELECT 'checkins', 'orphan', count(*) FILTER (
  WHERE business_id NOT IN (SELECT business_id FROM businesses)) FROM checkins
UNION ALL SELECT 'businesses', 'null_categories',
  count(*) FILTER (WHERE categories IS NULL) FROM businesses
"""
