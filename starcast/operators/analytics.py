"""Descriptive reports over ratings, reviews, categories and check-ins.

Each report is one or two grouped aggregates. Approximate reports use
Spark's mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-
Khanna summaries for quantiles), whose partial states are combined after
the shuffle instead of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.columns import category_tokens
from starcast.operators.activity import distinct_reviews
from starcast.operators.latest import latest_by_key


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (ratings.groupBy("business_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_star_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    once = distinct_reviews(reviews, ["review_id", "business_id", "stars"])
    q = F.percentile_approx("stars", [0.5, 0.9], accuracy)
    return (once.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("business_id", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90")))


def approx_user_activity_quantiles(ratings: DataFrame,
                                   quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """(q, value, n_users): the number of ratings that a share q of all users doesn't exceed.

    Users are counted per number of ratings. There are few such numbers (their sum is at most
    the number of ratings), so accumulating them is cheap and the values are exact.
    """
    levels = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
              .groupBy("c").agg(F.count(F.lit(1)).alias("users")))
    upto = Window.orderBy("c").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(F.lit(1))
    ranked = levels.select("c", F.sum("users").over(upto).alias("rank"), F.sum("users").over(every).alias("n_users"))
    return (ranked.withColumn("q", F.explode(F.lit([float(q) for q in quantiles])))
            .where(F.col("rank") >= F.col("q") * F.col("n_users"))
            .groupBy("q").agg(F.min("c").alias("value"), F.first("n_users").alias("n_users")))


def rating_distribution_by_business(ratings: DataFrame) -> DataFrame:
    star_counts = [F.count(F.when(F.col("stars") == float(s), F.lit(1))).alias(f"s{s}")
                   for s in range(1, 6)]
    return (ratings.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n"), *star_counts, F.avg("stars").alias("mean_stars"))
            .select("business_id", "n", "s1", "s2", "s3", "s4", "s5", "mean_stars"))


def business_categories(businesses: DataFrame) -> DataFrame:
    """(business_id, category): distinct tokens of each business's latest record."""
    latest = latest_by_key(businesses.select("business_id", "categories", "line_no"),
                           ["business_id"])
    return latest.select("business_id", F.explode(F.array_distinct(
        category_tokens("categories"))).alias("category"))


def _ratings_per_business(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                              F.sum("stars").alias("_sum"))


def category_rating_summary(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Ratings are reduced to one row per business before meeting the categories."""
    joined = business_categories(businesses).join(_ratings_per_business(ratings),
                                                  "business_id", "left")
    n = F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("long")
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_businesses"), n.alias("n_ratings"),
                 (F.sum("_sum") / F.sum("n_ratings")).alias("mean_stars")))


def top_businesses_per_category(ratings: DataFrame, businesses: DataFrame,
                                k: int = 10) -> DataFrame:
    """Top ``k`` businesses by rating count per category.

    The rank filter lets Spark insert a partial per-partition group limit
    before the shuffle, so at most ``k`` rows per category and partition
    move even for a category holding most businesses.
    """
    joined = business_categories(businesses).join(
        _ratings_per_business(ratings).select("business_id", "n_ratings"), "business_id")
    w = Window.partitionBy("category").orderBy(F.col("n_ratings").desc(), "business_id")
    return (joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "business_id", "n_ratings"))


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("stars").alias("n_values"),
                 F.min_by("stars", "line_no").alias("first_stars"),
                 F.max_by("stars", "line_no").alias("last_stars"))
            .where(F.col("n_rows") >= 2))


def checkin_slot_totals(checkins: DataFrame) -> DataFrame:
    latest = latest_by_key(checkins.select("business_id", "time", "line_no"), ["business_id"])
    slots = latest.select("business_id", F.explode("time").alias("slot", "value"))
    return (slots.groupBy("slot")
            .agg(F.sum("value").cast("long").alias("total"),
                 F.count_distinct("business_id").alias("n_businesses")))


def held_out_overlap(pairs: DataFrame, ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pairs rows whose (user, business) also occurs in ratings or reviews."""
    rated = ratings.select("user_id", "business_id").distinct().withColumn("in_ratings",
                                                                          F.lit(True))
    reviewed = (reviews.groupBy("user_id", "business_id")
                .agg(F.count_distinct("review_id").alias("n_reviews")))
    j = (pairs.select("line_no", "user_id", "business_id")
         .join(rated, ["user_id", "business_id"], "left")
         .join(reviewed, ["user_id", "business_id"], "left"))
    return (j.where(F.col("in_ratings").isNotNull() | F.col("n_reviews").isNotNull())
            .select("line_no", F.coalesce("in_ratings", F.lit(False)).alias("in_ratings"),
                    F.col("n_reviews").isNotNull().alias("in_reviews"),
                    F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews")))
