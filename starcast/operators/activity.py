"""Activity counts and review-vote aggregates per user and per business.

All are hash aggregates with partial (map-side) aggregation; a hot
business contributes one partial row per input partition to the shuffle.
Ids are kept whether or not they have a profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOTES = ["useful", "funny", "cool"]


def tips_per_business(tips: DataFrame) -> DataFrame:
    """b_tip: tips rows naming each business; exact repeats count each time."""
    return tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("b_tip"))


def tips_per_user(tips: DataFrame) -> DataFrame:
    """u_tip: tips rows naming each user; exact repeats count each time."""
    return tips.groupBy("user_id").agg(F.count(F.lit(1)).alias("u_tip"))


def photos_per_business(photos: DataFrame) -> DataFrame:
    """b_photo: distinct photo ids per business (a redelivered photo counts once)."""
    return photos.groupBy("business_id").agg(F.count_distinct("photo_id").alias("b_photo"))


def distinct_reviews(reviews: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per review_id (redelivered copies are identical rows).

    Deduplicating the projected rows is a hash aggregate with map-side
    combine; its shuffle is keyed by the whole row, so a hot business is
    spread over all partitions, and the per-entity aggregates that follow
    only shuffle partial sums.
    """
    cols = cols or ["review_id", "user_id", "business_id", *VOTES]
    return reviews.select(*cols).distinct()


def review_votes(reviews_once: DataFrame, key: str, prefix: str) -> DataFrame:
    """Sum and mean of each vote per ``key`` over distinct reviews.

    ``<prefix>_<v>_sum`` sums non-null values (0 if none); ``<prefix>_<v>_avg``
    divides by the number of reviews with a non-null value (null if none).
    ``n_reviews`` is the number of distinct reviews.
    """
    aggs = [F.count(F.lit(1)).alias("n_reviews")]
    for v in VOTES:
        aggs.append(F.coalesce(F.sum(v), F.lit(0).cast("long")).alias(f"{prefix}_{v}_sum"))
        aggs.append(F.avg(v).alias(f"{prefix}_{v}_avg"))
    return reviews_once.groupBy(key).agg(*aggs)


def review_votes_by_business(reviews: DataFrame) -> DataFrame:
    return review_votes(distinct_reviews(reviews), "business_id", "b")


def review_votes_by_user(reviews: DataFrame) -> DataFrame:
    return review_votes(distinct_reviews(reviews), "user_id", "u")
