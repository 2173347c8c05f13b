"""Per-record projections of the profile and check-in tables.

``*_record`` functions keep every input row (repeated records included)
and are keyed by ``line_no``; ``business_profile`` and ``user_profile``
project the latest record of each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import (TENURE_ANCHOR, map_entry_count, map_value_avg,
                                        map_value_sum, tenure_days, token_count)
from starcast.operators.latest import latest_by_key

# Profile fields read as c1..c11. compliment_cute is read twice (c4 = c5),
# as the rating model was specified; compliment_list is not used.
COMPLIMENT_FEATURES = ["compliment_hot", "compliment_more", "compliment_profile",
                       "compliment_cute", "compliment_cute", "compliment_note",
                       "compliment_plain", "compliment_cool", "compliment_funny",
                       "compliment_writer", "compliment_photos"]

BUSINESS_PROFILE_COLUMNS = ["b_star", "b_rate_num", "b_categories", "b_time"]
USER_PROFILE_COLUMNS = ["u_star", "u_rate_num", "u_since", "u_useful", "u_friend", "u_funny",
                        "u_cool", "u_fans", "u_elite"] + [f"c{i}" for i in range(1, 12)]


def hours_entry_count(businesses: DataFrame) -> DataFrame:
    return businesses.select("line_no", "business_id", map_entry_count("hours").alias("b_time"))


def token_counts(users: DataFrame) -> DataFrame:
    return users.select("line_no", "user_id", token_count("friends").alias("u_friend"),
                        token_count("elite").alias("u_elite"))


def checkin_stats(checkins: DataFrame) -> DataFrame:
    return checkins.select("line_no", "business_id",
                           map_value_sum("time").alias("checkin_sum"),
                           map_value_avg("time").alias("checkin_avg"))


def tenure(users: DataFrame, anchor: str = TENURE_ANCHOR) -> DataFrame:
    return users.select("line_no", "user_id", tenure_days("member_since", anchor).alias("u_since"))


def business_profile_columns(b: DataFrame) -> DataFrame:
    return b.select(
        "business_id",
        F.col("stars").cast("double").alias("b_star"),
        F.col("review_count").cast("long").alias("b_rate_num"),
        token_count("categories").alias("b_categories"),
        map_entry_count("hours").alias("b_time"))


def business_profile(businesses: DataFrame) -> DataFrame:
    """Four profile features from each business's latest record."""
    latest = latest_by_key(businesses.select("business_id", "stars", "review_count",
                                             "categories", "hours", "line_no"), ["business_id"])
    return business_profile_columns(latest)


def user_profile_columns(u: DataFrame, anchor: str = TENURE_ANCHOR,
                         compliments: list[str] | None = None) -> DataFrame:
    comp = compliments or COMPLIMENT_FEATURES
    return u.select(
        "user_id",
        F.col("average_stars").cast("double").alias("u_star"),
        F.col("review_count").cast("long").alias("u_rate_num"),
        tenure_days("member_since", anchor).alias("u_since"),
        F.col("useful").cast("long").alias("u_useful"),
        token_count("friends").alias("u_friend"),
        F.col("funny").cast("long").alias("u_funny"),
        F.col("cool").cast("long").alias("u_cool"),
        F.col("fans").cast("long").alias("u_fans"),
        token_count("elite").alias("u_elite"),
        *[F.col(c).cast("long").alias(f"c{i}") for i, c in enumerate(comp, start=1)])


def user_profile(users: DataFrame, anchor: str = TENURE_ANCHOR,
                 compliments: list[str] | None = None) -> DataFrame:
    """Twenty profile features from each user's latest record."""
    comp = compliments or COMPLIMENT_FEATURES
    needed = ["user_id", "average_stars", "review_count", "member_since", "useful", "friends",
              "funny", "cool", "fans", "elite", *dict.fromkeys(comp), "line_no"]
    latest = latest_by_key(users.select(*needed), ["user_id"])
    return user_profile_columns(latest, anchor, comp)


def latest_checkin_stats(checkins: DataFrame) -> DataFrame:
    """checkin sum and mean of each business's latest check-in record."""
    latest = latest_by_key(checkins.select("business_id", "time", "line_no"), ["business_id"])
    return latest.select("business_id", map_value_sum("time").alias("b_checkin_sum"),
                         map_value_avg("time").alias("b_checkin_avg"))
