"""What a user's friends gave the business in question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.baskets import latest_ratings
from starcast.operators.latest import latest_by_key


def friend_ratings(pairs: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """(line_no, n_friends, friend_mean) for every row of ``pairs``.

    Friends are the ids in the user's latest record, each once and never the user; a rating is a
    pair's latest. Lists are opened only for users in question, and only friends who rated
    anything are carried on, so that placeholders and silent friends cost one row each.
    """
    asked = pairs.select("user_id", "business_id").distinct()
    latest = latest_ratings(ratings)
    lists = (latest_by_key(users.select("user_id", "friends", "line_no"), ["user_id"])
             .join(asked.select("user_id").distinct(), "user_id", "left_semi"))
    friends = (lists.select("user_id", F.explode(F.array_distinct(F.transform(F.split("friends", ","), lambda f: F.trim(f))))
                            .alias("friend"))
               .where("friend != user_id")
               .join(ratings.select(F.col("user_id").alias("friend")).distinct(), "friend", "left_semi"))
    found = (asked.join(friends, "user_id")
             .join(latest.withColumnRenamed("user_id", "friend"), ["friend", "business_id"])
             .groupBy("user_id", "business_id")
             .agg(F.count(F.lit(1)).alias("n_friends"), F.avg("stars").alias("friend_mean")))
    return (pairs.select("line_no", "user_id", "business_id")
            .join(found, ["user_id", "business_id"], "left")
            .select("line_no", F.coalesce("n_friends", F.lit(0)).cast("long").alias("n_friends"), "friend_mean"))
