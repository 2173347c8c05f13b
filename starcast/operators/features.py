"""User and business feature tables and the per-pair design matrices.

Feature tables are star joins of per-id aggregates onto the latest profile
record. Every aggregate is keyed by the same id, so the left joins line up
on one partitioning; adaptive execution turns joins with a small side into
broadcasts at run time (its size threshold is checked by Spark) and splits
skewed partitions of the pair tables, where one business may hold a tenth
of the rows.

Zero-fill happens here, in the feature tables: a profiled id without
activity gets 0. Ids without a profile get no feature row, so the left
joins of the matrices leave all of their columns null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.activity import (distinct_reviews, photos_per_business, review_votes,
                                         tips_per_business, tips_per_user)
from starcast.operators.categories import CategoryPCA, category_pca_scores, fit_category_pca
from starcast.operators.ids import encode_ids, entity_ids
from starcast.operators.profiles import business_profile, latest_checkin_stats, user_profile

BUSINESS_FEATURES = [
    "b_star", "b_rate_num", "b_categories", "b_time", "b_checkin_sum", "b_checkin_avg",
    "b_tip", "b_photo", "b_useful_sum", "b_useful_avg", "b_funny_sum", "b_funny_avg",
    "b_cool_sum", "b_cool_avg", *[f"cat{i}" for i in range(1, 9)]]

USER_FEATURES = [
    "u_star", "u_rate_num", "u_tip", "u_useful_sum", "u_useful_avg", "u_funny_sum",
    "u_funny_avg", "u_cool_sum", "u_cool_avg", "u_since", "u_useful", "u_friend", "u_funny",
    "u_cool", "u_fans", "u_elite", *[f"c{i}" for i in range(1, 12)]]

# Activity columns and the value a profiled id without activity gets.
_BUSINESS_FILL = {"b_checkin_sum": 0, "b_checkin_avg": 0.0, "b_tip": 0, "b_photo": 0,
                  "b_useful_sum": 0, "b_useful_avg": 0.0, "b_funny_sum": 0,
                  "b_funny_avg": 0.0, "b_cool_sum": 0, "b_cool_avg": 0.0}
_USER_FILL = {"u_tip": 0, "u_useful_sum": 0, "u_useful_avg": 0.0, "u_funny_sum": 0,
              "u_funny_avg": 0.0, "u_cool_sum": 0, "u_cool_avg": 0.0}


def _fill(df: DataFrame, fills: dict) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c])).cast(df.schema[c].dataType)
                       .alias(c) if c in fills else F.col(c) for c in df.columns])


def business_features(businesses: DataFrame, checkins: DataFrame, tips: DataFrame,
                      photos: DataFrame, reviews: DataFrame,
                      pca: CategoryPCA | None = None, k: int = 8) -> DataFrame:
    """The 22 business features per profiled business."""
    pca = pca or fit_category_pca(businesses, k)
    votes = review_votes(distinct_reviews(reviews), "business_id", "b").drop("n_reviews")
    joined = (business_profile(businesses)
              .join(latest_checkin_stats(checkins), "business_id", "left")
              .join(tips_per_business(tips), "business_id", "left")
              .join(photos_per_business(photos), "business_id", "left")
              .join(votes, "business_id", "left")
              .join(category_pca_scores(businesses, pca), "business_id", "left"))
    return _fill(joined.select("business_id", *BUSINESS_FEATURES), _BUSINESS_FILL)


def user_features(users: DataFrame, tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """The 27 user features per profiled user."""
    votes = review_votes(distinct_reviews(reviews), "user_id", "u").drop("n_reviews")
    joined = (user_profile(users)
              .join(tips_per_user(tips), "user_id", "left")
              .join(votes, "user_id", "left"))
    return _fill(joined.select("user_id", *USER_FEATURES), _USER_FILL)


@dataclass
class FeatureTables:
    """Everything a pair needs: id codes and both feature tables."""

    codes: DataFrame
    users: DataFrame
    businesses: DataFrame


def build_feature_tables(ratings: DataFrame, pairs: DataFrame, businesses: DataFrame,
                         users: DataFrame, checkins: DataFrame, tips: DataFrame,
                         photos: DataFrame, reviews: DataFrame, k: int = 8,
                         pca: CategoryPCA | None = None) -> FeatureTables:
    return FeatureTables(codes=encode_ids(ratings, pairs),
                         users=user_features(users, tips, reviews),
                         businesses=business_features(businesses, checkins, tips, photos,
                                                      reviews, pca, k))


def design_matrix(rows: DataFrame, feats: FeatureTables, label: str | None = None) -> DataFrame:
    """Attach codes and all features to each row; one output row per input row.

    ``rows`` must hold line_no, user_id and business_id (and ``label`` if
    given). Codes and features are joined per id first, so the rows are
    exchanged once by user and once by business; with one row per id the left
    joins neither add nor lose rows.
    """
    base = rows.select("line_no", "user_id", "business_id",
                       *([F.col(label).alias("star")] if label else []))
    out = base
    for entity, key, code, table in (("user", "user_id", "uid", feats.users),
                                     ("business", "business_id", "bid", feats.businesses)):
        codes = feats.codes.where(F.col("entity") == entity).select(F.col("id").alias(key), F.col("code").alias(code))
        out = out.join(codes.join(table, key, "full_outer"), key, "left")
    return out.select("line_no", "user_id", "business_id", "uid", "bid", *USER_FEATURES,
                      *BUSINESS_FEATURES, *(["star"] if label else []))


def training_matrix(ratings: DataFrame, feats: FeatureTables) -> DataFrame:
    return design_matrix(ratings, feats, label="stars")


def scoring_matrix(pairs: DataFrame, feats: FeatureTables) -> DataFrame:
    return design_matrix(pairs, feats)


def cold_start_entities(ratings: DataFrame, pairs: DataFrame, users: DataFrame,
                        businesses: DataFrame) -> DataFrame:
    """(entity, id, n_ratings, n_pairs) for paired ids without a profile."""
    ids = entity_ids(ratings, pairs)
    profiled = (users.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"))
                .unionByName(businesses.select(F.lit("business").alias("entity"),
                                               F.col("business_id").alias("id")))
                .distinct())
    return (ids.join(profiled, ["entity", "id"], "left_anti")
            .select("entity", "id", "n_ratings", "n_pairs"))


def orphan_activity(checkins: DataFrame, tips: DataFrame, photos: DataFrame,
                    reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """(dataset, key_column, id, n): activity rows naming an id with no profile.

    Rows are counted per id before the anti join, so only one row per id
    reaches the join.
    """
    profiles = {"business_id": businesses.select("business_id").distinct(),
                "user_id": users.select("user_id").distinct()}
    specs = [("checkins", checkins, "business_id"), ("tips", tips, "business_id"),
             ("photos", photos, "business_id"), ("reviews", reviews, "business_id"),
             ("tips", tips, "user_id"), ("reviews", reviews, "user_id")]
    out = None
    for name, df, key in specs:
        part = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .join(profiles[key], key, "left_anti")
                .select(F.lit(name).alias("dataset"), F.lit(key).alias("key_column"),
                        F.col(key).alias("id"), "n"))
        out = part if out is None else out.unionByName(part)
    return out
