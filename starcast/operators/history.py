"""Features of a review from what was known when it was written.

Two clocks matter: another review counts from the moment it was loaded, not written, while the
review itself stands at its own date. Both kinds of moment go into one ordered sequence per
business and per user, and running totals give each review what came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.activity import distinct_reviews
from starcast.operators.running import totals_before

ENTITIES = {"b": "business_id", "u": "user_id"}


def point_in_time_features(reviews: DataFrame, tips: DataFrame, with_loaded_at: bool = False) -> DataFrame:
    """One row per distinct review: ids, date, stars as ``star`` and what was known before its date.

    ``b_n`` and ``b_mean`` are the number and mean stars of the business's other reviews loaded
    strictly before, ``b_tip`` its tips written strictly before; ``u_n``, ``u_mean`` and ``u_tip``
    are the same for the user. A mean of no reviews is null.
    """
    once = distinct_reviews(reviews, ["review_id", "user_id", "business_id", "date", "loaded_at", "stars"])
    none = F.lit(0).cast("long")
    moments = None
    for entity, id_col in ENTITIES.items():
        head = [F.lit(entity).alias("entity"), F.col(id_col).alias("id")]
        # At equal times a review stands before what arrives then: only earlier arrivals count.
        asked = once.select(*head, F.col("date").alias("at"), F.lit(0).alias("kind"), "review_id", none.alias("n"),
                            F.lit(0.0).alias("stars"), none.alias("tips"))
        loaded = once.select(*head, F.col("loaded_at").alias("at"), F.lit(1).alias("kind"), "review_id",
                             F.lit(1).cast("long").alias("n"), "stars", none.alias("tips"))
        told = (tips.groupBy(id_col, "date").agg(F.count(F.lit(1)).alias("tips"))
                .select(*head, F.col("date").alias("at"), F.lit(2).alias("kind"), F.lit(None).alias("review_id"),
                        none.alias("n"), F.lit(0.0).alias("stars"), "tips"))
        for part in (asked, loaded, told):
            moments = part if moments is None else moments.unionByName(part)
    known = totals_before(moments, ["entity", "id"], ["at", "kind", "review_id"],
                          {"n_": ("sum", "n"), "stars_": ("sum", "stars"), "tips_": ("sum", "tips")})
    known = (known.where("kind = 0").groupBy("review_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("entity") == e, F.col(f"{c}_"))), F.lit(0)).alias(f"{e}_{c}")
          for e in ENTITIES for c in ("n", "stars", "tips")]))
    # A review loaded before its own date has counted itself.
    itself = (F.col("loaded_at") < F.col("date")).cast("long")
    out = once.join(known, "review_id")
    for e in ENTITIES:
        out = (out.withColumn(f"{e}_n", F.col(f"{e}_n") - itself)
               .withColumn(f"{e}_mean", F.when(F.col(f"{e}_n") > 0, (F.col(f"{e}_stars") - itself * F.col("stars"))
                                               / F.col(f"{e}_n"))))
    return out.select("review_id", "user_id", "business_id", "date", "b_n", "b_mean", "u_n", "u_mean",
                      F.col("b_tips").alias("b_tip"), F.col("u_tips").alias("u_tip"), F.col("stars").alias("star"),
                      *(["loaded_at"] if with_loaded_at else []))
