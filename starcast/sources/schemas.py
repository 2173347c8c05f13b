"""Declared schemas of every input and output.

Every read uses one of these; nothing is inferred. Inference would turn
the ``hours`` and ``time`` maps into structs with one field per key.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()
WRITTEN = T.TimestampNTZType()      # moments as the source wrote them, in no time zone


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RATINGS = _struct(("user_id", S), ("business_id", S), ("stars", D), ("line_no", L))

PAIRS = _struct(("user_id", S), ("business_id", S), ("stars", D), ("line_no", L))

BUSINESSES = _struct(
    ("business_id", S), ("name", S), ("city", S), ("state", S), ("postal_code", S),
    ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L), ("is_open", L),
    ("categories", S), ("hours", T.MapType(S, S)), ("line_no", L))

# The compliment counters in file order.
COMPLIMENTS = ["compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
               "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
               "compliment_funny", "compliment_writer", "compliment_photos"]

USERS = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("useful", L),
    ("funny", L), ("cool", L), ("fans", L), ("friends", S), ("elite", S),
    ("average_stars", D), *[(c, L) for c in COMPLIMENTS], ("line_no", L))

CHECKINS = _struct(("business_id", S), ("time", T.MapType(S, L)), ("line_no", L))

REVIEWS = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("useful", L),
    ("funny", L), ("cool", L), ("text", S), ("date", WRITTEN), ("loaded_at", WRITTEN))

TIPS = _struct(("user_id", S), ("business_id", S), ("text", S), ("date", WRITTEN),
               ("compliment_count", L))

PHOTOS = _struct(("photo_id", S), ("business_id", S), ("caption", S), ("label", S))

RATING_DROPS = _struct(("drop_id", L), ("arrived_at", TS), ("line_no", L), ("line", S))

PREDICTIONS = _struct(("user_id", S), ("business_id", S), ("prediction", D))

TABLES: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "pairs": PAIRS,
    "businesses": BUSINESSES,
    "users": USERS,
    "checkins": CHECKINS,
    "reviews": REVIEWS,
    "tips": TIPS,
    "photos": PHOTOS,
    "rating_drops": RATING_DROPS,
}

# The six side tables that feed the feature tables.
SIDE_TABLES = ["businesses", "users", "checkins", "tips", "photos", "reviews"]
