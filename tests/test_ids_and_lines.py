"""Id codes, rating-line parsing and the predictions file."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.operators import ids

ID = st.text(alphabet="abcAB-_09é", min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(users=st.lists(ID, min_size=1, max_size=30), parts=st.integers(1, 7))
def test_codes_are_a_sorted_bijection_whatever_the_partitioning(spark, users, parts):
    rows = [(u, "b" + u, 3.0, i) for i, u in enumerate(users)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double, "
                                          "line_no bigint").repartition(parts)
    pairs = ratings.limit(0)
    codes = ids.dense_codes(
        ratings.select(F.lit("user").alias("entity"), F.col("user_id").alias("id")).distinct(),
        "entity", "id", num_partitions=parts)
    got = sorted((r["code"], r["id"]) for r in codes.collect())
    expected = list(enumerate(sorted(set(users), key=lambda s: s.encode("utf-8"))))
    assert got == expected
    full = ids.encode_ids(ratings, pairs)
    assert full.count() == 2 * len(set(users))


def test_decode_returns_the_encoded_ids(spark):
    rows = [("u2", "b1", None, 0), ("u1", "b1", 4.0, 1), ("u2", "b3", 2.0, 2),
            ("u2", "b1", None, 3)]
    pairs = spark.createDataFrame(rows, "user_id string, business_id string, stars double, "
                                        "line_no bigint")
    codes = ids.encode_ids(pairs.limit(0), pairs)
    coded = ids.attach_codes(pairs, codes).select("line_no", "uid", "bid")
    back = ids.decode_ids(coded, codes).select("line_no", "user_id", "business_id")
    assert sorted(map(tuple, back.collect())) == sorted((r[3], r[0], r[1]) for r in rows)


# Delivered lines made up for the test, one per rule.
LINES = [
    "user_id,business_id,stars",
    "u1,b1,4.0",
    "u1,b2, 5.0\r",
    "u1,b3,4.0,extra",
    "u1,b4",
    "u1",
    "",
    "u1,b5,four",
    "u1,b6,7.0",
    ",b7,3.0",
    "user_id9,b8,2.0",
    "User_id,b9,2.0",
    "u1,b10,1",
    "u1,b11,0.5",
]


def _drops(spark):
    rows = [(0, None, i, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "drop_id bigint, arrived_at timestamp, line_no bigint, "
                                       "line string")
