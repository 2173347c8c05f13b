"""A tiny hand-checked world: three businesses, three profiled users, five ratings.

All ids and values are made up for the test; expected figures are worked
out by hand from the definitions of each feature.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcast.operators import categories, features, ids
from starcast.sources import schemas


def _table(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@pytest.fixture(scope="module")
def world(spark):
    def rating(u, b, s, n):
        return {"user_id": u, "business_id": b, "stars": s, "line_no": n}
    ratings = _table(spark, schemas.RATINGS, [
        rating("u1", "b1", 5.0, 0), rating("u1", "b2", 3.0, 1), rating("u2", "b1", 4.0, 2),
        rating("u2", "b1", 2.0, 3), rating("u9", "b3", 1.0, 4)])
    pairs = _table(spark, schemas.PAIRS, [
        rating("u1", "b3", 4.0, 0), rating("u2", "b2", 2.0, 1), rating("u3", "b1", 5.0, 2),
        rating("u2", "b9", 2.0, 3), rating("u9", "b9", 5.0, 4)])
    week = {"Monday": "9:0-17:0", "Tuesday": "9:0-17:0"}
    businesses = _table(spark, schemas.BUSINESSES, [
        {"business_id": "b1", "stars": 4.5, "review_count": 10, "categories": "Food, Bars",
         "hours": week, "line_no": 0, "name": "x", "is_open": 1},
        {"business_id": "b2", "stars": 3.0, "review_count": 4, "categories": None,
         "hours": None, "line_no": 1, "name": "y", "is_open": 1},
        {"business_id": "b3", "stars": 2.0, "review_count": 1, "categories": "Food",
         "hours": {}, "line_no": 2, "name": "z", "is_open": 0}])
    checkins = _table(spark, schemas.CHECKINS, [
        {"business_id": "b1", "time": {"Fri-18": 2, "Sat-12": 5}, "line_no": 0},
        {"business_id": "b3", "time": {"Mon-9": 4}, "line_no": 1}])
    zero = {c: 0 for c in schemas.COMPLIMENTS}
    u1_comp = dict(zip(["compliment_hot", "compliment_more", "compliment_profile",
                        "compliment_cute", "compliment_note", "compliment_plain",
                        "compliment_cool", "compliment_funny", "compliment_writer",
                        "compliment_photos"], range(1, 11)))
    users = _table(spark, schemas.USERS, [
        {"user_id": "u1", "average_stars": 4.0, "review_count": 20, "member_since": "2021-04-01",
         "useful": 11, "friends": "u2, u3", "funny": 12, "cool": 13, "fans": 14,
         "elite": "2016, 2017, 2018", **zero, **u1_comp, "compliment_list": 99, "line_no": 0,
         "name": "a"},
        {"user_id": "u2", "average_stars": 3.0, "review_count": 2, "member_since": "2015-9-8",
         "useful": 0, "friends": "None", "funny": 0, "cool": 0, "fans": 0, "elite": "",
         **zero, "line_no": 1, "name": "b"},
        {"user_id": "u3", "average_stars": 5.0, "review_count": 1, "member_since": "2022-04-02",
         "useful": 0, "friends": None, "funny": 0, "cool": 0, "fans": 0, "elite": None,
         **zero, "line_no": 2, "name": "c"}])
    tips = _table(spark, schemas.TIPS, [
        {"user_id": "u1", "business_id": "b1"}, {"user_id": "u1", "business_id": "b2"},
        {"user_id": "u2", "business_id": "b1"}])
    photos = _table(spark, schemas.PHOTOS, [
        {"photo_id": "p1", "business_id": "b1"}, {"photo_id": "p2", "business_id": "b1"},
        {"photo_id": "p3", "business_id": "b3"}])
    reviews = _table(spark, schemas.REVIEWS, [
        {"review_id": "r1", "user_id": "u1", "business_id": "b1", "useful": 3, "funny": 0,
         "cool": 1},
        {"review_id": "r2", "user_id": "u1", "business_id": "b2", "useful": 0, "funny": 1,
         "cool": 0},
        {"review_id": "r3", "user_id": "u2", "business_id": "b1", "useful": 2, "funny": 2,
         "cool": 0}])
    return dict(ratings=ratings, pairs=pairs, businesses=businesses, checkins=checkins,
                users=users, tips=tips, photos=photos, reviews=reviews)


def test_business_features(world):
    w = world
    got = {r["business_id"]: r for r in features.business_features(
        w["businesses"], w["checkins"], w["tips"], w["photos"], w["reviews"]).collect()}
    cols = ["b_categories", "b_time", "b_checkin_sum", "b_checkin_avg", "b_tip", "b_photo",
            "b_useful_sum", "b_useful_avg", "b_funny_sum", "b_funny_avg", "b_cool_sum",
            "b_cool_avg"]
    assert [got["b1"][c] for c in cols] == [2, 2, 7, 3.5, 2, 2, 5, 2.5, 2, 1.0, 1, 0.5]
    assert [got["b2"][c] for c in cols] == [0, 0, 0, 0.0, 1, 0, 0, 0.0, 1, 1.0, 0, 0.0]
    assert [got["b3"][c] for c in cols] == [1, 0, 4, 4.0, 0, 1, 0, 0.0, 0, 0.0, 0, 0.0]
    assert set(got) == {"b1", "b2", "b3"}


def test_user_features(world):
    w = world
    got = {r["user_id"]: r for r in features.user_features(
        w["users"], w["tips"], w["reviews"]).collect()}
    cols = ["u_since", "u_friend", "u_elite", "u_tip", "u_useful_sum", "u_useful_avg",
            "u_funny_sum", "u_funny_avg", "u_cool_sum", "u_cool_avg"]
    assert [got["u1"][c] for c in cols] == [365, 2, 3, 2, 3, 1.5, 1, 0.5, 1, 0.5]
    assert [got["u2"][c] for c in cols] == [2397, 1, 1, 1, 2, 2.0, 2, 2.0, 0, 0.0]
    assert [got["u3"][c] for c in cols] == [-1, 0, 0, 0, 0, 0.0, 0, 0.0, 0, 0.0]
    assert [got["u1"][f"c{i}"] for i in range(1, 12)] == [1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 10]


def test_matrices_keep_rows_and_nulls(world):
    w = world
    feats = features.build_feature_tables(w["ratings"], w["pairs"], w["businesses"], w["users"],
                                          w["checkins"], w["tips"], w["photos"], w["reviews"])
    train = features.training_matrix(w["ratings"], feats)
    score = features.scoring_matrix(w["pairs"], feats)
    assert train.count() == 5 and score.count() == 5
    rows = {r["line_no"]: r for r in score.collect()}
    assert all(rows[3][c] is None for c in features.BUSINESS_FEATURES)
    assert all(rows[4][c] is None for c in features.USER_FEATURES)
    assert rows[0]["u_tip"] == 2 and rows[0]["b_tip"] == 0
    assert train.where(F.col("star").isNull()).count() == 0


def test_vocabulary_and_pca(world):
    b = world["businesses"]
    vocab = [r["category"] for r in categories.category_vocabulary(b).orderBy("position")
             .collect()]
    assert vocab == ["", "Bars", "Food"]
    present = {r["business_id"]: list(r["present"])
               for r in categories.category_multi_hot(b).collect()}
    assert present == {"b1": [1, 2], "b2": [0], "b3": [2]}
    model = categories.fit_category_pca(b, k=2)
    assert model.variances == pytest.approx([0.788675, 0.211325], abs=1e-6)
    scores = {r["business_id"]: (abs(r["cat1"]), abs(r["cat2"]))
              for r in categories.category_pca_scores(b, model).collect()}
    assert scores["b1"] == pytest.approx((0.725109, 0.375344), abs=1e-6)
    assert scores["b2"] == pytest.approx((0.990518, 0.137386), abs=1e-6)
    assert scores["b3"] == pytest.approx((0.265408, 0.512730), abs=1e-6)
    eight = categories.fit_category_pca(b, k=8)
    assert list(eight.variances[2:]) == [0.0] * 6
    rows = categories.category_pca_scores(b, eight).collect()
    assert all(r[f"cat{k}"] == 0.0 for r in rows for k in range(3, 9))
