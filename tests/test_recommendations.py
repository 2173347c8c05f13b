"""Jobs on history, friends and similar businesses: against SQL, and their laws on small rows.

Ratings and reviews in the small cases are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter

import pytest
from starcast.operators.friends import friend_ratings
from starcast.operators.history import point_in_time_features
from starcast.operators.nearby import nearby_competition
from starcast.sources import schemas


def _review(name, business, date, loaded, stars):
    start = dt.datetime(2020, 1, 1)
    return (name, f"u{len(name)}", business, stars, 0, 0, 0, "", start + dt.timedelta(hours=date),
            start + dt.timedelta(hours=loaded))


def test_what_comes_later_changes_no_row(spark):
    draw = random.Random(2)
    early = [_review(f"r{i}", "hot" if i % 4 else f"b{i % 5}", t := draw.randrange(50), t + draw.randrange(-2, 9),
                     float(draw.randint(1, 5))) for i in range(400)]
    later = [_review(f"late{i}", "hot", 40, 50 + i % 3, 1.0) for i in range(200)]
    tips = spark.createDataFrame([("u2", "hot", "x", dt.datetime(2020, 1, 5), 0)] * 3, schemas.TIPS)
    first = point_in_time_features(spark.createDataFrame(early, schemas.REVIEWS), tips.limit(0)).collect()
    both = point_in_time_features(spark.createDataFrame(early + later, schemas.REVIEWS), tips).collect()
    assert set(first) == {r for r in both if not r.review_id.startswith("late")}
    assert len(both) == 600


def test_order_and_repeats_of_friends_do_not_matter(spark):
    ratings = spark.createDataFrame([(f"f{i}", "b", float(i), i) for i in range(1, 5)] + [("me", "b", 1.0, 9)],
                                    schemas.RATINGS)
    pairs = spark.createDataFrame([("me", "b", None, 0), ("me", "b", 3.0, 1), ("none", "b", None, 2),
                                   ("new", "b", None, 3)], schemas.PAIRS)
    results = []
    for friends in ("f1, f2,f4 , me, stranger", "f4,stranger, f2, f1, f2"):
        users = spark.createDataFrame([("me", "f3", 1), ("me", friends, 2), ("none", "None", 3)],
                                      "user_id string, friends string, line_no long")
        results.append(Counter(friend_ratings(pairs, users, ratings).collect()))
    assert results[0] == results[1]
    assert sorted((r.line_no, r.n_friends, r.friend_mean) for r in results[0]) == [
        (0, 3, 7 / 3), (1, 3, 7 / 3), (2, 0, None), (3, 0, None)]


def test_competitors_across_borders(spark):
    places = [("date line", 10.0, 179.99), ("date line too", 10.0, -179.99), ("pole", 90.0, 0.0),
              ("near pole", 89.96, 170.0), ("other side", 89.97, -10.0), ("far", 89.9, 0.0), ("same", 10.0, 179.99),
              ("no place", None, 1.0), ("wrong place", 91.0, 0.0), ("other kind", 10.0, 179.99)]
    draw = random.Random(4)
    places += [(f"p{i}", 60 + draw.random() * 0.3, 5 + draw.random() * 0.6) for i in range(200)]
    frame = spark.createDataFrame(
        [(n, lat, lon, 4.0, "B" if n == "other kind" else "A, C", i) for i, (n, lat, lon) in enumerate(places)],
        "business_id string, latitude double, longitude double, stars double, categories string, line_no long")

    def apart(a, b):
        la, lo, lb, lp = (math.radians(x) for x in (a[1], a[2], b[1], b[2]))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((la - lb) / 2) ** 2
                                              + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2))

    real = [p for p in places if p[1] is not None and p[1] <= 90 and p[0] != "other kind"]
    expected = {p[0]: sum(p is not q and apart(p, q) <= 5 for q in real) if p in real else 0 for p in places}
    got = {r.business_id: r.n_near for r in nearby_competition(frame).collect()}
    assert got == expected and got["date line"] == 2 and got["pole"] == 2
