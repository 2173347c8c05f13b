"""Queries without SQL, checked against plain-Python computations over the same files."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from starcast.plans import features, reports


def _rows(tables_dir, name, columns=None):
    return pq.read_table(f"{tables_dir}/{name}.parquet", columns=columns).to_pylist()


def _latest(rows, key):
    best = {}
    for r in rows:
        if r[key] not in best or r["line_no"] > best[r[key]]["line_no"]:
            best[r[key]] = r
    return best


def _count(text):
    return 0 if text is None else text.count(",") + 1


def _since(text, anchor=dt.date(2022, 4, 1)):
    if text is None or not re.fullmatch(r"[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = map(int, text.split("-"))
    try:
        return (anchor - dt.date(y, m, d)).days
    except ValueError:
        return None


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_map_features(spark, tables):
    biz = _rows(tables, "businesses", ["business_id", "hours", "line_no"])
    got = {r["line_no"]: r["b_time"] for r in reports.hours_entry_count(spark, tables).collect()}
    assert got == {r["line_no"]: len(r["hours"] or []) for r in biz}
    chk = _rows(tables, "checkins")
    stats = {r["line_no"]: (r["checkin_sum"], r["checkin_avg"])
             for r in reports.checkin_stats(spark, tables).collect()}
    for r in chk:
        vals = [v for _, v in (r["time"] or [])]
        assert stats[r["line_no"]] == (sum(vals), sum(vals) / len(vals) if vals else 0.0)
    totals = collections.defaultdict(lambda: [0, set()])
    for r in _latest(chk, "business_id").values():
        for slot, v in r["time"] or []:
            totals[slot][0] += v
            totals[slot][1].add(r["business_id"])
    got = {r["slot"]: (r["total"], r["n_businesses"])
           for r in reports.checkin_slot_totals(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in totals.items()}


def test_baskets(spark, tables):
    ratings = _rows(tables, "ratings")
    pairs = _rows(tables, "pairs")
    latest = {}
    for r in ratings:
        k = (r["user_id"], r["business_id"])
        if k not in latest or r["line_no"] > latest[k][1]:
            latest[k] = (r["stars"], r["line_no"])
    by_user = collections.defaultdict(dict)
    by_biz = collections.defaultdict(dict)
    for (u, b), (s, _) in latest.items():
        by_user[u][b] = s
        by_biz[b][u] = s
    got = {r["user_id"]: (dict(r["basket"]), r["n_businesses"])
           for r in reports.user_baskets(spark, tables).collect()}
    assert got == {u: (m, len(m)) for u, m in by_user.items()}
    got = {r["business_id"]: (dict(r["basket"]), r["n_users"])
           for r in reports.business_baskets(spark, tables).collect()}
    assert got == {b: (m, len(m)) for b, m in by_biz.items()}
    full = {(r["entity"], r["id"]): (dict(r["basket"]), r["size"])
            for r in reports.complete_baskets(spark, tables).collect()}
    users = {r["user_id"] for r in ratings + pairs}
    bizs = {r["business_id"] for r in ratings + pairs}
    expected = {("user", u): (by_user.get(u, {}), len(by_user.get(u, {}))) for u in users}
    expected.update({("business", b): (by_biz.get(b, {}), len(by_biz.get(b, {})))
                     for b in bizs})
    assert full == expected


def test_category_tokens(spark, tables):
    biz = _rows(tables, "businesses", ["business_id", "categories", "line_no"])
    got = {r["line_no"]: list(r["tokens"])
           for r in reports.category_tokens(spark, tables).collect()}
    assert got == {r["line_no"]: (r["categories"] or "").split(", ") for r in biz}


def test_feature_tables(spark, tables):
    biz = _latest(_rows(tables, "businesses"), "business_id")
    chk = _latest(_rows(tables, "checkins"), "business_id")
    tips = _rows(tables, "tips", ["user_id", "business_id"])
    photos = _rows(tables, "photos", ["photo_id", "business_id"])
    reviews = {r["review_id"]: r for r in _rows(tables, "reviews", [
        "review_id", "user_id", "business_id", "useful", "funny", "cool"])}
    got = {r["business_id"]: r.asDict() for r in features.business_features(spark, tables)
           .collect()}
    assert set(got) == set(biz)
    for b, rec in biz.items():
        row = got[b]
        assert row["b_star"] == rec["stars"] and row["b_rate_num"] == rec["review_count"]
        assert row["b_categories"] == _count(rec["categories"])
        assert row["b_time"] == len(rec["hours"] or [])
        vals = [v for _, v in ((chk.get(b) or {}).get("time") or [])]
        assert row["b_checkin_sum"] == sum(vals)
        assert row["b_checkin_avg"] == (sum(vals) / len(vals) if vals else 0.0)
        assert row["b_tip"] == sum(t["business_id"] == b for t in tips)
        assert row["b_photo"] == len({p["photo_id"] for p in photos if p["business_id"] == b})
        mine = [r for r in reviews.values() if r["business_id"] == b]
        for v in ("useful", "funny", "cool"):
            present = [r[v] for r in mine if r[v] is not None]
            assert row[f"b_{v}_sum"] == sum(present)
            mean = sum(present) / len(present) if present else 0.0
            assert math.isclose(row[f"b_{v}_avg"], mean, abs_tol=1e-9)
    users = _latest(_rows(tables, "users"), "user_id")
    got = {r["user_id"]: r.asDict() for r in features.user_features(spark, tables).collect()}
    assert set(got) == set(users)
    comp = ["compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
            "compliment_cute", "compliment_note", "compliment_plain", "compliment_cool",
            "compliment_funny", "compliment_writer", "compliment_photos"]
    for u, rec in users.items():
        row = got[u]
        assert row["u_since"] == _since(rec["member_since"])
        assert row["u_friend"] == _count(rec["friends"])
        assert row["u_elite"] == _count(rec["elite"])
        assert [row[f"c{i}"] for i in range(1, 12)] == [rec[c] for c in comp]
        assert row["u_tip"] == sum(t["user_id"] == u for t in tips)


def test_approximate_reports_stay_within_their_bounds(spark, tables):
    ratings = _rows(tables, "ratings", ["user_id", "business_id"])
    exact = collections.defaultdict(set)
    for r in ratings:
        exact[r["business_id"]].add(r["user_id"])
    got = {r["business_id"]: r["approx_users"]
           for r in reports.approx_distinct_raters(spark, tables).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[b] - len(u)) / len(u) for b, u in exact.items()]
    assert all(e <= 0.15 for e in errors) and min(got.values()) >= 1
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    reviews = {r["review_id"]: r for r in _rows(tables, "reviews",
                                                ["review_id", "business_id", "stars"])}
    stars = collections.defaultdict(list)
    for r in reviews.values():
        stars[r["business_id"]].append(r["stars"])
    for row in reports.approx_star_quantiles(spark, tables).collect():
        values = sorted(stars[row["business_id"]])
        n = len(values)
        assert row["n"] == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, row["q50"]), (0.9, row["q90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= slack + 1

    per_user = collections.Counter(r["user_id"] for r in ratings)
    counts = sorted(per_user.values())
    m = len(counts)
    for row in reports.approx_user_activity_quantiles(spark, tables).collect():
        assert row["n_users"] == m
        assert row["value"] == counts[math.ceil(row["q"] * m) - 1]
