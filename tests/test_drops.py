"""Upserting delivered rating files: batch runs, restarts and the stream.

All ids, stars and lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from starcast.operators import upsert
from starcast.sources import schemas
from starcast.streaming.rating_drops import run_rating_drops_stream

T0 = dt.datetime(2022, 4, 10)

BASE = [("u1", "b1", 2.0, 0), ("u1", "b1", 3.0, 1), ("u2", "b1", 5.0, 2), ("u3", "b2", 1.0, 3)]

# (drop_id, arrival offset in days, lines). Drop 3 arrives before drop 2;
# drop 1 is delivered twice.
DROPS = [
    (1, 0, ["user_id,business_id,stars", "u1,b1,4.0", "u4,b3,2.0", "bad line"]),
    (3, 1, ["user_id,business_id,stars", "u1,b1,1.0", "u5,b1,9.0"]),
    (2, 2, ["user_id,business_id,stars", "u1,b1,5.0", "u3,b2,4.0\r", "user_id,business_id,stars",
            "u6,b6,3.0,x"]),
    (1, 0, ["user_id,business_id,stars", "u1,b1,4.0", "u4,b3,2.0", "bad line"]),
]


def _rows(drops):
    return [(d, T0 + dt.timedelta(days=a), i, line) for d, a, lines in drops
            for i, line in enumerate(lines)]


def _expected():
    best = {}
    for u, b, s, n in BASE:
        key = (0, dt.datetime(1970, 1, 1), -1, n)
        if (u, b) not in best or key > best[(u, b)][0]:
            best[(u, b)] = (key, s, "base")
    for d, a, i, line in _rows(DROPS):
        f = line.split(",")
        if line.startswith("user_id") or len(f) < 3 or not f[0] or not f[1]:
            continue
        try:
            s = float(f[2].strip())
        except ValueError:
            continue
        if not 1 <= s <= 5:
            continue
        key = (1, a, d, i)
        if (f[0], f[1]) not in best or key > best[(f[0], f[1])][0]:
            best[(f[0], f[1])] = (key, s, "drop")
    return sorted((u, b, s, src) for (u, b), (_, s, src) in best.items())


@pytest.fixture()
def inputs(spark):
    ratings = spark.createDataFrame(BASE, schemas.RATINGS)
    drops = spark.createDataFrame(_rows(DROPS), schemas.RATING_DROPS)
    return ratings, drops


def _result(ratings, store):
    return sorted(map(tuple, upsert.current_ratings(ratings, store).collect()))


def _store():
    return os.path.join(tempfile.mkdtemp(prefix="starcast-drops-"), "store")


def test_one_run_applies_every_drop(inputs):
    ratings, drops = inputs
    store = _store()
    assert upsert.apply_drops(drops, store) == 3
    assert _result(ratings, store) == _expected()
    reasons = {r["reason"] for r in upsert.quarantined_lines(ratings.sparkSession, store)
               .collect()}
    assert reasons == {"too_few_fields", "out_of_range"}


def test_runs_in_pieces_and_reruns_give_the_same_result(inputs):
    ratings, drops = inputs
    store = _store()
    assert upsert.apply_drops(drops.where(F.col("drop_id") == 3), store) == 1
    assert upsert.apply_drops(drops, store) == 2
    assert upsert.apply_drops(drops, store) == 0
    assert _result(ratings, store) == _expected()


def test_a_stop_inside_a_drop_leaves_nothing_visible(inputs):
    ratings, drops = inputs
    store = _store()
    spark = ratings.sparkSession
    # Lines of drop 2 written under an attempt that never got committed.
    half = (drops.where(F.col("drop_id") == 2).limit(2)
            .withColumn("user_id", F.lit("ghost")).withColumn("business_id", F.lit("b1"))
            .withColumn("stars", F.lit(1.0)).withColumn("attempt", F.lit(uuid.uuid4().hex))
            .select("user_id", "business_id", "stars", "arrived_at", "line_no", "drop_id",
                    "attempt"))
    half.write.partitionBy("drop_id", "attempt").parquet(f"{store}/applied")
    assert all(r[0] != "ghost" for r in _result(ratings, store))
    upsert.apply_drops(drops, store)
    assert _result(ratings, store) == _expected()
    assert spark.read.parquet(f"{store}/log").select("drop_id").distinct().count() == 3


def _land(spark, drops, folder, order):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for pos, drop_id in enumerate(order):
        part_dir = f"{folder}-staging/{pos}"
        drops.where(F.col("drop_id") == drop_id).dropDuplicates(["line_no"]).coalesce(1) \
            .write.parquet(part_dir)
        path = jvm.org.apache.hadoop.fs.Path(part_dir)
        fs = path.getFileSystem(conf)
        part = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName()
                .startswith("part-")][0]
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
        target = jvm.org.apache.hadoop.fs.Path(f"{folder}/drop-{pos}.parquet")
        fs.rename(part, target)
        fs.setTimes(target, 1_600_000_000_000 + 1000 * pos, -1)


def test_stream_with_restart_matches_the_batch_job(inputs):
    ratings, drops = inputs
    spark = ratings.sparkSession
    run = tempfile.mkdtemp(prefix="starcast-drop-stream-")
    landing, store, ckpt = f"{run}/landing", f"{run}/store", f"{run}/ckpt"
    _land(spark, drops, landing, [1, 3])
    first = sorted(map(tuple, run_rating_drops_stream(spark, landing, ratings, store, ckpt)
                       .collect()))
    assert first != _expected()
    _land(spark, drops, landing + "-late", [2])
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(f"{landing}-late/drop-0.parquet")
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dst = jvm.org.apache.hadoop.fs.Path(f"{landing}/drop-2.parquet")
    fs.rename(src, dst)
    fs.setTimes(dst, 1_600_000_010_000, -1)
    final = sorted(map(tuple, run_rating_drops_stream(spark, landing, ratings, store, ckpt)
                       .collect()))
    assert final == _expected()


def test_waiting_files_are_applied_together(inputs):
    ratings, drops = inputs
    run = tempfile.mkdtemp(prefix="starcast-drop-stream-")
    _land(ratings.sparkSession, drops, f"{run}/landing", [1, 3, 2])
    found = run_rating_drops_stream(ratings.sparkSession, f"{run}/landing", ratings, f"{run}/store", f"{run}/ckpt")
    assert sorted(map(tuple, found.collect())) == _expected()
    attempts = upsert.committed_attempts(ratings.sparkSession, f"{run}/store").collect()
    assert len(attempts) == 3 and len({r.attempt for r in attempts}) == 1


def test_compacted_snapshots_merge_only_newer_drops(inputs):
    ratings, drops = inputs
    store = _store()
    upsert.apply_drops(drops.where(F.col("drop_id") == 3), store)
    first = sorted(map(tuple, upsert.compact(ratings, store).collect()))
    assert first != _expected()
    upsert.apply_drops(drops, store)
    assert _result(ratings, store) == _expected()
    second = sorted(map(tuple, upsert.compact(ratings, store).collect()))
    assert second == _expected()
    # The snapshot keeps what the base held, and later base ratings count, too.
    assert _result(ratings.limit(0), store) == _expected()
    grown = ratings.unionByName(ratings.sparkSession.createDataFrame([("u9", "b9", 2.0, 9)], schemas.RATINGS))
    assert _result(grown, store) == sorted([*_expected(), ("u9", "b9", 2.0, "base")])


def test_a_drop_may_arrive_in_parts(inputs):
    ratings, drops = inputs
    store = _store()
    upsert.apply_drops(drops.where("drop_id != 2 or line_no < 1"), store)
    upsert.compact(ratings, store)
    assert upsert.apply_drops(drops, store) == 1
    assert _result(ratings, store) == _expected()
    assert upsert.quarantined_lines(ratings.sparkSession, store).count() == 2


def test_a_drop_committed_during_compaction_is_kept(inputs, monkeypatch):
    ratings, drops = inputs
    store, merge = _store(), upsert._merged_with_keys
    upsert.apply_drops(drops.where("drop_id = 3"), store)

    def merge_late(*args):
        upsert.apply_drops(drops, store)
        return merge(*args)

    monkeypatch.setattr(upsert, "_merged_with_keys", merge_late)
    upsert.compact(ratings, store)
    monkeypatch.undo()
    assert _result(ratings, store) == _expected()


def test_a_snapshot_rewrites_only_touched_buckets(spark):
    base = spark.createDataFrame([(f"u{i}", "b", 3.0, i) for i in range(200)], schemas.RATINGS)
    store = _store()
    upsert.compact(base, store, rows_per_bucket=20)
    before = upsert._snapshot(spark, store).folders
    small = spark.createDataFrame(_rows([(1, 0, ["u7,b,1.0"])]), schemas.RATING_DROPS)
    upsert.apply_drops(small, store)
    got = {(r["user_id"], r["stars"]) for r in upsert.compact(base, store).collect()}
    after = upsert._snapshot(spark, store).folders
    assert len(before) == 10 and sum(before[b] != after[b] for b in before) == 1
    assert got == {(f"u{i}", 1.0 if i == 7 else 3.0) for i in range(200)}
    assert upsert.compact(base, store).count() == 200
    assert upsert._snapshot(spark, store).folders == after


def test_an_empty_store_and_table(spark):
    none = spark.createDataFrame([], schemas.RATINGS)
    assert upsert.compact(none, store := _store()).count() == 0
    assert upsert.current_ratings(none, store).count() == 0


def test_a_drop_is_written_by_one_task(spark, tmp_path):
    # made-up lines
    lines = spark.range(4000).selectExpr("id % 4 AS drop_id", "timestamp'2022-05-01 00:00:00' AS arrived_at",
                                         "id AS line_no", "concat('u', id, ',b1,4.0') AS line")
    store = str(tmp_path / "store")
    assert upsert.apply_drops(lines.repartition(8), store) == 4
    assert len(list((tmp_path / "store" / "applied").rglob("*.parquet"))) == 4
