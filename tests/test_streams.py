"""Review streams: vote totals with redelivery and restart; watermarked daily counts.

Reviews here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from sql_compare import assert_matches_sql

from starcast.operators.activity import review_votes_by_business
from starcast.sources import schemas
from starcast.streaming import review_counts
from starcast.streaming.review_votes import run_review_votes_stream

D = dt.datetime


def _review(rid, biz, votes, date, loaded):
    useful, funny, cool = votes
    return (rid, "u-" + rid, biz, 4.0, useful, funny, cool, "text", date, loaded)


BATCHES = [
    [_review("r1", "b1", (1, 0, 2), D(2020, 1, 1), D(2020, 1, 1, 5)),
     _review("r2", "b1", (None, 1, 0), D(2020, 1, 2), D(2020, 1, 2, 5))],
    [_review("r3", "b2", (3, 3, 3), D(2020, 1, 3), D(2020, 1, 3, 5)),
     _review("r1", "b1", (1, 0, 2), D(2020, 1, 1), D(2020, 1, 1, 5))],
    [_review("r4", "b1", (None, None, None), D(2020, 1, 4), D(2020, 1, 4, 5)),
     _review("r5", "b3", (0, 0, 0), D(2019, 12, 1), D(2020, 1, 5))],
]


def _write_batch(spark, rows, folder, pos):
    df = spark.createDataFrame(rows, schemas.REVIEWS).coalesce(1)
    staging = f"{folder}-staging/{pos}"
    df.write.parquet(staging)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName()
            .startswith("part-")][0]
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch-{pos}.parquet")
    fs.rename(part, target)
    fs.setTimes(target, 1_600_000_000_000 + 1000 * pos, -1)


def _sorted(df):
    return sorted(tuple(None if v is None else round(v, 9) if isinstance(v, float) else v
                        for v in r) for r in df.collect())


def test_vote_stream_counts_redelivered_reviews_once_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="starcast-votes-")
    landing, store, ckpt = f"{run}/landing", f"{run}/store", f"{run}/ckpt"
    for pos in (0, 1):
        _write_batch(spark, BATCHES[pos], landing, pos)
    run_review_votes_stream(spark, landing, store, ckpt).collect()
    _write_batch(spark, BATCHES[2], landing, 2)
    got = run_review_votes_stream(spark, landing, store, ckpt)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schemas.REVIEWS)
    expected = review_votes_by_business(everything)
    assert _sorted(got) == _sorted(expected.select(*got.columns))
    b1 = {r["business_id"]: r for r in got.collect()}["b1"]
    assert b1["n_reviews"] == 3 and b1["b_useful_sum"] == 1 and b1["b_useful_avg"] == 1.0


def test_daily_counts_flag_rows_behind_the_watermark(spark):
    rows = [r for b in BATCHES for r in b]
    counts = {(r["business_id"], r["day"]): (r["n"], r["n_late"])
              for r in review_counts.daily_review_counts(
                  spark.createDataFrame(rows, schemas.REVIEWS)).collect()}
    # r5 was written a month before the latest earlier review: late.
    assert counts[("b3", dt.date(2019, 12, 1))] == (0, 1)
    assert counts[("b1", dt.date(2020, 1, 1))] == (1, 0)
    assert sum(n for n, _ in counts.values()) == 4


def test_daily_counts_stream_emits_closed_days(spark):
    run = tempfile.mkdtemp(prefix="starcast-daily-")
    for pos, batch in enumerate(_closing_batches()):
        _write_batch(spark, batch, f"{run}/landing", pos)
    name = "daily_counts_" + run.rsplit("-", 1)[-1].replace("/", "_")
    query = review_counts.daily_review_counts_stream(spark, f"{run}/landing", f"{run}/ckpt",
                                                     name)
    query.processAllAvailable()
    query.stop()
    got = spark.table(name).where(F.col("business_id") == "b1").collect()
    assert {(r["day"], r["n"]) for r in got} == {(dt.date(2020, 1, 1), 2), (dt.date(2020, 1, 2), 1),
                                                 (dt.date(2020, 1, 4), 1)}


def test_exact_daily_counts_stream_restarts_to_the_batch_result(spark):
    run = tempfile.mkdtemp(prefix="starcast-exact-")
    landing, store, ckpt = f"{run}/landing", f"{run}/store", f"{run}/ckpt"
    for pos in (0, 1):
        _write_batch(spark, BATCHES[pos], landing, pos)
    review_counts.run_exact_daily_counts_stream(spark, landing, store, ckpt).collect()
    _write_batch(spark, BATCHES[2], landing, 2)
    got = review_counts.run_exact_daily_counts_stream(spark, landing, store, ckpt)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schemas.REVIEWS)
    expected = review_counts.daily_review_counts(everything)
    assert _sorted(got) == _sorted(expected.select(*got.columns))


def _closing_batches():
    late = [_review("r6", "b1", (0, 0, 0), D(2020, 1, 1, 9), D(2020, 1, 9, 5)),
            _review("r7", "b2", (0, 0, 0), D(2020, 1, 9), D(2020, 1, 9, 6))]
    return [*BATCHES, late, [_review("r8", "b1", (0, 0, 0), D(2020, 1, 20), D(2020, 1, 20))]]


def test_closed_days_survive_a_stop_before_the_commit(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="starcast-closed-")
    landing, store, ckpt = f"{run}/landing", f"{run}/store", f"{run}/ckpt"
    for pos, batch in enumerate(_closing_batches()):
        _write_batch(spark, batch, landing, pos)
    whole, calls = review_counts._summed, []

    def stopped(counts):
        calls.append(1)
        if len(calls) == 5:        # the last batch has written its counts, but no closed days
            raise RuntimeError("stopped for the test")
        return whole(counts)

    monkeypatch.setattr(review_counts, "_summed", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        review_counts.run_exact_daily_counts_stream(spark, landing, store, ckpt)
    monkeypatch.undo()
    got = review_counts.run_exact_daily_counts_stream(spark, landing, store, ckpt)
    closed = sorted((r["business_id"], r["day"], r["n"]) for r in review_counts.closed_days(spark, store).collect())
    assert closed == [("b1", dt.date(2020, 1, 1), 2), ("b1", dt.date(2020, 1, 2), 1), ("b1", dt.date(2020, 1, 4), 1),
                      ("b2", dt.date(2020, 1, 3), 1), ("b2", dt.date(2020, 1, 9), 1)]
    late = {(r["business_id"], r["day"]): r["n_late"] for r in got.collect()}
    assert late[("b1", dt.date(2020, 1, 1))] == 0 and late[("b3", dt.date(2019, 12, 1))] == 1


@pytest.mark.parametrize("partitions", ["4", "32"])
def test_daily_counts_are_exact_for_any_number_of_partitions(spark, sf01, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_matches_sql(review_counts.daily_review_counts_watermarked(spark, sf01),
                           review_counts.DAILY_REVIEW_COUNTS_WATERMARKED_SQL, sf01)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
