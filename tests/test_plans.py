"""Physical plans: no Python per row, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from starcast.operators import features as feat
from starcast.plans import features, quality, reports
from starcast.plans.features import persisted_feature_tables
from starcast.sources.tables import Tables
from starcast.streaming import review_counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [reports.review_votes_by_business, reports.business_profile, reports.user_profile,
           reports.encode_ids, reports.orphan_activity, reports.cold_start_entities,
           reports.category_multi_hot, reports.category_pca, reports.baseline_bias_predictions,
           reports.top_businesses_per_category, reports.held_out_overlap,
           reports.parse_rating_lines, quality.validate_inputs_job,
           review_counts.daily_review_counts_watermarked, features.user_features]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_rows_and_no_cartesian_product(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(reports.tips_per_business(spark, sf001))
    assert "ReadSchema: struct<business_id:string>" in plan
    plan = _plan(reports.review_votes_by_user(spark, sf001))
    assert "text" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_design_matrix_keeps_one_row_per_rating(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("feats"))
    feats = persisted_feature_tables(spark, sf001, out)
    t = Tables(spark, sf001)
    assert feat.training_matrix(t.ratings, feats).count() == t.ratings.count()
    assert feat.scoring_matrix(t.pairs, feats).count() == t.pairs.count()


def test_design_matrix_exchanges_its_rows_once_per_id(spark, sf001, tmp_path_factory):
    feats = persisted_feature_tables(spark, sf001, str(tmp_path_factory.mktemp("exchanged")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(feat.training_matrix(Tables(spark, sf001).ratings, feats))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("LeftOuter") == 2 and plan.count("FullOuter") == 2


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    df = reports.top_businesses_per_category(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "WindowGroupLimit" in final and "Partial" in final
