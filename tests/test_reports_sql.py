"""Each report with stated SQL returns exactly what the SQL returns over the same tables."""

from __future__ import annotations

import pytest

from sql_compare import assert_matches_sql
from starcast.plans import features, jobs, quality, reports
from starcast.streaming import review_counts

CASES = [
    ("tips_per_business", reports.tips_per_business, reports.TIPS_PER_BUSINESS_SQL),
    ("tips_per_user", reports.tips_per_user, reports.TIPS_PER_USER_SQL),
    ("photos_per_business", reports.photos_per_business, reports.PHOTOS_PER_BUSINESS_SQL),
    ("review_votes_by_business", reports.review_votes_by_business,
     reports.REVIEW_VOTES_BY_BUSINESS_SQL),
    ("review_votes_by_user", reports.review_votes_by_user, reports.REVIEW_VOTES_BY_USER_SQL),
    ("latest_profile_records", features.latest_profile_records,
     reports.LATEST_PROFILE_RECORDS_SQL),
    ("has_category", reports.has_category, reports.HAS_CATEGORY_SQL),
    ("category_vocabulary", reports.category_vocabulary, reports.CATEGORY_VOCABULARY_SQL),
    ("encode_ids", reports.encode_ids, reports.ENCODE_IDS_SQL),
    ("id_universe", reports.id_universe, reports.ID_UNIVERSE_SQL),
    ("distinct_ids", reports.distinct_ids, reports.DISTINCT_IDS_SQL),
    ("cold_start_entities", reports.cold_start_entities, reports.COLD_START_ENTITIES_SQL),
    ("orphan_activity", reports.orphan_activity, reports.ORPHAN_ACTIVITY_SQL),
    ("quarantine_rating_lines", reports.quarantine_rating_lines,
     reports.QUARANTINE_RATING_LINES_SQL),
    ("parse_rating_lines", reports.parse_rating_lines, reports.PARSE_RATING_LINES_SQL),
    ("parse_pair_lines", reports.parse_pair_lines, reports.PARSE_PAIR_LINES_SQL),
    ("drop_header_lines", reports.drop_header_lines, reports.DROP_HEADER_LINES_SQL),
    ("validate_inputs_job", quality.validate_inputs_job, quality.VALIDATE_INPUTS_JOB_SQL),
    ("load_side_tables", quality.load_side_tables, quality.LOAD_SIDE_TABLES_SQL),
    ("global_mean_rmse", reports.global_mean_rmse, reports.GLOBAL_MEAN_RMSE_SQL),
    ("baseline_bias_predictions", reports.baseline_bias_predictions,
     reports.BASELINE_BIAS_PREDICTIONS_SQL),
    ("held_out_overlap", reports.held_out_overlap, reports.HELD_OUT_OVERLAP_SQL),
    ("token_counts", reports.token_counts, reports.TOKEN_COUNTS_SQL),
    ("tenure_days", reports.tenure_days, reports.TENURE_DAYS_SQL),
    ("rating_distribution_by_business", reports.rating_distribution_by_business,
     reports.RATING_DISTRIBUTION_BY_BUSINESS_SQL),
    ("category_rating_summary", reports.category_rating_summary,
     reports.CATEGORY_RATING_SUMMARY_SQL),
    ("top_businesses_per_category", reports.top_businesses_per_category,
     reports.TOP_BUSINESSES_PER_CATEGORY_SQL),
    ("duplicate_ratings_report", reports.duplicate_ratings_report,
     reports.DUPLICATE_RATINGS_REPORT_SQL),
    ("daily_review_counts_watermarked", review_counts.daily_review_counts_watermarked,
     review_counts.DAILY_REVIEW_COUNTS_WATERMARKED_SQL),
    ("ingest_rating_drops_job", jobs.ingest_rating_drops_job, jobs.INGEST_RATING_DROPS_JOB_SQL),
    ("business_pair_similarity", reports.business_pair_similarity,
     reports.BUSINESS_PAIR_SIMILARITY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf01, name, query, sql):
    assert_matches_sql(query(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)
