"""Runnable reports over the input tables: ``fn(spark, base_dir) -> DataFrame``.

Each function reads the tables it needs from ``base_dir`` with declared
schemas and returns a lazy DataFrame. Where the result can be stated in
plain SQL, the ``*_SQL`` constant beside the function states it over the
same tables (as DuckDB views named after the tables); the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import activity, analytics, baskets, categories, ids, profiles
from starcast.operators.baseline import baseline_bias_predictions as _bias
from starcast.operators.evaluation import global_mean_rmse as _global_mean_rmse
from starcast.operators.features import cold_start_entities as _cold
from starcast.operators.features import orphan_activity as _orphans
from starcast.sources import rating_lines
from starcast.sources.tables import as_tables

# ---------------------------------------------------------------- activity

TIPS_PER_BUSINESS_SQL = """
SELECT business_id, count(*) AS b_tip FROM tips GROUP BY business_id
"""


def tips_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.tips_per_business(as_tables(spark, base_dir).tips)


TIPS_PER_USER_SQL = """
SELECT user_id, count(*) AS u_tip FROM tips GROUP BY user_id
"""


def tips_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.tips_per_user(as_tables(spark, base_dir).tips)


PHOTOS_PER_BUSINESS_SQL = """
SELECT business_id, count(DISTINCT photo_id) AS b_photo FROM photos GROUP BY business_id
"""


def photos_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.photos_per_business(as_tables(spark, base_dir).photos)


def _votes_sql(key: str, prefix: str) -> str:
    cols = ",\n  ".join(f"coalesce(sum({v}), 0) AS {prefix}_{v}_sum, avg({v}) AS {prefix}_{v}_avg"
                        for v in ("useful", "funny", "cool"))
    return f"""
WITH once AS (
  SELECT review_id, any_value({key}) AS {key}, any_value(useful) AS useful,
         any_value(funny) AS funny, any_value(cool) AS cool
  FROM reviews GROUP BY review_id)
SELECT {key}, count(*) AS n_reviews,
  {cols}
FROM once GROUP BY {key}
"""


REVIEW_VOTES_BY_BUSINESS_SQL = _votes_sql("business_id", "b")
REVIEW_VOTES_BY_USER_SQL = _votes_sql("user_id", "u")


def review_votes_by_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.review_votes_by_business(as_tables(spark, base_dir).reviews)


def review_votes_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.review_votes_by_user(as_tables(spark, base_dir).reviews)


# ------------------------------------------------------------ profiles

def business_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.business_profile(as_tables(spark, base_dir).businesses)


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.user_profile(as_tables(spark, base_dir).users)


TOKEN_COUNTS_SQL = """
SELECT line_no, user_id,
  CASE WHEN friends IS NULL THEN 0
       ELSE length(friends) - length(replace(friends, ',', '')) + 1 END AS u_friend,
  CASE WHEN elite IS NULL THEN 0
       ELSE length(elite) - length(replace(elite, ',', '')) + 1 END AS u_elite
FROM users
"""


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.token_counts(as_tables(spark, base_dir).users)


def hours_entry_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.hours_entry_count(as_tables(spark, base_dir).businesses)


def checkin_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.checkin_stats(as_tables(spark, base_dir).checkins)


TENURE_DAYS_SQL = """
SELECT line_no, user_id,
  CASE WHEN regexp_full_match(member_since, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN date_diff('day',
              try_cast(strptime(member_since, '%Y-%m-%d') AS DATE), DATE '2022-04-01')
  END AS u_since
FROM users
"""


def tenure_days(spark: SparkSession, base_dir: str, anchor: str = "2022-04-01") -> DataFrame:
    return profiles.tenure(as_tables(spark, base_dir).users, anchor)


LATEST_PROFILE_RECORDS_SQL = """
SELECT 'businesses' AS table_name, business_id AS id, max(line_no) AS line_no,
       count(*) AS n_records FROM businesses GROUP BY business_id
UNION ALL
SELECT 'users', user_id, max(line_no), count(*) FROM users GROUP BY user_id
UNION ALL
SELECT 'checkins', business_id, max(line_no), count(*) FROM checkins GROUP BY business_id
"""


# -------------------------------------------------------------- ids

DISTINCT_IDS_SQL = """
SELECT 'ratings' AS source, 'user' AS entity, user_id AS id, count(*) AS n_rows
  FROM ratings GROUP BY user_id
UNION ALL SELECT 'ratings', 'business', business_id, count(*) FROM ratings GROUP BY business_id
UNION ALL SELECT 'pairs', 'user', user_id, count(*) FROM pairs GROUP BY user_id
UNION ALL SELECT 'pairs', 'business', business_id, count(*) FROM pairs GROUP BY business_id
"""


def distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return ids.distinct_ids(t.ratings, t.pairs)


_IDS_CTE = """
WITH occ AS (
  SELECT 'user' AS entity, user_id AS id, 1 AS r, 0 AS p FROM ratings
  UNION ALL SELECT 'business', business_id, 1, 0 FROM ratings
  UNION ALL SELECT 'user', user_id, 0, 1 FROM pairs
  UNION ALL SELECT 'business', business_id, 0, 1 FROM pairs),
ids AS (SELECT entity, id, sum(r) AS n_ratings, sum(p) AS n_pairs FROM occ GROUP BY entity, id)
"""

ID_UNIVERSE_SQL = _IDS_CTE + """
SELECT entity, id, n_ratings > 0 AS in_ratings, n_pairs > 0 AS in_pairs FROM ids
"""

ENCODE_IDS_SQL = _IDS_CTE + """
SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY id) - 1 AS code FROM ids
"""

COLD_START_ENTITIES_SQL = _IDS_CTE + """
SELECT entity, id, n_ratings, n_pairs FROM ids
WHERE (entity = 'user' AND id NOT IN (SELECT user_id FROM users))
   OR (entity = 'business' AND id NOT IN (SELECT business_id FROM businesses))
"""


def id_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return ids.id_universe(t.ratings, t.pairs)


def encode_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return ids.encode_ids(t.ratings, t.pairs)


def cold_start_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return _cold(t.ratings, t.pairs, t.users, t.businesses)


ORPHAN_ACTIVITY_SQL = """
SELECT 'checkins' AS dataset, 'business_id' AS key_column, business_id AS id, count(*) AS n
  FROM checkins WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY 3
UNION ALL SELECT 'tips', 'business_id', business_id, count(*)
  FROM tips WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY 3
UNION ALL SELECT 'photos', 'business_id', business_id, count(*)
  FROM photos WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY 3
UNION ALL SELECT 'reviews', 'business_id', business_id, count(*)
  FROM reviews WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY 3
UNION ALL SELECT 'tips', 'user_id', user_id, count(*)
  FROM tips WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
UNION ALL SELECT 'reviews', 'user_id', user_id, count(*)
  FROM reviews WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
"""


def orphan_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return _orphans(t.checkins, t.tips, t.photos, t.reviews, t.users, t.businesses)


# ---------------------------------------------------------- baskets


def user_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.user_baskets(as_tables(spark, base_dir).ratings)


def business_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.business_baskets(as_tables(spark, base_dir).ratings)


def complete_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return baskets.complete_baskets(t.ratings, t.pairs)


# -------------------------------------------------------- categories


def category_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.tokens_per_record(as_tables(spark, base_dir).businesses)


HAS_CATEGORY_SQL = """
SELECT line_no, business_id,
  CAST(list_contains(string_split(coalesce(categories, ''), ', '), 'Food') AS INTEGER) AS flag
FROM businesses
"""


def has_category(spark: SparkSession, base_dir: str, category: str = "Food") -> DataFrame:
    from starcast.functions.columns import has_category as _has
    toks = categories.tokens_per_record(as_tables(spark, base_dir).businesses)
    return toks.select("line_no", "business_id", _has("tokens", category).alias("flag"))


CATEGORY_VOCABULARY_SQL = """
WITH t AS (
  SELECT DISTINCT line_no, unnest(string_split(coalesce(categories, ''), ', ')) AS category
  FROM businesses),
c AS (SELECT category, count(*) AS n_records FROM t GROUP BY category)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS position,
       n_records
FROM c
"""


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.category_vocabulary(as_tables(spark, base_dir).businesses)


def category_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return categories.category_multi_hot(as_tables(spark, base_dir).businesses)


def category_pca(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    return categories.category_pca(as_tables(spark, base_dir).businesses, k)


def category_pca_variance(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    return categories.category_pca_variance(as_tables(spark, base_dir).businesses, k)


# ---------------------------------------------------------- baselines

GLOBAL_MEAN_RMSE_SQL = """
WITH m AS (SELECT avg(stars) AS mean_stars FROM ratings)
SELECT m.mean_stars, count(p.stars) AS n, sqrt(avg((m.mean_stars - p.stars) ^ 2)) AS rmse
FROM m LEFT JOIN pairs p ON p.stars IS NOT NULL GROUP BY m.mean_stars
"""


def global_mean_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return _global_mean_rmse(t.ratings, t.pairs)


BASELINE_BIAS_PREDICTIONS_SQL = """
WITH mu AS (SELECT avg(stars) AS mu FROM ratings),
bu AS (SELECT user_id, avg(stars - mu) AS bu FROM ratings, mu GROUP BY user_id),
bb AS (SELECT r.business_id, avg(r.stars - mu.mu - bu.bu) AS bb
       FROM ratings r, mu, bu WHERE r.user_id = bu.user_id GROUP BY r.business_id),
raw AS (
  SELECT p.line_no, mu.mu + coalesce(bu.bu, 0) + coalesce(bb.bb, 0) AS s
  FROM pairs p CROSS JOIN mu LEFT JOIN bu ON p.user_id = bu.user_id
  LEFT JOIN bb ON p.business_id = bb.business_id)
SELECT line_no, CASE WHEN s < 1 THEN 1.0 WHEN s > 5 THEN 5.0 ELSE s END AS prediction FROM raw
"""


def baseline_bias_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return _bias(t.ratings, t.pairs)


# ---------------------------------------------------------- analytics


def approx_distinct_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_distinct_raters(as_tables(spark, base_dir).ratings)


def approx_star_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_star_quantiles(as_tables(spark, base_dir).reviews)


def approx_user_activity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_user_activity_quantiles(as_tables(spark, base_dir).ratings)


RATING_DISTRIBUTION_BY_BUSINESS_SQL = """
SELECT business_id, count(*) AS n,
  count(*) FILTER (WHERE stars = 1.0) AS s1, count(*) FILTER (WHERE stars = 2.0) AS s2,
  count(*) FILTER (WHERE stars = 3.0) AS s3, count(*) FILTER (WHERE stars = 4.0) AS s4,
  count(*) FILTER (WHERE stars = 5.0) AS s5, avg(stars) AS mean_stars
FROM ratings GROUP BY business_id
"""


def rating_distribution_by_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rating_distribution_by_business(as_tables(spark, base_dir).ratings)


_BUSINESS_CATEGORIES_CTE = """
WITH latest AS (
  SELECT business_id, arg_max(categories, line_no) AS categories,
         max(line_no) AS line_no
  FROM businesses GROUP BY business_id),
latest_cat AS (
  SELECT l.business_id, b.categories FROM latest l
  JOIN businesses b ON b.business_id = l.business_id AND b.line_no = l.line_no
  GROUP BY l.business_id, b.categories),
bc AS (SELECT DISTINCT business_id,
         unnest(string_split(coalesce(categories, ''), ', ')) AS category FROM latest_cat),
rb AS (SELECT business_id, count(*) AS n_ratings, sum(stars) AS s FROM ratings
       GROUP BY business_id)
"""

CATEGORY_RATING_SUMMARY_SQL = _BUSINESS_CATEGORIES_CTE + """
SELECT category, count(*) AS n_businesses, coalesce(sum(n_ratings), 0) AS n_ratings,
       sum(s) / sum(n_ratings) AS mean_stars
FROM bc LEFT JOIN rb USING (business_id) GROUP BY category
"""

TOP_BUSINESSES_PER_CATEGORY_SQL = _BUSINESS_CATEGORIES_CTE + """
SELECT category, CAST(rank AS INTEGER) AS rank, business_id, n_ratings FROM (
  SELECT category, business_id, n_ratings,
         row_number() OVER (PARTITION BY category ORDER BY n_ratings DESC, business_id) AS rank
  FROM bc JOIN rb USING (business_id)) WHERE rank <= 10
"""


def category_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return analytics.category_rating_summary(t.ratings, t.businesses)


def top_businesses_per_category(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = as_tables(spark, base_dir)
    return analytics.top_businesses_per_category(t.ratings, t.businesses, k)


DUPLICATE_RATINGS_REPORT_SQL = """
SELECT user_id, business_id, count(*) AS n_rows, count(DISTINCT stars) AS n_values,
       arg_min(stars, line_no) AS first_stars, arg_max(stars, line_no) AS last_stars
FROM ratings GROUP BY user_id, business_id HAVING count(*) >= 2
"""


def duplicate_ratings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.duplicate_ratings_report(as_tables(spark, base_dir).ratings)


def checkin_slot_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.checkin_slot_totals(as_tables(spark, base_dir).checkins)


HELD_OUT_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT user_id, business_id FROM ratings),
v AS (SELECT user_id, business_id, count(DISTINCT review_id) AS n_reviews FROM reviews
      GROUP BY user_id, business_id)
SELECT p.line_no, r.user_id IS NOT NULL AS in_ratings, v.user_id IS NOT NULL AS in_reviews,
       coalesce(v.n_reviews, 0) AS n_reviews
FROM pairs p
LEFT JOIN r ON r.user_id = p.user_id AND r.business_id = p.business_id
LEFT JOIN v ON v.user_id = p.user_id AND v.business_id = p.business_id
WHERE r.user_id IS NOT NULL OR v.user_id IS NOT NULL
"""


def held_out_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    return analytics.held_out_overlap(t.pairs, t.ratings, t.reviews)


# -------------------------------------------------------- rating lines

_FIELDS_CTE = r"""
WITH l AS (
  SELECT drop_id, line_no, line, string_split(line, ',') AS f FROM rating_drops
  WHERE NOT starts_with(line, 'user_id')),
p AS (
  SELECT drop_id, line_no, line, len(f) AS n, f[1] AS f1, f[2] AS f2,
         CASE WHEN len(f) >= 3 THEN regexp_replace(f[3], '^\s+|\s+$', '', 'g') END AS f3
  FROM l),
q AS (
  SELECT *, CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(f3 AS DOUBLE) END AS stars
  FROM p),
c AS (
  SELECT *, CASE WHEN n < 3 THEN 'too_few_fields'
                 WHEN f1 = '' OR f2 = '' THEN 'empty_id'
                 WHEN stars IS NULL THEN 'bad_stars'
                 WHEN stars < 1 OR stars > 5 THEN 'out_of_range' END AS reason
  FROM q)
"""

DROP_HEADER_LINES_SQL = """
SELECT drop_id, line_no, line FROM rating_drops WHERE NOT starts_with(line, 'user_id')
"""

PARSE_RATING_LINES_SQL = _FIELDS_CTE + """
SELECT drop_id, line_no, f1 AS user_id, f2 AS business_id, stars FROM c WHERE reason IS NULL
"""

QUARANTINE_RATING_LINES_SQL = _FIELDS_CTE + """
SELECT drop_id, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

PARSE_PAIR_LINES_SQL = _FIELDS_CTE + """
SELECT drop_id, line_no, f1 AS user_id, f2 AS business_id, stars FROM c
WHERE n >= 2 AND f1 <> '' AND f2 <> ''
"""


def drop_header_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_lines.drop_header_lines(as_tables(spark, base_dir).rating_drops) \
        .select("drop_id", "line_no", "line")


def parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_lines.parse_rating_lines(as_tables(spark, base_dir).rating_drops)


def quarantine_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_lines.quarantine_rating_lines(as_tables(spark, base_dir).rating_drops)


def parse_pair_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_lines.parse_pair_lines(as_tables(spark, base_dir).rating_drops)



# ------------------------------------------------------- item similarity

BUSINESS_PAIR_SIMILARITY_SQL = """
WITH latest AS (
  SELECT user_id, business_id, arg_max(stars, line_no) AS stars FROM ratings
  GROUP BY user_id, business_id),
p AS (
  SELECT a.business_id AS b1, b.business_id AS b2, count(*) AS n,
         sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * a.stars) AS sxx,
         sum(b.stars * b.stars) AS syy, sum(a.stars * b.stars) AS sxy
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY a.business_id, b.business_id)
SELECT b1, b2, n AS n_common,
       (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS similarity
FROM p WHERE n >= 3 AND (n * sxx - sx * sx) * (n * syy - sy * sy) > 0
"""


def business_pair_similarity(spark: SparkSession, base_dir: str,
                             min_common: int = 3) -> DataFrame:
    from starcast.operators.similarity import business_pair_similarity as _similarity
    return _similarity(as_tables(spark, base_dir).ratings, min_common)
