"""End-to-end jobs: train, score, predict, evaluate.

``predict_ratings_job`` is the whole workload: read eight inputs with
declared schemas, build and persist the feature tables, fit the boosted
trees on every rating, score every pair (cold and unprofiled ids
included), clamp to [1, 5], write the predictions file and report RMSE and
the error histogram. ``train_rating_model_job`` and ``score_pairs_job``
split it into a fit that saves the model with its id codes and
missing-value fills, and a scoring run that only loads them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.columns import clamp_stars
from starcast.operators import evaluation, importance
from starcast.operators import features as feat
from starcast.operators import model as mdl
from starcast.operators.categories import fit_category_pca
from starcast.operators.refresh import load_pca, save_pca
from starcast.plans.features import persisted_feature_tables, write_table
from starcast.session import work_dir
from starcast.sources.files import FileTables
from starcast.sources.predictions_csv import (read_predictions_by_header,
                                              write_predictions_csv)
from starcast.sources.tables import as_tables

log = logging.getLogger("starcast.jobs")


@dataclass
class PredictionRun:
    predictions: DataFrame      # line_no, user_id, business_id, prediction
    metrics: DataFrame          # n, rmse, b0..b4
    histogram: DataFrame        # bucket, n
    csv_path: str
    model: PipelineModel


def _clamped(scored: DataFrame) -> DataFrame:
    # Every input is imputed, so each pair has a finite score to clamp.
    return scored.select("line_no", "user_id", "business_id",
                         clamp_stars("score").alias("prediction"))


def _report(spark: SparkSession, out_dir: str, pairs: DataFrame,
            predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = pairs.select("line_no", "stars").join(predictions.select("line_no", "prediction"),
                                                     "line_no")
    metrics = write_table(evaluation.metrics(labelled), f"{out_dir}/metrics")
    histogram = write_table(evaluation.error_histogram(labelled), f"{out_dir}/histogram")
    row = metrics.first()
    log.warning("RMSE %s over %s labelled pairs; buckets %s", row["rmse"], row["n"],
                [row[f"b{k}"] for k in range(5)])
    return metrics, histogram


def run_prediction(spark: SparkSession, base_dir: str, out_dir: str,
                   params: mdl.BoosterParams | None = None) -> PredictionRun:
    """Fit on all ratings, score all pairs, write and report. Outputs go to ``out_dir``."""
    params = params or mdl.BoosterParams()
    t = as_tables(spark, base_dir)
    feats = persisted_feature_tables(spark, base_dir, out_dir)
    model = mdl.fit_rating_model(feat.training_matrix(t.ratings, feats), params)
    scored = mdl.score(model, feat.scoring_matrix(t.pairs, feats))
    predictions = write_table(_clamped(scored), f"{out_dir}/predictions")
    csv_path = write_predictions_csv(predictions, f"{out_dir}/predictions.csv")
    metrics, histogram = _report(spark, out_dir, t.pairs, predictions)
    return PredictionRun(predictions, metrics, histogram, csv_path, model)


def predict_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_prediction(spark, base_dir, work_dir(spark, "predict"))
    return run.predictions


def train_model(spark: SparkSession, base_dir: str, model_dir: str,
                params: mdl.BoosterParams | None = None) -> DataFrame:
    """Fit on all ratings; save the model with all it needs under ``model_dir``.

    That is the pipeline with its fills, the id codes and the category components.

    Returns one row (n_rows, train_rmse, baseline_rmse).
    """
    params = params or mdl.BoosterParams()
    t = as_tables(spark, base_dir)
    pca = fit_category_pca(t.businesses)
    save_pca(spark, pca, f"{model_dir}/category_pca")
    feats = persisted_feature_tables(spark, base_dir, f"{model_dir}/features", pca=pca)
    train = feat.training_matrix(t.ratings, feats)
    model = mdl.fit_rating_model(train, params)
    mdl.save_model(model, feats.codes, params, model_dir)
    fitted = mdl.score(model, train).join(t.ratings.select("line_no", "stars"), "line_no")
    return fitted.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.sqrt(F.avg((F.col("score") - F.col("stars")) ** 2)).alias("train_rmse"),
                      F.stddev_pop("stars").alias("baseline_rmse"))


def train_rating_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(train_model(spark, base_dir, work_dir(spark, "model")),
                       f"{work_dir(spark, 'model-report')}/report")


def score_with_saved_model(spark: SparkSession, base_dir: str, model_dir: str,
                           out_dir: str) -> DataFrame:
    """Score pairs with a saved model, its codes, fills and category components.

    Nothing is fitted again.

    Feature tables are rebuilt from the current side tables; ids unknown to
    the saved codes get a null code, which the saved fills replace.
    """
    model, codes, _ = mdl.load_model(spark, model_dir)
    pca = load_pca(spark, f"{model_dir}/category_pca")
    t = as_tables(spark, base_dir)
    feats = feat.FeatureTables(
        codes=codes,
        users=write_table(feat.user_features(t.users, t.tips, t.reviews),
                          f"{out_dir}/user_features"),
        businesses=write_table(feat.business_features(t.businesses, t.checkins, t.tips,
                                                      t.photos, t.reviews, pca),
                               f"{out_dir}/business_features"))
    scored = mdl.score(model, feat.scoring_matrix(t.pairs, feats))
    predictions = write_table(_clamped(scored), f"{out_dir}/predictions")
    write_predictions_csv(predictions, f"{out_dir}/predictions.csv")
    _report(spark, out_dir, t.pairs, predictions)
    return predictions


def score_raw_files(spark: SparkSession, files: FileTables, model_dir: str, out_dir: str) -> DataFrame:
    """(position, user_id, business_id, prediction) for each line of the pairs file, headers not counted.

    The second of two separate runs over raw files: the first is ``train_model`` on ``FileTables``.
    This one reads the files again and what the first one saved, fits nothing, writes one
    predictions CSV below ``out_dir`` and reports the errors over pairs with known stars.
    """
    return (score_with_saved_model(spark, files, model_dir, out_dir)
            .select(F.col("line_no").alias("position"), "user_id", "business_id", "prediction"))


def train_rating_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_no, fitted): the fitted model's unclamped scores on every rating."""
    t = as_tables(spark, base_dir)
    feats = persisted_feature_tables(spark, base_dir, work_dir(spark, "features"))
    train = feat.training_matrix(t.ratings, feats)
    model = mdl.fit_rating_model(train)
    return mdl.score(model, train).select("line_no", F.col("score").alias("fitted"))


def predict_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_no, user_id, business_id, score): raw scores for every pair."""
    t = as_tables(spark, base_dir)
    feats = persisted_feature_tables(spark, base_dir, work_dir(spark, "features"))
    model = mdl.fit_rating_model(feat.training_matrix(t.ratings, feats))
    return mdl.score(model, feat.scoring_matrix(t.pairs, feats))


def evaluate_predictions_file(spark: SparkSession, pairs: DataFrame, csv_path: str) -> DataFrame:
    """Read a predictions file by its header, align it to the pairs, report metrics."""
    preds = read_predictions_by_header(spark, csv_path)
    aligned = evaluation.align_predictions(pairs, preds)
    return evaluation.metrics(aligned.where(F.col("prediction").isNotNull()))


def model_importance(spark: SparkSession, base_dir: str, out_dir: str,
                     params: mdl.BoosterParams | None = None) -> DataFrame:
    """Fit on all ratings, once, and measure on the labelled pairs what each input adds."""
    t = as_tables(spark, base_dir)
    feats = persisted_feature_tables(spark, base_dir, out_dir)
    model = mdl.fit_rating_model(feat.training_matrix(t.ratings, feats), params)
    labelled = feat.scoring_matrix(t.pairs, feats).join(
        t.pairs.select("line_no", "stars").where(F.col("stars").isNotNull()), "line_no")
    return importance.feature_importance(model, labelled)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_importance(spark, base_dir, work_dir(spark, "importance"))


# ------------------------------------------------------------ rating drops

def ingest_drops(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """Apply pending delivered files to the drop store; return the upserted ratings.

    The merged ratings table is written as the store's next snapshot and
    read back.
    """
    from starcast.operators.upsert import apply_drops, compact
    t = as_tables(spark, base_dir)
    apply_drops(t.rating_drops, store)
    return compact(t.ratings, store)


def ingest_rating_drops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_drops(spark, base_dir, work_dir(spark, "drop-store"))


INGEST_RATING_DROPS_JOB_SQL = r"""
WITH l AS (
  SELECT drop_id, arrived_at, line_no, string_split(line, ',') AS f FROM rating_drops
  WHERE NOT starts_with(line, 'user_id')),
p AS (
  SELECT drop_id, arrived_at, line_no, len(f) AS n, f[1] AS f1, f[2] AS f2,
         CASE WHEN len(f) >= 3 THEN regexp_replace(f[3], '^\s+|\s+$', '', 'g') END AS f3
  FROM l),
q AS (
  SELECT *, CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(f3 AS DOUBLE) END AS stars
  FROM p),
u AS (
  SELECT f1 AS user_id, f2 AS business_id, stars, 'drop' AS source, 1 AS prio,
         arrived_at, drop_id, line_no
  FROM q WHERE n >= 3 AND f1 <> '' AND f2 <> '' AND stars >= 1 AND stars <= 5
  UNION ALL
  SELECT user_id, business_id, stars, 'base', 0, TIMESTAMP '1970-01-01', -1, line_no
  FROM ratings)
SELECT user_id, business_id, stars, source FROM u
QUALIFY row_number() OVER (PARTITION BY user_id, business_id
                           ORDER BY prio DESC, arrived_at DESC, drop_id DESC,
                                    line_no DESC) = 1
"""


# ------------------------------------------------------------ parameter search

# Settings tried by default: tree count, depth and learning rate around the
# default settings, with fewer trees so that a search stays affordable.
DEFAULT_GRID = [
    mdl.BoosterParams(n_trees=60, max_depth=5, learning_rate=0.1),
    mdl.BoosterParams(n_trees=60, max_depth=7, learning_rate=0.1),
    mdl.BoosterParams(n_trees=60, max_depth=9, learning_rate=0.1, min_rows_per_leaf=8),
    mdl.BoosterParams(n_trees=120, max_depth=5, learning_rate=0.05, feature_fraction=0.5),
]


def search_booster_params(spark: SparkSession, base_dir: str, out_dir: str,
                          grid: list[mdl.BoosterParams] | None = None,
                          parallelism: int = 4) -> DataFrame:
    """Fit one model per setting on all ratings and rank them by RMSE on the pairs.

    Feature tables and both matrices are built once; fits run as concurrent Spark jobs from a
    small thread pool.
    """
    from concurrent.futures import ThreadPoolExecutor
    from dataclasses import asdict

    grid = grid or DEFAULT_GRID
    t = as_tables(spark, base_dir)
    feats = persisted_feature_tables(spark, base_dir, out_dir)
    train = write_table(feat.training_matrix(t.ratings, feats), f"{out_dir}/training")
    scoring = write_table(feat.scoring_matrix(t.pairs, feats), f"{out_dir}/scoring")
    labelled = t.pairs.select("line_no", "stars").where(F.col("stars").isNotNull())

    def one(params: mdl.BoosterParams) -> dict:
        model = mdl.fit_rating_model(train, params)
        scored = _clamped(mdl.score(model, scoring)).join(labelled, "line_no")
        row = evaluation.rmse(scored).first()
        return {**asdict(params), "n": row["n"], "rmse": row["rmse"]}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, grid))
    schema = ("n_trees int, max_depth int, learning_rate double, feature_fraction double, "
              "row_fraction double, min_rows_per_leaf int, seed int, max_bins int, n bigint, "
              "rmse double")
    ranked = sorted(results, key=lambda r: (r["rmse"] is None, r["rmse"]))
    rows = [(*[r[c.split()[0]] for c in schema.split(", ")], rank)
            for rank, r in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, schema + ", rank int")


def tune_booster_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_booster_params(spark, base_dir, work_dir(spark, "tune"))
