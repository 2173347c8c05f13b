"""Feature-table queries: build, persist and read back.

Feature tables are written as Parquet below the shared work folder; the
matrices are then joined against the written tables, which cuts the
lineage (a lost executor replays from the files, not from the raw inputs)
and lets training and scoring reuse one build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import features as feat
from starcast.operators import latest as latest_ops
from starcast.operators.categories import CategoryPCA
from starcast.operators.model import assemble_features as _assemble
from starcast.session import work_dir
from starcast.sources.tables import as_tables


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def persisted_feature_tables(spark: SparkSession, base_dir: str, out_dir: str,
                             k: int = 8, pca: CategoryPCA | None = None) -> feat.FeatureTables:
    """Build codes and both feature tables from ``base_dir`` and write them to ``out_dir``."""
    t = as_tables(spark, base_dir)
    built = feat.build_feature_tables(t.ratings, t.pairs, t.businesses, t.users, t.checkins,
                                      t.tips, t.photos, t.reviews, k, pca)
    return feat.FeatureTables(codes=write_table(built.codes, f"{out_dir}/codes"),
                              users=write_table(built.users, f"{out_dir}/user_features"),
                              businesses=write_table(built.businesses,
                                                     f"{out_dir}/business_features"))


def business_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    table = feat.business_features(t.businesses, t.checkins, t.tips, t.photos, t.reviews)
    return write_table(table, f"{work_dir(spark, 'business-features')}/business_features")


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    table = feat.user_features(t.users, t.tips, t.reviews)
    return write_table(table, f"{work_dir(spark, 'user-features')}/user_features")


def training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = persisted_feature_tables(spark, base_dir, work_dir(spark, "features"))
    return feat.training_matrix(as_tables(spark, base_dir).ratings, feats)


def scoring_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = persisted_feature_tables(spark, base_dir, work_dir(spark, "features"))
    return feat.scoring_matrix(as_tables(spark, base_dir).pairs, feats)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = as_tables(spark, base_dir)
    feats = persisted_feature_tables(spark, base_dir, work_dir(spark, "features"))
    return (_assemble(feat.training_matrix(t.ratings, feats), "train", "star")
            .unionByName(_assemble(feat.scoring_matrix(t.pairs, feats), "score")))


_SNAPSHOT_KEYS = {"businesses": "business_id", "users": "user_id", "checkins": "business_id"}


def latest_profile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one deduplicated snapshot per profile table; report the winning line per id."""
    t = as_tables(spark, base_dir)
    out_dir = work_dir(spark, "latest-records")
    out = None
    for name, key in _SNAPSHOT_KEYS.items():
        snap = latest_ops.latest_by_key(getattr(t, name), [key], with_count=True)
        snap = write_table(snap, f"{out_dir}/{name}")
        part = snap.select(F.lit(name).alias("table_name"), F.col(key).alias("id"),
                           "line_no", "n_records")
        out = part if out is None else out.unionByName(part)
    return out
