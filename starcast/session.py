"""Session settings and the shared work folder.

Jobs that must write tables (feature tables, models, prediction files,
stream checkpoints) write below the shared folder named by the cluster in
``spark.checkpoint.dir``. Nothing is written to a machine-local temporary
folder: on a cluster that folder must be a shared file system or object
store path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast choice) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "starcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    if master.startswith("local"):
        # One process holds every cached block: waiting for a "better"
        # locality level only delays the many short jobs of tree learning.
        conf["spark.locality.wait"] = "0s"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Also registers it as the checkpoint directory of the SparkContext, so
    ``DataFrame.checkpoint`` and iterative Spark ML checkpoints work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and job outputs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/starcast/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a plan must not be recomputed differently (sampled range
    boundaries) or where a long lineage would be replayed on executor loss.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
