"""How well stars can be predicted ahead of time, year by year."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import clamp_stars

INPUTS = ["b_n", "b_mean", "u_n", "u_mean", "b_tip", "u_tip"]
RESULT = "year long, n_train long, n_test long, rmse double, baseline_rmse double"


def yearly_backtest(rows: DataFrame, trees: int = 30, depth: int = 4, parallelism: int = 4) -> DataFrame:
    """(year, n_train, n_test, rmse, baseline_rmse) for each year with rows before and in it.

    ``rows`` are point-in-time features with ``date``, ``loaded_at`` and ``star``. A year's model
    learns from reviews written and loaded before the year and is measured on those written in it;
    the baseline predicts their mean. Years are fitted side by side; there are as many fits as
    years, however many reviews.
    """
    spark = rows.sparkSession
    # Unknown means become 0, which no real mean is, so trees can tell them apart.
    known = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in INPUTS]
    inputs = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(
        rows.select("date", "loaded_at", "star", *known))
    booster = GBTRegressor(featuresCol="features", labelCol="star", predictionCol="score", maxIter=trees,
                           maxDepth=depth, stepSize=0.1, minInstancesPerNode=20, seed=1)

    def one(year: int) -> tuple | None:
        start = F.make_date(F.lit(year), F.lit(1), F.lit(1)).cast("timestamp_ntz")
        train = inputs.where((F.col("date") < start) & (F.col("loaded_at") < start))
        learned = train.agg(F.count(F.lit(1)).alias("n"), F.avg("star").alias("mean")).first()
        if not learned.n:
            return None
        scored = booster.fit(train).transform(inputs.where(F.year("date") == year))
        error = scored.agg(F.count(F.lit(1)).alias("n"),
                           F.sqrt(F.avg((clamp_stars("score") - F.col("star")) ** 2)).alias("rmse"),
                           F.sqrt(F.avg((F.col("star") - learned["mean"]) ** 2)).alias("baseline")).first()
        return year, learned.n, error.n, error.rmse, error.baseline

    years = sorted(r["y"] for r in rows.select(F.year("date").alias("y")).distinct().collect())
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame([r for r in pool.map(one, years) if r], RESULT)
