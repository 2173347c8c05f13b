"""starcast: star-rating prediction on Spark.

Reads user/business ratings, profiles and activity logs, builds user and
business feature tables with DataFrame aggregations and joins, compresses
category lists with PCA, trains a gradient-boosted regression model with
Spark ML and reports RMSE and error distributions.

Layout:

- ``sources``    declared schemas, table loading, raw CSV rating lines and
                 the predictions file format.
- ``functions``  column expressions (token counts, map statistics, tenure,
                 category tokens, clamping, residuals).
- ``operators``  DataFrame -> DataFrame building blocks (aggregates, id
                 codes, baskets, categories/PCA, feature tables, model,
                 evaluation, analytics).
- ``plans``      runnable queries and jobs taking ``(spark, base_dir)``.
- ``streaming``  Structured Streaming jobs over delivered files.
"""

__version__ = "0.1.0"
