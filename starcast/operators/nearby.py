"""Competitors of the same kind around each business."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import category_tokens
from starcast.operators.latest import latest_by_key

EARTH_KM = 6371.0


def nearby_competition(businesses: DataFrame, km: float = 5.0) -> DataFrame:
    """(business_id, n_near, near_mean): other businesses within ``km`` that share a category.

    The globe is cut into cells at least ``km`` high and wide, so that competitors lie in the same
    or in a neighbouring cell; businesses meet by cell and category only. Each counts once. A
    business without valid coordinates or categories has no competitors.
    """
    latest = latest_by_key(businesses.select("business_id", "latitude", "longitude", "stars", "categories", "line_no"),
                           ["business_id"])
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = (latest.where(lat.between(-90, 90) & lon.between(-180, 180))
              .select("business_id", "stars", F.radians(lat).alias("lat"), F.radians(lon).alias("lon"),
                      F.array_distinct(F.filter(category_tokens("categories"), lambda c: c != "")).alias("kinds")))
    # Rounding must not put a competitor at exactly ``km`` two cells away.
    height = km / EARTH_KM * (1 + 1e-9)
    placed = placed.withColumn("row", F.floor(F.col("lat") / height))

    def columns(row: F.Column) -> F.Column:
        """Cells in a row: as wide as ``km`` needs where the row and its neighbours are narrowest."""
        edge = (F.greatest(F.abs(row), F.abs(row + 1)) + 1) * height
        # Two points of one latitude whose longitudes differ by w are 2 asin(cos(lat) sin(w / 2)) apart.
        half = F.lit(math.sin(min(height / 2, math.pi / 2))) / F.cos(edge)
        return F.when((edge >= math.pi / 2) | (half >= 1), F.lit(1)).otherwise(
            F.greatest(F.floor(math.pi / F.asin(half)), F.lit(1)))

    def cell(row: F.Column, shift: int = 0) -> F.Column:
        place = F.floor((F.col("lon") + math.pi) / (2 * math.pi) * columns(row))
        return F.pmod(place + shift, columns(row))

    here = placed.select("*", F.explode("kinds").alias("kind"), cell(F.col("row")).alias("column"))
    cells = F.array_distinct(F.array(*[F.struct((F.col("row") + r).alias("row"), cell(F.col("row") + r, c).alias("column"))
                                       for r in (-1, 0, 1) for c in (-1, 0, 1)]))
    around = (placed.select("*", F.explode(cells).alias("cell")).select(
        F.col("business_id").alias("other"), F.col("stars").alias("other_stars"), F.col("lat").alias("lat2"),
        F.col("lon").alias("lon2"), F.col("kinds").alias("kinds2"), F.explode("kinds").alias("kind"),
        F.col("cell.row").alias("row"), F.col("cell.column").alias("column")))
    half = F.sqrt(F.sin((F.col("lat") - F.col("lat2")) / 2) ** 2
                  + F.cos("lat") * F.cos("lat2") * F.sin((F.col("lon") - F.col("lon2")) / 2) ** 2)
    # Two businesses that share several categories meet in each; the first shared one counts.
    met = (here.join(around, ["kind", "row", "column"])
           .where((F.col("business_id") != F.col("other"))
                  & (2 * EARTH_KM * F.asin(F.least(half, F.lit(1.0))) <= km)
                  & (F.array_min(F.array_intersect("kinds", "kinds2")) == F.col("kind"))))
    found = met.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.avg("other_stars").alias("near_mean"))
    return (latest.select("business_id").join(found, "business_id", "left")
            .select("business_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_near"), "near_mean"))
