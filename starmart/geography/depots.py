"""Depot placement using k-means (Lloyd's algorithm) on one weighted point per zip prefix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    desc,
    get,
    hypot,
    lit,
    zip_with,
)

from starmart.runtime import materialize
from starmart.sources.literal import create_literal_df


def depot_locations(
    prefixes: DataFrame, num_depots: int = 8, num_iterations: int = 10
) -> DataFrame:
    """Run weighted k-means on ``count_customers_by_prefix``, seeded with the largest prefixes.

    Each iteration assigns customers to the nearest depot in degrees, breaking ties by lowest depot
    number, and recomputes the centroids of non-empty clusters. Only one row per depot is collected.
    """
    prefixes = materialize(prefixes)
    top_prefixes = prefixes.orderBy(desc("customer_count"), "zip_code_prefix").take(
        num_depots
    )
    centroids = [(prefix.lat, prefix.lng, 0) for prefix in top_prefixes]
    for _ in range(num_iterations if centroids else 0):
        centroids = _update_centroids(prefixes, centroids)
    return create_literal_df(
        prefixes.sparkSession,
        [(depot, *centroid) for depot, centroid in enumerate(centroids, start=1)],
        "depot int, lat double, lng double, customer_count bigint",
    )


def _update_centroids(prefixes: DataFrame, centroids: list[tuple]) -> list[tuple]:
    """Run one k-means iteration and return ``(lat, lng, customer_count)`` for each depot."""
    weight = col("customer_count")
    lats, lngs = (
        lit(np.array([centroid[axis] for centroid in centroids])) for axis in (0, 1)
    )
    distances = zip_with(lats, lngs, lambda a, b: hypot(col("lat") - a, col("lng") - b))
    nearest_depot = array_position("distances", array_min("distances")).cast("int") - 1
    weighted_offsets = (
        prefixes.withColumn("distances", distances)
        .withColumn("depot", nearest_depot)
        .groupBy("depot")
        .agg(
            F.sum((col("lat") - get(lats, "depot")) * weight),
            F.sum((col("lng") - get(lngs, "depot")) * weight),
            F.sum(weight),
        )
    )
    new_centroids = [(lat, lng, 0) for lat, lng, _ in centroids]
    for depot, lat_offset, lng_offset, customer_count in weighted_offsets.collect():
        lat, lng, _ = centroids[depot]
        new_centroids[depot] = (
            lat + lat_offset / customer_count,
            lng + lng_offset / customer_count,
            customer_count,
        )
    return new_centroids
