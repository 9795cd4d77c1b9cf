"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starmart.models.training import FEATURES
from starmart.runtime import run_concurrently, materialize

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def customer_segments(
    customers: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add a ``segment`` to the ``compute_customer_value`` output, numbered from 1 by ascending spend.

    Recency, order count and spend are log-transformed and standardized. K-means can converge to a
    poor local optimum, so it is run with ``num_runs`` seeds and the lowest-cost model is used.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    count, *feature_stats = customers.agg(
        F.count("*"),
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    if count == 0:
        return customers.withColumn("segment", lit(1))
    standardized = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    ]
    features_df = materialize(
        customers.withColumn(FEATURES, array_to_vector(array(*standardized)))
    )
    models = run_concurrently(
        customers.sparkSession,
        lambda seed: KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df),
        range(num_runs),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    return best_model.transform(features_df).select(
        *customers.columns, get(segment_ids, col("prediction")).alias("segment")
    )
