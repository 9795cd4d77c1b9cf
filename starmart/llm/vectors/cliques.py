"""Clique detection for large clusters of near-duplicate vectors, without pairwise comparisons.

Angular distance obeys the triangle inequality, so vectors within half the threshold angle of a
centroid all match each other. One comparison per member therefore verifies every pair. The choice
of centroids affects only performance, never the correctness of a match.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from starmart.llm.arrays import from_matrix, to_matrix
from starmart.llm.columns import make_arrow_udf
from starmart.llm.vectors.cross_polytope import unit_rows
from starmart.operators.joins import join_lookup
from starmart.staging import StagingArea

# Unit vectors are quantized to integers so that their sum doesn't depend on aggregation order.
_QUANTIZATION_SCALE = 1 << 16
# Well above the rounding error of a cosine, so no pair in a clique can fall below the threshold.
_TOLERANCE = 1e-9


def find_cliques(
    staging: StagingArea,
    nodes: DataFrame,
    members: DataFrame,
    width: int,
    min_cosine: float,
) -> DataFrame:
    """Return ``(node, clique, clique_copies)`` for nodes close to their cluster's centroid.

    ``members`` holds the ``node``, ``bucket`` and ``bucket_size`` of the buckets to search, and
    ``nodes`` holds each node's ``vector`` and ``copies``. A clique's id is its smallest node id.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _TOLERANCE

    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        unit_vectors = unit_rows(to_matrix(vectors, width))
        centroid_matrix = to_matrix(centroids, width)
        thresholds = half_angle_cosine * np.linalg.norm(centroid_matrix, axis=1)
        return pa.array((unit_vectors * centroid_matrix).sum(axis=1) > thresholds)

    is_close = make_arrow_udf(nodes.sparkSession, is_near_centroid, "boolean")(
        "vector", "centre"
    )
    clustered = staging.stage(
        nodes.select("node", "copies", "vector").join(_assign_families(members), "node")
    )
    with_centroids = join_lookup(
        clustered, _compute_centroids(clustered, width), "family", "inner"
    )
    flagged = staging.stage(
        with_centroids.select("node", "copies", "family", is_close.alias("close"))
    )
    clique_members = flagged.filter("close")
    cliques = clique_members.groupBy("family").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("clique_copies")
    )
    return join_lookup(clique_members, cliques, "family", "inner").select(
        "node", "clique", "clique_copies"
    )


def _assign_families(members: DataFrame) -> DataFrame:
    """Assign each node to a cluster, returning ``(node, family)``.

    Each node votes for its largest bucket, then takes the most common vote in that bucket. This
    picks up the few nodes that narrowly miss the bucket shared by the rest of their cluster.
    """
    largest_bucket = F.max(struct("bucket_size", "bucket"))["bucket"]
    votes = members.groupBy("node").agg(largest_bucket.alias("vote"))
    top_votes = (
        members.join(votes, "node")
        .groupBy("bucket", "vote")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "vote"))["vote"].alias("family"))
    )
    return join_lookup(votes.toDF("node", "bucket"), top_votes, "bucket", "inner").drop(
        "bucket"
    )


def _compute_centroids(clustered: DataFrame, width: int) -> DataFrame:
    """Return ``(family, centre)``, summing the quantized unit vectors in each cluster."""

    def quantize_unit_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = unit_rows(to_matrix(vectors, width))
        return from_matrix(np.rint(unit_vectors * _QUANTIZATION_SCALE).astype(np.int64))

    direction = make_arrow_udf(
        clustered.sparkSession, quantize_unit_vectors, "array<long>"
    )("vector")
    return (
        clustered.select("family", posexplode(direction).alias("axis", "step"))
        .groupBy("family", "axis")
        .agg(F.sum("step").cast("double").alias("total"))
        .groupBy("family")
        .agg(sort_array(collect_list(struct("axis", "total")))["total"].alias("centre"))
    )
