"""Exact nearest-seller search for each customer zip prefix, without a cross join.

Seller sites are indexed in a hierarchical 3D grid, each level four times finer than its parent.
Each prefix traverses the levels with equi-joins and prunes a cell unless it may contain the
nearest seller or crosses the boundary of the search radius. Cells fully inside the radius use their
pre-aggregated counts, so a prefix in a dense city joins to a few cells instead of every seller.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    shiftleft,
    sqrt,
    struct,
    when,
)

from starmart.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from starmart.functions.measures import zero_if_null
from starmart.functions.nulls import not_null
from starmart.geography.places import count_customers_by_prefix
from starmart.runtime import materialize

SITES_PER_LEAF = 32

_AXES = ("x", "y", "z")
_ROOT_EDGE_KM = 16_384
# Gives 16-metre cells, whose three 20-bit indexes still fit in one bigint.
_MAX_LEVEL = 10
_MAX_BROADCAST_CELLS = 100_000
# Widen the bounds by a millimetre so that rounding error never prunes a tied candidate.
_TOLERANCE_KM = 1e-6


def nearest_seller(
    dim_customer: DataFrame,
    dim_seller: DataFrame,
    positions: DataFrame,
    radius_km: int = 50,
    sites_per_leaf: int = SITES_PER_LEAF,
) -> DataFrame:
    """Find the nearest seller and count sellers within ``radius_km`` per geocoded customer prefix.

    The nearest seller may be outside the radius, and ties are broken by lowest seller id. Seller
    and distance are null if no seller has coordinates.
    """
    # Materialize once so that a prefix is exactly 0 km from itself regardless of summation order.
    positions = materialize(positions.withColumns(cartesian_km("lat", "lng")))
    prefixes = materialize(count_customers_by_prefix(dim_customer, positions))
    sites = materialize(_aggregate_seller_sites(dim_seller, positions))
    cells = materialize(_build_octree_cells(sites))
    cells_per_level = _count_cells_per_level(cells, sites_per_leaf)

    # Each prefix fans out to many rows, so the small input size must not determine parallelism.
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frontier = prefixes.repartition(num_partitions, "zip_code_prefix").withColumns(
        {"cell": _compute_cell_id(lit(0)), "undecided": lit(True), "in_reach": lit(0)}
    )
    chord_radius_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    for level, cell_count in enumerate(cells_per_level, start=1):
        children = cells.filter(col("level") == level)
        if cell_count <= _MAX_BROADCAST_CELLS:
            children = broadcast(children)
        frontier = _expand_frontier(frontier, children, chord_radius_km)

    leaves = sites.select(
        _compute_cell_id(lit(len(cells_per_level))).alias("cell"),
        col("lat").alias("site_lat"),
        col("lng").alias("site_lng"),
        "seller_id",
        "sellers",
    )
    distance = great_circle_km("lat", "lng", "site_lat", "site_lng")
    leaf_sellers_in_radius = when(
        col("undecided") & (distance <= radius_km), col("sellers")
    )
    return (
        frontier.join(leaves, "cell", "left")
        .groupBy("zip_code_prefix", "customer_count")
        .agg(
            min_by("seller_id", struct(distance, "seller_id")).alias("seller_id"),
            F.min(distance).alias("distance_km"),
            (F.max("in_reach") + zero_if_null(F.sum(leaf_sellers_in_radius))).alias(
                f"sellers_within_{radius_km}km"
            ),
        )
    )


def _aggregate_seller_sites(dim_seller: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the seller count and lowest seller id for each distinct position."""
    return (
        dim_seller.filter(not_null("seller_id"))
        .groupBy(col("seller_zip_code_prefix").alias("zip_code_prefix"))
        .agg(count("*").alias("sellers"), F.min("seller_id").alias("seller_id"))
        .join(positions, "zip_code_prefix")
        .groupBy("lat", "lng", *_AXES)
        .agg(F.sum("sellers").alias("sellers"), F.min("seller_id").alias("seller_id"))
    )


def _compute_cell_id(level: Column) -> Column:
    """Return a point's grid cell id at ``level``. Level 0 is a single cell covering the Earth."""
    edge_km = _ROOT_EDGE_KM / F.pow(4, level)
    x, y, z = (floor((col(axis) + _ROOT_EDGE_KM / 2) / edge_km) for axis in _AXES)
    return shiftleft(x, 40) + shiftleft(y, 20) + z


def _build_octree_cells(sites: DataFrame) -> DataFrame:
    """Return the non-empty cells at every level, each with the bounding box of its sites."""
    level = col("level")
    return (
        sites.withColumn("level", explode(sequence(lit(1), lit(_MAX_LEVEL))))
        .groupBy(
            level,
            _compute_cell_id(level - 1).alias("cell"),
            _compute_cell_id(level).alias("child"),
        )
        .agg(
            count("*").alias("sites"),
            F.sum("sellers").alias("sellers"),
            *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        )
    )


def _count_cells_per_level(cells: DataFrame, sites_per_leaf: int) -> list[int]:
    """Count cells per level, down to the first level where no cell exceeds ``sites_per_leaf``."""
    level_stats = cells.groupBy("level").agg(count("*"), F.max("sites")).collect()
    cell_counts = []
    for _, cell_count, max_sites in sorted(level_stats):
        cell_counts.append(cell_count)
        if max_sites <= sites_per_leaf:
            break
    return cell_counts


def _expand_frontier(
    frontier: DataFrame, children: DataFrame, chord_radius_km: float
) -> DataFrame:
    """Replace each prefix's candidate cells with their children, pruned by distance bounds.

    Distances are chord lengths, which give the same ordering as great-circle distances.
    """
    axis_offsets = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in _AXES
    ]
    distance_bounds = {
        "near": _euclidean_norm(
            [greatest(*offsets, lit(0.0)) for offsets in axis_offsets]
        )
        - _TOLERANCE_KM,
        "far": _euclidean_norm([least(*offsets) for offsets in axis_offsets])
        + _TOLERANCE_KM,
    }
    min_dist = col("near")
    max_dist = col("far")
    undecided = col("undecided")
    prefix_window = Window.partitionBy("zip_code_prefix")
    sellers_in_radius = when(
        undecided & (max_dist <= chord_radius_km), col("sellers")
    ).otherwise(0)
    return (
        frontier.join(children, "cell")
        .withColumns(distance_bounds)
        .withColumns(
            {
                "cell": col("child"),
                "in_reach": col("in_reach")
                + F.sum(sellers_in_radius).over(prefix_window),
                "undecided": undecided
                & (min_dist <= chord_radius_km)
                & (max_dist > chord_radius_km),
                "may_be_nearest": min_dist <= F.min(max_dist).over(prefix_window),
            }
        )
        .filter(undecided | col("may_be_nearest"))
        .select(frontier.columns)
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
