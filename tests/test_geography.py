"""Compare nearest-seller search and depot clustering with brute-force implementations."""

import math
import random
from collections import Counter

import pytest

from starmart.catalog import QUERIES
from starmart.geography.depots import depot_locations
from starmart.geography.nearest import nearest_seller
from starmart.sources.literal import create_literal_df
from tests.support import assert_rows_equal, run_sql_definition, sample_dir


def haversine_km(a: tuple, b: tuple) -> float:
    sin_half_dlat, sin_half_dlng = (
        math.sin(math.radians(q - p) / 2) for p, q in zip(a, b, strict=True)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * sin_half_dlng**2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def brute_force_nearest(customers: list, sellers: list, centroids: dict) -> list[tuple]:
    result = []
    for prefix, count in count_by_geocoded_prefix(customers, centroids).items():
        candidates = [
            (haversine_km(centroids[prefix], centroids[seller_prefix]), seller_id)
            for seller_id, seller_prefix in sellers
            if seller_id and seller_prefix in centroids
        ]
        distance, seller_id = min(candidates, default=(None, None))
        result.append(
            (prefix, count, seller_id, distance, sum(km <= 50 for km, _ in candidates))
        )
    return result


def brute_force_depots(weights: Counter, centroids: dict) -> list[tuple]:
    depots = [
        centroids[key]
        for key in sorted(weights, key=lambda key: (-weights[key], key))[:8]
    ]
    for _ in range(10):
        clusters = [[] for _ in depots]
        for prefix in weights.elements():
            distances = [math.dist(centroids[prefix], depot) for depot in depots]
            clusters[distances.index(min(distances))].append(centroids[prefix])
        depots = [
            tuple(math.fsum(axis) / len(cluster) for axis in zip(*cluster)) or depot
            for depot, cluster in zip(depots, clusters, strict=True)
        ]
    return [(i + 1, *depots[i], len(clusters[i])) for i in range(len(depots))]


def count_by_geocoded_prefix(id_prefix_pairs: list, centroids: dict) -> Counter:
    return Counter(
        prefix for key, prefix in id_prefix_pairs if key and prefix in centroids
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_queries_match_brute_force(spark, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else sample_dir("sf0.01")
    customers = [
        (row[0], row[2]) for row in run_sql_definition("dim_customer", data_dir)
    ]
    sellers = [row[:2] for row in run_sql_definition("dim_seller", data_dir)]
    centroids = {
        row[0]: row[1:] for row in run_sql_definition("prefix_positions", data_dir)
    }
    nearest = QUERIES["nearest_seller"](spark, data_dir)
    assert_rows_equal(nearest, brute_force_nearest(customers, sellers, centroids))
    depots = QUERIES["depot_locations"](spark, data_dir)
    assert_rows_equal(
        depots,
        brute_force_depots(count_by_geocoded_prefix(customers, centroids), centroids),
    )


@pytest.mark.parametrize(
    ("seller_count", "sites_per_leaf"), [(0, 32), (1, 32), (500, 32), (500, 1)]
)
def test_nearest_seller_in_dense_city_near_pole_and_across_antimeridian(
    spark, seller_count, sites_per_leaf
):
    rng = random.Random(seller_count)
    areas = [
        (-23.5, -46.6, 0.3),
        (89.6, 0, 0.4),
        (10, 180, 0.5),
        (0, 0, 90),
        (5, 5, 0.00001),
    ]
    centroids = {}
    for prefix in range(600):
        lat, lng, spread = rng.choice(areas)
        lng = (rng.gauss(lng, spread * (400 if lat > 80 else 1)) + 180) % 360 - 180
        centroids[prefix] = (lat + rng.uniform(-spread, spread), lng)
    centroids[600] = centroids[0]
    customers = [(f"c{n}", rng.randrange(620)) for n in range(400)] + [
        (None, 1),
        ("c", None),
    ]
    sellers = [
        (f"s{n}", rng.choice([0, 600, *range(300)])) for n in range(seller_count)
    ]
    sellers += [(None, 2), ("unplaced", 619)]
    result = nearest_seller(
        create_literal_df(
            spark, customers, "customer_id string, customer_zip_code_prefix bigint"
        ),
        create_literal_df(
            spark, sellers, "seller_id string, seller_zip_code_prefix bigint"
        ),
        create_literal_df(
            spark,
            [(prefix, *centroid) for prefix, centroid in centroids.items()],
            "zip_code_prefix bigint, lat double, lng double",
        ),
        sites_per_leaf=sites_per_leaf,
    )
    assert_rows_equal(result, brute_force_nearest(customers, sellers, centroids))


def test_depot_at_duplicate_location_is_assigned_no_customers(spark):
    prefixes = create_literal_df(
        spark,
        [(7, 3, 0.1, 0.7), (5, 3, 0.1, 0.7), (9, 1, 4.0, 4.0)],
        "zip_code_prefix bigint, customer_count bigint, lat double, lng double",
    )
    assert_rows_equal(
        depot_locations(prefixes),
        [(1, 0.1, 0.7, 6), (2, 0.1, 0.7, 0), (3, 4.0, 4.0, 1)],
    )
