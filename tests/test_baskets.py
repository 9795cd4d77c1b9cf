"""Tests for product pairs, families and centrality against a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.baskets.centrality import compute_product_centrality
from starmart.baskets.families import find_product_families
from starmart.baskets.index import BasketIndex
from starmart.baskets.pairs import find_products_bought_together
from starmart.sources.literal import create_literal_df
from starmart.sources.parquet import read_table
from tests.support import assert_rows_equal, get_executed_plan, sample_dir


class BruteForceBaskets:
    def __init__(self, lines: list[tuple]):
        self.baskets = defaultdict(set)
        for order, product in lines:
            if order and product:
                self.baskets[order].add(product)
        self.orders = Counter(
            product for basket in self.baskets.values() for product in basket
        )
        self.shared = Counter(
            pair
            for basket in self.baskets.values()
            for pair in combinations(sorted(basket), 2)
        )

    def pairs(self) -> list[tuple]:
        rows = [
            (a, b, n, self.orders[a], self.orders[b])
            for (a, b), n in self.shared.items()
        ]
        return [
            (
                a,
                b,
                n,
                count_a,
                count_b,
                n / count_a,
                n / count_b,
                n * len(self.baskets) / (count_a * count_b),
            )
            for a, b, n, count_a, count_b in rows
            if n >= 3
        ]

    def families(self) -> list[tuple]:
        components = {product: {product} for product in self.orders}
        for (a, b), n in self.shared.items():
            if (
                n >= 2
                and 20 * n >= self.orders[a] + self.orders[b] - n
                and b not in components[a]
            ):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
        return [
            (product, min(members), len(members))
            for product, members in components.items()
        ]

    def centrality(self) -> list[tuple]:
        weights = {product: {} for product in self.orders}
        for (a, b), n in self.shared.items():
            weights[a][b] = weights[b][a] = n
        scores = dict.fromkeys(weights, 1 / len(weights))
        for _ in range(10):
            contributions = Counter()
            for product, neighbours in weights.items():
                targets = neighbours or dict.fromkeys(weights, 1)
                total = sum(targets.values())
                contributions.update(
                    {dst: scores[product] * n / total for dst, n in targets.items()}
                )
            scores = {
                dst: 0.15 / len(weights) + 0.85 * contributions[dst] for dst in weights
            }
        return [
            (product, len(weights[product]), scores[product]) for product in weights
        ]


def generate_order_lines() -> list[tuple]:
    """Generate small orders, large overlapping orders, duplicates, nulls and an isolated product."""
    rng = random.Random(3)
    sizes = [rng.randint(1, 6) for _ in range(250)] + [150, 140, 90, 70, 40]
    lines = []
    for order, size in enumerate(sizes):
        product_ids = range(400 if size > 6 else 30)
        lines += [
            (f"o{order}", f"p{product}") for product in rng.sample(product_ids, size)
        ]
    return [
        *lines,
        *lines[:40],
        (None, "p1"),
        (None, "p2"),
        ("o1", None),
        ("alone", "lonely"),
    ]


def generate_overlapping_order_lines() -> list[tuple]:
    """Generate 70 equal-sized orders with randomly overlapping products."""
    rng = random.Random(4)
    return [
        (f"o{order}", f"p{n}")
        for order in range(70)
        for n in rng.sample(range(500), 14)
    ]


@pytest.fixture(
    scope="module",
    params=["sample", "no bulk", "five bulk", "more bulk than bits", "all bulk"],
)
def case(request, spark):
    if request.param == "sample":
        lines = read_table(spark, sample_dir("sf0.01"), "raw_order_items")
    else:
        rows = (
            generate_overlapping_order_lines()
            if request.param == "all bulk"
            else generate_order_lines()
        )
        lines = create_literal_df(spark, rows, "order_id string, product_id string")
    bulk_sizes = {"five bulk": 10, "more bulk than bits": 2, "all bulk": 10}
    bulk_size = bulk_sizes.get(request.param, 1_000)
    expected = BruteForceBaskets(lines.select("order_id", "product_id").collect())
    return BasketIndex(lines, bulk_size=bulk_size), expected


def test_pairs_match_brute_force(case):
    baskets, expected = case
    assert_rows_equal(find_products_bought_together(baskets), expected.pairs())


def test_plan_has_no_join_after_pair_generation(case):
    plan = get_executed_plan(case[0].pairs(3))
    assert "Join" not in plan[: plan.index("Generate")]


def test_families_match_brute_force(case):
    baskets, expected = case
    assert_rows_equal(find_product_families(baskets), expected.families())


def test_centrality_matches_brute_force(case):
    baskets, expected = case
    assert_rows_equal(compute_product_centrality(baskets), expected.centrality())


def test_large_orders_avoid_pair_explosion(spark):
    """Enumerating the five billion product pairs in these two orders would not finish."""
    size = 100_000
    large_orders = spark.range(2 * size).selectExpr(
        f"string(id div {size})", f"string(id % {size})"
    )
    small_order = create_literal_df(
        spark, [("s", "1"), ("s", "2")], "order_id string, product_id string"
    )
    baskets = BasketIndex(small_order.union(large_orders))
    assert [row[:3] for row in find_products_bought_together(baskets).collect()] == [
        ("1", "2", 3)
    ]
    assert find_product_families(baskets).drop("product_id").distinct().collect() == [
        ("0", size)
    ]
    scores = (
        compute_product_centrality(baskets, steps=2)
        .groupBy("neighbour_count")
        .agg(F.sum("score"))
    )
    assert_rows_equal(scores, [(size - 1, 1.0)])
