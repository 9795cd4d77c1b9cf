"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest

from starmart import Marketplace
from starmart.catalog import QUERIES
from starmart.sketches.products import find_frequent_products, estimate_price_quantiles
from tests.support import run_sql_definition, sample_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def test_active_customers_are_not_double_counted_on_rerun(spark, data_dir, tmp_path):
    customers_by_group = defaultdict(set)
    for _, customer, state, purchased_at in run_sql_definition("purchases", data_dir):
        if state is not None:
            for group_key in product(
                [purchased_at.date().replace(day=1), None], [state, None]
            ):
                customers_by_group[group_key].add(customer)
    for _ in range(2):
        result_df = QUERIES["approx_active_customers"](spark, data_dir, str(tmp_path))
    estimates = {
        (month, state): estimate for month, state, estimate in result_df.collect()
    }
    assert estimates.keys() == customers_by_group.keys()
    for group_key, customers in customers_by_group.items():
        assert estimates[group_key] == pytest.approx(len(customers), rel=0.05, abs=2)


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    categories = dict(run_sql_definition("product_categories", data_dir))
    prices_by_category = defaultdict(list)
    items_df = (
        Marketplace.from_parquet(spark, data_dir)
        .lines.select("product_id", "price")
        .dropna()
    )
    for product_id, price in items_df.orderBy("price").collect():
        if product_id in categories:
            prices_by_category[categories[product_id]].append(price)
    rows = QUERIES["approx_price_quantiles"](spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (name, len(prices)) for name, prices in prices_by_category.items()
    }
    for category, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(prices_by_category[category], estimate)
            upper_rank = bisect_right(prices_by_category[category], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.001) * n + 1 and upper_rank >= (q - 0.001) * n - 1
            )


def assert_frequent_products(items_df) -> None:
    exact_counts = dict(
        items_df.dropna(subset="product_id").groupBy("product_id").count().collect()
    )
    total = sum(exact_counts.values())
    rows = find_frequent_products(items_df).collect()
    assert {key for key, n in exact_counts.items() if n >= 0.0002 * total} <= {
        row[0] for row in rows
    }
    for product_id, estimate, total_lines in rows:
        assert total_lines == total
        assert (
            abs(estimate - exact_counts[product_id])
            <= 0.0001 * total
            <= exact_counts[product_id]
        )


def test_frequent_products(spark, data_dir):
    assert_frequent_products(Marketplace.from_parquet(spark, data_dir).lines)


def test_frequent_products_beyond_sketch_capacity(spark):
    long_tail_expr = "string(CASE WHEN id % 3 = 0 THEN -floor(sqrt(id * 2)) ELSE id END) AS product_id"
    assert_frequent_products(
        spark.range(600_000, numPartitions=3).selectExpr(long_tail_expr)
    )


def test_price_quantiles_beyond_sketch_capacity(spark):
    items_df = spark.range(1_000_000, numPartitions=5).selectExpr(
        "'p' AS product_id", "cast(id * 7919 % 1000000 AS decimal(18,2)) AS price"
    )
    products_df = spark.sql(
        "SELECT 'p' AS product_id, 'all' AS product_category_name_english"
    )
    _, count, *estimates = estimate_price_quantiles(items_df, products_df).first()
    assert count == 1_000_000
    assert estimates == pytest.approx([500_000, 900_000, 990_000], abs=1_000)
