"""Tests for star schema tables and reports, using small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from starmart import Marketplace
from starmart.catalog import QUERIES
from starmart.reports import customers, reviews
from starmart.sentiment.scoring import LexiconScorer
from starmart.sources.literal import create_literal_df
from starmart.star import dimensions, facts, geolocation
from starmart.star.schemas import STAR_TABLES
from tests.support import assert_rows_equal, sample_dir, stored, typed


def test_tables_match_declared_schemas(spark, odd_dir):
    star_tables = Marketplace.from_parquet(spark, odd_dir).star()
    assert {name: df.dtypes for name, df in star_tables.items()} == {
        name: list(columns.items()) for name, columns in STAR_TABLES.items()
    }


def test_dim_customer_does_not_fill_nulls_from_later_duplicates(spark):
    customers_df = typed(
        spark,
        "raw_customers",
        {"customer_id": "c", "customer_zip_code_prefix": "01310"},
        {"customer_id": "c", "customer_city": "B"},
    )
    assert_rows_equal(
        dimensions.dim_customer(customers_df), [("c", None, 1310, None, None)]
    )


def test_dim_product_uses_first_translation_even_if_null(spark):
    name_col = "product_category_name"
    english_col = "product_category_name_english"
    categorized_rows = [{"product_id": key, name_col: key} for key in "abc"]
    products_df = typed(spark, "raw_products", *categorized_rows, {"product_id": "d"})
    pairs = [
        ("a", "one"),
        ("a", "two"),
        ("b", None),
        ("b", "three"),
        (None, "unsorted"),
    ]
    translation_df = typed(
        spark,
        "category_translation",
        *[{name_col: n, english_col: e} for n, e in pairs],
    )
    result_df = dimensions.dim_product(products_df, translation_df).select(
        "product_id", english_col
    )
    assert_rows_equal(result_df, [("a", "one"), ("b", None), ("c", None), ("d", None)])


def test_date_and_time_attributes(spark):
    timestamps = ["2018-01-06 00:05:09", "2018-01-06T00:05:09", "bad"]
    orders_df = typed(
        spark, "raw_orders", *[{"order_purchase_timestamp": ts} for ts in timestamps]
    )
    expected_date_row = (
        20180106,
        date(2018, 1, 6),
        2018,
        1,
        1,
        "January",
        5,
        "Saturday",
        True,
    )
    assert_rows_equal(dimensions.dim_date(orders_df), [expected_date_row])
    assert_rows_equal(
        dimensions.dim_time(orders_df), [(509, "00:05:09", 0, 5, 9, "Night")]
    )


def test_dim_geolocation_selects_city_and_state_independently(spark):
    columns = [
        f"geolocation_{name}" for name in ("zip_code_prefix", "lat", "city", "state")
    ]
    rows = [("1", -10.0, None, "SP"), ("01.0", -20.0, "B", "RJ"), ("x", 5.0, "C", "MG")]
    points_df = typed(
        spark, "raw_geolocation", *[dict(zip(columns, row)) for row in rows]
    )
    assert_rows_equal(
        geolocation.dim_geolocation(points_df), [(1, -15.0, None, "B", "SP")]
    )


def test_dim_review_has_one_row_per_review_and_distinct_product(spark):
    reviews_df = typed(
        spark, "raw_order_reviews", {"order_id": "o"}, {"order_id": "bare"}, {}
    )
    items = [("o", "p"), ("o", "p"), ("o", "q"), ("o", None), (None, "r")]
    items_df = typed(
        spark, "raw_order_items", *[{"order_id": o, "product_id": p} for o, p in items]
    )
    scorer = LexiconScorer(stored(spark, "sentiment_lexicon"))
    result_df = dimensions.dim_review(reviews_df, items_df, scorer)
    expected = [("o", "p"), ("o", "q"), ("o", None), ("bare", None), (None, None)]
    assert_rows_equal(result_df.select("order_id", "product_id"), expected)


def test_fact_order_item_joins_payment_totals_and_fans_out_on_duplicate_orders(spark):
    order_ids = ["paid", "junk", "unknown", None]
    items_df = typed(
        spark,
        "raw_order_items",
        *[{"order_id": key, "order_item_id": 1} for key in order_ids],
    )
    orders_df = typed(
        spark, "raw_orders", *[{"order_id": "paid", "customer_id": c} for c in "cd"], {}
    )
    amounts = [("paid", "30"), ("paid", "20.00"), ("junk", "x"), (None, "7")]
    payments_df = typed(
        spark,
        "raw_order_payments",
        *[{"order_id": o, "payment_value": v} for o, v in amounts],
    )
    fact_df = facts.fact_order_item(items_df, orders_df, payments_df)
    assert_rows_equal(
        fact_df.select("order_item_id", "customer_id", "total_order_value"),
        [
            ("paid_1", "c", Decimal("50.00")),
            ("paid_1", "d", Decimal("50.00")),
            ("junk_1", None, Decimal("0.00")),
            ("unknown_1", None, None),
            (None, None, None),
        ],
    )


def test_retention_groups_accounts_by_customer_unique_id(spark):
    accounts = [{"customer_id": key, "customer_unique_id": "u"} for key in "ab"]
    orders_df = typed(
        spark, "raw_orders", *[{"order_id": key, "customer_id": key} for key in "abz"]
    )
    result_df = customers.customer_retention(
        orders_df, typed(spark, "raw_customers", *accounts)
    )
    assert result_df.collect() == [("One-time", 0, 0.0), ("Repeat (2+)", 1, 100.0)]


def test_out_of_range_scores_count_only_toward_denominator(spark):
    scores_df = create_literal_df(
        spark, [(1,), (5,), (0,), (6,), (None,)], "review_score bigint"
    )
    assert_rows_equal(reviews.low_rating_share(scores_df), [(25.0,)])


def test_low_rated_categories_require_100_scored_reviews(spark):
    rows = [("p", 1)] * 99 + [("p", None)] + [("q", 2)] * 30 + [("q", 3)] * 70
    reviews_df = create_literal_df(
        spark, rows, "product_id string, review_score bigint"
    )
    schema = "product_id string, product_category_name_english string"
    products_df = create_literal_df(spark, [("p", "few"), ("q", "many")], schema)
    assert_rows_equal(
        reviews.low_rated_categories(reviews_df, products_df), [("many", 100, 30, 30.0)]
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("monthly_revenue", "month", False),
        ("monthly_orders", "month", False),
        ("new_customers", "month", False),
        ("monthly_delivery_delay", "month", False),
        ("top_categories", "revenue", False),
        ("orders_by_state", "order_count", False),
        ("review_scores", "review_score", False),
        ("low_rated_categories", "pct_low", False),
        ("payment_mix", "payment_value", True),
        ("sentiment_breakdown", "review_count", True),
    ],
)
def test_reports_are_sorted_in_chart_order(
    spark, many_slices, name, column, descending
):
    values = [
        row[column] for row in QUERIES[name](spark, sample_dir("sf0.01")).collect()
    ]
    assert len(values) > 2
    assert values == sorted(values, reverse=descending)
