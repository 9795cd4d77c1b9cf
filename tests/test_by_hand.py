"""Tests for analyses and audits against hand-computed results on a small synthetic dataset."""

import math
from datetime import date
from decimal import Decimal

import pytest

from starmart.catalog import QUERIES
from tests import odd_tables
from tests.support import assert_rows_equal

HOUR, DAY = 3_600, 86_400


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "raw_customers": records(
        "customer_id customer_state customer_zip_code_prefix",
        ("ana", "SP", "100"),
        ("bob", "RJ", "100"),
        ("ana", "MG", "100"),
    ),
    "raw_sellers": records(
        "seller_id seller_state seller_zip_code_prefix", ("s", "sp", "0100")
    ),
    "raw_products": records(
        "product_id product_category_name", ("ball", "bola"), ("pen", "?")
    ),
    "category_translation": records(
        "product_category_name product_category_name_english", ("bola", "toys")
    ),
    "raw_orders": records(
        "order_id customer_id order_status order_purchase_timestamp order_approved_at "
        "order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date",
        ("a", "ana", "delivered", "2023-01-01", "2023-01-01 01:00:00", "2023-01-03")
        + ("2023-01-05", "2023-01-04"),
        ("b", "ana", "delivered", "2023-02-01", "2023-02-03", "2023-02-02")
        + ("2023-02-11 23:00:00", "2023-02-11"),
        ("b", "bob", "canceled", "2023-02-04 18:00:00"),
        ("c", "bob", "shipped", "2024-01-15"),
        ("d", "bob", "created", "soon"),
    ),
    "raw_order_items": records(
        "order_id order_item_id product_id seller_id price shipping_limit_date",
        ("a", 1, "ball", "s", Decimal(10), "2023-01-02"),
        ("a", 1, "ball", "s", Decimal(10), "2023-01-02"),
        ("b", 1, "ball", "s", Decimal(30), "2023-02-02"),
        ("c", 1, "ball", "t", Decimal(100)),
        ("d", 1, "pen", "t", Decimal(2)),
        ("lost", 1, "pen", "t", Decimal(1)),
    ),
    "raw_order_payments": records(
        "order_id payment_value", *[("a", "20")] * 3, ("b", "30")
    ),
    "raw_order_reviews": records(
        "order_id review_score review_comment_message",
        ("a", 1, "not good"),
        ("a", 2, "hm"),
        ("b", 5, "good"),
        ("b", 5, "good"),
    ),
    "raw_geolocation": records(
        "geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_state",
        *[("100", 0.0, 0.0, "SP"), ("100", 0.4, 0.0, "SP"), ("100", 1.4, 0.0, "RJ")],
        *[("200", 0.0, 0.0), ("200", 0.0, 4.0), ("300", 50.0, 50.0)],
    ),
    "sentiment_lexicon": records(
        "word word_class polarity",
        ("good", "polar", Decimal("0.6")),
        ("not", "negator"),
    ),
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    data_dir = odd_tables.write(TABLES, tmp_path_factory.mktemp("by-hand"))
    return lambda name: QUERIES[name](spark, data_dir)


def test_revenue_cube(query):
    assert_rows_equal(
        query("revenue_cube").filter("total_level in (0, 6, 7)"),
        [
            (0, 2023, "toys", "SP", 3, 2, 50),
            (0, 2024, "toys", "RJ", 1, 1, 100),
            (0, None, None, "RJ", 1, 1, 2),
            (0, None, None, None, 1, 1, 1),
            (6, None, None, "SP", 3, 2, 50),
            (6, None, None, "RJ", 2, 2, 102),
            (6, None, None, None, 1, 1, 1),
            (7, None, None, None, 6, 5, 153),
        ],
    )


def test_category_monthly_growth(query):
    assert_rows_equal(
        query("category_monthly_growth"),
        [
            ("toys", date(2023, 1, 1), 20, 20, None, None),
            ("toys", date(2023, 2, 1), 30, 50, 50.0, None),
            ("toys", date(2023, 3, 1), 0, 50, -100.0, None),
            *[
                ("toys", date(2023, month, 1), 0, 50, None, None)
                for month in range(4, 13)
            ],
            ("toys", date(2024, 1, 1), 100, 150, None, 400.0),
        ],
    )


def test_revenue_by_weekday_daypart(query):
    assert_rows_equal(
        query("revenue_by_weekday_daypart"),
        [
            (6, "Night", True, 2, 1, 20),
            (2, "Night", False, 1, 1, 30),
            (5, "Evening", True, 1, 1, 30),
            (0, "Night", False, 1, 1, 100),
        ],
    )


def test_seller_scorecard(query):
    expected = [("s", 2, 50, 200 / 3, 50.0, 3.25), ("t", 3, 103, None, None, None)]
    assert_rows_equal(query("seller_scorecard"), expected)


def test_delivery_stage_percentiles(query):
    max_duration = 10 * DAY + 23 * HOUR
    assert_rows_equal(
        query("delivery_stage_percentiles"),
        [
            ("SP", "approval", 2, HOUR, 2 * DAY, 2 * DAY),
            ("SP", "handling", 1, 47 * HOUR, 47 * HOUR, 47 * HOUR),
            ("SP", "transit", 2, 2 * DAY, max_duration - DAY, max_duration - DAY),
            ("SP", "total", 2, 4 * DAY, max_duration, max_duration),
        ],
    )


def test_geolocation_outliers(query):
    km_per_degree = 6_371 * math.pi / 180
    expected = [
        (7, 100, km_per_degree),
        (10, 200, 2 * km_per_degree),
        (13, 200, 2 * km_per_degree),
    ]
    assert_rows_equal(query("geolocation_outliers"), expected)


def test_revenue_bridge(query):
    assert_rows_equal(
        query("revenue_bridge"),
        [
            (1, "exported", 6, 153),
            (2, "unknown_order", -1, -1),
            (3, "no_purchase_time", -1, -2),
            (4, "edge_month", -3, -120),
            (5, "repeated_order", 1, 30),
            (6, "reported", 2, 60),
        ],
    )


def test_resent_row_audit(query):
    assert_rows_equal(
        query("resent_row_audit"),
        [
            ("raw_order_items", "a", 1, 10),
            ("raw_order_payments", "a", 2, 40),
            ("raw_order_reviews", "b", 1, None),
        ],
    )


def test_price_outliers(query):
    assert_rows_equal(query("price_outliers"), [("c", 1, "ball", "t", 100, 10)])


def test_address_state_mismatches(query):
    expected = [("customer", "bob", 100, "RJ", "SP"), ("seller", "s", 100, "sp", "SP")]
    assert_rows_equal(query("address_state_mismatches"), expected)


def test_sentiment_vs_rating(query):
    assert_rows_equal(
        query("sentiment_vs_rating"),
        [
            (1, 1, 0.0, 0.0, 100.0, -0.3),
            (2, 1, 100.0, 0.0, 0.0, 0.0),
            (5, 2, 0.0, 100.0, 0.0, 0.6),
        ],
    )


def test_table_row_counts(query):
    counts = dict(query("table_row_counts").collect())
    expected = {
        "raw_orders": 5,
        "dim_order": 4,
        "dim_date": 4,
        "dim_time": 2,
        "dim_review": 4,
    }
    assert (
        counts.items()
        >= (expected | {"fact_order_item": 7, "dim_geolocation": 3}).items()
    )
