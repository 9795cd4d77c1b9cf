"""Tests that check catalog queries against their SQL definitions and inspect their plans."""

import pytest

from starmart.catalog import QUERIES
from starmart.runtime import run_concurrently
from tests import odd_tables
from tests.support import (
    SQL_DEFINITIONS,
    assert_matches_sql,
    get_executed_plan,
    sample_dir,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_DEFINITIONS]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL_DEFINITIONS]


def assert_scalable(plan: str) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def inputs(spark, odd_dir, empty_dir):
    """Map each test dataset to its Spark session and data directory.

    The edge-case ("odd") dataset simulates large tables by disabling automatic broadcast joins and
    partition coalescing. Its time zone has a DST gap at midnight on the first day of a month.
    """
    stress_session = spark.newSession()
    stress_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stress_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stress_session.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    return {
        "sample": (spark, sample_dir("sf0.01")),
        "odd": (stress_session, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, inputs, name):
    def check_dataset(dataset: str) -> None:
        session, data_dir = inputs[dataset]
        df = QUERIES[name](session, data_dir)
        assert_matches_sql(df, SQL_DEFINITIONS.statement(name), data_dir)
        assert_scalable(get_executed_plan(df))
        assert (
            dataset == "empty" or df.collect()
        ), f"the {dataset} tables don't exercise the query"

    run_concurrently(spark, check_dataset, inputs)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_preserves_schema_on_empty_input(spark, inputs, name):
    results = run_concurrently(
        spark, lambda dataset: QUERIES[name](*inputs[dataset]), ["odd", "empty"]
    )
    edge_case_df, empty_df = results.values()
    assert_scalable(get_executed_plan(edge_case_df))
    assert edge_case_df.collect()
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("monthly_revenue", ["payment_value", "freight_value", "order_approved_at"]),
        (
            "top_categories",
            ["payment_value", "product_weight_g", "order_purchase_timestamp"],
        ),
        ("review_scores", ["review_comment_message", "price"]),
        ("orders_by_state", ["customer_city", "order_purchase_timestamp"]),
        ("fact_order_item", ["payment_type", "order_approved_at"]),
        ("revenue_by_weekday_daypart", ["payment_value", "shipping_limit_date"]),
        ("star_reference_check", ["review_comment_message", "price"]),
    ],
)
def test_reports_prune_unused_columns(spark, odd_dir, name, unread):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert [column for column in unread if column in plan] == []


@pytest.mark.parametrize("name", ["fact_order_item", "dim_review"])
def test_order_id_filter_is_pushed_down_to_all_scans(spark, odd_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir).filter("order_id > 'a'"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans
    assert all("GreaterThan(order_id,a)" in scan for scan in scans)


@pytest.mark.parametrize("name", ["monthly_revenue", "revenue_by_weekday_daypart"])
def test_revenue_by_time_scans_order_items_and_orders_once(spark, odd_dir, name):
    assert get_executed_plan(QUERIES[name](spark, odd_dir)).count("FileScan") == 2


def test_audits_count_join_fanout_without_materializing_rows(spark, tmp_path):
    row_ids = range(100_000)
    tables = {
        "raw_orders": [{"order_id": "o", "customer_id": f"c{i}"} for i in row_ids],
        "raw_order_items": [{"order_id": "o", "product_id": f"p{i}"} for i in row_ids],
        "raw_order_reviews": [{"order_id": "o"} for _ in row_ids],
    }
    data_dir = odd_tables.write(tables, tmp_path)
    join_size = len(row_ids) ** 2
    row_counts = dict(QUERIES["table_row_counts"](spark, data_dir).collect())
    assert row_counts["fact_order_item"] == row_counts["dim_review"] == join_size
    fk_stats = {
        row[:2]: row[2:]
        for row in QUERIES["star_reference_check"](spark, data_dir).collect()
    }
    assert fk_stats["fact_order_item", "customer_id"] == (
        join_size,
        0,
        join_size,
        len(row_ids),
    )
    assert fk_stats["fact_order_item", "seller_id"] == (join_size, join_size, 0, 0)
    assert fk_stats["dim_review", "order_id"] == (join_size, 0, 0, 0)
