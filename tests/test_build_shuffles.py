"""Tests that a star schema build shuffles only the dimension rows with duplicate keys."""

import pytest

from starmart import Marketplace
from starmart.operators.dedup import first_per_mostly_unique_key
from starmart.sources.literal import create_literal_df
from tests.support import assert_rows_equal, measure_shuffle_bytes


@pytest.mark.parametrize("max_repeated_keys", [1, 2])
def test_keeps_first_row_per_key_regardless_of_duplicate_key_limit(
    spark, max_repeated_keys
):
    expected = [("a", 2, None), (None, 1, "y"), ("b", 3, "once")]
    records = [("a", 5, "late"), (None, 9, "x"), *expected]
    df = create_literal_df(spark, records, "key string, position int, value string")
    assert_rows_equal(
        first_per_mostly_unique_key(df, "key", "position", max_repeated_keys), expected
    )


def test_customers_with_unique_ids_are_not_shuffled(spark):
    customers = spark.range(2_000, numPartitions=2).selectExpr(
        "id AS file_row",
        "sha2(string(id % 1990), 256) AS customer_id",
        "sha2(string(id), 512) AS customer_unique_id",
        "'1' AS customer_zip_code_prefix",
        "'a' AS customer_city",
        "'b' AS customer_state",
    )

    def build_dim_customer():
        star = Marketplace.from_tables({"raw_customers": customers}).star(
            ["dim_customer"]
        )
        assert len(star["dim_customer"].collect()) == 1_990

    assert 0 < measure_shuffle_bytes(spark, build_dim_customer) < 60_000
