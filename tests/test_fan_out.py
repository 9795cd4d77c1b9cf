"""Test hash-based hot key detection and right-side deduplication within the join's shuffle."""

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import fan_out
from starmart.sources.literal import create_literal_df
from tests.support import assert_rows_equal, measure_shuffle_bytes


def test_detects_hot_keys_without_shuffling_full_keys(spark):
    df = spark.range(2_000, numPartitions=2).selectExpr("sha2(string(id), 512) AS key")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: fan_out(df, df, "key", ("key", "key")))
        < 80_000
    )


@pytest.mark.parametrize("rows_per_salt", [2, 50, 10_000])
def test_distinct_deduplicates_right_side(spark, rows_per_salt):
    left_df = create_literal_df(spark, [(0,), (0,), (3,), (999,), (None,)], "key int")
    right_df = spark.range(600).selectExpr(
        "nullif(id % 2 * id % 100, 5) AS key", "id % 3 AS value"
    )
    joined_df = fan_out(
        left_df, right_df, "key", ("key", "value"), None, rows_per_salt, distinct=True
    )
    assert_rows_equal(joined_df, left_df.join(right_df.distinct(), "key", "left"))


def test_keeps_unmatched_row_on_hash_collision_with_hot_key(spark):
    by_hash = (
        spark.range(400_000).selectExpr("md5(string(id)) AS id").groupBy(F.hash("id"))
    )
    key_pairs_df = by_hash.agg(F.min("id").alias("hot"), F.max("id").alias("cold"))
    _, hot_key, unmatched_key = key_pairs_df.filter("hot != cold").first()
    left_df = create_literal_df(spark, [(hot_key,), (unmatched_key,)], "key string")
    right_df = create_literal_df(
        spark, [(hot_key, i) for i in range(50)], "key string, value int"
    )
    joined_df = fan_out(left_df, right_df, "key", ("key", "value"), rows_per_salt=5)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", "left"))
