"""Test DataFrame operators against their built-in equivalents and check their skew handling."""

import random
from datetime import date
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lag,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
)

from starmart.operators import summaries
from starmart.operators.dedup import first_per_key, last_per_key
from starmart.operators.graph import find_connected_components
from starmart.operators.joins import fan_out, join_lookup
from starmart.operators.ordered import get_values_at_ranks, with_running_values
from starmart.sources.literal import create_literal_df
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, half with key 0 and the rest over many keys, with some null keys and values."""
    return spark.range(6_000, numPartitions=12).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN 1 + id % 401 END AS key",
        "nullif(pmod(hash(id), 50), 7) AS value",
    )


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_first_and_last_per_key_preserve_entire_rows(spark):
    df = create_literal_df(
        spark,
        [("a", 5, "late"), ("a", 2, None), (None, 9, "x"), (None, 1, "y")],
        "key string, position int, value string",
    )
    assert_rows_equal(
        first_per_key(df, "key", "position"), [("a", 2, None), (None, 1, "y")]
    )
    assert_rows_equal(
        last_per_key(df, "key", "position"), [("a", 5, "late"), (None, 9, "x")]
    )


def test_join_lookup_triggers_aqe_skew_join_unlike_plain_join(configure, skewed):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lookup_df = first_per_key(
        skewed.selectExpr("key", "id AS first_id"), "key", "first_id"
    )
    skew_join_df, plain_join_df = (
        joined_df.groupBy("key").agg(F.sum(col("id") * col("value") + col("first_id")))
        for joined_df in (
            join_lookup(skewed, lookup_df, "key"),
            skewed.join(lookup_df, "key", "left"),
        )
    )
    assert_rows_equal(skew_join_df, plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)


@pytest.mark.parametrize("rows_per_salt", [1, 100, 10_000])
def test_fan_out_matches_left_join(spark, skewed, rows_per_salt):
    left_df = create_literal_df(
        spark, [(0,), (0,), (3,), (999,), (None,)], "key bigint"
    )
    result = fan_out(left_df, skewed, "key", ("key", "id"), rows_per_salt=rows_per_salt)
    assert_rows_equal(result, left_df.join(skewed, "key", "left"))


@pytest.mark.parametrize("rows_per_salt", [2, 1_000])
def test_fan_out_with_skew_on_both_sides_and_lookup_table(spark, skewed, rows_per_salt):
    keys = [0] * 5 + [3, 3, 999, None]
    right_df = create_literal_df(spark, enumerate(keys), "number int, key bigint")
    lookup_df = create_literal_df(
        spark, [(0, "a"), (4, "b"), (None, "c")], "key bigint, name string"
    )
    assert_rows_equal(
        fan_out(skewed, right_df, "key", ("value", "number"), lookup_df, rows_per_salt),
        skewed.join(right_df, "key", "left").join(lookup_df, "key", "left"),
    )


def test_fan_out_salts_right_side_hot_key(spark, configure, many_slices, skewed):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = create_literal_df(spark, [(0,)], "key bigint")
    join = partial(fan_out, left_df, skewed, "key", ("key", "id"))
    assert get_max_partition_size(join(rows_per_salt=10_000)) == 3_000
    assert get_max_partition_size(join(rows_per_salt=30)) < 800


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize(("value", "partitions"), [("id", 1), ("'copy'", 100)])
def test_fan_out_salts_left_side_hot_key(
    spark, configure, many_slices, hot_key, value, partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(3_000, numPartitions=partitions).selectExpr(
        f"if(id < 0, id, {hot_key}) AS key", f"{value} AS value"
    )
    right_df = create_literal_df(spark, [(0, 1)], "key bigint, number int")
    joined_df = fan_out(left_df, right_df, "key", ("value", "number"), rows_per_salt=30)
    assert get_max_partition_size(joined_df) < 800


def test_fan_out_salts_key_with_small_inputs_and_large_output(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(3_000, numPartitions=1).selectExpr(
        "id div 5000 AS key", "id AS value"
    )
    joined_df = fan_out(df, df.toDF("key", "number"), "key", ("value", "number"))
    assert joined_df.count() == 9_000_000
    assert get_max_partition_size(joined_df) < 3_000_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_match_window_functions(many_slices, skewed, keys):
    order_by = [col("value"), -col("id")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = skewed.select(
        "*",
        row_number().over(window).cast("bigint").alias("position"),
        count("*").over(Window.partitionBy(*keys)).alias("group_size"),
        F.sum("id").over(window).alias("running_id"),
        F.sum("id").over(Window.partitionBy(*keys)).alias("total_id"),
        lag("value").over(window).alias("previous_value"),
    )
    result = with_running_values(
        skewed, keys, order_by, sums=["id"], previous=["value"]
    )
    assert_rows_equal(result, expected)


def test_running_values_split_hot_key_across_partitions(configure, many_slices, skewed):
    configure({"spark.sql.shuffle.partitions": "32"})
    result = with_running_values(skewed, ["key"], ["id"]).filter("position > 0")
    assert get_max_partition_size(result) < 1_000


def test_values_at_ranks_are_exact(many_slices, skewed):
    ranks = {"low": lit(1), "middle": ceil(col("n") / 2), "high": col("n")}
    groups = skewed.groupBy("key").agg(sort_array(collect_list("value"))).collect()
    expected = [(key, len(v), v[0], v[(len(v) - 1) // 2], v[-1]) for key, v in groups]
    assert_rows_equal(get_values_at_ranks(skewed, ["key"], "value", ranks), expected)


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    star_edges = [(999, leaf) for leaf in range(500, 560)]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, *star_edges, (700, 700)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 500) for n in [*range(501, 560), 999]
    ]
    assert_rows_equal(
        find_connected_components(
            create_literal_df(spark, edges, "a int, b int"), "a", "b"
        ),
        expected,
    )


def test_drop_edge_months_removes_first_and_last_observed_months(spark):
    def get_remaining_months(*months):
        df = create_literal_df(
            spark, [(date(2024, month, 1),) for month in months], "month date"
        )
        return [row.month.month for row in summaries.drop_edge_months(df).collect()]

    assert get_remaining_months(7, 4, 1, 3) == [3, 4]
    assert (
        get_remaining_months(1, 2)
        == get_remaining_months(5)
        == get_remaining_months()
        == []
    )


def test_top_k_breaks_ties_by_key_and_sorts_ascending(spark):
    df = create_literal_df(
        spark, {"d": 2, "a": 1, "e": 3, "c": 2, "b": 2}.items(), "k string, n int"
    )
    assert summaries.top_k(df, "n", "k", 3).collect() == [("b", 2), ("c", 2), ("e", 3)]


def test_count_labels_preserves_order_and_includes_missing_labels(spark):
    df = create_literal_df(
        spark, [("b",), ("b",), ("z",), ("other",), (None,), ("b",)], "k string"
    )
    counts = summaries.count_labels(df, "k", ["z", "a", "b"], "n")
    assert counts.collect() == [("z", 1, 25.0), ("a", 0, 0.0), ("b", 3, 75.0)]


def test_pct_of_total_is_null_when_total_is_zero(spark):
    df = create_literal_df(spark, [(5,), (-5,)], "n int")
    assert_rows_equal(summaries.with_pct_of_total(df, "n"), [(5, None), (-5, None)])
