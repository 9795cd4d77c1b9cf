"""Approximate price quantiles and frequent products in a single pass over the order lines."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from starmart.functions.nulls import not_null
from starmart.functions.parsing import MONEY_TYPE
from starmart.star.views import filter_categorised

PERCENTILES = (50, 90, 99)
# About 200 KB per sketch, with a rank error within 0.04% at 99% confidence.
KLL_SIZE = 8_192
# Pre-merge partial sketches into this many groups so that no single task has to read them all.
_MERGE_GROUPS = 256


def estimate_price_quantiles(
    order_lines: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return the exact count of priced lines and approximate price ``PERCENTILES`` per category.

    The KLL sketches store integer cents, so every estimate is a price present in the data.
    """
    price_cents = (col("price") * 100).cast("bigint")
    sketches = (
        filter_categorised(order_lines.filter(not_null("price")), dim_product)
        .groupBy("category", _merge_group())
        .agg(
            kll_sketch_agg_bigint(price_cents, KLL_SIZE).alias("sketch"),
            count("*").alias("lines"),
        )
        .groupBy("category")
        .agg(
            kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
            F.sum("lines").alias("line_count"),
        )
    )

    def estimate_price(percentile: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (
            (estimate.cast("decimal(20,0)") / 100)
            .cast(MONEY_TYPE)
            .alias(f"p{percentile}_price")
        )

    return sketches.select("category", "line_count", *map(estimate_price, PERCENTILES))


def find_frequent_products(
    order_lines: DataFrame, min_share: float = 0.0002
) -> DataFrame:
    """Return every product on at least ``min_share`` of the lines, and none below half that share.

    A frequent-items sketch with m counters has an error below 3.5 / m of the line count. It is
    sized for an error of ``0.25 * min_share``, and the filter threshold is ``0.75 * min_share``.
    """
    num_counters = 2 ** math.ceil(math.log2(3.5 / (min_share / 4)))
    max_tracked = num_counters * 3 // 4
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        order_lines.filter(not_null("product_id"))
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
            count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {top_k})")
    products = merged.select(
        inline(estimates).alias("product_id", "approx_lines"), "total_lines"
    )
    return products.filter(col("approx_lines") >= 0.75 * min_share * col("total_lines"))


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS
