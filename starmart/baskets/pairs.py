"""Association metrics for products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from starmart.baskets.index import BasketIndex
from starmart.operators.summaries import grand_total


def find_products_bought_together(
    baskets: BasketIndex, min_orders: int = 3
) -> DataFrame:
    """Return product pairs in at least ``min_orders`` orders, with both confidences and lift."""
    total_orders = grand_total(baskets.items, count_distinct("basket"))
    confidence_a = col("shared") / col("baskets_a")
    confidence_b = col("shared") / col("baskets_b")
    return baskets.pairs(min_orders, with_bulk=True).select(
        "product_a",
        "product_b",
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        confidence_a.alias("confidence_a"),
        confidence_b.alias("confidence_b"),
        (confidence_a * total_orders / col("baskets_b")).alias("lift"),
    )
