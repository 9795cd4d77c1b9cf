"""Weighted equivalents of ``fact_order_item`` and ``dim_review`` for additive reports.

Both tables are built with fan-out joins. When a report reads the sources rather than stored star
tables, multiplying by the fan-out count gives the same totals without materializing the duplicate
rows, and allows aggregation before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from starmart.operators.joins import join_lookup
from starmart.sources.schemas import FILE_ROW
from starmart.star.facts import get_order_dimension_keys
from starmart.star.views import with_month


def get_order_prices(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``(order_id, price, month)`` per known order, matching ``fact_order_item`` totals."""
    order_totals = lines.groupBy("order_id").agg(F.sum("price").alias("price"))
    order_months = get_order_months(orders).withColumnRenamed("copies", "repeats")
    return _scale_by_duplicate_count(
        order_totals.join(order_months, "order_id"), "price"
    )


def get_order_months(orders: DataFrame) -> DataFrame:
    """Return each order's purchase ``month`` and its ``fact_order_item`` fan-out (``copies``)."""
    return (
        with_month(orders)
        .groupBy("order_id")
        .agg(min_by("month", FILE_ROW).alias("month"), count("*").alias("copies"))
    )


def get_product_prices(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``(order_id, product_id, price)``, matching ``fact_order_item`` totals per product."""
    prices = lines.select("order_id", "product_id", "price")
    return _scale_by_duplicate_count(
        join_lookup(prices, _count_duplicate_orders(orders), "order_id"), "price"
    )


def count_reviews_by(reviews: DataFrame, lines: DataFrame, column: str) -> DataFrame:
    """Return the ``dim_review`` row ``count`` per order and value of ``column``."""
    product_counts = (
        _get_distinct_order_products(lines)
        .groupBy("order_id")
        .agg(count("*").alias("repeats"))
    )
    review_counts = reviews.groupBy("order_id", column).count()
    return _scale_by_duplicate_count(
        review_counts.join(product_counts, "order_id", "left"), "count"
    )


def count_product_reviews(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``dim_review`` row ``count`` per order, product and score."""
    review_counts = reviews.groupBy("order_id", "review_score").count()
    return review_counts.join(_get_distinct_order_products(lines), "order_id")


def get_line_fact_keys(lines: DataFrame, orders: DataFrame) -> list[DataFrame]:
    """Return the line-level and order-level keys of ``fact_order_item``, weighted by ``copies``.

    In each DataFrame, ``copies`` sums to the row count of the fact table.
    """
    line_keys = lines.select(
        "order_id", "product_id", "seller_id", lit(1).alias("copies")
    )
    return [
        _scale_by_duplicate_count(
            join_lookup(line_keys, _count_duplicate_orders(orders), "order_id"),
            "copies",
        ),
        _get_matches_with_counts(lines, get_order_dimension_keys(orders)),
    ]


def get_review_keys(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``(order_id, product_id)`` with its ``dim_review`` row count as ``copies``."""
    return _get_matches_with_counts(reviews, _get_distinct_order_products(lines))


def _get_matches_with_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the right side of a left join on ``order_id``, counting the fan-out as ``copies``."""
    left_counts = left.groupBy("order_id").agg(count("*").alias("copies"))
    unmatched = left_counts.join(
        right.select("order_id").distinct(), "order_id", "left_anti"
    )
    matched = join_lookup(right, left_counts, "order_id", "inner")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _count_duplicate_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("order_id")
        .agg(count("*").alias("repeats"))
        .filter("repeats > 1")
    )


def _get_distinct_order_products(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "product_id").distinct()


def _scale_by_duplicate_count(df: DataFrame, measure: str) -> DataFrame:
    total = col(measure) * coalesce("repeats", lit(1))
    return df.withColumn(measure, total).drop("repeats")
