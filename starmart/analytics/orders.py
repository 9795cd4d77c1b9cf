"""Marketplace totals and order-level summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from starmart.functions.measures import money_sum, zero_if_null


def compute_marketplace_totals(
    customer_orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute marketplace-wide counts, sums and maxima. Always returns exactly one row."""
    order_metrics = customer_orders.agg(
        count("*").alias("order_count"),
        count_distinct("customer_unique_id").alias("person_count"),
    )
    line_metrics = lines.agg(
        *_build_line_aggregates(), F.max("price").alias("max_price")
    )
    payment_metrics = payments.agg(
        money_sum("payment_value").alias("paid"),
        F.max("payment_value").alias("max_payment"),
    )
    metric_cols = (
        "order_count person_count line_count seller_count revenue freight paid "
        "max_price max_payment"
    ).split()
    # Each of the three rows is null outside its own metrics, so max() merges them into one row.
    return (
        order_metrics.unionByName(line_metrics, allowMissingColumns=True)
        .unionByName(payment_metrics, allowMissingColumns=True)
        .agg(*[F.max(name).alias(name) for name in metric_cols])
    )


def build_order_summary(
    customer_orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build a denormalized summary with one row per order.

    Lines, payments and reviews are each aggregated to one row per order before joining. This
    avoids double counting and join skew, and lets all three joins share the same partitioning.
    """
    line_metrics = lines.groupBy("order_id").agg(*_build_line_aggregates())
    payment_metrics = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), money_sum("payment_value").alias("paid")
    )
    review_metrics = reviews.groupBy("order_id").agg(
        count("*").alias("review_count"), avg("review_score").alias("avg_score")
    )
    zero_fill_cols = "line_count seller_count revenue freight payment_count paid review_count".split()
    return (
        customer_orders.join(line_metrics, "order_id", "left")
        .join(payment_metrics, "order_id", "left")
        .join(review_metrics, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            "customer_unique_id",
            "customer_state",
            *[zero_if_null(name).alias(name) for name in zero_fill_cols],
            "avg_score",
        )
    )


def _build_line_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        count_distinct("seller_id").alias("seller_count"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"),
    ]
