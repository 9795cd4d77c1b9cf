"""Customer acquisition, geographic distribution and retention reports.

Acquisition counts accounts (``customer_id``); retention counts unique customers
(``customer_unique_id``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starmart.functions.nulls import not_null
from starmart.operators.dedup import first_per_key
from starmart.operators.summaries import count_labels, top_k, drop_edge_months
from starmart.star.views import with_month

# The retention segments, in report order.
RETENTION_LABELS = ("One-time", "Repeat (2+)")


def first_order_per_customer(dim_order: DataFrame) -> DataFrame:
    """Return each account's earliest order, with nulls last and ties broken by lowest order ID."""
    purchase_ts = col("order_purchase_timestamp")
    order_id = col("order_id")
    return first_per_key(
        dim_order.select("customer_id", order_id, "order_status", purchase_ts),
        "customer_id",
        struct(purchase_ts.isNull(), purchase_ts, order_id.isNull(), order_id),
    )


def new_customers(dim_order: DataFrame) -> DataFrame:
    """Count accounts by the month of their first purchase."""
    first_purchases = dim_order.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp")
    )
    return drop_edge_months(
        with_month(first_purchases)
        .filter(not_null("month"))
        .groupBy("month")
        .agg(count("customer_id").alias("new_customers"))
    )


def orders_by_state(
    dim_order: DataFrame, dim_customer: DataFrame, k: int = 15
) -> DataFrame:
    """Return the top ``k`` customer states by order count."""
    state_counts = _count_orders_by("customer_state", dim_order, dim_customer)
    return top_k(state_counts, "order_count", "customer_state", k)


def customer_retention(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Count one-time and repeat customers, combining orders across each customer's accounts."""
    one_time, repeat = RETENTION_LABELS
    order_count = col("order_count")
    customer_segments = _count_orders_by(
        "customer_unique_id", dim_order, dim_customer
    ).withColumn(
        "segment", when(order_count == 1, one_time).when(order_count > 1, repeat)
    )
    return count_labels(
        customer_segments, "segment", RETENTION_LABELS, "customer_count"
    )


def _count_orders_by(
    group_col: str, dim_order: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Count orders by a customer column. Pre-aggregating by account makes the join 1:1."""
    account_counts = dim_order.groupBy("customer_id").agg(
        count("order_id").alias("order_count")
    )
    return (
        account_counts.join(dim_customer.filter(not_null(group_col)), "customer_id")
        .groupBy(group_col)
        .agg(F.sum("order_count").alias("order_count"))
    )
