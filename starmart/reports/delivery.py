"""Delivery performance reports for delivered orders with both actual and estimated timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from starmart.functions.delivery import LATENESS_LABELS, days_late, lateness_label
from starmart.functions.nulls import not_null
from starmart.operators.summaries import count_labels, drop_edge_months
from starmart.star.views import with_month


def order_lateness(dim_order: DataFrame) -> DataFrame:
    """Return each delivered order with its purchase month, whole days late and lateness bucket."""
    return (
        with_month(dim_order)
        .select("order_id", "month", days_late().alias("days_late"))
        .filter(not_null("days_late"))
        .withColumn("delivery_status", lateness_label(col("days_late")))
    )


def delivery_performance(dim_order: DataFrame) -> DataFrame:
    """Count orders per lateness bucket. Always returns three rows."""
    return count_labels(
        order_lateness(dim_order), "delivery_status", LATENESS_LABELS, "order_count"
    )


def monthly_delivery_delay(dim_order: DataFrame) -> DataFrame:
    """Return the average days late per purchase month; negative values mean early delivery."""
    return drop_edge_months(
        order_lateness(dim_order)
        .filter(not_null("month"))
        .groupBy("month")
        .agg(avg("days_late").alias("avg_days_late"))
        .withColumn("is_late", col("avg_days_late") > 0)
    )
