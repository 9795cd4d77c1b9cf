"""Order lifecycle columns and delivery delay expressions for the order dimension."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from starmart.functions.calendar import elapsed_days

PURCHASE_COL = "order_purchase_timestamp"
APPROVAL_COL = "order_approved_at"
CARRIER_HANDOVER_COL = "order_delivered_carrier_date"
DELIVERY_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

DELIVERED_STATUS = "delivered"

# Lateness buckets in report order. Despite its label, the last bucket starts at eight days.
LATENESS_LABELS = ("On Time", "1–7 days late", "7+ days late")


def days_late() -> Column:
    """Return whole days past the delivery estimate; null unless delivered with both timestamps."""
    delay_days = elapsed_days(col(ESTIMATED_DELIVERY_COL), col(DELIVERY_COL))
    return when(col("order_status") == DELIVERED_STATUS, delay_days)


def lateness_label(days: Column) -> Column:
    """Map a delay in days to its lateness bucket, preserving nulls."""
    on_time, within_a_week, over_a_week = LATENESS_LABELS
    return (
        when(days > 7, over_a_week)
        .when(days > 0, within_a_week)
        .when(days <= 0, on_time)
    )
