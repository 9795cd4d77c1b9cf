"""Data quality checks for order payments and timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from starmart.functions.calendar import elapsed_seconds
from starmart.functions.delivery import (
    APPROVAL_COL,
    DELIVERED_STATUS,
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    PURCHASE_COL,
)
from starmart.functions.measures import MONEY_TOTAL_TYPE, zero_if_null
from starmart.functions.nulls import not_null

# Maps each violation to its timestamp columns, in the expected (earlier, later) order.
_STAGE_ORDER_CHECKS = {
    "approved_before_purchase": (PURCHASE_COL, APPROVAL_COL),
    "handover_before_approval": (APPROVAL_COL, CARRIER_HANDOVER_COL),
    "delivery_before_handover": (CARRIER_HANDOVER_COL, DELIVERY_COL),
    "delivery_before_purchase": (PURCHASE_COL, DELIVERY_COL),
}


def reconcile_payments(order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's billed amount, including freight, with the amount paid.

    Uses a union and a single aggregation in place of a full outer join.
    """
    line_total = zero_if_null("price") + zero_if_null("freight_value")
    billed_df = order_lines.select("order_id", line_total.alias("billed"))
    paid_df = payments.select("order_id", zero_if_null("payment_value").alias("paid"))
    billed = col("billed")
    paid = col("paid")
    difference = col("difference")
    outcome = (
        when(billed.isNull(), "no_lines")
        .when(paid.isNull(), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("match")
    )
    return (
        billed_df.unionByName(paid_df, allowMissingColumns=True)
        .filter(not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *[
                F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in ("billed", "paid")
            ]
        )
        .withColumn("difference", (paid - billed).cast(MONEY_TOTAL_TYPE))
        .withColumn("outcome", outcome)
    )


def find_timeline_violations(dim_order: DataFrame) -> DataFrame:
    """Find missing or out-of-order timestamps, returning one row per order and violation.

    Out-of-order timestamps also report the gap between them in seconds.
    """
    is_missing_timestamp = (
        col(DELIVERY_COL).isNull() | col(ESTIMATED_DELIVERY_COL).isNull()
    )
    checks = [
        _build_check_struct("no_purchase_time", col(PURCHASE_COL).isNull()),
        _build_check_struct(
            "delivered_without_times",
            (col("order_status") == DELIVERED_STATUS) & is_missing_timestamp,
        ),
    ]
    for violation, (earlier_col, later_col) in _STAGE_ORDER_CHECKS.items():
        gap = elapsed_seconds(col(later_col), col(earlier_col))
        checks.append(
            _build_check_struct(violation, col(later_col) < col(earlier_col), gap)
        )
    return (
        dim_order.filter(not_null("order_id"))
        .select("order_id", inline(array(*checks)))
        .filter("applies")
        .drop("applies")
    )


def _build_check_struct(
    violation: str, condition: Column, gap: Column | None = None
) -> Column:
    return struct(
        lit(violation).alias("problem"),
        lit(gap).cast("bigint").alias("gap_seconds"),
        condition.alias("applies"),
    )
