"""Delivery stage durations and daily order backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starmart.functions.calendar import elapsed_seconds
from starmart.functions.delivery import (
    APPROVAL_COL,
    DELIVERED_STATUS,
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    PURCHASE_COL,
)
from starmart.functions.nulls import not_null
from starmart.operators.ordered import get_values_at_ranks

DELIVERY_STAGES = {
    "approval": (PURCHASE_COL, APPROVAL_COL),
    "handling": (APPROVAL_COL, CARRIER_HANDOVER_COL),
    "transit": (CARRIER_HANDOVER_COL, DELIVERY_COL),
    "total": (PURCHASE_COL, DELIVERY_COL),
}
PERCENTILES = (50, 90, 99)
OPEN_ORDER_STATUSES = ("created", "approved", "shipped")


def delivery_stage_percentiles(customer_orders: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of each stage's duration per customer state.

    Only delivered orders are included.
    """
    duration_cols = [
        elapsed_seconds(col(start), col(end)).alias(stage)
        for stage, (start, end) in DELIVERY_STAGES.items()
    ]
    stage_durations = (
        customer_orders.filter(col("order_status") == DELIVERED_STATUS)
        .filter(not_null("customer_state"))
        .select("customer_state", *duration_cols)
        .unpivot("customer_state", list(DELIVERY_STAGES), "stage", "seconds")
        .filter(col("seconds") >= 0)
    )
    ranks = {f"p{p}_seconds": ceil(col("n") * p / 100) for p in PERCENTILES}
    percentiles = get_values_at_ranks(
        stage_durations, ["customer_state", "stage"], "seconds", ranks
    )
    return percentiles.withColumnRenamed("n", "order_count")


def compute_daily_open_orders(dim_order: DataFrame) -> DataFrame:
    """Count placed, open and overdue orders for each day from the first purchase to the last.

    Each order contributes at most three deltas, however long it stays open. The running sums
    operate on one row per day, so the unpartitioned window is bounded by the date range.
    """
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_purchase_date = F.max(when(col("placed") > 0, col("day"))).over(
        unbounded_window
    )
    backlog_intervals = (
        _compute_backlog_deltas(dim_order)
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("placed", "opened", "overdue")])
        .select(
            "day",
            least(date_sub(lead("day").over(day_window), 1), last_purchase_date).alias(
                "until"
            ),
            "placed",
            F.sum("opened").over(day_window).alias("open_orders"),
            F.sum("overdue").over(day_window).alias("overdue_orders"),
        )
        .filter(col("day") <= col("until"))
    )
    placed_count = when(col("covered") == col("day"), col("placed")).otherwise(0)
    return backlog_intervals.select(
        "*", explode(sequence("day", "until")).alias("covered")
    ).select(
        col("covered").alias("day"),
        placed_count.alias("placed_orders"),
        "open_orders",
        "overdue_orders",
    )


def _compute_backlog_deltas(dim_order: DataFrame) -> DataFrame:
    """Return ``(day, placed, opened, overdue)`` count deltas for delivered and open orders."""
    purchase_date, delivery_date, due_date = (
        col(name).cast("date")
        for name in (PURCHASE_COL, DELIVERY_COL, ESTIMATED_DELIVERY_COL)
    )
    is_eligible = when(
        delivery_date.isNull(), col("order_status").isin(*OPEN_ORDER_STATUSES)
    ).otherwise(delivery_date >= purchase_date)
    overdue_from = greatest(purchase_date, date_add(due_date, 1))
    overdue_delta = (
        due_date.isNotNull() & (delivery_date.isNull() | (overdue_from < delivery_date))
    ).cast("int")
    deltas = array(
        _build_delta_struct(purchase_date, placed=1, opened=1),
        _build_delta_struct(overdue_from, overdue=overdue_delta),
        _build_delta_struct(delivery_date, opened=-1, overdue=-overdue_delta),
    )
    return (
        dim_order.filter(
            col("order_id").isNotNull() & purchase_date.isNotNull() & is_eligible
        )
        .select(inline(deltas))
        .filter(not_null("day"))
    )


def _build_delta_struct(
    day: Column, placed: int = 0, opened: int = 0, overdue: Column | int = 0
) -> Column:
    deltas = {"placed": placed, "opened": opened, "overdue": overdue}
    return struct(
        day.alias("day"), *[lit(delta).alias(name) for name, delta in deltas.items()]
    )
