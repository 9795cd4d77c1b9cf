"""Seller performance and revenue concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starmart.functions.delivery import CARRIER_HANDOVER_COL, days_late
from starmart.functions.measures import money_sum, percent, percent_true, ratio
from starmart.functions.nulls import not_null
from starmart.operators.joins import join_lookup
from starmart.operators.ordered import with_running_values


def seller_scorecard(
    lines: DataFrame, dim_order: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute order count, revenue, late handover and delivery rates, and mean score per seller.

    Handovers are evaluated per line. Deliveries and reviews are evaluated per order and attributed
    to every seller in that order.
    """
    ratings = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("stars"), count("review_score").alias("ratings")
    )
    # Combine all order-level attributes first so that the lines are joined only once.
    order_attributes = dim_order.select(
        "order_id", CARRIER_HANDOVER_COL, (days_late() > 0).alias("is_late")
    ).join(ratings, "order_id", "full")
    missed_deadline = col(CARRIER_HANDOVER_COL) > col("shipping_limit_date")
    seller_orders = (
        join_lookup(lines.filter(not_null("seller_id")), order_attributes, "order_id")
        .groupBy("seller_id", "order_id", "is_late", "stars", "ratings")
        .agg(
            F.sum("price").alias("revenue"),
            count_if(missed_deadline).alias("missed"),
            count(missed_deadline).alias("handovers"),
        )
    )
    return seller_orders.groupBy("seller_id").agg(
        count("order_id").alias("order_count"),
        money_sum("revenue").alias("revenue"),
        percent(F.sum("missed"), F.sum("handovers")).alias("late_handover_pct"),
        percent_true(col("is_late")).alias("late_delivery_pct"),
        ratio(F.sum("stars"), F.sum("ratings")).alias("avg_score"),
    )


def compute_seller_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank sellers by revenue and compute their individual and cumulative shares of the total."""
    seller_revenue = (
        lines.filter(not_null("seller_id"))
        .groupBy("seller_id")
        .agg(money_sum("price").alias("revenue"))
    )
    revenue = col("revenue")
    total_revenue = col("total_revenue")
    ranked = with_running_values(
        seller_revenue, keys=[], order=[-revenue, "seller_id"], sums=["revenue"]
    )
    return ranked.select(
        "seller_id",
        revenue,
        "position",
        percent(revenue, total_revenue).alias("pct"),
        percent(col("running_revenue"), total_revenue).alias("cumulative_pct"),
    )
