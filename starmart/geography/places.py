"""Enrich customers, sellers and shipments with coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from starmart.functions.geo import great_circle_km
from starmart.functions.measures import money_sum
from starmart.functions.nulls import not_null
from starmart.operators.joins import join_lookup


def with_coordinates(df: DataFrame, positions: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` from ``<role>_zip_code_prefix``; null if unknown."""
    role_positions = positions.toDF(*[f"{role}_{name}" for name in positions.columns])
    return join_lookup(df, role_positions, f"{role}_zip_code_prefix")


def count_customers_by_prefix(
    dim_customer: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each geocoded ``zip_code_prefix`` that has customers, with its ``customer_count``."""
    return (
        dim_customer.filter(not_null("customer_id"))
        .groupBy(col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(count("*").alias("customer_count"))
        .join(positions, "zip_code_prefix")
    )


def build_shipments(
    lines: DataFrame,
    customer_orders: DataFrame,
    dim_seller: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Join each line of a known order to its customer and seller, and add their ``distance_km``."""
    orders = with_coordinates(customer_orders, positions, "customer")
    sellers = with_coordinates(dim_seller, positions, "seller")
    return join_lookup(
        join_lookup(lines, orders, "order_id", "inner"), sellers, "seller_id"
    ).withColumn(
        "distance_km",
        great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )


def aggregate_shipping_lanes(shipments: DataFrame) -> DataFrame:
    """Aggregate :func:`build_shipments` to line count, freight and mean distance per state pair."""
    lane_cols = ["seller_state", "customer_state"]
    return (
        shipments.filter(not_null(*lane_cols))
        .groupBy(lane_cols)
        .agg(
            count("*").alias("line_count"),
            money_sum("freight_value").alias("freight"),
            count("distance_km").alias("located_lines"),
            avg("distance_km").alias("avg_distance_km"),
        )
    )
