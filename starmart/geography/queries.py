"""Geospatial queries over a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.geography import depots, nearest, places
from starmart.marketplace import Marketplace


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, freight and distance for each pair of seller and customer states."""
    market = Marketplace.from_parquet(spark, data_dir)
    return places.aggregate_shipping_lanes(
        places.build_shipments(
            market.lines, market.customer_orders, market.dim_seller, market.positions
        )
    )


def nearest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest seller and the seller count within 50 km for each customer zip prefix."""
    market = Marketplace.from_parquet(spark, data_dir)
    return nearest.nearest_seller(
        market.dim_customer, market.dim_seller, market.positions
    )


def depot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight depot locations computed by clustering customer coordinates."""
    market = Marketplace.from_parquet(spark, data_dir)
    return depots.depot_locations(
        places.count_customers_by_prefix(market.dim_customer, market.positions)
    )
