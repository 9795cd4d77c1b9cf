"""Sketch-based approximate queries over a folder of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.marketplace import Marketplace
from starmart.runtime import new_scratch_path
from starmart.sketches import buyers, products


def approx_active_customers(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by month and state.

    Sketches are stored in ``sketch_dir``, which defaults to a new scratch folder.
    """
    path = sketch_dir or new_scratch_path(spark, "buyer-sketches")
    buyers.add_buyer_sketches(Marketplace.from_parquet(spark, data_dir).purchases, path)
    return buyers.active_customers(spark, path)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order line prices per category."""
    marketplace = Marketplace.from_parquet(spark, data_dir)
    return products.estimate_price_quantiles(marketplace.lines, marketplace.dim_product)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent products (heavy hitters) by estimated share of all order lines."""
    return products.find_frequent_products(
        Marketplace.from_parquet(spark, data_dir).lines
    )
