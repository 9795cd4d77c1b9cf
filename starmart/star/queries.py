"""Queries that build the star tables from a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.marketplace import Marketplace


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, keeping the first row per account."""
    return Marketplace.from_parquet(spark, data_dir).dim_customer


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension, keeping the first row per seller."""
    return Marketplace.from_parquet(spark, data_dir).dim_seller


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with English category names."""
    return Marketplace.from_parquet(spark, data_dir).dim_product


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct purchase dates."""
    return Marketplace.from_parquet(spark, data_dir).dim_date


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the distinct purchase times of day."""
    return Marketplace.from_parquet(spark, data_dir).dim_time


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geolocation dimension with one centroid, city and state per zip prefix."""
    return Marketplace.from_parquet(spark, data_dir).dim_geolocation


def dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order dimension with each order's status and lifecycle timestamps."""
    return Marketplace.from_parquet(spark, data_dir).dim_order


def dim_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review dimension: one row per review and ordered product, with sentiment."""
    return Marketplace.from_parquet(spark, data_dir).dim_review


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table with customer, date and time keys and the amount paid."""
    return Marketplace.from_parquet(spark, data_dir).fact_order_item


def fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table with a composite id and numeric amounts."""
    return Marketplace.from_parquet(spark, data_dir).fact_payment
