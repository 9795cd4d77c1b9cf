"""Query entry points that run the models on a directory of Parquet input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.customers import compute_customer_value
from starmart.geography.places import build_shipments
from starmart.marketplace import Marketplace
from starmart.models import (
    forecast,
    freight,
    late_delivery,
    polarity,
    recommendations,
    segments,
    topics,
)

TRAINING_CUTOFF = date(2024, 5, 1)
FORECAST_START = date(2024, 7, 1)


def learn_review_polarity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a low score from the text of each review from ``cutoff`` on."""
    return polarity.learn_review_polarity(
        Marketplace.from_parquet(spark, data_dir).reviews, cutoff
    )


def predict_late_delivery(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict late-delivery risk at purchase time for orders placed on or after ``cutoff``."""
    market = Marketplace.from_parquet(spark, data_dir)
    return late_delivery.predict_late_delivery(
        market.customer_orders,
        market.lines,
        market.dim_seller,
        market.positions,
        cutoff,
    )


def predict_freight(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict freight for order lines from ``cutoff`` on, using weight, dimensions and distance."""
    market = Marketplace.from_parquet(spark, data_dir)
    shipments = build_shipments(
        market.lines, market.customer_orders, market.dim_seller, market.positions
    )
    return freight.predict_freight(shipments, market.dim_product, cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products to each customer with a purchase before ``cutoff``."""
    market = Marketplace.from_parquet(spark, data_dir)
    return recommendations.recommend_products(market.purchases, market.lines, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    market = Marketplace.from_parquet(spark, data_dir)
    return segments.customer_segments(
        compute_customer_value(market.purchases, market.lines)
    )


def forecast_state_orders(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return twelve weeks of forecast and actual orders per customer state."""
    market = Marketplace.from_parquet(spark, data_dir)
    return forecast.forecast_state_orders(market.customer_orders, start)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each low-rated review its main complaint topic."""
    return topics.assign_review_topics(
        Marketplace.from_parquet(spark, data_dir).reviews
    )
