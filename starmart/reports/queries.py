"""Business report queries over a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.marketplace import Marketplace
from starmart.reports import customers, delivery, reviews, sales
from starmart.star import condensed


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum item revenue per purchase month."""
    market = Marketplace.from_parquet(spark, data_dir)
    return sales.aggregate_revenue_by_month(
        condensed.get_order_prices(market.lines, market.order_rows)
    )


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per purchase month."""
    return sales.monthly_orders(Marketplace.from_parquet(spark, data_dir).dim_order)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by item revenue."""
    market = Marketplace.from_parquet(spark, data_dir)
    product_prices = condensed.get_product_prices(market.lines, market.order_rows)
    return sales.top_categories(product_prices, market.dim_product)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid and share of the total for each payment method."""
    return sales.payment_mix(Marketplace.from_parquet(spark, data_dir).fact_payment)


def new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer accounts by the month of their first order."""
    return customers.new_customers(Marketplace.from_parquet(spark, data_dir).dim_order)


def first_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest order for each customer account."""
    return customers.first_order_per_customer(
        Marketplace.from_parquet(spark, data_dir).dim_order
    )


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 customer states by order count."""
    market = Marketplace.from_parquet(spark, data_dir)
    return customers.orders_by_state(market.dim_order, market.dim_customer)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and repeat customers."""
    market = Marketplace.from_parquet(spark, data_dir)
    return customers.customer_retention(market.dim_order, market.dim_customer)


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay in days for each delivered order."""
    return delivery.order_lateness(Marketplace.from_parquet(spark, data_dir).dim_order)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders delivered on time, up to a week late, and more than a week late."""
    return delivery.delivery_performance(
        Marketplace.from_parquet(spark, data_dir).dim_order
    )


def monthly_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days between estimated and actual delivery per purchase month."""
    return delivery.monthly_delivery_delay(
        Marketplace.from_parquet(spark, data_dir).dim_order
    )


def review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of review scores."""
    market = Marketplace.from_parquet(spark, data_dir)
    counts_df = condensed.count_reviews_by(market.reviews, market.lines, "review_score")
    return reviews.review_scores(counts_df, weight=counts_df["count"])


def low_rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of scored reviews with one or two stars."""
    market = Marketplace.from_parquet(spark, data_dir)
    counts_df = condensed.count_reviews_by(market.reviews, market.lines, "review_score")
    return reviews.low_rating_share(counts_df, weight=counts_df["count"])


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with positive, neutral and negative sentiment."""
    market = Marketplace.from_parquet(spark, data_dir)
    labelled_reviews = market.scorer.score(market.reviews)
    counts_df = condensed.count_reviews_by(
        labelled_reviews, market.lines, "sentiment_label"
    )
    return reviews.sentiment_breakdown(counts_df, weight=counts_df["count"])


def low_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by low-score share, with a minimum of 100 scored reviews."""
    market = Marketplace.from_parquet(spark, data_dir)
    counts_df = condensed.count_product_reviews(market.reviews, market.lines)
    return reviews.low_rated_categories(
        counts_df, market.dim_product, weight=counts_df["count"]
    )
