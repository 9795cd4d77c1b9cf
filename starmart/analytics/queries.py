"""Analytics queries over a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import customers, delivery, orders, revenue, reviews, sellers
from starmart.marketplace import Marketplace


def marketplace_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketplace-wide totals and maxima as a single row."""
    market = Marketplace.from_parquet(spark, data_dir)
    return orders.compute_marketplace_totals(
        market.customer_orders, market.lines, market.payments
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with customer details and line, payment and review metrics."""
    market = Marketplace.from_parquet(spark, data_dir)
    return orders.build_order_summary(
        market.customer_orders, market.lines, market.payments, market.reviews
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts by year, category and customer state, with all subtotals."""
    market = Marketplace.from_parquet(spark, data_dir)
    return revenue.revenue_cube(
        market.lines, market.customer_orders, market.dim_product
    )


def revenue_by_weekday_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by weekday and time of day."""
    market = Marketplace.from_parquet(spark, data_dir)
    return revenue.revenue_by_weekday_daypart(market.lines, market.order_rows)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with running totals and growth rates."""
    market = Marketplace.from_parquet(spark, data_dir)
    return revenue.category_monthly_growth(
        market.lines, market.dim_order, market.dim_product
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    market = Marketplace.from_parquet(spark, data_dir)
    return revenue.get_top_products_per_category(market.lines, market.dim_product)


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mix by number of installments."""
    return revenue.compute_installment_profile(
        Marketplace.from_parquet(spark, data_dir).payments
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, on-time performance and ratings per seller."""
    market = Marketplace.from_parquet(spark, data_dir)
    return sellers.seller_scorecard(market.lines, market.dim_order, market.reviews)


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sellers ranked by revenue, with cumulative revenue shares."""
    return sellers.compute_seller_revenue_concentration(
        Marketplace.from_parquet(spark, data_dir).lines
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for each month's cohort of new customers."""
    return customers.compute_cohort_retention(
        Marketplace.from_parquet(spark, data_dir).purchases
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat order with the days since the customer's previous order."""
    return customers.compute_repeat_purchase_gaps(
        Marketplace.from_parquet(spark, data_dir).purchases
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per customer."""
    market = Marketplace.from_parquet(spark, data_dir)
    return customers.compute_rfm_scores(
        customers.compute_customer_value(market.purchases, market.lines)
    )


def delivery_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of approval, handling and transit time per customer state."""
    market = Marketplace.from_parquet(spark, data_dir)
    return delivery.delivery_stage_percentiles(market.customer_orders)


def daily_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open orders and those past their estimated delivery date."""
    return delivery.compute_daily_open_orders(
        Marketplace.from_parquet(spark, data_dir).dim_order
    )


def lateness_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score and sentiment metrics by delivery lateness bucket."""
    market = Marketplace.from_parquet(spark, data_dir)
    return reviews.compute_lateness_vs_rating(
        market.reviews, market.dim_order, market.scorer
    )


def sentiment_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon-based sentiment with star ratings."""
    market = Marketplace.from_parquet(spark, data_dir)
    return reviews.sentiment_vs_rating(market.reviews, market.scorer)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words associated with low ratings, flagging those already in the lexicon."""
    market = Marketplace.from_parquet(spark, data_dir)
    return reviews.find_complaint_terms(
        market.reviews, market.stored("sentiment_lexicon")
    )
