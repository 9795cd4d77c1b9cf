"""Scheduler entry points that run incremental and streaming jobs by name on given directories."""

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.dimensions import CustomerDimension, GeolocationDimension
from starmart.incremental.facts import OrderLineFact
from starmart.incremental.orders import OrderDimension, StatusHistory
from starmart.incremental.star import IncrementalStar
from starmart.marketplace import Marketplace
from starmart.operators.summaries import count_table_rows
from starmart.star.schemas import STAR_TABLES
from starmart.streaming.appends import PaymentFact, ReviewsAfterDelivery
from starmart.streaming.runner import read_input_stream
from starmart.streaming.totals import (
    DailyReviewSentiment,
    DeliveryPerformance,
    HourlyStatusCounts,
    MonthlyRevenue,
)

# Target table name -> (table class, input tables in each batch).
MERGE_JOBS = {
    "dim_customer": (CustomerDimension, ["raw_customers"]),
    "dim_geolocation": (GeolocationDimension, ["raw_geolocation"]),
    "dim_order": (OrderDimension, ["order_updates"]),
    "order_status_history": (StatusHistory, ["order_updates"]),
    "fact_order_item": (
        OrderLineFact,
        ["raw_order_items", "raw_orders", "raw_order_payments"],
    ),
}

# Job name -> (job class, streaming input tables, Marketplace attributes used as static inputs).
STREAMING_JOBS = {
    "fact_payment": (PaymentFact, ["raw_order_payments"], []),
    "monthly_revenue": (MonthlyRevenue, ["raw_order_items"], ["order_rows"]),
    "delivery_performance": (DeliveryPerformance, ["order_updates"], []),
    "hourly_status_counts": (HourlyStatusCounts, ["order_updates"], []),
    "daily_review_sentiment": (DailyReviewSentiment, ["raw_order_reviews"], ["scorer"]),
    "reviews_after_delivery": (
        ReviewsAfterDelivery,
        ["order_updates", "raw_order_reviews"],
        [],
    ),
}


def run_refresh(
    spark: SparkSession, batch_dir: str, batch_id: str, store_dir: str
) -> DataFrame:
    """Merge a batch of all input tables into a stored star schema and return its row counts."""
    star = IncrementalStar(spark, store_dir)
    star.merge(batch_id, Marketplace.from_parquet(spark, batch_dir))
    return count_table_rows({name: star.read(name) for name in STAR_TABLES})


def run_merge(
    spark: SparkSession,
    name: str,
    batch_dir: str,
    batch_id: str,
    store_dir: str,
    data_dir: str | None = None,
) -> DataFrame:
    """Merge the Parquet tables in ``batch_dir`` into the target table and return that table.

    The order dimension is initialized from the orders in ``data_dir`` if given, or starts empty.
    """
    table_class, input_tables = MERGE_JOBS[name]
    target = table_class(spark, store_dir)
    batch = Marketplace.from_parquet(spark, batch_dir)
    if data_dir and isinstance(target, OrderDimension):
        target.start(Marketplace.from_parquet(spark, data_dir).dim_order)
    target.merge(batch_id, *map(batch.typed, input_tables))
    return target.read()


def run_stream(
    spark: SparkSession,
    name: str,
    inbox_dir: str,
    store_dir: str,
    data_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Run a streaming job on the files in ``<inbox_dir>/<table>`` and return its result."""
    job_class, stream_tables, static_inputs = STREAMING_JOBS[name]
    if static_inputs and not data_dir:
        raise ValueError(f"The {name} stream also needs a folder of static tables")
    job = job_class(spark, store_dir)
    marketplace = Marketplace.from_parquet(spark, data_dir)
    streams = [
        read_input_stream(spark, f"{inbox_dir}/{table}", table)
        for table in stream_tables
    ]
    job.start(
        *streams,
        *[getattr(marketplace, attr) for attr in static_inputs],
        trigger_interval,
    ).awaitTermination()
    return job.read()
