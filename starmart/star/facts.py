"""Builders for the two fact tables. Neither deduplicates its input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from starmart.functions import calendar
from starmart.functions.measures import money_sum
from starmart.operators.joins import fan_out
from starmart.sources.schemas import FILE_ROW
from starmart.star.schemas import STAR_TABLES


def fact_order_item(
    lines: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return order lines with their customer, date and time keys and the order's payment total.

    Lines are joined to the source orders rather than ``dim_order``, so duplicate orders produce
    duplicate lines. ``total_order_value`` repeats on every line of an order and must not be summed.
    """
    keys = get_order_dimension_keys(orders)
    payment_totals = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_order_value")
    )
    return (
        fan_out(
            lines,
            keys,
            "order_id",
            spread_by=("product_id", FILE_ROW),
            per_key=payment_totals,
        )
        .withColumn("order_item_id", _order_scoped_id("order_item_id"))
        .select(*STAR_TABLES["fact_order_item"])
    )


def get_order_dimension_keys(orders: DataFrame) -> DataFrame:
    """Return the dimension keys of each source order row, for joining to its order lines."""
    purchased_at = col("order_purchase_timestamp")
    return orders.select(
        "order_id",
        FILE_ROW,
        "customer_id",
        calendar.date_key(purchased_at).alias("date_key"),
        calendar.time_key(purchased_at).alias("order_time_key"),
    )


def fact_payment(payments: DataFrame) -> DataFrame:
    """Return payments with a composite id. As a plain projection, this also works on streams."""
    return payments.withColumn(
        "payment_id", _order_scoped_id("payment_sequential")
    ).select(*STAR_TABLES["fact_payment"])


def _order_scoped_id(sequence_col: str) -> Column:
    """Build the composite id ``<order_id>_<sequence>``, or null if either part is null."""
    return concat("order_id", lit("_"), col(sequence_col).cast("string"))
