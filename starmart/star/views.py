"""Common star table joins shared by reports and analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starmart.functions.calendar import month_start
from starmart.functions.measures import money_sum
from starmart.functions.nulls import not_null
from starmart.operators.joins import join_lookup


def with_month(orders: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the purchase month."""
    return orders.withColumn("month", month_start(col("order_purchase_timestamp")))


def with_purchase_time(df: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Add the purchase timestamp and ``month`` of each row's order, or null if unknown."""
    purchase_times = with_month(dim_order).select(
        "order_id", "order_purchase_timestamp", "month"
    )
    return join_lookup(df, purchase_times, "order_id")


def with_category(df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the English ``category`` of each row's product, or null if there is none."""
    category = col("product_category_name_english").alias("category")
    return join_lookup(df, dim_product.select("product_id", category), "product_id")


def filter_categorised(df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the product ``category`` and drop rows where it is null."""
    return with_category(df, dim_product).filter(not_null("category"))


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` per product, reducing each hot key to one row."""
    return lines.groupBy("product_id").agg(
        count("*").alias("line_count"), money_sum("price").alias("revenue")
    )


def customer_orders(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Left join orders with a non-null id to the customer dimension."""
    return join_lookup(
        dim_order.filter(not_null("order_id")), dim_customer, "customer_id"
    )


def purchases(orders: DataFrame) -> DataFrame:
    """Filter :func:`customer_orders` to rows with a ``customer_unique_id`` and a purchase time."""
    return orders.filter(not_null("customer_unique_id", "order_purchase_timestamp"))
