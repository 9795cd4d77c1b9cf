"""Revenue, order volume and payment method reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from starmart.functions.measures import money_sum
from starmart.functions.nulls import not_null
from starmart.operators.summaries import top_k, with_pct_of_total, drop_edge_months
from starmart.star.views import filter_categorised, aggregate_product_sales, with_month


def monthly_revenue(fact_order_item: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Sum item prices per purchase month, excluding freight."""
    order_totals = fact_order_item.groupBy("order_id").agg(
        F.sum("price").alias("price")
    )
    return aggregate_revenue_by_month(
        order_totals.join(with_month(dim_order), "order_id")
    )


def aggregate_revenue_by_month(prices: DataFrame) -> DataFrame:
    """Compute :func:`monthly_revenue` from a DataFrame with ``price`` and ``month`` columns."""
    valid_df = prices.filter(not_null("month"))
    return drop_edge_months(
        valid_df.groupBy("month").agg(money_sum("price").alias("revenue"))
    )


def monthly_orders(dim_order: DataFrame) -> DataFrame:
    """Count orders per purchase month, including those with no order lines."""
    return drop_edge_months(
        with_month(dim_order)
        .filter(not_null("month"))
        .groupBy("month")
        .agg(count("order_id").alias("order_count"))
    )


def top_categories(
    fact_order_item: DataFrame, dim_product: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` categories by item revenue."""
    category_revenue = (
        filter_categorised(aggregate_product_sales(fact_order_item), dim_product)
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"))
    )
    return top_k(category_revenue, "revenue", "category", k)


def payment_mix(fact_payment: DataFrame) -> DataFrame:
    """Return the amount paid and share of the total for each payment method, largest first."""
    payment_totals = (
        fact_payment.filter(not_null("payment_type"))
        .groupBy("payment_type")
        .agg(money_sum("payment_value").alias("payment_value"))
    )
    return with_pct_of_total(payment_totals, "payment_value").orderBy(
        desc("payment_value"), "payment_type"
    )
