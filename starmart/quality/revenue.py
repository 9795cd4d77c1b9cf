"""Data quality checks for revenue: reconciliation, duplicate rows and price outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, inline, lit, struct, when

from starmart.functions.measures import MONEY_TOTAL_TYPE, money_sum, zero_if_null
from starmart.functions.nulls import not_null
from starmart.operators.joins import join_lookup
from starmart.operators.ordered import get_values_at_ranks
from starmart.operators.summaries import union_all
from starmart.star.condensed import get_order_months


def revenue_bridge(lines: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Reconcile the exported order lines with the monthly revenue report total in six steps.

    The first five steps sum to the last, so the difference is fully accounted for.
    """
    month = col("month")
    window = Window.partitionBy()
    is_edge_month = (month == F.min(month).over(window)) | (
        month == F.max(month).over(window)
    )
    monthly_totals = (
        lines.groupBy("order_id")
        .agg(count("*").alias("lines"), F.sum("price").alias("value"))
        .join(get_order_months(order_rows), "order_id", "left")
        .groupBy(col("copies").isNotNull().alias("is_known"), month)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("value").alias("value"),
            F.sum(col("lines") * col("copies")).alias("fact_lines"),
            F.sum(col("value") * col("copies")).alias("fact_value"),
        )
        .withColumn("is_edge", is_edge_month)
    )

    def build_step_exprs(measure: str) -> dict[str, Column]:
        source_total = col(measure)
        fact_total = col(f"fact_{measure}")
        return {
            "exported": source_total,
            "unknown_order": when(~col("is_known"), -source_total),
            "no_purchase_time": when(col("is_known") & month.isNull(), -source_total),
            "edge_month": when(col("is_edge"), -source_total),
            "repeated_order": when(~col("is_edge"), fact_total - source_total),
            "reported": when(~col("is_edge"), fact_total),
        }

    line_count_exprs = build_step_exprs("lines")
    revenue_exprs = build_step_exprs("value")
    step_structs = [
        struct(
            lit(position).alias("position"),
            lit(step).alias("step"),
            zero_if_null(F.sum(line_count_exprs[step])).alias("line_count"),
            money_sum(revenue_exprs[step]).alias("revenue"),
        )
        for position, step in enumerate(revenue_exprs, start=1)
    ]
    return monthly_totals.agg(array(*step_structs).alias("steps")).select(
        inline("steps")
    )


def summarize_duplicate_rows(
    lines: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count exact duplicate rows and sum the amounts they add, per table and order.

    The star schema does not deduplicate these rows.
    """

    def summarize_table(table_name: str, df: DataFrame, amount: Column) -> DataFrame:
        duplicate_count = col("count") - 1
        return (
            df.groupBy(df.columns)
            .count()
            .filter(duplicate_count > 0)
            .groupBy(lit(table_name).alias("table_name"), "order_id")
            .agg(
                F.sum(duplicate_count).alias("extra_rows"),
                F.sum(duplicate_count * amount)
                .cast(MONEY_TOTAL_TYPE)
                .alias("extra_amount"),
            )
        )

    return union_all(
        [
            summarize_table("raw_order_items", lines, col("price")),
            summarize_table("raw_order_payments", payments, col("payment_value")),
            summarize_table("raw_order_reviews", reviews, lit(None)),
        ]
    )


def price_outliers(lines: DataFrame, factor: int = 10, min_lines: int = 3) -> DataFrame:
    """Find order lines priced at least ``factor`` times above or below their product's median.

    These are likely data entry errors. The median is exact, using the lower middle value for an
    even count. Only products with a positive median and at least ``min_lines`` priced lines are
    checked.
    """
    priced_lines = lines.filter(not_null("product_id", "price"))
    medians = get_values_at_ranks(
        priced_lines, ["product_id"], "price", {"median_price": ceil(col("n") / 2)}
    )
    price = col("price")
    median = col("median_price")
    return (
        join_lookup(
            priced_lines,
            medians.filter((col("n") >= min_lines) & (median > 0)),
            "product_id",
        )
        .filter((price >= median * factor) | (price * factor <= median))
        .select("order_id", "order_item_id", "product_id", "seller_id", price, median)
    )
