"""Revenue by time, category, product and payment method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    grouping_id,
    hour,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    weekday,
    when,
    year,
)

from starmart.functions.calendar import elapsed_months, time_of_day
from starmart.functions.delivery import PURCHASE_COL
from starmart.functions.measures import (
    MONEY_TOTAL_TYPE,
    money_sum,
    zero_if_null,
    percent,
    ratio,
)
from starmart.functions.nulls import not_null
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize
from starmart.star.views import (
    filter_categorised,
    aggregate_product_sales,
    with_category,
    with_month,
)


def revenue_cube(
    lines: DataFrame, customer_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build a cube of line counts, distinct order counts and revenue by year, category and state.

    ``total_level`` is the grouping id of the rolled-up dimensions (year = 4, category = 2,
    state = 1). It distinguishes subtotals from null dimension values.

    A cube with a distinct count would shuffle every line eight times. However, each order has one
    year and one state, so order counts are additive over those dimensions. They are also additive
    over categories if each order is counted only in its first category. The cube can therefore
    run on a small, pre-aggregated input.
    """
    order_category_sales = _aggregate_by_order_and_category(
        with_category(lines, dim_product)
    )
    orders = customer_orders.select(
        "order_id", year("order_purchase_timestamp").alias("year"), "customer_state"
    )
    is_first_category = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    dimensions = ["year", "category", "customer_state"]
    pre_aggregated = (
        order_category_sales.withColumn("is_first_part", is_first_category)
        .join(orders, "order_id", "left")
        .groupBy(dimensions)
        .agg(
            F.sum("line_count").alias("line_count"),
            count("order_id").alias("parts"),
            count_if(col("is_first_part") & col("order_id").isNotNull()).alias(
                "first_parts"
            ),
            F.sum("revenue").alias("revenue"),
        )
    )
    is_category_rollup = grouping("category") == 1
    order_count = when(is_category_rollup, F.sum("first_parts")).otherwise(
        F.sum("parts")
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("line_count").alias("line_count"),
            order_count.alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
        .select("total_level", *dimensions, "line_count", "order_count", "revenue")
    )


def revenue_by_weekday_daypart(lines: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Compute line counts, order counts and revenue by weekday and time of day.

    The line fact table repeats each line once per matching order row. Multiplying per-order totals
    by that row count gives the same result without the join fan-out.
    """
    purchase_ts = col(PURCHASE_COL)
    row_count = col("copies")
    time_cols = {
        "day_of_week": weekday(purchase_ts),
        "time_of_day": time_of_day(hour(purchase_ts)),
    }
    order_row_counts = (
        order_rows.withColumns(time_cols)
        .groupBy("order_id", *time_cols)
        .agg(count("day_of_week").alias("copies"))
        .filter(row_count > 0)
    )
    order_totals = lines.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("price").alias("price")
    )
    return (
        order_row_counts.join(order_totals, "order_id")
        .withColumn("price", col("price") * row_count)
        .groupBy(*time_cols, col("day_of_week").isin(5, 6).alias("is_weekend"))
        .agg(
            F.sum(col("lines") * row_count).alias("line_count"),
            count("*").alias("order_count"),
            money_sum("price").alias("revenue"),
        )
    )


def category_monthly_growth(
    lines: DataFrame, dim_order: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compute monthly revenue, running total, and MoM and YoY growth per category.

    Missing months between a category's first and last sale are filled with 0, so a lag of n rows
    is always a lag of n months.
    """
    month, revenue = col("month"), col("revenue")
    month_window = Window.partitionBy("category").orderBy("month")
    monthly_sales = (
        _aggregate_by_order_and_category(filter_categorised(lines, dim_product))
        .join(with_month(dim_order), "order_id")
        .filter(month.isNotNull())
        .groupBy("category", "month")
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn(
            "silent",
            zero_if_null(elapsed_months(month, lead(month).over(month_window)) - 1),
        )
    )
    gap_filled = monthly_sales.withColumn(
        "later", explode(sequence(lit(0), "silent"))
    ).select(
        "category",
        add_months(month, "later").alias("month"),
        when(col("later") == 0, revenue).otherwise(0).alias("revenue"),
    )

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = lag(revenue, lag_months).over(month_window)
        return percent(revenue - prior_revenue, prior_revenue)

    return gap_filled.select(
        "category",
        month,
        revenue,
        F.sum(revenue)
        .over(month_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_revenue"),
        compute_growth_pct(1).alias("month_growth_pct"),
        compute_growth_pct(12).alias("year_growth_pct"),
    )


def get_top_products_per_category(
    lines: DataFrame, dim_product: DataFrame, k: int = 5
) -> DataFrame:
    """Return each category's top ``k`` products by revenue, with their share of category revenue.

    Spark applies the ``row_number`` limit in each task before the shuffle, so even a heavily
    skewed category sends at most ``k`` rows per task to the window.
    """
    product_sales = materialize(
        filter_categorised(aggregate_product_sales(lines), dim_product)
    )
    category_totals = product_sales.groupBy("category").agg(
        F.sum("revenue").alias("total")
    )
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    return (
        product_sales.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .join(category_totals, "category")
        .withColumn("category_pct", percent(col("revenue"), col("total")))
        .select(
            "category",
            "position",
            "product_id",
            "line_count",
            "revenue",
            "category_pct",
        )
    )


def compute_installment_profile(payments: DataFrame) -> DataFrame:
    """Compute payment count, total and mean value by payment type and number of installments."""
    installment_metrics = materialize(
        payments.filter(not_null("payment_type"))
        .groupBy("payment_type", "payment_installments")
        .agg(
            count("*").alias("payment_count"),
            money_sum("payment_value").alias("payment_value"),
            ratio(F.sum("payment_value"), count("payment_value")).alias("avg_value"),
        )
    )
    type_totals = installment_metrics.groupBy("payment_type").agg(
        F.sum("payment_value").alias("total")
    )
    return (
        join_lookup(installment_metrics, type_totals, "payment_type")
        .withColumn("pct_of_type", percent(col("payment_value"), col("total")))
        .drop("total")
    )


def _aggregate_by_order_and_category(lines: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by order and category to limit skew from large orders."""
    return lines.groupBy("order_id", "category").agg(
        count("*").alias("line_count"), F.sum("price").alias("revenue")
    )
