"""Customer purchase behaviour. ``purchases`` are orders with a known customer and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, datediff, lit

from starmart.functions.calendar import elapsed_days, elapsed_months
from starmart.functions.delivery import PURCHASE_COL
from starmart.functions.measures import MONEY_TOTAL_TYPE, money_sum, percent
from starmart.operators.ordered import get_values_at_ranks, with_running_values
from starmart.operators.summaries import grand_total
from starmart.runtime import materialize
from starmart.star.views import with_month

CUSTOMER_KEY = "customer_unique_id"
RFM_SCORE_LEVELS = 5


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase.

    Both windows have at most one row per month in each partition, so partitions stay small.
    """
    active_months = with_month(purchases).select(CUSTOMER_KEY, "month").distinct()
    months_since = elapsed_months(col("cohort_month"), col("month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_KEY))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_people"))
        .withColumn(
            "cohort_size",
            F.max("active_people").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("pct", percent(col("active_people"), col("cohort_size")))
    )


def compute_repeat_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Return each repeat order with its sequence number and days since the previous order."""
    orders = purchases.select("order_id", CUSTOMER_KEY, PURCHASE_COL)
    sequenced_orders = with_running_values(
        orders,
        [CUSTOMER_KEY],
        [PURCHASE_COL, "order_id"],
        previous=["order_id", PURCHASE_COL],
    )
    return sequenced_orders.filter(col("position") > 1).select(
        "order_id",
        CUSTOMER_KEY,
        col("position").alias("order_number"),
        "previous_order_id",
        elapsed_days(col(f"previous_{PURCHASE_COL}"), col(PURCHASE_COL)).alias(
            "gap_days"
        ),
    )


def compute_customer_value(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spend`` per customer.

    Recency is relative to the latest purchase date in the dataset.
    """
    order_values = lines.groupBy("order_id").agg(F.sum("price").alias("value"))
    customer_metrics = materialize(
        purchases.join(order_values, "order_id", "left")
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max(PURCHASE_COL).cast("date").alias("last_day"),
            count("*").alias("order_count"),
            money_sum("value").alias("spend"),
        )
    )
    recency = datediff(grand_total(customer_metrics, F.max("last_day")), "last_day")
    return customer_metrics.select(
        CUSTOMER_KEY, recency.alias("recency_days"), "order_count", "spend"
    )


def compute_rfm_scores(customer_metrics: DataFrame) -> DataFrame:
    """Add 1-5 recency, frequency and spend scores to the output of :func:`compute_customer_value`.

    A score is 1 plus one point for each full 20% of customers who rank strictly lower. This equals
    1 plus the number of exact quintile cutoffs the customer exceeds, so twelve collected values
    are enough to score every customer without a join.
    """
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    ranks = {
        f"cut_{k}": ceil(col("n") * k / RFM_SCORE_LEVELS)
        for k in range(1, RFM_SCORE_LEVELS)
    }
    values = customer_metrics.select(
        [metric.cast(MONEY_TOTAL_TYPE).alias(name) for name, metric in metrics.items()]
    )
    quintiles = get_values_at_ranks(
        values.unpivot([], list(metrics), "score", "merit"), ["score"], "merit", ranks
    )
    cutoffs = {row.score: [row[name] for name in ranks] for row in quintiles.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            lit(1),
        )

    return customer_metrics.withColumns({name: compute_score(name) for name in metrics})
