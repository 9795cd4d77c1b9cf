"""Forecast weekly orders per state as the overall linear trend times the state's share.

Weekly counts for a single state are too noisy to fit a separate trend.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
)

from starmart.functions.delivery import PURCHASE_COL
from starmart.functions.measures import zero_if_null
from starmart.functions.nulls import not_null
from starmart.operators.summaries import grand_total
from starmart.runtime import materialize


def forecast_state_orders(
    customer_orders: DataFrame,
    start: date,
    weeks: int = 12,
    half_life_weeks: float = 13,
) -> DataFrame:
    """Return weekly forecast and actual orders from ``start`` for each state with earlier orders.

    Training uses all earlier weeks, with weights that halve every ``half_life_weeks``.
    """
    week = col("week")
    weekly_orders = materialize(
        customer_orders.filter(not_null("customer_state", PURCHASE_COL))
        .withColumn(
            "week", floor(datediff(col(PURCHASE_COL).cast("date"), lit(start)) / 7)
        )
        .groupBy("customer_state", week.cast("int").alias("week"))
        .agg(count("*").alias("orders"))
    )
    train_df = weekly_orders.filter(week < 0)
    weekly_totals = dict(train_df.groupBy("week").sum("orders").collect())
    slope, intercept = _fit_weighted_trend(weekly_totals, half_life_weeks)
    # Measure age from the last week with orders so the share weights can't all underflow to zero.
    age = (max(weekly_totals, default=0) - week) / half_life_weeks
    weighted_orders = F.sum(col("orders") * F.pow(0.5, age))
    share = col("weighted_orders") / grand_total(train_df, weighted_orders)
    return (
        train_df.groupBy("customer_state")
        .agg(weighted_orders.alias("weighted_orders"))
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .join(weekly_orders, ["customer_state", "week"], "left")
        .select(
            "customer_state",
            date_add(lit(start), week * 7).alias("week_start"),
            zero_if_null("orders").alias("actual_orders"),
            (share * greatest(intercept + slope * week, lit(0.0))).alias(
                "forecast_orders"
            ),
        )
    )


def _fit_weighted_trend(
    weekly_totals: dict[int, int], half_life: float
) -> tuple[float, float]:
    """Return the slope and week-0 intercept of a weighted linear fit. Missing weeks count as 0."""
    weeks = range(min(weekly_totals, default=0), 0)
    orders = [weekly_totals.get(week, 0) for week in weeks]
    if len(orders) < 2:
        return 0.0, float(sum(orders))
    slope, intercept = np.polyfit(
        weeks, orders, deg=1, w=np.sqrt(2 ** (np.array(weeks) / half_life))
    )
    return float(slope), float(intercept)
