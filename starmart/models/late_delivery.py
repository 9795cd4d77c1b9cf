"""Predict the probability of late delivery from features known at purchase time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, log1p, when

from starmart.functions.calendar import SECONDS_PER_DAY, elapsed_seconds
from starmart.functions.delivery import (
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    PURCHASE_COL,
    days_late,
)
from starmart.functions.measures import zero_if_null
from starmart.geography.places import build_shipments
from starmart.models.training import (
    IS_TRAINING,
    clamp,
    fit_predict_logistic,
    with_feature_vector,
)
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize

# Weight of the global mean, in orders, when smoothing per-seller and per-state means.
PRIOR_ORDERS = 5

_FEATURES = ("promised", "distance", "log_distance", "handling", "transit", "sellers")


def predict_late_delivery(
    customer_orders: DataFrame,
    lines: DataFrame,
    dim_seller: DataFrame,
    centroids: DataFrame,
    cutoff: date,
    reg_param: float = 1e-4,
) -> DataFrame:
    """Return ``late_probability`` and ``is_late`` for delivered orders placed from ``cutoff`` on.

    Features include the promised delivery time, the distance to the farthest seller, the slowest
    seller's historical handling time, and the historical transit time to the customer's state.
    """
    orders = materialize(_build_labelled_orders(customer_orders, cutoff))
    global_means = orders.agg(avg("handling"), avg("transit")).first()
    shipments = materialize(
        build_shipments(
            lines.select("order_id", "seller_id").distinct(),
            orders,
            dim_seller,
            centroids,
        ).select("order_id", "seller_id", "distance_km", "handling")
    )
    order_features = (
        _with_leave_one_out_mean(shipments, "seller_id", "handling", global_means[0])
        .groupBy("order_id")
        .agg(
            F.max("distance_km").alias("distance"),
            log1p(F.max("distance_km")).alias("log_distance"),
            F.max("handling").alias("handling"),
            log(count("*")).alias("sellers"),
        )
    )
    examples = materialize(
        _with_leave_one_out_mean(orders, "customer_state", "transit", global_means[1])
        .drop("handling")
        .join(order_features, "order_id", "left")
        .select("order_id", "is_late", IS_TRAINING, *_FEATURES)
    )
    predictions = fit_predict_logistic(
        with_feature_vector(examples, _FEATURES),
        "is_late",
        "late_probability",
        reg_param,
    )
    return predictions.select("order_id", "is_late", "late_probability")


def _build_labelled_orders(customer_orders: DataFrame, cutoff: date) -> DataFrame:
    """Return labelled training and test orders. Handling and transit are null for test orders."""
    is_before_cutoff = col(PURCHASE_COL).cast("date") < cutoff
    outcome_known = col(DELIVERY_COL).cast("date") < cutoff
    return customer_orders.filter(
        days_late().isNotNull()
        & col(PURCHASE_COL).isNotNull()
        & (~is_before_cutoff | outcome_known)
    ).select(
        "order_id",
        "customer_state",
        "customer_zip_code_prefix",
        is_before_cutoff.alias(IS_TRAINING),
        (days_late() > 0).alias("is_late"),
        _log_elapsed_days(PURCHASE_COL, ESTIMATED_DELIVERY_COL).alias("promised"),
        when(
            is_before_cutoff, _log_elapsed_days(PURCHASE_COL, CARRIER_HANDOVER_COL)
        ).alias("handling"),
        when(
            is_before_cutoff, _log_elapsed_days(CARRIER_HANDOVER_COL, DELIVERY_COL)
        ).alias("transit"),
    )


def _with_leave_one_out_mean(
    df: DataFrame, key: str, value_col: str, global_mean: float | None
) -> DataFrame:
    """Replace ``value_col`` with its smoothed leave-one-out mean per key to avoid target leakage."""
    key_stats = df.groupBy(key).agg(
        F.sum(value_col).alias("_sum"), count(value_col).alias("_count")
    )
    others_sum = zero_if_null("_sum") - zero_if_null(value_col)
    others_count = zero_if_null("_count") - col(value_col).isNotNull().cast("int")
    smoothed_mean = (others_sum + PRIOR_ORDERS * (global_mean or 0.0)) / (
        others_count + PRIOR_ORDERS
    )
    return (
        join_lookup(df, key_stats, key)
        .withColumn(value_col, when(col(key).isNotNull(), smoothed_mean))
        .drop("_sum", "_count")
    )


def _log_elapsed_days(start_col: str, end_col: str) -> Column:
    return log1p(
        clamp(elapsed_seconds(col(start_col), col(end_col)) / SECONDS_PER_DAY, 0, 365)
    )
