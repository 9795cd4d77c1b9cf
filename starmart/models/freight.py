"""Predict an order line's freight cost from product weight, dimensions and shipping route."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, sqrt

from starmart.functions.delivery import PURCHASE_COL
from starmart.functions.nulls import not_null
from starmart.models.training import (
    IS_TRAINING,
    clamp,
    fit_predict_ridge,
    with_feature_vector,
)
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize

# Volumetric weight divisor that carriers use to bill bulky parcels.
CUBIC_CM_PER_KG = 6_000


def predict_freight(
    shipments: DataFrame, dim_product: DataFrame, cutoff: date, reg_param: float = 1e-3
) -> DataFrame:
    """Return predicted and actual freight for shipments purchased on or after ``cutoff``.

    ``shipments`` is the output of ``build_shipments``.
    """
    length, height, width = (
        clamp(col(f"product_{side}_cm"), 0, 300)
        for side in ("length", "height", "width")
    )
    weight_kg = clamp(col("product_weight_g") / 1000, 0, 200)
    volumetric_kg = clamp(length * height * width / CUBIC_CM_PER_KG, 0, 200)
    billed_kg = greatest(weight_kg, volumetric_kg)
    distance = col("distance_km")
    features = {
        "weight_kg": weight_kg,
        "bulk_kg": volumetric_kg,
        "billed_kg": billed_kg,
        "root_billed_kg": sqrt(billed_kg),
        "distance": distance,
        "root_distance": sqrt(distance),
        "kg_km": billed_kg * distance,
        "crosses_states": (col("seller_state") != col("customer_state")).cast("int"),
        "log_price": log1p(clamp(col("price"), 0, 100_000)),
    }
    passthrough_cols = ["order_id", "order_item_id", "freight_value"]
    labelled_shipments = shipments.filter(not_null("freight_value", PURCHASE_COL))
    examples = materialize(
        join_lookup(labelled_shipments, dim_product, "product_id").select(
            *passthrough_cols,
            (col(PURCHASE_COL).cast("date") < cutoff).alias(IS_TRAINING),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    predictions = fit_predict_ridge(
        with_feature_vector(examples, list(features)),
        "freight_value",
        "estimate",
        reg_param,
    )
    return predictions.select(
        *passthrough_cols, greatest("estimate", lit(0.0)).alias("predicted_freight")
    )
