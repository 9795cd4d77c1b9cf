"""Approximate distinct buyer counts from HyperLogLog sketches stored per month and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from starmart.functions.nulls import not_null
from starmart.star.views import with_month

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
LOG2_REGISTERS = 14

_SKETCH_SCHEMA = "month date, customer_state string, people binary"


def add_buyer_sketches(purchases: DataFrame, path: str) -> None:
    """Append one HyperLogLog sketch of buyers per month and state to ``path``.

    Sketches are merged by set union, so appending the same purchases twice does not double count.
    """
    sketches = (
        with_month(purchases)
        .filter(not_null("customer_state"))
        .groupBy("month", "customer_state")
        .agg(hll_sketch_agg("customer_unique_id", LOG2_REGISTERS).alias("people"))
    )
    sketches.write.parquet(path, mode="append")


def active_customers(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct buyers over a cube of month and state. A null dimension marks a total."""
    return (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(path)
        .cube("month", "customer_state")
        .agg(hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"))
    )
