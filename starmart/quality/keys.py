"""Checks for duplicate keys in the sources and referential integrity in the star schema."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from starmart.functions.measures import zero_if_null
from starmart.operators.summaries import union_all
from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import FILE_ROW

# Source tables that the star schema build deduplicates, with their keys.
SOURCE_KEYS = {
    "raw_customers": "customer_id",
    "raw_sellers": "seller_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
    "category_translation": "product_category_name",
}


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_key: str


STAR_FOREIGN_KEYS = (
    ForeignKey("fact_order_item", "order_id", "dim_order", "order_id"),
    ForeignKey("fact_order_item", "customer_id", "dim_customer", "customer_id"),
    ForeignKey("fact_order_item", "product_id", "dim_product", "product_id"),
    ForeignKey("fact_order_item", "seller_id", "dim_seller", "seller_id"),
    ForeignKey("fact_order_item", "date_key", "dim_date", "date_key"),
    ForeignKey("fact_order_item", "order_time_key", "dim_time", "time_key"),
    ForeignKey("fact_payment", "order_id", "dim_order", "order_id"),
    ForeignKey("dim_review", "order_id", "dim_order", "order_id"),
    ForeignKey("dim_review", "product_id", "dim_product", "product_id"),
    ForeignKey("dim_order", "customer_id", "dim_customer", "customer_id"),
    ForeignKey(
        "dim_customer", "customer_zip_code_prefix", "dim_geolocation", "zip_code_prefix"
    ),
    ForeignKey(
        "dim_seller", "seller_zip_code_prefix", "dim_geolocation", "zip_code_prefix"
    ),
)


def find_duplicate_keys(source_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate key's row count, version count (1 if identical) and retained row."""

    def audit_table(table: str, df: DataFrame) -> DataFrame:
        versions = df.groupBy(df.drop(FILE_ROW).columns).agg(
            count("*").alias("copies"), F.min(FILE_ROW).alias(FILE_ROW)
        )
        return (
            versions.groupBy(col(SOURCE_KEYS[table]).alias("key_value"))
            .agg(
                F.sum("copies").alias("row_count"),
                count("*").alias("version_count"),
                F.min(FILE_ROW).alias("kept_file_row"),
            )
            .filter(col("row_count") > 1)
            .select(lit(table).alias("table_name"), "*")
        )

    return union_all(audit_table(table, df) for table, df in source_tables.items())


def check_referential_integrity(
    star_tables: Mapping[str, Sequence[DataFrame]],
) -> DataFrame:
    """Count total rows, null keys, orphan rows and orphan keys for each star schema foreign key.

    ``star_tables`` is the output of :meth:`Marketplace.condensed_star`. All foreign keys share one
    aggregation and one join, so each child table is scanned once however many foreign keys it has.
    Keys are aggregated before the join, so both sides have one row per key.
    """
    child_keys = _union_relationship_keys(
        star_tables, [(fk.child_table, fk.child_column) for fk in STAR_FOREIGN_KEYS]
    )
    parent_keys = _union_relationship_keys(
        star_tables, [(fk.parent_table, fk.parent_key) for fk in STAR_FOREIGN_KEYS]
    )
    is_orphan = col("key").isNotNull() & col("has_parent").isNull()
    metrics = {
        "row_count": F.sum("count"),
        "null_rows": F.sum(when(col("key").isNull(), col("count"))),
        "orphan_rows": F.sum(when(is_orphan, col("count"))),
        "orphan_keys": count_if(is_orphan),
    }
    metrics_df = (
        child_keys.groupBy("link", "key")
        .agg(F.sum("copies").alias("count"))
        .join(parent_keys.withColumn("has_parent", lit(True)), ["link", "key"], "left")
        .groupBy("link")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    foreign_keys_df = create_literal_df(
        child_keys.sparkSession,
        [
            (fk_index, fk.child_table, fk.child_column)
            for fk_index, fk in enumerate(STAR_FOREIGN_KEYS)
        ],
        "link int, child_table string, child_column string",
    )
    return foreign_keys_df.join(metrics_df, "link", "left").select(
        "child_table",
        "child_column",
        *[zero_if_null(name).alias(name) for name in metrics]
    )


def _union_relationship_keys(
    star_tables: Mapping[str, Sequence[DataFrame]], key_columns: list[tuple[str, str]]
) -> DataFrame:
    """Return ``(link, key, copies)`` for every row of each relationship's ``(table, column)``."""
    keys_by_df = {}
    for fk_index, (table, column) in enumerate(key_columns):
        df = next(df for df in star_tables[table] if column in df.columns)
        key = struct(
            lit(fk_index).alias("link"), col(column).cast("string").alias("key")
        )
        keys_by_df.setdefault(df, []).append(key)
    return union_all(
        df.select(inline(array(*keys)), "copies") for df, keys in keys_by_df.items()
    )
