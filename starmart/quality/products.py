"""Data quality checks for products excluded from the category reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starmart.functions.measures import money_sum, zero_if_null
from starmart.star.dimensions import translate_product_categories
from starmart.star.views import aggregate_product_sales


def find_untranslated_categories(
    products: DataFrame, translations: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return source categories with no English name, with the reason, product count and sales."""
    reason = (
        when(col("product_category_name").isNull(), "no_category")
        .when(col("is_listed"), "null_translation")
        .otherwise("no_translation")
    )
    return (
        translate_product_categories(products, translations)
        .filter(
            col("product_id").isNotNull()
            & col("product_category_name_english").isNull()
        )
        .join(aggregate_product_sales(order_lines), "product_id", "left")
        .groupBy("product_category_name", reason.alias("reason"))
        .agg(
            count("*").alias("product_count"),
            zero_if_null(F.sum("line_count")).alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
