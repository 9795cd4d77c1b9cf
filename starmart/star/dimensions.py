"""Dimension table builders. Each takes typed source tables and returns a lazy DataFrame.

Deduplication keeps the entire first row per id in source order: its nulls are never filled from
later rows. Null ids are treated as a single key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from starmart.functions import calendar
from starmart.functions.delivery import PURCHASE_COL
from starmart.operators.dedup import first_per_key
from starmart.operators.joins import fan_out, join_lookup
from starmart.sentiment.scoring import LexiconScorer
from starmart.sources.schemas import FILE_ROW
from starmart.star.schemas import STAR_TABLES

# Deduplication strategy: (DataFrame, key column, ordering column) -> first row per key.
type FirstRows = Callable[[DataFrame, str, str], DataFrame]


def dim_customer(
    customers: DataFrame, deduplicate: FirstRows = first_per_key
) -> DataFrame:
    """One row per customer account. A person (``customer_unique_id``) may have many."""
    return deduplicate(customers, "customer_id", FILE_ROW).select(
        *STAR_TABLES["dim_customer"]
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Return one row per seller."""
    return first_per_key(sellers, "seller_id", FILE_ROW).select(
        *STAR_TABLES["dim_seller"]
    )


def dim_order(orders: DataFrame, deduplicate: FirstRows = first_per_key) -> DataFrame:
    """Return one row per order, with its status and five lifecycle timestamps."""
    return deduplicate(orders, "order_id", FILE_ROW).select(*STAR_TABLES["dim_order"])


def translate_product_categories(
    products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Return one row per product with its source and English category names.

    ``is_listed`` is true if the category is in the translation table, and null otherwise.
    """
    category_lookup = first_per_key(
        translation, "product_category_name", FILE_ROW
    ).select(
        "product_category_name",
        "product_category_name_english",
        lit(True).alias("is_listed"),
    )
    return join_lookup(
        first_per_key(products, "product_id", FILE_ROW),
        category_lookup,
        "product_category_name",
    )


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return one row per product. An untranslated category is null rather than the source name."""
    return translate_product_categories(products, translation).select(
        *STAR_TABLES["dim_product"]
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per distinct purchase date. Dates without a purchase are omitted."""
    full_date = col("full_date")
    return _get_distinct_non_null_values(
        orders, col(PURCHASE_COL).cast("date"), "full_date"
    ).select(
        calendar.date_key(full_date).alias("date_key"),
        full_date,
        year(full_date).alias("year"),
        quarter(full_date).alias("quarter"),
        month(full_date).alias("month"),
        calendar.month_name(full_date).alias("month_name"),
        weekday(full_date).alias("day_of_week"),
        calendar.day_name(full_date).alias("day_name"),
        weekday(full_date).isin(5, 6).alias("is_weekend"),
    )


def dim_time(orders: DataFrame) -> DataFrame:
    """Return one row per distinct purchase time of day, at one-second granularity."""
    key = col("time_key")
    parts = {"hour": key / 10_000, "minute": key % 10_000 / 100, "second": key % 100}
    return (
        _get_distinct_non_null_values(
            orders, calendar.time_key(col(PURCHASE_COL)), "time_key"
        )
        .withColumns({name: part.cast("int") for name, part in parts.items()})
        .withColumn("full_time", format_string("%02d:%02d:%02d", *parts))
        .withColumn("time_of_day", calendar.time_of_day(col("hour")))
        .select(*STAR_TABLES["dim_time"])
    )


def dim_review(
    reviews: DataFrame, lines: DataFrame, scorer: LexiconScorer
) -> DataFrame:
    """Return one row per review and distinct product in its order, with message sentiment.

    A review of an order without lines keeps one row with a null product. Messages are scored
    before the fan-out join.
    """
    scored = scorer.score(reviews)
    products = lines.select("order_id", "product_id")
    joined = fan_out(
        scored, products, "order_id", ("review_id", "product_id"), distinct=True
    )
    return joined.select(*STAR_TABLES["dim_review"])


def _get_distinct_non_null_values(
    df: DataFrame, expr: Column, output_col: str
) -> DataFrame:
    """Return the distinct non-null values of an expression.

    Nulls are filtered by count after aggregation. A plain null filter would be pushed down and
    parse every row twice.
    """
    value_counts = df.groupBy(expr.alias(output_col)).agg(count(expr).alias("rows"))
    return value_counts.filter(col("rows") > 0).drop("rows")
