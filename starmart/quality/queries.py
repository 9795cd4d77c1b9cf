"""Data quality queries over a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.marketplace import Marketplace
from starmart.operators.summaries import count_table_rows
from starmart.quality import (
    addresses,
    keys,
    orders,
    products,
    profile,
    quarantine,
    revenue,
)
from starmart.sources.parquet import read_tables
from starmart.sources.schemas import EXPORTS


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each export and in each star schema table a build would produce."""
    star = Marketplace.from_parquet(spark, data_dir).condensed_star()
    star_counts = count_table_rows(
        {name: dfs[0] for name, dfs in star.items()}, col("copies")
    )
    return count_table_rows(read_tables(spark, data_dir, EXPORTS)).unionByName(
        star_counts
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and max length for each column of the nine exports."""
    return profile.profile_columns(read_tables(spark, data_dir, EXPORTS))


def quarantine_unreadable_values(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return unparseable values and overwrite each table's quarantine with the affected rows."""
    output_dir = quarantine_dir or quarantine.get_default_quarantine_dir(
        spark, data_dir
    )
    return quarantine.quarantine(
        spark, read_tables(spark, data_dir, EXPORTS), output_dir
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source keys that the dimensions deduplicate, and flag those with conflicting rows."""
    return keys.find_duplicate_keys(read_tables(spark, data_dir, keys.SOURCE_KEYS))


def star_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every star schema relationship for null and orphaned foreign keys."""
    return keys.check_referential_integrity(
        Marketplace.from_parquet(spark, data_dir).condensed_star()
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's billed amount with the amount paid."""
    market = Marketplace.from_parquet(spark, data_dir)
    return orders.reconcile_payments(market.lines, market.payments)


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing or out-of-order timestamps."""
    return orders.find_timeline_violations(
        Marketplace.from_parquet(spark, data_dir).dim_order
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize products and revenue that category reports omit due to a missing English name."""
    market = Marketplace.from_parquet(spark, data_dir)
    return products.find_untranslated_categories(
        market.typed("raw_products"), market.typed("category_translation"), market.lines
    )


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geolocation points more than 50 km from the center of their zip prefix."""
    return addresses.geolocation_outliers(
        Marketplace.from_parquet(spark, data_dir).points
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a city to its most frequent spelling in the same state."""
    return addresses.find_city_spelling_variants(
        Marketplace.from_parquet(spark, data_dir).points
    )


def address_state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and sellers whose state does not match their zip prefix."""
    market = Marketplace.from_parquet(spark, data_dir)
    return addresses.find_state_mismatches(
        market.dim_customer, market.dim_seller, market.points
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exported order lines with the monthly revenue report."""
    market = Marketplace.from_parquet(spark, data_dir)
    return revenue.revenue_bridge(market.lines, market.order_rows)


def resent_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate order lines, payments and reviews, and the amounts they add."""
    market = Marketplace.from_parquet(spark, data_dir)
    return revenue.summarize_duplicate_rows(
        market.lines, market.payments, market.reviews
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price differs from the product's median by a factor of ten or more."""
    return revenue.price_outliers(Marketplace.from_parquet(spark, data_dir).lines)
