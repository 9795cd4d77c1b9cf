"""Market basket queries over a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.baskets import centrality, families, pairs
from starmart.baskets.index import BasketIndex
from starmart.marketplace import Marketplace


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return pairs.find_products_bought_together(_load_basket_index(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the product co-purchase graph."""
    return families.find_product_families(_load_basket_index(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return centrality.compute_product_centrality(_load_basket_index(spark, data_dir))


def _load_basket_index(spark: SparkSession, data_dir: str) -> BasketIndex:
    return BasketIndex(Marketplace.from_parquet(spark, data_dir).lines)
