"""Access to a marketplace's tables, from the raw exports to the star schema."""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.operators.dedup import first_per_mostly_unique_key
from starmart.sentiment.scoring import LexiconScorer
from starmart.sources.parquet import read_table
from starmart.sources.schemas import SOURCES
from starmart.star import condensed, dimensions, facts, geolocation, views
from starmart.star.schemas import STAR_TABLES


class Marketplace:
    """Connects table builders to their inputs. Each table is a lazy DataFrame built on first use.

    ``load_table`` returns a raw input table by name, before timestamps and numbers are parsed.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.stored = load_table

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a marketplace that reads its input tables from ``<data_dir>/<name>.parquet``."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Create a marketplace from raw tables keyed by name. Unused tables may be omitted."""
        return cls(tables.__getitem__)

    def typed(self, name: str) -> DataFrame:
        """Return all rows of an input table with timestamp and numeric columns parsed."""
        return SOURCES[name].convert(self.stored(name))

    def star(self, names: Iterable[str] = STAR_TABLES) -> dict[str, DataFrame]:
        """Return the requested star schema tables keyed by name; all ten by default."""
        return {name: self.star_table(name) for name in names}

    def star_table(self, name: str) -> DataFrame:
        """Return a star schema table with a plan optimized for writing all of its columns.

        For the two large dimensions, finding duplicate ids first is faster for full rows, but not
        for the few columns that reports read from the corresponding properties.
        """
        if name == "dim_customer":
            return dimensions.dim_customer(
                self.typed("raw_customers"), first_per_mostly_unique_key
            )
        if name == "dim_order":
            return dimensions.dim_order(self.order_rows, first_per_mostly_unique_key)
        return getattr(self, name)

    def condensed_star(self) -> dict[str, list[DataFrame]]:
        """Map each star table to DataFrames that together hold its keys, with a ``copies`` count.

        They stay as small as the source exports, regardless of join fan-out in the star schema.
        """
        fan_out_keys = {
            "fact_order_item": condensed.get_line_fact_keys(
                self.lines, self.order_rows
            ),
            "dim_review": [condensed.get_review_keys(self.reviews, self.lines)],
        }
        return {
            name: fan_out_keys.get(name)
            or [getattr(self, name).withColumn("copies", lit(1))]
            for name in STAR_TABLES
        }

    @cached_property
    def lines(self) -> DataFrame:
        return self.typed("raw_order_items")

    @cached_property
    def order_rows(self) -> DataFrame:
        """All rows of the order export, before deduplication."""
        return self.typed("raw_orders")

    @cached_property
    def payments(self) -> DataFrame:
        return self.typed("raw_order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.typed("raw_order_reviews")

    @cached_property
    def points(self) -> DataFrame:
        return self.typed("raw_geolocation")

    @cached_property
    def scorer(self) -> LexiconScorer:
        return LexiconScorer(self.stored("sentiment_lexicon"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.typed("raw_customers"))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dimensions.dim_seller(self.typed("raw_sellers"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(
            self.typed("raw_products"), self.typed("category_translation")
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.order_rows)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.order_rows)

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return geolocation.dim_geolocation(self.points)

    @cached_property
    def dim_order(self) -> DataFrame:
        return dimensions.dim_order(self.order_rows)

    @cached_property
    def dim_review(self) -> DataFrame:
        return dimensions.dim_review(self.reviews, self.lines, self.scorer)

    @cached_property
    def fact_order_item(self) -> DataFrame:
        return facts.fact_order_item(self.lines, self.order_rows, self.payments)

    @cached_property
    def fact_payment(self) -> DataFrame:
        return facts.fact_payment(self.payments)

    @cached_property
    def customer_orders(self) -> DataFrame:
        """Orders with a non-null id, joined to their customers."""
        return views.customer_orders(self.dim_order, self.dim_customer)

    @cached_property
    def purchases(self) -> DataFrame:
        """Orders with a known customer and purchase timestamp."""
        return views.purchases(self.customer_orders)

    @cached_property
    def positions(self) -> DataFrame:
        """The unrounded centroid of each zip code prefix."""
        return geolocation.prefix_positions(self.points)
