"""Incrementally refresh the star schema from a batch of all nine exports in a single commit."""

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.dimensions import (
    PREFIX_TOTALS_TABLE,
    filter_new_records,
    update_prefix_totals,
)
from starmart.incremental.facts import (
    LINE_FACT_TABLES,
    compute_line_fact_changes,
    get_affected_order_rows,
)
from starmart.incremental.store import TableSpec, TableStore
from starmart.marketplace import Marketplace
from starmart.sources.schemas import SOURCES, to_ddl
from starmart.star import dimensions, geolocation
from starmart.star.schemas import STAR_TABLES

# Insert-only dimensions: the first row for each key is never updated.
_INSERT_ONLY_TABLE_KEYS = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_date": "date_key",
    "dim_time": "time_key",
    "dim_order": "order_id",
}
# Joined at read time so that late-arriving translations apply to previously stored products.
_PRODUCT_SOURCES = ("raw_products", "category_translation")

_TABLES = {
    **{
        name: TableSpec(to_ddl(STAR_TABLES[name]), found_by=key)
        for name, key in _INSERT_ONLY_TABLE_KEYS.items()
    },
    "fact_payment": TableSpec(to_ddl(STAR_TABLES["fact_payment"]), found_by="order_id"),
    **{name: TableSpec(SOURCES[name].typed_schema) for name in _PRODUCT_SOURCES},
    **LINE_FACT_TABLES,
    "prefix_totals": PREFIX_TOTALS_TABLE,
    "reviews": TableSpec(
        SOURCES["raw_order_reviews"].typed_schema, found_by="order_id"
    ),
    "dim_review": TableSpec(to_ddl(STAR_TABLES["dim_review"]), key="order_id"),
}


class IncrementalStar:
    """Star schema whose ten tables match a full build after each batch applied in export order."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, _TABLES)

    def merge(self, batch_id: str, batch: Marketplace) -> bool:
        """Merge the new rows from every export, recomputing only the affected orders."""
        return self._store.apply(
            batch_id, lambda: self._changes(batch), sized_by=batch.lines
        )

    def read(self, name: str) -> DataFrame:
        """Read one of the ten star schema tables."""
        if name == "dim_product":
            return dimensions.dim_product(*map(self._store.read, _PRODUCT_SOURCES))
        if name == "dim_geolocation":
            totals = self._store.read("prefix_totals")
            return geolocation.finalize_prefix_totals(totals).drop("point_count")
        return self._store.read(name)

    def _changes(self, batch: Marketplace) -> dict[str, DataFrame]:
        store = self._store
        inserts = {
            name: filter_new_records(df, store, name, _INSERT_ONLY_TABLE_KEYS[name])
            for name, df in batch.star(_INSERT_ONLY_TABLE_KEYS).items()
        }
        review_inputs = get_affected_order_rows(
            store, reviews=batch.reviews, lines=batch.lines
        )
        return {
            **inserts,
            **{name: batch.typed(name) for name in _PRODUCT_SOURCES},
            **compute_line_fact_changes(
                store, batch.lines, batch.order_rows, batch.payments
            ),
            "fact_payment": batch.fact_payment,
            "prefix_totals": update_prefix_totals(
                store.read("prefix_totals"), batch.points
            ),
            "reviews": batch.reviews,
            "dim_review": dimensions.dim_review(**review_inputs, scorer=batch.scorer),
        }
