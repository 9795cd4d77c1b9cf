"""Incremental loads for the customer and geolocation dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.incremental.store import TableSpec, TableStore
from starmart.sources.schemas import to_ddl
from starmart.star import dimensions, geolocation
from starmart.star.schemas import STAR_TABLES

PREFIX_TOTALS_TABLE = TableSpec(geolocation.PREFIX_TOTALS_SCHEMA, snapshot=True)


def filter_new_records(
    batch_df: DataFrame, store: TableStore, table: str, key: str
) -> DataFrame:
    """Return the rows of a deduplicated batch whose key is not stored yet, using null-safe joins.

    Stored keys are first semi-joined to the batch so that a small batch is the broadcast side.
    """
    stored_df = store.read_buckets(table, batch_df.select(key))
    join_condition = col(key).eqNullSafe(col("_stored"))
    existing_keys = stored_df.select(col(key).alias("_stored")).join(
        batch_df, join_condition, "left_semi"
    )
    return batch_df.join(existing_keys, join_condition, "left_anti")


def update_prefix_totals(totals: DataFrame, points: DataFrame) -> DataFrame:
    """Merge a batch of address points into the running totals per zip prefix."""
    return geolocation.merge_prefix_totals(
        totals.unionByName(geolocation.aggregate_prefix_totals(points))
    )


class CustomerDimension:
    """Insert-only customer dimension; existing rows are never updated.

    The result matches a full build if batches are applied in export order.
    """

    def __init__(self, spark: SparkSession, root: str):
        table_spec = TableSpec(
            to_ddl(STAR_TABLES["dim_customer"]), found_by="customer_id"
        )
        self._store = TableStore(spark, root, {"customers": table_spec})

    def merge(self, batch_id: str, customers: DataFrame) -> bool:
        """Insert the first row for each ``customer_id`` that is not stored yet."""
        deduplicated_df = dimensions.dim_customer(customers)
        return self._store.apply(
            batch_id,
            lambda: {
                "customers": filter_new_records(
                    deduplicated_df, self._store, "customers", "customer_id"
                )
            },
        )

    def read(self) -> DataFrame:
        """Read the stored dimension."""
        return self._store.read("customers")


class GeolocationDimension:
    """Geolocation dimension stored as running totals per zip prefix to avoid rereading old points.

    The result matches a full build regardless of batch order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, {"totals": PREFIX_TOTALS_TABLE})

    def merge(self, batch_id: str, points: DataFrame) -> bool:
        """Add a batch of address points to the totals."""
        return self._store.apply(
            batch_id,
            lambda: {
                "totals": update_prefix_totals(self._store.read("totals"), points)
            },
        )

    def read(self) -> DataFrame:
        """Read the stored dimension, including each prefix's ``point_count``."""
        return geolocation.finalize_prefix_totals(self._store.read("totals"))
