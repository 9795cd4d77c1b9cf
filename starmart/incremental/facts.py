"""Incremental loads for the order line fact, handling late-arriving lines, orders and payments."""

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.store import TableSpec, TableStore
from starmart.operators.summaries import union_all
from starmart.sources.schemas import to_ddl
from starmart.star.facts import fact_order_item
from starmart.star.schemas import STAR_TABLES

# The source columns needed to recompute an order are stored alongside the fact table.
LINE_FACT_TABLES = {
    "lines": TableSpec(
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)",
        found_by="order_id",
    ),
    "orders": TableSpec(
        "file_row bigint, order_id string, customer_id string, "
        "order_purchase_timestamp timestamp_ntz",
        found_by="order_id",
    ),
    "payments": TableSpec(
        "order_id string, payment_value decimal(18,2)", found_by="order_id"
    ),
    "fact_order_item": TableSpec(
        to_ddl(STAR_TABLES["fact_order_item"]), key="order_id"
    ),
}


def get_affected_order_rows(
    store: TableStore, **batch: DataFrame
) -> dict[str, DataFrame]:
    """For each table, union the batch rows with the stored rows of every order in the batch."""
    affected_order_ids = union_all(
        df.select("order_id") for df in batch.values()
    ).distinct()
    rows_by_table = {}
    for name, df in batch.items():
        stored_df = store.read(name, keys=affected_order_ids)
        rows_by_table[name] = stored_df.unionByName(df.select(stored_df.columns))
    return rows_by_table


def compute_line_fact_changes(
    store: TableStore, lines: DataFrame, orders: DataFrame, payments: DataFrame
) -> dict[str, DataFrame]:
    """Return the rows to write to each of the ``LINE_FACT_TABLES`` for a batch."""
    batch = {"lines": lines, "orders": orders, "payments": payments}
    return batch | {
        "fact_order_item": fact_order_item(**get_affected_order_rows(store, **batch))
    }


class OrderLineFact:
    """Incremental order line fact that matches a full build over all rows received so far."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, LINE_FACT_TABLES)

    def merge(
        self, batch_id: str, lines: DataFrame, orders: DataFrame, payments: DataFrame
    ) -> bool:
        """Insert new lines and recompute the stored lines of every order in the batch."""
        return self._store.apply(
            batch_id,
            lambda: compute_line_fact_changes(self._store, lines, orders, payments),
        )

    def read(self) -> DataFrame:
        """Read the stored fact table."""
        return self._store.read("fact_order_item")
