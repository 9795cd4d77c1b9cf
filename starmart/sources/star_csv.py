"""Read and write the star schema as CSV, with one table per ``<folder>/<name>.csv``."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starmart.functions.parsing import read_time
from starmart.runtime import run_concurrently
from starmart.sources.csv_files import create_csv_reader, write_csv
from starmart.sources.files import Folder, escape_glob_path, replacing
from starmart.sources.schemas import to_ddl
from starmart.star.schemas import REPORTING_TABLES, STAR_TABLES

# A malformed value in any of these columns would silently drop its order from the reports.
_REPORT_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Save the tables and return their row counts. Nothing is replaced until all writes succeed."""
    with ExitStack() as stack:
        temp_paths = {
            name: stack.enter_context(replacing(spark, _get_table_path(folder, name)))
            for name in tables
        }
        return run_concurrently(
            spark, lambda name: write_csv(tables[name], temp_paths[name]), tables
        )


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a star table with its declared schema. Empty strings are read back as null."""
    raw_df = _read_with_string_timestamps(spark, folder, name)
    return raw_df.withColumns(
        {column: read_time(column) for column in _get_timestamp_columns(name)}
    )


def load_reporting_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the six reporting tables, raising on a missing table or malformed order timestamp."""
    directory = Folder(spark, folder)
    missing = [name for name in REPORTING_TABLES if not directory.has(f"{name}.csv")]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    _validate_order_timestamps(_read_with_string_timestamps(spark, folder, "dim_order"))
    return {name: load_table(spark, folder, name) for name in REPORTING_TABLES}


def _validate_order_timestamps(orders: DataFrame) -> None:
    """Raise ``ValueError`` if any order timestamp used by the reports cannot be parsed.

    This needs a separate pass because Spark prunes a strict cast when a query doesn't use it.
    """
    invalid_summary = (
        orders.unpivot([], list(_REPORT_TIMESTAMP_COLUMNS), "column", "text")
        .filter(col("text").isNotNull() & read_time("text").isNull())
        .agg(
            count("*").alias("values"), F.min(struct("column", "text")).alias("example")
        )
        .first()
    )
    if invalid_summary["values"]:
        column, text = invalid_summary["example"]
        raise ValueError(
            f"dim_order holds {invalid_summary['values']} unreadable time(s), such as {text!r} in {column}"
        )


def _read_with_string_timestamps(
    spark: SparkSession, folder: str, name: str
) -> DataFrame:
    schema = to_ddl(
        STAR_TABLES[name] | dict.fromkeys(_get_timestamp_columns(name), "string")
    )
    return (
        create_csv_reader(spark)
        .schema(schema)
        .csv(escape_glob_path(_get_table_path(folder, name)), mode="FAILFAST")
    )


def _get_timestamp_columns(name: str) -> list[str]:
    return [
        column
        for column, dtype in STAR_TABLES[name].items()
        if dtype == "timestamp_ntz"
    ]


def _get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"
