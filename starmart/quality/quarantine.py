"""Quarantine rows with malformed timestamps or numbers that would silently parse as null."""

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from starmart.operators.summaries import union_all
from starmart.runtime import run_concurrently
from starmart.sources.files import Folder, escape_glob_path, replacing
from starmart.sources.schemas import SOURCES, TEXT_PARSERS, SourceTable

logger = logging.getLogger(__name__)

INVALID_COLUMNS_FIELD = "unreadable_columns"


def get_default_quarantine_dir(spark: SparkSession, input_dir: str) -> str:
    """Return the default quarantine path for an input directory, stable across runs.

    Uses the warehouse directory, since scratch space may be cleared or differ between sessions.
    """
    digest = hashlib.sha256(Folder(spark, input_dir).address.encode()).hexdigest()
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/quarantine-{digest[:16]}"


def find_invalid_rows(raw_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return raw rows with unparseable values, adding an array of the invalid column names."""
    invalid_col_names = [
        when(col(name).isNotNull() & TEXT_PARSERS[expected_type](name).isNull(), name)
        for name, expected_type in source.text_columns.items()
    ]
    return raw_df.filter(coalesce(*invalid_col_names).isNotNull()).withColumn(
        INVALID_COLUMNS_FIELD, array_compact(array(*invalid_col_names))
    )


def quarantine(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Overwrite ``<output_dir>/<table>`` with each table's invalid rows and return the bad values.

    Tables with no timestamp or numeric strings to parse are skipped. The result is read back from
    the quarantine files, so each source is scanned only once.
    """

    def quarantine_table(table: str) -> DataFrame:
        invalid_df = find_invalid_rows(tables[table], SOURCES[table])
        path = f"{output_dir}/{table}"
        with replacing(spark, path) as staging_path:
            invalid_df.write.parquet(staging_path)
        return _extract_invalid_values(
            table, spark.read.schema(invalid_df.schema).parquet(escape_glob_path(path))
        )

    logger.info("Rows with unreadable values go to %s", output_dir)
    tables_to_validate = [table for table in tables if SOURCES[table].text_columns]
    return union_all(
        run_concurrently(spark, quarantine_table, tables_to_validate).values()
    )


def _extract_invalid_values(table: str, quarantined_df: DataFrame) -> DataFrame:
    value_structs = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            col(quarantined_df.columns[0]).cast("string").alias("row_ref"),
            lit(expected_type).alias("expected"),
            col(name).alias("raw_value"),
        )
        for name, expected_type in SOURCES[table].text_columns.items()
    ]
    return (
        quarantined_df.select(inline(array(*value_structs)), INVALID_COLUMNS_FIELD)
        .filter(array_contains(INVALID_COLUMNS_FIELD, col("column_name")))
        .drop(INVALID_COLUMNS_FIELD)
    )
