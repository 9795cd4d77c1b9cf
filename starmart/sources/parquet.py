"""Readers for input tables stored at ``<folder>/<name>.parquet`` as a file or folder of files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import SOURCES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared stored schema, without type conversion."""
    return spark.read.schema(SOURCES[name].stored_schema).parquet(
        f"{folder}/{name}.parquet"
    )


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several input tables without type conversion, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}
