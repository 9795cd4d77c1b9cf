"""Test helpers for building input tables, running the SQL definitions and comparing rows."""

import math
import os
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import FILE_ROW, SOURCES
from starmart.sql_definitions import SqlDefinitions

SQL_DEFINITIONS = SqlDefinitions()

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
# These averages are rounded to six decimal places, and ties may round in either direction.
_ROUNDED_COLUMNS = ("geolocation_lat", "geolocation_lng")


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(data_dir) / scale)


def stored(spark: SparkSession, table: str, *records: dict) -> DataFrame:
    """Build an input table from records. Omitted columns are null; ``file_row`` auto-increments."""
    schema = SOURCES[table].stored_schema
    columns = StructType.fromDDL(schema).names
    assert all(set(record) <= set(columns) for record in records)
    rows = [
        {FILE_ROW: row_number} | record
        for row_number, record in enumerate(records, start=1)
    ]
    return create_literal_df(
        spark, [[row.get(column) for column in columns] for row in rows], schema
    )


def typed(spark: SparkSession, table: str, *records: dict) -> DataFrame:
    """Build an input table like :func:`stored`, then parse its timestamp and numeric columns."""
    return SOURCES[table].convert(stored(spark, table, *records))


def split_into_random_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Collect a small DataFrame and split its rows randomly into batches."""
    records = df.collect()
    random.Random(0).shuffle(records)
    schema = df.schema.toDDL()
    return [
        create_literal_df(df.sparkSession, records[i::num_batches], schema)
        for i in range(num_batches)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SOURCES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_sql_definition(name: str, data_dir: str) -> list[tuple]:
    """Run one of the library's SQL definitions in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(SQL_DEFINITIONS.statement(name)).fetchall()


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB statement."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(statement)
    types = [str(data_type).lower() for data_type in expected.types]
    types = [_SPARK_TYPES.get(data_type, data_type) for data_type in types]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
        expected = expected.collect()
    columns = actual.columns
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        cells = zip(columns, actual_row, expected_row, strict=True)
        assert all(
            _values_match(*cell) for cell in cells
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the shuffle bytes written by its jobs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def get_parquet_codecs(directory: Path) -> set[str]:
    """Return the compression codecs used by the Parquet files under a directory."""
    footers = [pq.read_metadata(file) for file in directory.rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def _values_match(column: str, actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        tolerance = 1.001e-6 if column in _ROUNDED_COLUMNS else 1e-12
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
