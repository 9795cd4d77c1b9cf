"""Schema inference, profiling and previews for a folder of CSV tables with unknown schemas."""

from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, posexplode, struct, to_json, when

from starmart.functions.parsing import cast_matching, quoted, read_double, read_time
from starmart.runtime import run_concurrently
from starmart.sources.csv_files import normalize_nulls
from starmart.sources.csv_table import CsvTable
from starmart.sources.files import Folder
from starmart.sources.literal import create_literal_df

_SUFFIX = ".csv"

# Candidate types for inference, narrowest first. A column that matches none remains a string.
_TYPE_PARSERS = {
    "boolean": partial(
        cast_matching, pattern=r"(?i)^(?:true|false)\z", data_type="boolean"
    ),
    "bigint": partial(cast_matching, pattern=r"^ *[+-]?[0-9]+ *\z", data_type="bigint"),
    "double": read_double,
    "date": partial(
        cast_matching, pattern=r"^ *(?!0000)\d{4}-\d\d-\d\d *\z", data_type="date"
    ),
    "timestamp_ntz": read_time,
}
_TYPE_PROMOTIONS = {"bigint": "double", "date": "timestamp_ntz"}


class _InferredColumn(NamedTuple):
    name: str
    position: int
    data_type: str
    rows: int
    nulls: int


def list_csv_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names of non-hidden ``.csv`` files and folders directly under ``folder``."""
    names = Folder(spark, folder).names()
    return [
        name for name in names if name.endswith(_SUFFIX) and not name.startswith(".")
    ]


def find_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each name from :func:`list_csv_entries`, without its suffix, to the entry's path."""
    paths = {
        name.removesuffix(_SUFFIX): f"{folder}/{name}"
        for name in list_csv_entries(spark, folder)
    }
    if not paths:
        raise FileNotFoundError(f"No CSV table in {folder}")
    return paths


def load_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load every CSV table in the folder, keyed by name, with types inferred from all rows."""
    return {name: df for name, (df, _) in _load_inferred_tables(spark, folder).items()}


def describe_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Profile :func:`load_folder` tables, one row per column: position, type, row and null counts."""
    tables = _load_inferred_tables(spark, folder)
    return create_literal_df(
        spark,
        [
            (name, *column)
            for name, (_, columns) in tables.items()
            for column in columns
        ],
        "table_name string, column_name string, position int, inferred_type string, "
        "row_count bigint, null_count bigint",
    )


def preview_folder(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` records of every table in file order, each serialized as JSON."""
    paths = find_tables(spark, folder)
    previews = run_concurrently(
        spark, lambda name: _read_first_records(spark, paths[name], limit), paths
    )
    return create_literal_df(
        spark,
        [
            (name, position, *record)
            for name, records in previews.items()
            for position, record in enumerate(records, start=1)
        ],
        "table_name string, position int, first_value string, record string",
    )


def _load_inferred_tables(
    spark: SparkSession, folder: str
) -> dict[str, tuple[DataFrame, list[_InferredColumn]]]:
    paths = find_tables(spark, folder)

    def load_table(name: str) -> tuple[DataFrame, list[_InferredColumn]]:
        df = normalize_nulls(CsvTable(spark, paths[name]).records())
        columns = _infer_columns(df)
        conversions = {
            column.name: _TYPE_PARSERS[column.data_type](column.name)
            for column in columns
            if column.data_type in _TYPE_PARSERS
        }
        return df.withColumns(conversions), columns

    return run_concurrently(spark, load_table, paths)


def _infer_columns(df: DataFrame) -> list[_InferredColumn]:
    """Infer column types in one pass by counting each column's values by narrowest matching type.

    Spark's built-in inference supports only one null marker, so a single ``N/A`` would make a
    column a string.
    """
    if not df.columns:
        return []
    cells = df.select(posexplode(array(*map(quoted, df.columns))).alias("at", "text"))
    narrowest_type = when(col("text").isNull(), None)
    for data_type, parse in _TYPE_PARSERS.items():
        narrowest_type = narrowest_type.when(parse("text").isNotNull(), data_type)
    counts_df = cells.groupBy("at", narrowest_type.otherwise("string")).count()
    type_counts = [Counter() for _ in df.columns]
    for i, data_type, count in counts_df.collect():
        type_counts[i][data_type] = count
    return [
        _InferredColumn(
            name,
            i + 1,
            _resolve_common_type(set(counts) - {None}),
            counts.total(),
            counts[None],
        )
        for i, (name, counts) in enumerate(zip(df.columns, type_counts, strict=True))
    ]


def _resolve_common_type(types: set[str]) -> str:
    widest = {
        data_type for data_type in types if _TYPE_PROMOTIONS.get(data_type) not in types
    }
    return widest.pop() if len(widest) == 1 else "string"


def _read_first_records(spark: SparkSession, path: str, limit: int) -> list[Row]:
    table = CsvTable(spark, path)
    if not table.columns:
        return []
    projection = [
        quoted(table.columns[0]),
        to_json(struct("*"), {"ignoreNullFields": "false"}),
    ]
    return normalize_nulls(table.head(limit)).select(projection).collect()
