"""Discover the nine CSV exports by their headers and read them with declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.parsing import MONEY_TYPE, read_double, read_money, read_whole
from starmart.runtime import run_concurrently
from starmart.sources.csv_files import normalize_nulls
from starmart.sources.csv_folder import list_csv_entries
from starmart.sources.csv_table import CsvTable
from starmart.sources.schemas import EXPORTS, FILE_ROW, SourceTable

_NUMERIC_PARSERS = {"bigint": read_whole, "double": read_double, MONEY_TYPE: read_money}


def discover_exports(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each export to the folder entry that contains it, regardless of file name.

    An entry matches an export if its header has all the required columns. Raise an error if an
    export has zero or multiple matches, or if an entry matches multiple exports. Use ``file_names``
    to resolve these cases explicitly.
    """
    overrides = dict(file_names or {})
    if unknown := sorted(set(overrides) - set(EXPORTS)):
        raise ValueError(f"No such export: {', '.join(unknown)}")
    entries = [
        entry
        for entry in list_csv_entries(spark, folder)
        if entry not in overrides.values()
    ]
    headers = {
        entry: set(CsvTable(spark, f"{folder}/{entry}").header) for entry in entries
    }
    candidates = {
        name: [entry for entry in entries if headers[entry].issuperset(source.required)]
        for name, source in EXPORTS.items()
        if name not in overrides
    }
    if missing := [name for name, matches in candidates.items() if not matches]:
        raise FileNotFoundError(
            f"{folder} lacks {', '.join(f'{name}.csv' for name in missing)} "
            f"or other files with their columns; it has {', '.join(entries) or 'no CSV file'}"
        )
    exports_by_entry = {
        entry: [name for name in candidates if entry in candidates[name]]
        for entry in entries
    }
    ambiguous = [
        f"{name} fits {' and '.join(matches)}"
        for name, matches in (candidates | exports_by_entry).items()
        if len(matches) > 1
    ]
    if ambiguous:
        raise ValueError(f"{folder} is ambiguous: {'; '.join(ambiguous)}")
    return {name: overrides.get(name) or candidates[name][0] for name in EXPORTS}


def read_exports(
    spark: SparkSession,
    folder: str,
    file_names: Mapping[str, str] | None = None,
    keep_malformed: bool = False,
) -> dict[str, DataFrame]:
    """Read all exports, keyed by logical name, in the same stored form as the Parquet inputs."""
    entries = discover_exports(spark, folder, file_names)

    def read(name: str) -> DataFrame:
        return read_export(
            spark, f"{folder}/{entries[name]}", EXPORTS[name], keep_malformed
        )

    return run_concurrently(spark, read, EXPORTS)


def read_export(
    spark: SparkSession, path: str, source: SourceTable, keep_malformed: bool = False
) -> DataFrame:
    """Read one export in its stored form, including ``file_row`` if the source is ordered.

    Columns are matched by header name, and unknown ones are ignored. A record with the wrong field
    count fails the job unless ``keep_malformed`` is set, which flags it in a ``fault`` column.
    """
    table = CsvTable(spark, path)
    missing = [name for name in source.required if name not in table.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    dtypes = {
        name: dtype for name, dtype in source.columns.items() if name in table.columns
    }
    numeric_columns = {
        name: _NUMERIC_PARSERS[dtype](name)
        for name, dtype in dtypes.items()
        if dtype in _NUMERIC_PARSERS
    }
    raw_df = table.scan(list(dtypes), keep_malformed).withColumnsRenamed(
        {f"_{i}": name for i, name in enumerate(dtypes)}
    )
    projected_df = raw_df if source.ordered else raw_df.drop(FILE_ROW)
    return normalize_nulls(projected_df).withColumns(numeric_columns)
