"""Ingest raw CSV exports: map files to source tables and quarantine malformed records."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from starmart.functions.nulls import not_null
from starmart.operators.summaries import union_all
from starmart.runtime import PARQUET_COMPRESSION_OPTIONS, run_concurrently, stage
from starmart.sources.csv_files import NULL_MARKERS
from starmart.sources.csv_folder import list_csv_entries
from starmart.sources.csv_table import FAULT_COLUMN
from starmart.sources.exports import read_exports, discover_exports
from starmart.sources.files import escape_glob_path, replacing, temporary_folder
from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import EXPORTS

logger = logging.getLogger(__name__)

MALFORMED = "malformed_records"


def describe_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """List each CSV entry's table, row count and count of rows with all required columns set."""
    entries = discover_exports(spark, export_dir)

    def describe_export(name: str, raw_df: DataFrame) -> DataFrame:
        source = EXPORTS[name]
        return source.convert(raw_df.select(source.required)).agg(
            lit(entries[name]).alias("file_name"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(not_null(*source.required)).alias("complete_rows"),
        )

    unrecognized_entries = set(list_csv_entries(spark, export_dir)) - set(
        entries.values()
    )
    unrecognized_df = create_literal_df(
        spark,
        [(entry, None, None, None) for entry in sorted(unrecognized_entries)],
        "file_name string, table_name string, row_count bigint, complete_rows bigint",
    )
    exports = read_exports(spark, export_dir, entries)
    return union_all(
        [*(describe_export(name, df) for name, df in exports.items()), unrecognized_df]
    )


def stage_exports(
    spark: SparkSession,
    export_dir: str,
    staging_dir: str,
    file_names: Mapping[str, str] | None = None,
    quarantine_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Parse each export once, stage it as Parquet in ``staging_dir`` and return its valid records.

    A record with too many or too few fields fails the job unless ``quarantine_dir`` is set. In that
    case, the quarantine table is overwritten with the full malformed records, including their
    source file and byte offset.
    """
    exports = read_exports(
        spark, export_dir, file_names, keep_malformed=bool(quarantine_dir)
    )

    def stage_export(name: str) -> DataFrame:
        return stage(
            exports[name], f"{staging_dir}/{name}", **PARQUET_COMPRESSION_OPTIONS
        )

    staged_tables = run_concurrently(spark, stage_export, exports)
    if not quarantine_dir:
        return staged_tables

    malformed_df = union_all(
        df.filter(not_null(FAULT_COLUMN)).select(
            lit(name).alias("table_name"), f"{FAULT_COLUMN}.*"
        )
        for name, df in staged_tables.items()
    )
    with replacing(spark, f"{quarantine_dir}/{MALFORMED}") as temp_path:
        malformed_df.write.parquet(temp_path)
    count_exprs = count_if(isnull(FAULT_COLUMN)), count(FAULT_COLUMN)
    record_counts = run_concurrently(
        spark, lambda name: staged_tables[name].agg(*count_exprs).first(), staged_tables
    )
    for name, counts in record_counts.items():
        logger.info("%s: %s records loaded, %s set aside", name, *counts)
    return {
        name: df.filter(isnull(FAULT_COLUMN)).drop(FAULT_COLUMN)
        for name, df in staged_tables.items()
    }


def quarantine_malformed(
    spark: SparkSession, export_dir: str, quarantine_dir: str
) -> DataFrame:
    """Validate the exports with :func:`stage_exports` and return the quarantined records."""
    with temporary_folder(spark, "exports") as staging_dir:
        stage_exports(spark, export_dir, staging_dir, quarantine_dir=quarantine_dir)
    first_field = col("first_field")
    return spark.read.parquet(escape_glob_path(f"{quarantine_dir}/{MALFORMED}")).select(
        "table_name",
        when(~first_field.isin("", *NULL_MARKERS), first_field).alias("row_ref"),
        "expected_fields",
        "found_fields",
        "raw_record",
    )
