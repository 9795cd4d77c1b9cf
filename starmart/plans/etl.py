"""Full-refresh ETL: build ten star tables from nine CSV exports, save as CSV, load the warehouse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart.marketplace import Marketplace
from starmart.operators.summaries import count_table_rows
from starmart.plans.intake import stage_exports
from starmart.runtime import run_concurrently
from starmart.sentiment.lexicon import load_builtin_lexicon
from starmart.sources import star_csv
from starmart.sources.files import temporary_folder
from starmart.sources.literal import create_literal_df
from starmart.sources.warehouse import Warehouse
from starmart.star.schemas import STAR_TABLES

logger = logging.getLogger(__name__)

_SINK_ERRORS = (PySparkException, Py4JJavaError, OSError)


@dataclass(frozen=True)
class EtlResult:
    """Row counts by table name. The published count is None if a table failed to publish."""

    read: dict[str, int]
    saved: dict[str, int]
    published: dict[str, int | None]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the row count and status for each star table and sink."""
        return create_literal_df(
            spark,
            [
                (table, sink, row_count, "failed" if row_count is None else "ok")
                for sink, counts in (("csv", self.saved), ("warehouse", self.published))
                for table, row_count in counts.items()
            ],
            "table_name string, sink string, row_count bigint, status string",
        )


def run_etl(
    spark: SparkSession,
    export_dir: str,
    star_dir: str,
    warehouse: Warehouse,
    lexicon: DataFrame | None = None,
    file_names: Mapping[str, str] | None = None,
    quarantine_dir: str | None = None,
) -> EtlResult:
    """Rebuild the star schema and overwrite both sinks. Uses the built-in lexicon by default.

    Each export is parsed once and each star table is built once; neither sink is overwritten until
    that succeeds. The warehouse is loaded from the saved CSV. A failed load is logged and reported,
    and leaves the CSV in place and the previous warehouse table readable. Malformed records fail
    the run unless ``quarantine_dir`` is set.
    """
    with temporary_folder(spark, "etl") as staging_dir:
        source_tables = stage_exports(
            spark, export_dir, staging_dir, file_names, quarantine_dir
        )
        read_counts = dict(count_table_rows(source_tables).collect())
        _log_row_counts("Read", read_counts)

        source_tables["sentiment_lexicon"] = (
            load_builtin_lexicon(spark) if lexicon is None else lexicon
        )
        star_tables = run_concurrently(
            spark, Marketplace.from_tables(source_tables).star_table, STAR_TABLES
        )
        saved_counts = star_csv.save_tables(spark, star_tables, star_dir)
        _log_row_counts("Built and saved", saved_counts)

    published_counts = _publish(spark, star_dir, warehouse)
    _log_row_counts(
        "Published",
        {name: count for name, count in published_counts.items() if count is not None},
    )
    return EtlResult(read_counts, saved_counts, published_counts)


def _publish(
    spark: SparkSession, star_dir: str, warehouse: Warehouse
) -> dict[str, int | None]:
    try:
        warehouse.create()
    except _SINK_ERRORS as error:
        logger.error(
            "The warehouse is unavailable; the tables remain in %s: %s", star_dir, error
        )
        return dict.fromkeys(STAR_TABLES)

    def publish_table(name: str) -> int | None:
        try:
            warehouse.replace(name, star_csv.load_table(spark, star_dir, name))
            return warehouse.read(name).count()
        except _SINK_ERRORS as error:
            logger.error(
                "Could not publish %s; it remains in %s: %s", name, star_dir, error
            )
            return None

    return run_concurrently(spark, publish_table, STAR_TABLES)


def _log_row_counts(step: str, counts: Mapping[str, int]) -> None:
    for name, row_count in counts.items():
        logger.info("%s %s: %s rows", step, name, f"{row_count:,}")
