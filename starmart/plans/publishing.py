"""Build the star schema from Parquet inputs and write it to one sink, or reattach the warehouse."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.marketplace import Marketplace
from starmart.operators.summaries import union_all
from starmart.quality.profile import count_non_null_values
from starmart.runtime import PARQUET_COMPRESSION_OPTIONS, run_concurrently, stage
from starmart.sources.files import temporary_folder
from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import to_ddl
from starmart.sources.star_csv import save_tables
from starmart.sources.warehouse import Warehouse
from starmart.star.schemas import STAR_TABLES


@contextmanager
def built_star(spark: SparkSession, data_dir: str) -> Iterator[dict[str, DataFrame]]:
    """Stage and yield the ten star tables so that repeated writes do not recompute them."""
    marketplace = Marketplace.from_parquet(spark, data_dir)
    with temporary_folder(spark, "star") as staging_dir:

        def stage_table(name: str) -> DataFrame:
            return stage(
                marketplace.star_table(name),
                f"{staging_dir}/{name}",
                **PARQUET_COMPRESSION_OPTIONS,
            )

        yield run_concurrently(spark, stage_table, STAR_TABLES)


def export_star(spark: SparkSession, data_dir: str, star_dir: str) -> DataFrame:
    """Save the ten star tables as CSV, overwriting existing output, and return their row counts."""
    row_counts = save_tables(
        spark, Marketplace.from_parquet(spark, data_dir).star(), star_dir
    )
    return create_literal_df(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


def publish_star(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ten star tables in the warehouse and profile each published column."""
    star_tables = Marketplace.from_parquet(spark, data_dir).star()
    warehouse.publish(star_tables)
    return count_non_null_values({name: warehouse.read(name) for name in star_tables})


def attach_star(warehouse: Warehouse) -> DataFrame:
    """Register existing warehouse tables in the catalog and return their schemas and counts."""

    def describe_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        return df.agg(
            lit(name).alias("table_name"),
            lit(to_ddl(dict(df.dtypes))).alias("table_schema"),
            count("*").alias("row_count"),
            sum(map(count, df.columns)).alias("non_null_count"),
        )

    return union_all(map(describe_table, warehouse.attach()))
