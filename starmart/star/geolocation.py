"""The geolocation dimension, built from mergeable partial aggregates per zip prefix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, struct, when

from starmart.functions.measures import ratio
from starmart.functions.nulls import not_null
from starmart.functions.parsing import finite_or_null
from starmart.sources.schemas import FILE_ROW

COORDINATE_PLACES = 6

PREFIX_TOTALS_SCHEMA = (
    "zip_code_prefix bigint, point_count bigint, "
    "lat_sum double, lat_count bigint, lng_sum double, lng_count bigint, "
    "city struct<file_row: bigint, text: string>, state struct<file_row: bigint, text: string>"
)


def dim_geolocation(points: DataFrame) -> DataFrame:
    """Return one row per zip prefix with its mean coordinates and first non-null city and state."""
    return finalize_prefix_totals(aggregate_prefix_totals(points)).drop("point_count")


def prefix_positions(points: DataFrame) -> DataFrame:
    """Return the unrounded mean ``lat`` and ``lng`` of each ``zip_code_prefix`` that has both."""
    return (
        points.groupBy(col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            *[
                finite_or_null(avg(f"geolocation_{axis}")).alias(axis)
                for axis in ("lat", "lng")
            ]
        )
        .filter(not_null("zip_code_prefix", "lat", "lng"))
    )


def aggregate_prefix_totals(points: DataFrame) -> DataFrame:
    """Return per-prefix coordinate sums and counts, and the first city and state with row numbers.

    The large table is pre-aggregated by prefix, city and state. That step has only numeric
    aggregates, so Spark can use hash aggregation; aggregating the strings would sort every point.
    """
    partial_totals = points.groupBy(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        "geolocation_city",
        "geolocation_state",
    ).agg(
        count("geolocation_zip_code_prefix").alias("point_count"),
        F.sum("geolocation_lat").alias("lat_sum"),
        count("geolocation_lat").alias("lat_count"),
        F.sum("geolocation_lng").alias("lng_sum"),
        count("geolocation_lng").alias("lng_count"),
        F.min(FILE_ROW).alias(FILE_ROW),
    )
    return merge_prefix_totals(
        partial_totals.filter(col("point_count") > 0).withColumns(
            {
                "city": _pair_with_file_row("geolocation_city"),
                "state": _pair_with_file_row("geolocation_state"),
            }
        )
    )


def merge_prefix_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per prefix, regardless of input order."""
    additive_cols = ("point_count", "lat_sum", "lat_count", "lng_sum", "lng_count")
    return totals.groupBy("zip_code_prefix").agg(
        *[F.sum(name).alias(name) for name in additive_cols],
        F.min("city").alias("city"),
        F.min("state").alias("state"),
    )


def finalize_prefix_totals(totals: DataFrame) -> DataFrame:
    """Convert merged per-prefix totals to the dimension columns plus ``point_count``."""
    means = [
        bround(
            ratio(col(f"{axis}_sum"), col(f"{axis}_count")), COORDINATE_PLACES
        ).alias(f"geolocation_{axis}")
        for axis in ("lat", "lng")
    ]
    return totals.select(
        "zip_code_prefix",
        *means,
        col("city.text").alias("geolocation_city"),
        col("state.text").alias("geolocation_state"),
        "point_count",
    )


def _pair_with_file_row(column: str) -> Column:
    return when(col(column).isNotNull(), struct(FILE_ROW, col(column).alias("text")))
