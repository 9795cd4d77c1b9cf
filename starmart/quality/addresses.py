"""Address quality checks: geolocation outliers, city spelling variants and state mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, min_by, struct, when

from starmart.functions.geo import great_circle_km
from starmart.functions.nulls import not_null
from starmart.functions.text import normalize_text
from starmart.operators.joins import join_lookup
from starmart.operators.ordered import get_values_at_ranks
from starmart.operators.summaries import union_all
from starmart.runtime import materialize
from starmart.sources.schemas import FILE_ROW


def geolocation_outliers(geolocation_df: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Return points more than ``max_km`` from the exact median position of their zip prefix."""
    coordinates_df = geolocation_df.select(
        FILE_ROW,
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        col("geolocation_lat").alias("lat"),
        col("geolocation_lng").alias("lng"),
    ).filter(not_null("zip_code_prefix", "lat", "lng"))
    median_bounds = get_values_at_ranks(
        coordinates_df.unpivot("zip_code_prefix", ["lat", "lng"], "axis", "degrees"),
        ["zip_code_prefix", "axis"],
        "degrees",
        {"lower": ceil(col("n") / 2), "upper": floor(col("n") / 2) + 1},
    )
    median = (col("lower") + col("upper")) / 2
    zip_centres = median_bounds.groupBy("zip_code_prefix").agg(
        F.max(when(col("axis") == "lat", median)).alias("centre_lat"),
        F.max(when(col("axis") == "lng", median)).alias("centre_lng"),
    )
    distance = great_circle_km("lat", "lng", "centre_lat", "centre_lng")
    return (
        join_lookup(coordinates_df, zip_centres, "zip_code_prefix", "inner")
        .select(FILE_ROW, "zip_code_prefix", distance.alias("distance_km"))
        .filter(col("distance_km") > max_km)
    )


def find_city_spelling_variants(geolocation_df: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent one with the same state and normalized name."""
    spellings = materialize(
        geolocation_df.filter(not_null("geolocation_state", "geolocation_city"))
        .groupBy("geolocation_state", "geolocation_city")
        .agg(count("*").alias("row_count"))
        .withColumn("folded_city", normalize_text(col("geolocation_city")))
    )
    spellings = spellings.filter(col("folded_city") != "").withColumn(
        "city", struct("geolocation_state", "folded_city")
    )
    frequency_order = struct(-col("row_count"), "geolocation_city")
    canonical_spellings = spellings.groupBy("city").agg(
        min_by("geolocation_city", frequency_order).alias("usual_city")
    )
    return join_lookup(spellings, canonical_spellings, "city").select(
        "geolocation_state",
        "geolocation_city",
        "folded_city",
        "row_count",
        "usual_city",
    )


def find_state_mismatches(
    dim_customer: DataFrame, dim_seller: DataFrame, geolocation_df: DataFrame
) -> DataFrame:
    """Return customers and sellers not in the most frequent geolocation state of their zip prefix."""
    expected_states = (
        geolocation_df.filter(not_null("geolocation_state"))
        .groupBy(
            col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            col("geolocation_state").alias("state"),
        )
        .count()
        .groupBy("zip_code_prefix")
        .agg(min_by("state", struct(-col("count"), "state")).alias("usual_state"))
    )
    columns = ["role", "party_id", "zip_code_prefix", "state"]
    parties = union_all(
        df.select(
            lit(role), f"{role}_id", f"{role}_zip_code_prefix", f"{role}_state"
        ).toDF(*columns)
        for role, df in (("customer", dim_customer), ("seller", dim_seller))
    )
    return (
        join_lookup(parties, expected_states, "zip_code_prefix", "inner")
        .filter(col("state") != col("usual_state"))
        .select(*columns, "usual_state")
    )
