"""Column-level data profiling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, posexplode, when

from starmart.functions.measures import zero_if_null
from starmart.functions.parsing import finite_or_null
from starmart.functions.text import is_blank
from starmart.operators.summaries import union_all
from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import EXPORTS, FILE_ROW


def count_non_null_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, row count and non-null count, in one pass per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        names, data_types = (
            lit(list(values)) for values in zip(*df.dtypes, strict=True)
        )
        column_index = col("at")
        return (
            df.agg(F.count("*"), array(*map(F.count, df.columns)))
            .toDF("row_count", "filled")
            .select("row_count", posexplode("filled").alias("at", "non_null_count"))
            .select(
                lit(table_name).alias("table_name"),
                names[column_index].alias("column_name"),
                (column_index + 1).alias("position"),
                data_types[column_index].alias("data_type"),
                "row_count",
                "non_null_count",
            )
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def profile_export_completeness(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count each raw export's rows and, after parsing, non-null values per required column."""
    typed_tables = {
        name: EXPORTS[name].convert(df.select(EXPORTS[name].required))
        for name, df in exports.items()
    }
    return count_non_null_values(typed_tables).drop("position", "data_type")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, exact distinct and blank counts and max string length for each raw column.

    All columns share one value-frequency aggregation, so string checks run once per distinct value.
    """
    spark = next(iter(tables.values())).sparkSession
    tables = {table_name: df.drop(FILE_ROW) for table_name, df in tables.items()}
    group_cols = ["table_name", "column_name", "is_text"]
    unpivoted_df = union_all(
        _unpivot_table(table_name, df) for table_name, df in tables.items()
    )
    # Add a zero-count row per column so that columns of empty tables still appear in the result.
    zero_counts = create_literal_df(
        spark,
        [
            (table_name, name, data_type == "string", None, 0)
            for table_name, df in tables.items()
            for name, data_type in df.dtypes
        ],
        "table_name string, column_name string, is_text boolean, value string, count bigint",
    )
    value = col("value")
    count = col("count")
    is_text = col("is_text")
    return (
        unpivoted_df.groupBy(*group_cols, value)
        .count()
        .unionByName(zero_counts)
        .groupBy(group_cols)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            when(is_text, zero_if_null(F.sum(when(is_blank(value), count)))).alias(
                "blank_count"
            ),
            when(is_text, F.max(length(value))).alias("max_length"),
        )
        .drop("is_text")
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return (
        df.select([_cast_to_string(name, data_type) for name, data_type in df.dtypes])
        .unpivot([], df.columns, "column_name", "value")
        .withColumns(
            {
                "table_name": lit(table_name),
                "is_text": col("column_name").isin(string_cols),
            }
        )
    )


def _cast_to_string(name: str, data_type: str) -> Column:
    # Add zero to normalize -0.0 to 0.0; they are equal but would cast to different strings.
    value = finite_or_null(col(name)) + 0.0 if data_type == "double" else col(name)
    return value.cast("string").alias(name)
