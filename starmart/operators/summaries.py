"""Summary helpers for reports: counts, percentages, top-k rows and time series trimming."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    map_from_arrays,
)

from starmart.functions.measures import count_where, percent
from starmart.functions.nulls import not_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_table_rows(
    tables: Mapping[str, DataFrame], weight: Column | int = 1
) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table, weighting rows by ``weight``."""
    row_count = count_where(lit(True), weight)
    return union_all(
        df.agg(lit(name).alias("table_name"), row_count.alias("row_count"))
        for name, df in tables.items()
    )


def count_values(
    df: DataFrame, column: str, count_col: str, weight: Column | int = 1
) -> DataFrame:
    """Count occurrences of each non-null value in a column, weighting rows by ``weight``."""
    non_null_df = df.filter(not_null(column))
    return non_null_df.groupBy(column).agg(F.sum(lit(weight)).alias(count_col))


def count_labels(
    df: DataFrame,
    column: str,
    labels: Sequence[str],
    count_col: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Return the count and ``pct`` of each label in the given order; missing labels get 0."""
    counts = [count_where(col(column) == label, weight) for label in labels]
    totals = df.agg(array(*counts).alias("counts"), sum(counts).alias("total"))
    return totals.select(
        explode(map_from_arrays(lit(list(labels)), "counts")).alias(column, count_col),
        "total",
    ).select(column, count_col, percent(col(count_col), col("total")).alias("pct"))


def grand_total(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def with_pct_of_total(df: DataFrame, measure: str) -> DataFrame:
    """Add ``pct``, each row's percentage of the total of ``measure``."""
    return df.withColumn("pct", percent(col(measure), grand_total(df, F.sum(measure))))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, sorted ascending. Ties prefer the smaller key."""
    return df.orderBy(desc(measure), key).limit(k).orderBy(measure, key)


def drop_edge_months(monthly_df: DataFrame) -> DataFrame:
    """Drop the first and last months, which are incomplete. Expects one row per ``month``.

    The unpartitioned window is safe because the number of calendar months is small.
    """
    month_window = Window.orderBy("month")
    prev_month = lag("month").over(month_window)
    next_month = lead("month").over(month_window)
    return (
        monthly_df.withColumn(
            "_is_inner", prev_month.isNotNull() & next_month.isNotNull()
        )
        .filter("_is_inner")
        .drop("_is_inner")
        .orderBy("month")
    )
