"""Row numbers, running totals, lagged values and exact quantiles within groups of any size.

A regular window processes each group in one task, or the whole table if it is unpartitioned. These
operators first range-partition the rows into slices of roughly equal size, so that a large group
spans many slices. Windows run within each slice, and offsets for the preceding slices are added
from a summary of at most two rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starmart.functions.nulls import not_null
from starmart.runtime import materialize

_SLICE = "_slice"
_GROUP = "_group"
_ONE = "_one"


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add window columns per group of ``keys`` (the whole table if empty) in ascending ``order``.

    Adds the 1-based row number ``position`` and the ``group_size``. For each column X in ``sums``,
    adds ``running_X``, the cumulative sum including the current row, and ``total_X``, the group
    total. For each X in ``previous``, adds the lagged value ``previous_X``, null on a group's first
    row. ``order`` must be unique within a group, and the summed columns must not be null.
    """
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    )
    # Without keys all rows share a group. Avoid a literal, which Spark would drop from the join keys.
    group_key = struct(*keys) if keys else col(_SLICE) >= 0
    sliced_df = sliced_df.withColumns({_GROUP: group_key, _ONE: lit(1)})
    sums = [_ONE, *sums]
    offsets_df = _compute_slice_offsets(sliced_df, order, sums, previous)

    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {}
    for name in sums:
        offset = coalesce(col("_carried")[f"before_{name}"], lit(0))
        new_columns[f"running_{name}"] = offset + F.sum(name).over(running_window)
        new_columns[f"total_{name}"] = coalesce(
            col("_carried")[f"total_{name}"], F.sum(name).over(full_window)
        )
    for name in previous:
        new_columns[f"previous_{name}"] = when(
            row_number().over(slice_window) == 1, col("_carried")[f"previous_{name}"]
        ).otherwise(lag(name).over(slice_window))
    return (
        sliced_df.join(broadcast(offsets_df), [_SLICE, _GROUP], "left")
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
        .withColumnsRenamed(
            {f"running_{_ONE}": "position", f"total_{_ONE}": "group_size"}
        )
    )


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return exact order statistics per group: the non-null count ``n`` and the value at each rank.

    ``ranks`` maps an output column to a position from 1 to ``n`` in ascending order, written as
    an expression over the column ``n``.
    """
    value_counts = (
        df.filter(not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    ranked_df = with_running_values(value_counts, keys, [value_col], sums=["copies"])
    last_rank = col("running_copies")
    first_rank = last_rank - col("copies") + 1
    agg_exprs = [
        F.max(when(rank.between(first_rank, last_rank), col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        ranked_df.withColumnRenamed("total_copies", "n")
        .groupBy(*keys, "n")
        .agg(*agg_exprs)
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    order: Sequence[Column | str],
    sums: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute per-slice offsets, totals and lagged values for groups that span multiple slices.

    Any such group is the first group of some slice, so there are at most two rows per slice.
    """
    leading_groups = (
        sliced_df.groupBy(_SLICE).agg(F.min(_GROUP).alias(_GROUP)).drop(_SLICE)
    )
    slice_aggregates = (
        sliced_df.join(broadcast(leading_groups), _GROUP, "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(
            *[F.sum(name).alias(f"sum_{name}") for name in sums],
            *[max_by(name, struct(*order)).alias(f"last_{name}") for name in previous],
        )
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = struct(
        *[
            F.sum(f"sum_{name}").over(preceding_window).alias(f"before_{name}")
            for name in sums
        ],
        *[
            F.sum(f"sum_{name}").over(full_window).alias(f"total_{name}")
            for name in sums
        ],
        *[
            lag(f"last_{name}").over(group_window).alias(f"previous_{name}")
            for name in previous
        ],
    )
    return slice_aggregates.select(_SLICE, _GROUP, offsets.alias("_carried"))
