"""Skew-tolerant equi-joins that distribute hot keys across tasks. Null keys never match."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from starmart.sources.literal import create_literal_df

ROWS_PER_SALT = 20_000
# Each salt pair should produce at most ``OUTPUT_FACTOR * rows_per_salt`` rows.
OUTPUT_FACTOR = 10
# Only this many of the hottest keys are salted, which limits the broadcast size. All other keys
# use a regular join.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 1_024

_SALT_COLUMNS = ("_row_salt", "_match_salt")
_SALT_COUNT_COLUMNS = ("_row_salts", "_match_salts")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits skewed partitions of ``rows``, but only if both inputs come directly from a shuffle
    and no downstream step relies on the join's partitioning. Deduplicating on the join key just
    before the join, or aggregating on it afterwards, would silently disable that optimization.
    Adding the key's hash to the join keys forces a dedicated shuffle, so AQE can always apply it.
    """
    key_hash = F.hash(key)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), [key, "_key_hash"], how)
        .drop("_key_hash")
    )


def fan_out(
    rows: DataFrame,
    matches: DataFrame,
    key: str,
    spread_by: tuple[str, str],
    per_key: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    distinct: bool = False,
) -> DataFrame:
    """Perform a many-to-many left join, salting keys that are hot on either side.

    AQE splits neither the right side of a left join nor a small input with a very large output.
    Keys are therefore counted eagerly, and those with many left, right or output rows are salted.
    Each hot key gets a two-dimensional salt grid: each side is distributed along one axis and
    replicated along the other. All other keys use a regular join, which allows predicate pushdown.

    ``spread_by`` names the column on each side that is hashed to assign salts. The left side also
    hashes its input partition ID, because its rows may be exact duplicates; a random salt would
    change on a task retry.

    An optional ``per_key`` lookup table with one row per key is left joined in the same shuffle of
    ``rows``. With ``distinct``, ``matches`` is deduplicated, reusing the join's shuffle for
    unsalted keys.
    """
    hot_keys = _find_hot_keys(rows, matches, key, rows_per_salt, distinct)

    def join_hot_keys(df: DataFrame, how: str) -> DataFrame:
        if hot_keys is None:
            return df
        is_hot = col(key).eqNullSafe(col("_hot_key"))
        return df.join(broadcast(hot_keys), is_hot, how).drop("_hot_key")

    inputs = [rows, matches, *([] if per_key is None else [per_key])]
    joined_df, right_df, *lookups = (join_hot_keys(df, "left_anti") for df in inputs)
    for other_df in [
        right_df.repartition(key).distinct() if distinct else right_df,
        *lookups,
    ]:
        joined_df = joined_df.join(other_df, key, "left")
    if hot_keys is None:
        return joined_df
    hot_left_df, right_df, *lookups = (join_hot_keys(df, "inner") for df in inputs)
    right_df = right_df.distinct() if distinct else right_df
    return joined_df.unionByName(
        _salted_join(key, spread_by, hot_left_df, right_df, *lookups)
    )


def _salted_join(
    key: str,
    spread_by: tuple[str, str],
    rows: DataFrame,
    matches: DataFrame,
    *per_key: DataFrame,
) -> DataFrame:
    num_row_salts, num_match_salts = map(col, _SALT_COUNT_COLUMNS)
    # Set the partition count explicitly, or AQE would coalesce the small inputs into one task.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def apply_salts(df: DataFrame, row_salt: Column, match_salt: Column) -> DataFrame:
        salted_df = df.withColumn("_row_salt", row_salt).withColumn(
            "_match_salt", match_salt
        )
        return salted_df.repartition(num_partitions, key, *_SALT_COLUMNS)

    row_hash = F.hash(spread_by[0], spark_partition_id())
    match_hash = F.hash(spread_by[1])
    joined_df = apply_salts(
        rows, pmod(row_hash, num_row_salts), _explode_salts(num_match_salts)
    )
    right_df = apply_salts(
        matches, _explode_salts(num_row_salts), pmod(match_hash, num_match_salts)
    )
    lookups = [
        apply_salts(df, _explode_salts(num_row_salts), _explode_salts(num_match_salts))
        for df in per_key
    ]
    for other_df in [right_df.withColumn("_matched", lit(True)), *lookups]:
        joined_df = joined_df.join(
            other_df.drop(*_SALT_COUNT_COLUMNS), [key, *_SALT_COLUMNS], "left"
        )
    # A left row is replicated only if its key has matches, so unmatched replicas are safe to drop.
    result_df = joined_df.filter((num_match_salts == 1) | col("_matched"))
    return result_df.drop(*_SALT_COUNT_COLUMNS, *_SALT_COLUMNS, "_matched")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _find_hot_keys(
    rows: DataFrame, matches: DataFrame, key: str, rows_per_salt: int, distinct: bool
) -> DataFrame | None:
    """Return the hottest keys with the salt count for each side, or None if there are none.

    Rows are first counted by key hash, which is cheaper to shuffle and can only overestimate a
    key's frequency. Keys with a hot hash are then counted exactly.
    """
    key_hash = F.hash("_hot_key")
    salts_by_hash = _compute_salt_counts(
        _union_join_keys(rows, matches, key).withColumn("_hot_key", key_hash),
        rows_per_salt,
    )
    hot_hashes = _collect_hottest_keys(
        salts_by_hash.filter(greatest(*_SALT_COUNT_COLUMNS) > 1)
    )
    if hot_hashes is None:
        return None
    hot_hashes = broadcast(hot_hashes.select(col("_hot_key").alias("_hot_hash")))
    keys_df = _union_join_keys(rows, matches.distinct() if distinct else matches, key)
    candidate_keys = keys_df.join(hot_hashes, key_hash == col("_hot_hash"), "left_semi")
    return _collect_hottest_keys(_compute_salt_counts(candidate_keys, rows_per_salt))


def _union_join_keys(rows: DataFrame, matches: DataFrame, key: str) -> DataFrame:
    """Union both sides' join keys, keeping left-side nulls, which never match but can cause skew."""
    right_keys = matches.select(key, lit(False)).filter(col(key).isNotNull())
    return rows.select(col(key).alias("_hot_key"), lit(True).alias("is_row")).union(
        right_keys
    )


def _compute_salt_counts(keys_df: DataFrame, rows_per_salt: int) -> DataFrame:
    left_count = count_if("is_row")
    right_count = count_if(~col("is_row"))
    max_output_rows = OUTPUT_FACTOR * rows_per_salt

    def get_salt_count(side_count: Column, other_count: Column) -> Column:
        row_limit = greatest(
            max_output_rows / greatest(other_count, lit(1)),
            lit(math.sqrt(max_output_rows)),
        )
        required_salts = ceil(side_count / least(row_limit, lit(rows_per_salt)))
        return least(greatest(required_salts, lit(1)), lit(MAX_SALTS)).cast("int")

    return keys_df.groupBy("_hot_key").agg(
        get_salt_count(left_count, right_count).alias("_row_salts"),
        get_salt_count(right_count, left_count).alias("_match_salts"),
    )


def _collect_hottest_keys(salt_counts: DataFrame) -> DataFrame | None:
    grid_size = col("_row_salts") * col("_match_salts")
    hot_keys = salt_counts.orderBy(grid_size.desc(), "_hot_key").take(MAX_SALTED_KEYS)
    return (
        create_literal_df(
            salt_counts.sparkSession, hot_keys, salt_counts.schema.toDDL()
        )
        if hot_keys
        else None
    )
