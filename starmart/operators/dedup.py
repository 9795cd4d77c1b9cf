"""Deduplicate rows by key using an explicit ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, min_by, xxhash64

from starmart.runtime import materialize

# Limits the size of the broadcast, which holds one 64-bit hash per duplicate key.
MAX_DUPLICATE_KEYS = 2_000_000


def first_per_key(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, treating null keys as one key.

    ``order`` must be non-null, and rows that tie on it within a key must be exact duplicates.
    Partial aggregation means that a hot key shuffles only one row per task. Each column is
    aggregated separately so that Spark can prune unused columns.
    """
    agg_exprs = [
        min_by(name, order).alias(name) for name in rows.columns if name != key
    ]
    return rows.groupBy(key).agg(*agg_exprs).select(rows.columns)


def first_per_mostly_unique_key(
    rows: DataFrame,
    key: str,
    order: Column | str,
    max_repeated_keys: int = MAX_DUPLICATE_KEYS,
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, without shuffling rows that have a unique key.

    Key hashes are counted eagerly and the input is then scanned twice, so it should be file-backed.
    Keys with colliding hashes are shuffled like duplicates but are not merged. Falls back to a full
    shuffle if there are more than ``max_repeated_keys`` duplicate hashes.
    """
    key_hash = xxhash64(key)
    hash_counts = rows.groupBy(key_hash.alias("_repeated")).count()
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("_repeated"))
    if duplicate_hashes.count() > max_repeated_keys:
        return first_per_key(rows, key, order)
    unique_df, duplicates_df = (
        rows.join(broadcast(duplicate_hashes), key_hash == col("_repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(first_per_key(duplicates_df, key, order))


def last_per_key(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` for each key. See :func:`first_per_key`."""
    agg_exprs = [
        max_by(name, order).alias(name) for name in rows.columns if name != key
    ]
    return rows.groupBy(key).agg(*agg_exprs).select(rows.columns)
