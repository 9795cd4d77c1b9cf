"""Pairwise comparison within arbitrarily large buckets, using bounded memory per task.

Each bucket is hash-partitioned into blocks of bounded size, and each pair of blocks to compare
forms a tile. Tiles are distributed across the cluster, so a skewed bucket becomes many small units
of work. Most buckets fit in a single block, and therefore a single tile.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.llm.arrays import find_run_offsets
from starmart.operators.joins import join_lookup
from starmart.workers import map_batches

TILE_KEYS = ("bucket", "low_block", "high_block")
TILE_SCHEMA = "bucket long, low_block int, high_block int, block int"

type GroupWork = Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]]


def assign_block(key: Column | str, num_blocks: Column) -> Column:
    """Assign a block ID by hashing ``key``, so the result is deterministic across task retries."""
    return pmod(xxhash64(key), num_blocks).cast("int")


def build_candidate_tiles(
    members: DataFrame, node_data: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles for the buckets that span multiple components, joined with ``node_data``.

    ``members`` has the columns ``bucket``, ``node``, ``component`` and ``places`` (the block
    capacity the node uses). Minority nodes, those outside the largest component, fill the first
    blocks and are compared with all blocks. The largest component fills the remaining blocks, which
    need not be compared with each other.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("places").alias("places")
    )
    total_size = F.sum("places")
    largest_size = F.max("places")
    layouts = (
        component_sizes.groupBy("bucket")
        .agg(
            F.max(struct("places", "component"))["component"].alias("largest"),
            ceil((total_size - largest_size) / block_size).alias("stray_blocks"),
            when(total_size > block_size, ceil(largest_size / block_size))
            .otherwise(0)
            .alias("others"),
        )
        .filter("stray_blocks > 0")
    )
    minority_blocks = col("stray_blocks")
    majority_blocks = col("others")
    in_minority_block = (col("component") != col("largest")) | (majority_blocks == 0)
    return _replicate_to_tiles(
        join_lookup(members, layouts, "bucket", "inner").join(node_data, "node"),
        when(in_minority_block, assign_block("node", minority_blocks)).otherwise(
            minority_blocks + assign_block("node", majority_blocks)
        ),
        when(in_minority_block, minority_blocks + majority_blocks).otherwise(
            minority_blocks
        ),
    )


def iter_tile_blocks(
    tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices of each tile's two blocks.

    Rows must be sorted by block within each tile. A block may be paired with itself.
    """
    blocks = tiles["block"].to_numpy()
    for start, stop in pairwise(offsets.tolist()):
        split = start + int(blocks[start:stop].searchsorted(blocks[stop - 1]))
        yield slice(start, split if split > start else stop), slice(split, stop)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    work: GroupWork,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``work(batch, offsets)`` on batches of complete groups.

    Unlike ``applyInArrow``, this makes one Python call for thousands of groups rather than one per
    group. The caller must keep groups small, and the keys must be numeric and non-null.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, offsets in _iter_complete_groups(batches, keys):
            yield from work(batch, offsets)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_batches,
        schema,
    )


def map_tiles(tiles: DataFrame, work: GroupWork, schema: str) -> DataFrame:
    """Apply :func:`map_groups` to the tiles in which both blocks are non-empty."""

    def process_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterable[dict]:
        low, high, block = (
            batch[name].to_numpy() for name in (*TILE_KEYS[1:], "block")
        )
        first, last = offsets[:-1], offsets[1:] - 1
        has_both_blocks = (block[first] == low[first]) & (block[last] == high[last])
        batch = batch.filter(np.repeat(has_both_blocks, np.diff(offsets)))
        return (
            work(batch, _find_group_offsets(batch, TILE_KEYS)) if batch.num_rows else ()
        )

    return map_groups(tiles, TILE_KEYS, process_tiles, schema, order=["block"])


def _replicate_to_tiles(
    members: DataFrame, block: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its block with the first ``num_blocks`` blocks."""
    other_block = explode(sequence(lit(0), num_blocks.cast("int") - 1))
    tile_cols = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    replicated = members.withColumn("block", block.cast("int")).withColumn(
        "other", other_block
    )
    return replicated.withColumns(tile_cols).drop("other")


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield complete groups, buffering each batch's last group as it may continue in the next."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = _find_group_offsets(batch, keys)
        pending = [batch[offsets[-2] :]]
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])


def _find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return find_run_offsets(*(batch[key].to_numpy() for key in keys))
