"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Data and queries are partitioned into cells around sampled pivots. Per-cell statistics give each
query an upper bound on the distance to its neighbours. Query cells are grouped, each data row is
replicated only to the groups whose bounds include it, and each group is searched in tiles of
bounded size. Only pivots and cell statistics are broadcast, at most ``max_pivots`` of each.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from starmart.llm.arrays import slice_by_size, to_matrix
from starmart.llm.tiles import assign_block, map_groups
from starmart.llm.vectors.values import is_finite
from starmart.llm.vectors.voronoi import (
    DISTANCE_TOLERANCE,
    DataCells,
    QueryGroup,
    SphereProjection,
    compute_pivot_distances,
    partition_nearby_cells,
)
from starmart.runtime import materialize
from starmart.sources.literal import create_literal_df
from starmart.staging import StagingArea, workspace
from starmart.workers import map_batches

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_TILE_KEYS = ("group", "query_block", "data_block")
# Maximum number of distance or score matrix entries that a task holds in memory at once.
_MAX_MATRIX_ENTRIES = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    max_pivots: int = 4096,
    query_block: int = 2048,
    data_block: int = 4096,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top inner products per query.

    Both inputs need a ``vec_id`` and an integer ``vector``. Rows with the query's own id are
    excluded, and ties go to the smaller id. Scores are exact, but clamped to the int64 range.
    The remaining parameters tune performance and do not affect the result.

    Rows with a null id, vector or element are dropped, and rows are deduplicated by id, keeping
    the smallest vector. Shorter vectors are zero-padded. If either input is empty, the result is
    empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = data.sparkSession
    with workspace(spark, "search") as staging:
        data, queries = staging.stage(_get_valid_vectors(data)), staging.stage(
            _get_valid_vectors(queries)
        )
        if data.isEmpty() or queries.isEmpty():
            return create_literal_df(spark, [], _RESULT_SCHEMA)
        tiles, projection = build_search_tiles(
            staging, queries, data, k, max_pivots, query_block, data_block
        )
        find_top_k = partial(_find_top_k_per_tile, projection.dimension, k)
        candidates = map_groups(
            tiles,
            _TILE_KEYS,
            find_top_k,
            "query_id long, vec_id long, score long",
            ["is_data", "vec_id"],
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        ranked = candidates.select("query_id", rank, "vec_id", "score")
        return materialize(ranked.filter(col("rank") <= k))


def build_search_tiles(
    staging: StagingArea,
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int,
    query_block: int,
    data_block: int,
) -> tuple[DataFrame, SphereProjection]:
    """Return query and data rows replicated to the tiles that need them, and the projection."""
    projection, pivots = _choose_pivots(queries, data, max_pivots)
    # Use k + 1 because one of the rows may be a self-match.
    cells = _compute_cell_stats(staging, data, projection, pivots, k + 1)
    assigned_queries = staging.stage(_assign_query_cells(queries, projection, cells))
    groups = _group_cells(assigned_queries, cells, query_block, data_block)

    spark = data.sparkSession
    layout = create_literal_df(
        spark,
        [
            (cell, group_id, group.query_blocks, group.data_blocks)
            for group_id, group in enumerate(groups)
            for cell in group.cells.tolist()
        ],
        "cell int, group int, query_blocks int, data_blocks int",
    )
    query_tiles = _distribute_to_tiles(
        assigned_queries.join(broadcast(layout), "cell"), "query", "data"
    )
    data_tiles = _distribute_to_tiles(
        _replicate(data, projection, pivots, groups), "data", "query"
    )
    return query_tiles.unionByName(data_tiles), projection


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(col("vec_id").isNotNull() & is_finite(col("vector")))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _choose_pivots(
    queries: DataFrame, data: DataFrame, max_pivots: int
) -> tuple[SphereProjection, np.ndarray]:
    norm_sq = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    num_rows, width, max_norm_sq = data.agg(
        count("*"), F.max(size("vector")), F.max(norm_sq)
    ).first()
    query_width = queries.agg(F.max(size("vector"))).first()[0]
    projection = SphereProjection(max(width, query_width, 1), math.sqrt(max_norm_sq))
    sample = (
        data.orderBy(xxhash64("vec_id"))
        .limit(min(max_pivots, 2 * math.isqrt(num_rows)))
        .toArrow()
    )
    return projection, np.unique(
        projection.data_points(sample["vector"].combine_chunks()), axis=0
    )


def _compute_cell_stats(
    staging: StagingArea,
    data: DataFrame,
    projection: SphereProjection,
    pivots: np.ndarray,
    num_nearest: int,
) -> DataCells:
    pivots_bc = data.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _split_batches(batches, len(pivots_bc.value)):
            distances = compute_pivot_distances(
                projection.data_points(batch["vector"]), pivots_bc.value
            )
            yield {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}

    assigned = staging.stage(
        map_batches(data.select("vector"), assign_cells, "cell int, distance double")
    )
    rank_in_cell = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_rows = assigned.withColumn("place", rank_in_cell).filter(
        col("place") <= num_nearest
    )
    cell_stats = (
        assigned.groupBy("cell")
        .agg(count("*"), F.max("distance"))
        .join(nearest_rows.groupBy("cell").agg(collect_list("distance")), "cell")
    )
    num_cells = len(pivots)
    cells = DataCells(
        pivots,
        np.zeros(num_cells),
        np.zeros(num_cells),
        np.full((num_cells, num_nearest), np.inf),
    )
    for cell, num_rows, radius, nearest in cell_stats.collect():
        cells.rows[cell], cells.radius[cell] = num_rows, radius
        cells.nearest[cell, : len(nearest)] = nearest
    return cells


def _assign_query_cells(
    queries: DataFrame, projection: SphereProjection, cells: DataCells
) -> DataFrame:
    """Add each query's cell and an upper bound on its neighbours' distance from the cell pivot."""
    cells_bc = queries.sparkSession.sparkContext.broadcast(cells)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _split_batches(batches, cells_bc.value.nearest.size):
            distances = compute_pivot_distances(
                projection.query_points(batch["vector"]), cells_bc.value.pivots
            )
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "cell": distances.argmin(axis=1),
                "reach": distances.min(axis=1)
                + cells_bc.value.neighbour_bounds(distances)
                + DISTANCE_TOLERANCE,
            }

    return map_batches(
        queries, assign_cells, "vec_id long, vector array<long>, cell int, reach double"
    )


def _group_cells(
    assigned_queries: DataFrame, cells: DataCells, query_block: int, data_block: int
) -> list[QueryGroup]:
    query_counts, search_radii = np.zeros((2, len(cells.pivots)))
    for cell, *stats in (
        assigned_queries.groupBy("cell").agg(count("*"), F.max("reach")).collect()
    ):
        query_counts[cell], search_radii[cell] = stats
    cell_groups = partition_nearby_cells(cells.pivots, query_counts, query_block)
    tasks_per_group = (
        assigned_queries.sparkSession.sparkContext.defaultParallelism / len(cell_groups)
    )
    return [
        QueryGroup(
            cell_ids,
            search_radii[cell_ids],
            math.ceil(query_counts[cell_ids].sum() / query_block),
            math.ceil(
                max(
                    cells.rows_within(cell_ids, search_radii[cell_ids]) / data_block,
                    tasks_per_group,
                )
            ),
        )
        for cell_ids in cell_groups
    ]


def _replicate(
    data: DataFrame,
    projection: SphereProjection,
    pivots: np.ndarray,
    groups: list[QueryGroup],
) -> DataFrame:
    """Replicate each data row to every query group for which it is a candidate neighbour."""
    routing_bc = data.sparkSession.sparkContext.broadcast((pivots, groups))

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        all_pivots, all_groups = routing_bc.value
        for batch in _split_batches(batches, len(all_pivots)):
            distances = compute_pivot_distances(
                projection.data_points(batch["vector"]), all_pivots
            )
            for group_id, group in enumerate(all_groups):
                if rows := batch.filter(group.needs(distances)):
                    yield {
                        "vec_id": rows["vec_id"],
                        "vector": rows["vector"],
                        "group": np.full(len(rows), group_id),
                        "query_blocks": np.full(len(rows), group.query_blocks),
                        "data_blocks": np.full(len(rows), group.data_blocks),
                    }

    return map_batches(
        data,
        replicate_rows,
        "vec_id long, vector array<long>, group int, query_blocks int, data_blocks int",
    )


def _distribute_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Partition one side of each group into blocks, replicated across the other side's blocks."""
    return df.select(
        "group",
        assign_block("vec_id", col(f"{side}_blocks")).alias(f"{side}_block"),
        explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
            f"{other_side}_block"
        ),
        lit(side == "data").alias("is_data"),
        "vec_id",
        "vector",
    )


def _find_top_k_per_tile(
    dimension: int, k: int, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[dict]:
    """Yield each query's top matches per tile. Tiles must list queries first, then data by id."""
    ids = tiles["vec_id"].to_numpy()
    vectors = to_matrix(tiles["vector"], dimension)
    is_data = np.asarray(tiles["is_data"])
    for start, stop in pairwise(bounds):
        data_idx = start + np.flatnonzero(is_data[start:stop])
        if not len(data_idx):
            continue
        for chunk in slice_by_size(
            np.full(data_idx[0] - start, len(data_idx)), _MAX_MATRIX_ENTRIES
        ):
            query_idx = np.arange(start + chunk.start, start + chunk.stop)
            scores = _compute_exact_dot_products(vectors[query_idx], vectors[data_idx])
            # Use k + 1 because self-matches are only filtered out afterwards.
            is_top_match = _mask_top_k(scores, k + 1) & (
                ids[query_idx, None] != ids[data_idx]
            )
            rows, columns = np.nonzero(is_top_match)
            yield {
                "query_id": ids[query_idx[rows]],
                "vec_id": ids[data_idx[columns]],
                "score": scores[rows, columns],
            }


def _compute_exact_dot_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute dot products in float64 where exact, else with Python ints clamped to int64."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    products = left @ right.T
    may_round = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)) >= 2.0**52
    )
    scores = np.where(may_round, 0, products).astype(np.int64)
    for row in np.flatnonzero(may_round.any(axis=1)):
        exact = data[may_round[row]].astype(object) @ queries[row].astype(object)
        scores[row, may_round[row]] = np.clip(exact, _INT64_INFO.min, _INT64_INFO.max)
    return scores


def _mask_top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    cutoff_idx = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, cutoff_idx)[:, cutoff_idx, None]
    above, tied = scores > cutoff, scores == cutoff
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))


def _split_batches(
    batches: Iterator[pa.RecordBatch], entries_per_row: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            np.full(batch.num_rows, entries_per_row), _MAX_MATRIX_ENTRIES
        ):
            yield batch[chunk]
