"""Near-duplicate detection for embeddings by cosine similarity.

Exact duplicates are collapsed into one node with a count, and multiprobe cross-polytope LSH
generates candidate pairs. In oversized buckets, dense clusters of near duplicates are verified in
bulk (see ``cliques``); all other candidate pairs are compared in tiles. Instead of emitting every
matching pair, a tile emits a link count and one representative edge per linked node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from starmart.llm.arrays import from_matrix, to_matrix
from starmart.llm.columns import fingerprint, make_arrow_udf
from starmart.llm.components import (
    find_local_roots,
    merge_components,
    with_component_id,
)
from starmart.llm.tiles import (
    TILE_KEYS,
    map_tiles,
    iter_tile_blocks,
    build_candidate_tiles,
)
from starmart.llm.vectors.cliques import find_cliques
from starmart.llm.vectors.cross_polytope import MIN_WIDTH, CrossPolytopeHash, unit_rows
from starmart.llm.vectors.values import is_finite
from starmart.operators.graph import find_connected_components
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize
from starmart.staging import workspace

_MATCH_SCHEMA = "node long, links long, component long, partner long"


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    probes: int = 4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if they share a bucket or a clique and their double-precision cosine
    similarity is at least ``min_cosine``. The hash tables are sized so that a pair at exactly that
    threshold collides with probability ``recall``; closer pairs are more likely to collide.
    ``component_id`` is the smallest id in the row's connected component (nulls last), and ``kept``
    is true if that is the row's own id. If ``within`` is set, only rows with the same non-null
    value in that column are compared.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Repeated rows are linked like any other exact duplicates.
    ``block_size`` limits how much a task compares at once; larger buckets are searched for cliques.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 1 <= probes <= MIN_WIDTH):
        raise ValueError(
            f"min_cosine and recall must be shares, and probes 1 to {MIN_WIDTH}"
        )
    rows = _with_dedup_key(embeddings, within)
    with workspace(embeddings.sparkSession, "vector-dedup") as staging:
        nodes = staging.stage(_deduplicate_exact_vectors(rows))
        scope_stats = nodes.groupBy("scope").agg(count("*"), F.max(size("vector")))
        max_nodes, width = (
            scope_stats.toDF("scope", "n", "width")
            .agg(F.max("n"), F.max("width"))
            .first()
        )
        family = CrossPolytopeHash.tuned(
            width or 1, max_nodes or 1, min_cosine, recall, probes, seed
        )
        hashed = staging.stage(_with_lsh_buckets(nodes, family))
        members = staging.stage(_find_bucket_collisions(hashed))
        oversized = members.filter(col("bucket_size") > block_size)
        cliques = staging.stage(
            find_cliques(staging, hashed, oversized, family.width, min_cosine)
        )

        component = coalesce("clique", "node").alias("component")
        members = members.join(cliques, "node", "left").select(
            "bucket", "node", component, lit(1).alias("places")
        )
        tiles = build_candidate_tiles(members, hashed, block_size)
        tiles = tiles.select(*TILE_KEYS, "block", "component", *hashed.columns)
        matches = staging.stage(
            map_tiles(tiles, partial(_verify_tiles, family, min_cosine), _MATCH_SCHEMA)
        )

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = coalesce("links", lit(0)) + coalesce("clique_copies", "copies") - 1
        groups = nodes.join(cliques, "node", "left").join(link_counts, "node", "left")
        groups = groups.select("key", "first_id", n_links.alias("n_links"), component)
        groups = staging.stage(
            merge_components(
                groups, find_connected_components(matches, "component", "partner")
            )
        )
        is_valid = col("key").isNotNull()
        component_id = when(is_valid, col("component_id")).otherwise(col("vec_id"))
        return materialize(
            join_lookup(
                rows.select("vec_id", "key"), with_component_id(groups), "key"
            ).select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _with_dedup_key(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add a ``key`` shared by exact duplicates, or null for an invalid vector or null scope."""
    vector = col("embedding")
    scope = col(within) if within else lit(0)
    is_valid = scope.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    return embeddings.select(
        "vec_id",
        when(is_valid, fingerprint(scope, vector)).alias("key"),
        xxhash64(scope).alias("scope"),
        vector.alias("vector"),
    )


def _deduplicate_exact_vectors(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            F.first("scope").alias("scope"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _with_lsh_buckets(nodes: DataFrame, family: CrossPolytopeHash) -> DataFrame:
    def compute_buckets(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        buckets = family.buckets(unit_rows(to_matrix(vectors, family.width)))
        return from_matrix(buckets.view(np.int64) ^ scopes.to_numpy()[:, None])

    buckets = make_arrow_udf(nodes.sparkSession, compute_buckets, "array<long>")(
        "vector", "scope"
    )
    return nodes.select("node", "copies", "scope", "vector", buckets.alias("buckets"))


def _find_bucket_collisions(hashed: DataFrame) -> DataFrame:
    """Return one row per node and bucket, excluding singleton buckets."""
    members = hashed.select("node", explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return join_lookup(members, sizes.filter("bucket_size > 1"), "bucket", "inner")


def _verify_tiles(
    family: CrossPolytopeHash,
    min_cosine: float,
    tiles: pa.RecordBatch,
    bounds: np.ndarray,
) -> Iterator[dict]:
    """Yield each linked node's cross-component link count and the component of its local root."""
    unit_vectors = unit_rows(to_matrix(tiles["vector"], family.width))
    probed = to_matrix(tiles["buckets"], family.tables * family.probes)
    probed = probed.reshape(-1, family.tables, family.probes)
    bucket, scope, node, component, copies = (
        tiles[name].to_numpy()
        for name in ("bucket", "scope", "node", "component", "copies")
    )
    link_counts = np.zeros(len(node), np.int64)
    root_component = component.copy()
    for left, right in iter_tile_blocks(tiles, bounds):
        is_candidate = component[left, None] != component[right]
        is_candidate &= ~_mask_known_earlier_collisions(
            bucket[left.start], probed[left, 0], probed[right, 0]
        )
        if not is_candidate.any():
            continue
        first, second = np.nonzero(
            is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        first = first + left.start
        second = second + right.start
        is_valid = (first < second) & (scope[first] == scope[second])
        first, second = _filter_first_collisions(
            bucket[left.start], probed, first[is_valid], second[is_valid]
        )
        if len(first):
            np.add.at(link_counts, first, copies[second])
            np.add.at(link_counts, second, copies[first])
            start, stop = left.start, right.stop
            roots = find_local_roots(stop - start, first - start, second - start)
            root_component[start:stop] = component[start + roots]
    columns = {
        "node": node,
        "links": link_counts,
        "component": component,
        "partner": root_component,
    }
    yield {name: values[link_counts > 0] for name, values in columns.items()}


def _mask_known_earlier_collisions(
    bucket: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that share the earliest bucket of the tile's first node, unless it is ``bucket``.

    Near duplicates collide in almost every bucket, so this skips most redundant comparisons.
    """
    earliest = left[0].min()
    in_earliest = [
        (side == earliest).any(axis=1) & (earliest != bucket) for side in (left, right)
    ]
    return np.outer(*in_earliest)


def _filter_first_collisions(
    bucket: int, probed: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose lowest shared bucket, in the first table they collide in, is ``bucket``."""
    for table in range(probed.shape[1]):
        if not len(first):
            break
        first_buckets = probed[first, table]
        second_buckets = probed[second, table]
        is_shared = (first_buckets[:, :, None] == second_buckets[:, None, :]).any(
            axis=2
        )
        if bucket in first_buckets[0]:
            is_first_collision = ~(is_shared & (first_buckets < bucket)).any(axis=1)
            return first[is_first_collision], second[is_first_collision]
        no_collision = ~is_shared.any(axis=1)
        first = first[no_collision]
        second = second[no_collision]
    return first, second
