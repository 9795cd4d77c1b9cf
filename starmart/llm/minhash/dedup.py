"""MinHash LSH near-deduplication that avoids materializing all pairs in a bucket.

1. Sketch each text once and collapse documents with identical shingle sets into one node.
2. Treat nodes that share an LSH bucket as candidates. First compare each with one representative
   (the ``leader`` column): the colliding node with the largest total bucket size, which in a
   cluster of edited copies is the one closest to the original. This connects most of a cluster
   with one comparison per member.
3. Resolve the remaining pairs exhaustively. Split buckets that still span several components into
   tiles, and compare nodes outside the bucket's largest component with each other and with that
   component. Only sketches are shuffled at first; texts are joined for members that pass the
   sketch filter.

The resulting clusters match those from an all-pairs comparison within every bucket.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)

from starmart.llm.arrays import byte_lengths, from_matrix, slice_by_size
from starmart.llm.columns import join_on_document_key, document_key, pack_rows
from starmart.llm.components import merge_components, with_component_id
from starmart.llm.minhash.sketches import Sketcher
from starmart.llm.minhash.verification import (
    EDGE_SCHEMA,
    confirm_followers,
    confirm_tiles,
    screen_tiles,
)
from starmart.llm.tiles import TILE_KEYS, TILE_SCHEMA, map_tiles, build_candidate_tiles
from starmart.operators.graph import find_connected_components
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize
from starmart.staging import StagingArea, workspace
from starmart.workers import map_batches

# A text uses one block slot per this many bytes, rounded up, so blocks hold fewer long texts.
_BYTES_PER_SLOT = 16_384
# Fixed sketching overhead per text, expressed in equivalent bytes of text.
_SKETCH_OVERHEAD = 512


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_size: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every input row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased;
    a shorter text is a single shingle. Two documents are connected if the Jaccard similarity of
    their full shingle sets is at least ``similarity``. The false negative rate is about 1 in 10,000
    at the threshold and far lower above it. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true when it equals the row's ``doc_id``.

    Null or blank texts have no shingles and never match. Texts are never truncated. Null ids sort
    last, so ``component_id`` is null, and rows with null ids are kept, only if the component has no
    other id. Rows with the same id and text get the same result. ``block_size`` limits how many
    members a task compares at a time and does not affect the result.
    """
    with workspace(docs.sparkSession, "minhash") as staging:
        clustered = _cluster_near_duplicates(
            staging, docs, Sketcher(shingle_words, similarity), block_size
        )
        component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
            col("doc_id")
        )
        is_kept = col("doc_id").eqNullSafe(component_id)
        return materialize(
            clustered.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_size: int = 256,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`near_duplicate_groups`.

    Ties on id are broken by a hash of the row, and exact duplicates collapse to one row.
    """
    with workspace(docs.sparkSession, "minhash") as staging:
        clustered = _cluster_near_duplicates(
            staging, docs, Sketcher(shingle_words, similarity), block_size
        )
        clustered = staging.stage(clustered.filter(col("n_shingles") > 0))
        min_id_rows = clustered.filter(col("doc_id").eqNullSafe(col("component_id")))
        keys_to_keep = (
            min_id_rows.groupBy("component")
            .agg(F.min("key").alias("key"))
            .select("key")
        )
        keys_to_drop = materialize(
            staging.stage(clustered.select("key").distinct().subtract(keys_to_keep))
        )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        pack_rows(docs, document_key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated.join(keys_to_drop.hint("merge"), "key", "left_anti").select(
        "row.*"
    )


def _cluster_near_duplicates(
    staging: StagingArea, docs: DataFrame, sketcher: Sketcher, block_size: int
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles``, ``component`` and ``component_id`` per row."""
    texts = docs.select(document_key(), col("doc_id").cast("long"), "text")
    sketched = staging.stage(_compute_sketches(texts, sketcher))
    nodes = staging.stage(_deduplicate_shingle_sets(sketched))
    members = staging.stage(_find_bucket_collisions(nodes))
    total_bucket_sizes = members.groupBy("node").agg(
        F.sum("bucket_size").alias("crowd")
    )
    candidate_nodes = staging.stage(
        nodes.join(total_bucket_sizes, "node").drop("digest", "first_id", "places")
    )
    candidates = staging.stage(
        join_on_document_key(texts, candidate_nodes, "inner").dropDuplicates(["node"])
    )

    representative_edges = _link_to_representatives(members, candidates, sketcher)
    initial_components = find_connected_components(
        representative_edges, "first", "second"
    )
    members = staging.stage(
        merge_components(
            members.withColumn("component", col("node")), initial_components
        )
    )
    remaining_edges = _find_remaining_edges(
        staging, members, candidates, sketcher, block_size
    )
    merged_components = find_connected_components(remaining_edges, "first", "second")

    clusters = nodes.select("digest", "first_id", col("node").alias("component"))
    clusters = with_component_id(
        staging.stage(
            merge_components(
                merge_components(clusters, initial_components), merged_components
            )
        )
    )
    doc_digests = sketched.select("key", "doc_id", "n_shingles", "digest")
    return join_lookup(doc_digests, clusters.drop("first_id"), "digest").drop("digest")


def _compute_sketches(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            byte_sizes = byte_lengths(batch["text"])
            for chunk in slice_by_size(byte_sizes + _SKETCH_OVERHEAD):
                shingle_sets = sketcher.shingle_sets(batch["text"][chunk])
                sketches, buckets = sketcher.sketch(shingle_sets)
                yield {
                    "key": batch["key"][chunk],
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "places": byte_sizes[chunk] // _BYTES_PER_SLOT + 1,
                    "sketch": from_matrix(sketches),
                    "buckets": from_matrix(buckets),
                }

    return map_batches(
        texts,
        sketch_batches,
        "key binary, doc_id long, n_shingles long, digest binary, places int, "
        "sketch array<long>, buckets array<long>",
    )


def _deduplicate_shingle_sets(sketched: DataFrame) -> DataFrame:
    """Assign a node id to each distinct shingle set, keeping one of its documents' keys."""
    return (
        sketched.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(struct("places", "key", "sketch", "buckets")).alias("example"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "example.*",
        )
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return one row per node and LSH bucket, excluding singleton buckets."""
    members = nodes.select(
        "node", "places", posexplode("buckets").alias("band", "bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return join_lookup(
        members, bucket_sizes.filter("bucket_size > 1"), "bucket", "inner"
    )


def _link_to_representatives(
    members: DataFrame, candidates: DataFrame, sketcher: Sketcher
) -> DataFrame:
    scored_members = members.join(candidates.select("node", "crowd"), "node")
    representatives = scored_members.groupBy("bucket").agg(
        F.max(struct("crowd", "node")).alias("best")
    )
    pairs = (
        join_lookup(members, representatives, "bucket", "inner")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("leader"))
        .filter(col("node") != col("leader"))
    )
    payloads = candidates.select("node", "sketch", "text")
    representative_payloads = payloads.toDF("leader", "leader_sketch", "leader_text")
    enriched_pairs = join_lookup(
        pairs.join(payloads, "node"), representative_payloads, "leader", "inner"
    )
    return map_batches(
        enriched_pairs, partial(confirm_followers, sketcher), EDGE_SCHEMA
    )


def _find_remaining_edges(
    staging: StagingArea,
    members: DataFrame,
    candidates: DataFrame,
    sketcher: Sketcher,
    block_size: int,
) -> DataFrame:
    """Return edges that merge the remaining components with a similar pair in any bucket."""
    sketches = candidates.select("node", "sketch", "buckets")
    tiles = build_candidate_tiles(members, sketches, block_size)
    screened_members = map_tiles(
        tiles.select(
            *TILE_KEYS, "block", "band", "node", "component", "sketch", "buckets"
        ),
        partial(screen_tiles, sketcher),
        f"{TILE_SCHEMA}, band int, node long, component long",
    )
    payloads = candidates.select("node", "sketch", "buckets", "text")
    members_with_text = join_lookup(
        staging.stage(screened_members), payloads, "node", "inner"
    )
    return map_tiles(
        members_with_text, partial(confirm_tiles, sketcher), EDGE_SCHEMA
    ).distinct()
