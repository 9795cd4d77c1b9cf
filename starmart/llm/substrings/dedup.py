"""Exact substring deduplication using a suffix array sharded across the cluster.

1. Split each text into segments and assign each to a shard (see ``segments``). Only positions are
   stored at this stage. A segment whose anchor occurs just once is already known to be unique.
2. Fetch the bytes of the remaining segments, collapsing identical ones into one row with a count.
3. Sort each shard's suffixes by bucket-pointer refinement (see ``suffixes``) to find the repeated
   windows. Matches are determined by comparing bytes, not hashes.
4. Re-segment skewed shards with longer anchors. These have too many distinct segments, for example
   at the edge of a very common passage. This always terminates, because the longest possible anchor
   is the whole window.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starmart.llm.arrays import (
    byte_lengths,
    flatten_bytes,
    to_list_array,
    find_run_offsets,
    slice_by_size,
)
from starmart.llm.columns import (
    join_on_document_key,
    content_digest,
    document_key,
    let,
    unpack_rows,
    with_document_results,
)
from starmart.llm.substrings.segments import split_into_segments
from starmart.llm.substrings.suffixes import find_repeated_starts
from starmart.llm.tiles import map_groups
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize
from starmart.staging import StagingArea, workspace
from starmart.workers import map_batches

# Each re-segmentation reduces the number of windows per segment by roughly this factor.
_ANCHOR_REFINEMENT_FACTOR = 6
_SORT_BATCH_BYTES = 1 << 17
_SPANS_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, max_shard_segments: int = 2048
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Adds ``removed``, the maximal duplicate ``(start, end)`` spans as zero-based, end-exclusive byte
    offsets into the UTF-8 text, and ``kept``, the remaining bytes. ``kept`` is binary because a
    span may end mid-character. All occurrences are removed, including the first, so no tie-breaking
    is needed. Occurrences may overlap or be in the same document, but never cross documents.

    Null text is treated as empty, and texts are never truncated. IDs are ignored, so a duplicate
    row counts as duplicate text. Each input row produces one output row. ``max_shard_segments``
    limits how much a task sorts at a time and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(document_key(), col("text").cast("binary").alias("bytes"))
    with workspace(docs.sparkSession, "substrings") as staging:
        span_dfs = _find_repeated_spans(staging, texts, min_bytes, max_shard_segments)
        all_spans = reduce(lambda acc, df: acc.union(df), span_dfs)
        spans = sort_array(collect_set(struct("start", "end")))
        doc_spans = all_spans.groupBy("key").agg(spans.alias("spans"))
        merged_spans = doc_spans.select(
            "key", let(col("spans"), _merge_overlapping_spans).alias("removed")
        )
        merged_spans = materialize(staging.stage(merged_spans))

    text_bytes = coalesce(col("row.text"), lit("")).cast("binary")
    removed = col("removed")
    kept_bytes = when(removed.isNull(), text_bytes).otherwise(
        let(text_bytes, partial(_remove_spans, removed))
    )
    output_cols = {
        "removed": coalesce(removed, array().cast(_SPANS_TYPE)),
        "kept": kept_bytes,
    }
    return unpack_rows(with_document_results(docs, merged_spans), output_cols)


def _find_repeated_spans(
    staging: StagingArea, texts: DataFrame, length: int, max_segments: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(key, start, end)`` that together cover all repeated windows."""
    anchor_len = max(1, length // 3)
    positions = staging.stage(
        _segment_documents(texts.withColumn("start", lit(0)), length, anchor_len, False)
    )
    segments = _fetch_segments(
        texts, staging.stage(_find_shared_anchor_positions(positions))
    )
    while True:
        segments = staging.stage(segments.withColumn("digest", content_digest("bytes")))
        shard_sizes = segments.groupBy("shard").agg(
            count_distinct("digest").alias("segments")
        )
        is_skewed = (col("segments") > max_segments) & lit(anchor_len < length)
        skewed_shards = staging.stage(shard_sizes.filter(is_skewed).select("shard"))
        yield staging.stage(
            _find_spans_in_segments(
                join_lookup(segments, skewed_shards, "shard", "left_anti"), length
            )
        )
        if skewed_shards.isEmpty():
            return
        anchor_len = length - max(
            0, (length - anchor_len + 1) // _ANCHOR_REFINEMENT_FACTOR - 1
        )
        segments = _segment_documents(
            join_lookup(segments, skewed_shards, "shard", "left_semi"),
            length,
            anchor_len,
            True,
        )


def _segment_documents(
    texts: DataFrame, length: int, anchor_len: int, include_bytes: bool
) -> DataFrame:
    """Segment each row's ``bytes``, which begin at offset ``start`` in document ``key``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            shift = batch["start"].to_numpy() - offsets[:-1]
            for segments in split_into_segments(data, offsets, length, anchor_len):
                row_ids = np.searchsorted(offsets, segments.start, "right") - 1
                columns = {
                    "key": batch["key"].take(row_ids),
                    "start": segments.start + shift[row_ids],
                }
                if include_bytes:
                    ranges = zip(segments.start, segments.start + segments.size)
                    columns["bytes"] = [
                        data[start:end].tobytes() for start, end in ranges
                    ]
                yield segments._asdict() | columns

    content_field = "bytes binary" if include_bytes else "size int"
    schema = f"key binary, shard long, start int, recurs boolean, {content_field}"
    return map_batches(texts.select("key", "start", "bytes"), segment_batches, schema)


def _find_shared_anchor_positions(positions: DataFrame) -> DataFrame:
    """Collect, per document, the positions of segments whose anchor occurs more than once."""
    shared_anchors = (
        positions.groupBy("shard")
        .agg(_count_anchor_occurrences())
        .filter("uses > 1")
        .select("shard")
    )
    position = struct("start", "size", "shard", "recurs")
    return (
        join_lookup(positions, shared_anchors, "shard", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set(position)).alias("places"))
    )


def _count_anchor_occurrences() -> Column:
    """Compute a lower bound on the number of anchor occurrences in a group of segments."""
    return F.sum(1 + col("recurs").cast("int")).alias("uses")


def _fetch_segments(texts: DataFrame, positions: DataFrame) -> DataFrame:
    def extract_segment(text: Column, position: Column) -> Column:
        return position.withField(
            "bytes", substring(text, position.start + 1, position.size)
        )

    segments = let(
        col("bytes"),
        lambda text: transform("places", lambda pos: extract_segment(text, pos)),
    )
    return join_on_document_key(texts, positions, "inner").select(
        "key", inline(segments)
    )


def _find_spans_in_segments(segments: DataFrame, length: int) -> DataFrame:
    """Find repeated spans as document offsets. ``segments`` must contain complete shards."""
    copy_count = count("*").alias("copies")
    distinct_segments = segments.groupBy("shard", "digest", "bytes").agg(
        copy_count, _count_anchor_occurrences()
    )
    find_spans = partial(_find_spans_in_shards, length)
    segment_spans = map_groups(
        distinct_segments, ["shard"], find_spans, f"digest binary, spans {_SPANS_TYPE}"
    )
    joined = join_lookup(
        segments.select("key", "start", "digest"), segment_spans, "digest", "inner"
    )
    return joined.select("key", "start", explode("spans").alias("span")).select(
        "key",
        *[
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "end")
        ],
    )


def _find_spans_in_shards(
    length: int, batch: pa.RecordBatch, shards: np.ndarray
) -> Iterator[dict]:
    """Yield the spans of repeated windows in each segment, batching small shards into one sort."""
    can_repeat = np.add.reduceat(batch["uses"].to_numpy(), shards[:-1]) > 1
    shard_sizes = (
        np.add.reduceat(byte_lengths(batch["bytes"]), shards[:-1]) * can_repeat
    )
    is_candidate = np.repeat(can_repeat, np.diff(shards))
    for shard_slice in slice_by_size(shard_sizes, _SORT_BATCH_BYTES):
        row_slice = slice(shards[shard_slice.start], shards[shard_slice.stop])
        segments = batch[row_slice].filter(is_candidate[row_slice])
        data, offsets = flatten_bytes(segments["bytes"])
        starts = find_repeated_starts(
            data, offsets, segments["copies"].to_numpy(), length
        )
        segment_ids = np.searchsorted(offsets, starts, "right") - 1
        starts = (starts - offsets[segment_ids]).astype(np.int32)
        run_offsets = find_run_offsets(segment_ids, starts - np.arange(len(starts)))
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        spans = pa.StructArray.from_arrays(
            [starts[first], starts[last] + length], ["start", "end"]
        )
        list_offsets = find_run_offsets(segment_ids[first])
        digests = segments["digest"].take(segment_ids[first][list_offsets[:-1]])
        yield {"digest": digests, "spans": to_list_array(spans, list_offsets)}


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans. None may be strictly inside an earlier one."""
    opening_spans = F.filter(
        spans, lambda span, i: coalesce(span.start > get(spans, i - 1).end, lit(True))
    )
    closing_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        opening_spans,
        closing_spans,
        lambda first, last: first.withField("end", last.end),
    )


def _remove_spans(runs: Column, text: Column) -> Column:
    """Return the bytes of ``text`` outside the spans in ``runs``."""

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(runs, index - 1).end, lit(0))
        end = coalesce(get(runs, index).start, F.length(text))
        return substring(text, start + 1, end - start).cast("string")

    # array_join concatenates in one pass but only accepts strings; the casts preserve the bytes.
    return array_join(transform(sequence(lit(0), size(runs)), extract_gap), "").cast(
        "binary"
    )
