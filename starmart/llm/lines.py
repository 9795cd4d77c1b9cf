"""Deduplicate blocks of lines across a corpus using only built-in Spark functions.

Texts are split by content-defined chunking: a rolling hash is computed over the line hashes, and a
chunk ends at each local minimum. In a run of identical lines the hashes tie, so boundaries fall at
fixed intervals from the start of the run. A boundary therefore depends only on nearby lines or on
its run, and a passage is chunked the same way regardless of its position or of earlier insertions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.columns import (
    join_on_document_key,
    document_key,
    let,
    unpack_rows,
    with_document_results,
)
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize
from starmart.staging import workspace


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence of each.

    Adds ``n_lines``, ``n_lines_removed`` and ``n_chunks_removed``. The first occurrence is the
    earliest one in the document with the smallest id; null ids sort last, and documents that share
    an id are ordered by a hash of their text. Hashes only identify candidates: a chunk is removed
    only if it matches the retained occurrence byte for byte. Chunks have at least ``min_lines``
    lines and about twice as many on average, and the rolling hash spans ``window`` lines. A run of
    identical lines is split every ``min_lines`` lines. Only whole chunks are removed, so the edges
    of a repeated passage, or all of a short one, may remain.

    Lines are LF-delimited. Null texts stay null. Texts with fewer than ``min_lines`` lines and
    whitespace-only chunks are unchanged, and a text becomes empty if all its chunks are removed.
    Rows with the same id and text count as one document and get the same result. Long texts are
    never truncated, and each input row produces one output row.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError("min_lines must be at least 2, and window from 1 to 64")

    def chunk_text(text: Column) -> Column:
        return line_chunks(text, min_lines, window)

    with workspace(docs.sparkSession, "line-chunks") as staging:
        texts = docs.select(document_key(), "doc_id", "text")
        hashes = staging.stage(
            _hashed_chunks(texts, chunk_text(col("text")), min_lines)
        )
        candidates = join_on_document_key(
            texts, staging.stage(_find_candidate_chunks(hashes)), "inner"
        )
        contents = staging.stage(
            _extract_chunk_contents(candidates, chunk_text(col("text")))
        )
        duplicates = materialize(staging.stage(_find_duplicate_chunks(contents)))

    text = col("row.text")
    removed = col("removed")
    retained = let(
        chunk_text(text),
        lambda parts: transform(
            array_except(_array_indices(parts), removed), lambda i: parts[i]
        ),
    )
    joined = with_document_results(docs, duplicates).withColumn(
        "kept", when(removed.isNotNull(), retained)
    )
    deduped_text = array_join("kept", "\n")
    remaining_lines = when(array_size("kept") == 0, 0).otherwise(
        _line_count(deduped_text)
    )
    return unpack_rows(
        joined,
        {
            "text": coalesce(deduped_text, text),
            "n_lines": when(text != "", _line_count(text)).otherwise(0),
            "n_lines_removed": coalesce(_line_count(text) - remaining_lines, lit(0)),
            "n_chunks_removed": coalesce(array_size(removed).cast("long"), lit(0)),
        },
    )


def line_chunks(text: Column, min_lines: int, window: int) -> Column:
    """Split a text into chunks of lines. Joining them with LF restores the original text."""

    def slice_lines(lines: Column, offsets: Column) -> Column:
        return transform(
            sequence(lit(1), size(offsets) - 1),
            lambda i: array_join(
                F.slice(lines, offsets[i - 1] + 1, offsets[i] - offsets[i - 1]), "\n"
            ),
        )

    def build_chunks(lines: Column) -> Column:
        line_hashes = transform(lines, lambda line: xxhash64(line))
        rolling_hashes = let(line_hashes, lambda x: _rolling_hashes(x, window))
        offsets = let(rolling_hashes, lambda x: _find_chunk_offsets(x, min_lines))
        return let(offsets, lambda x: slice_lines(lines, x))

    return let(split(text, "\n"), build_chunks)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (Buzhash) per trailing window: rotate by lag, then XOR."""

    def rotate_hash(i: Column, lag: int) -> Column:
        value = coalesce(get(hashes, i - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    return transform(
        hashes,
        lambda line_hash, i: reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_hash(i, lag)),
            range(1, window),
            line_hash,
        ),
    )


def _find_chunk_offsets(rolling_hashes: Column, min_lines: int) -> Column:
    """Return the chunks' line offsets, starting with 0 and ending with the total line count."""
    num_lines = size(rolling_hashes)

    def is_boundary(offset: Column) -> Column:
        def hash_at(delta: int) -> Column:
            return get(rolling_hashes, offset - 1 + delta)

        is_min = offset.between(min_lines, num_lines - min_lines)
        for i in range(1, min_lines):
            is_min &= (hash_at(0) <= hash_at(i)) & (
                (hash_at(0) < hash_at(-i)) | (hash_at(0) == hash_at(-1))
            )
        return is_min

    boundaries = F.filter(
        _subsample_run_positions(rolling_hashes, min_lines), is_boundary
    )
    return concat(array(lit(0)), boundaries, array(num_lines))


def _subsample_run_positions(values: Column, step: int) -> Column:
    """Return every ``step``-th position (1-based) in each run of equal values, from its start."""
    run_starts = F.filter(
        sequence(lit(1), size(values) + 1),
        lambda pos: ~get(values, pos - 1).eqNullSafe(get(values, pos - 2)),
    )

    def subsample_runs(starts: Column) -> Column:
        return transform(
            sequence(lit(1), size(starts) - 1),
            lambda i: sequence(starts[i - 1], starts[i] - 1, lit(step)),
        )

    return flatten(let(run_starts, subsample_runs))


def _hashed_chunks(texts: DataFrame, chunks: Column, min_lines: int) -> DataFrame:
    chunk = col("chunk")
    return (
        texts.select("key", posexplode(chunks).alias("position", "chunk"))
        .filter(
            ((col("position") > 0) | (_line_count(chunk) >= min_lines))
            & chunk.rlike(r"\S")
        )
        .select("key", "position", xxhash64(chunk).alias("hash"))
    )


def _find_candidate_chunks(hashes: DataFrame) -> DataFrame:
    """Return, per document, the positions of chunks whose hash occurs more than once."""
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = join_lookup(hashes, duplicate_hashes, "hash", "left_semi")
    return candidates.groupBy("key").agg(collect_set("position").alias("positions"))


def _extract_chunk_contents(docs: DataFrame, chunks: Column) -> DataFrame:
    """Return each candidate chunk's content and its sort key within the corpus."""
    candidates = let(
        chunks,
        lambda parts: transform(
            "positions", lambda i: struct(i.alias("position"), parts[i].alias("chunk"))
        ),
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "position"
    )
    return docs.select("key", "doc_id", inline(candidates)).select(
        "chunk", sort_key.alias("place")
    )


def _find_duplicate_chunks(contents: DataFrame) -> DataFrame:
    """Return, per document, the positions of chunks that exactly match an earlier occurrence."""
    first_occurrences = contents.groupBy("chunk").agg(F.min("place").alias("first"))
    return (
        join_lookup(contents, first_occurrences, "chunk", "inner")
        .filter(col("place") != col("first"))
        .groupBy("place.key")
        .agg(collect_set("place.position").alias("removed"))
    )


def _array_indices(items: Column) -> Column:
    return sequence(lit(0), size(items) - 1)


def _line_count(text: Column) -> Column:
    return array_size(split(text, "\n")).cast("long")
