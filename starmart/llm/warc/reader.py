"""Read ZIP-packaged web archives without extracting them.

``read_index`` builds a DataFrame of byte ranges from the packages' ZIP directories and indexes,
which can be filtered, for example by URL. ``read_records`` then distributes the ranges across the
cluster and fetches only those bytes, so many tasks can read one large package. A corrupt package
fails the job with an error that names it; nothing is skipped silently.
"""

import gzip
import itertools
import posixpath
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    min_by,
    when,
)

from starmart.llm.columns import pack_rows, unpack_rows
from starmart.llm.warc.records import parse_index, parse_records
from starmart.llm.warc.zip_directory import (
    STORED,
    read_data_offset,
    read_directory,
    read_member,
)
from starmart.operators.joins import join_lookup
from starmart.sources.ranges import open_chunk_stream, open_file, read_range
from starmart.workers import BATCH_BYTES, map_batches

INDEX_SCHEMA = (
    "package string, member string, position long, length long, "
    "url string, timestamp string, mime string"
)
RECORD_SCHEMA = (
    "package string, record_id string, record_type string, url string, date string, page_id long, "
    "original_record_id string, stated_digest string, intact boolean, http_status int, "
    "payload binary"
)

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdxj", ".cdxj.gz", ".cdx", ".cdx.gz")
# Estimated size of a row excluding its payload, used to size batches.
_ROW_BYTES = 512


def find_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list ``.wacz`` and ``.zip`` files, returning their paths as ``package``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(directory).select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per record, with its absolute ``position`` and ``length`` in the package.

    An unindexed WARC member produces a single row with a null URL that spans the whole member.
    """

    def list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            with _open_package(row["package"]) as file:
                yield from _batch_rows(row | entry for entry in _entries(file))

    return map_batches(packages.select("package").dropna(), list_records, INDEX_SCHEMA)


def read_records(index: DataFrame, stripe_bytes: int = 4 << 20) -> DataFrame:
    """Read the records referenced by rows from :func:`read_index`.

    ``payload`` is the HTTP body as captured, or the whole content block for non-HTTP records. Each
    stripe of a package is assigned to one task, which merges contiguous records into one read.

    A byte range can't be verified against its ZIP member's checksum, so ``intact`` reports whether
    the payload matches the declared digest. It is null for revisits and records without a digest.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for package, entries in itertools.groupby(
            _iter_rows(batches), itemgetter("package")
        ):
            with _open_package(package) as file:
                for member, start, end in _merge_contiguous_ranges(entries):
                    stream = _open_content_stream(
                        member, read_range(file, start, end - start)
                    )
                    yield from (
                        record | {"package": package}
                        for record in parse_records(stream)
                    )

    # Index rows are tiny compared to the data they fetch, so set the partition count explicitly.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (
        index.select("package", "member", "position", "length")
        .repartition(num_partitions, "package", floor(col("position") / stripe_bytes))
        .sortWithinPartitions("package", "position")
    )
    return map_batches(
        ranges, lambda batches: _batch_rows(fetch_records(batches)), RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from its original response and add ``original_page_id``.

    Many crawlers omit the original record id. Those revisits are matched by declared digest, with
    ties going to the smallest record id. The columns are null if ``records`` has no matching
    response. To avoid shuffling payloads, derive the values you need first and pass those as
    ``columns``.
    """
    is_revisit = col("row.record_type") == "revisit"
    lookup_key = explode(array_compact(array("record_id", "stated_digest")))
    original = F.struct("page_id", F.struct(*columns).alias("values")).alias("original")
    originals = (
        records.filter(col("record_type") == "response")
        .select("record_id", original, lookup_key.alias("reference"))
        .groupBy("reference")
        .agg(min_by("original", F.struct("record_id")).alias("original"))
    )
    # Non-revisit records join on their own id to avoid the skew a null join key would cause.
    revisit_digest = when(col("record_type") == "revisit", col("stated_digest"))
    join_key = coalesce("original_record_id", revisit_digest, "record_id").alias(
        "reference"
    )
    joined = join_lookup(pack_rows(records, join_key), originals, "reference")
    updates = {
        name: when(is_revisit, col("original.values")[name]).otherwise(col("row")[name])
        for name in columns
    }
    updates["original_page_id"] = when(is_revisit, col("original.page_id"))
    return unpack_rows(joined, updates)


def _entries(file: pa.NativeFile) -> Iterator[dict]:
    members = list(read_directory(file))
    archives = {
        member.name: member
        for member in members
        if member.name.endswith(_ARCHIVE_SUFFIXES)
    }
    if compressed := [
        name for name, member in archives.items() if member.method != STORED
    ]:
        raise ValueError(
            f"{compressed[0]} is not stored, so ranges of it can't be read"
        )
    data_offsets = {
        name: read_data_offset(file, member) for name, member in archives.items()
    }
    paths_by_basename = {posixpath.basename(name): name for name in archives}

    def build_row(name: str, offset: int, length: int, entry: dict) -> dict:
        if not 0 <= offset <= offset + length <= archives[name].size:
            raise ValueError(f"An index entry points outside {name}")
        metadata = {field: entry.get(field) for field in ("url", "timestamp", "mime")}
        return {
            "member": name,
            "position": data_offsets[name] + offset,
            "length": length,
        } | metadata

    unindexed = set(archives)
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for entry in parse_index(
            _open_content_stream(index.name, read_member(file, index))
        ):
            name = paths_by_basename.get(entry["filename"], entry["filename"])
            unindexed.discard(name)
            yield build_row(name, int(entry["offset"]), int(entry["length"]), entry)
    for name in sorted(unindexed):
        yield build_row(name, 0, archives[name].size, {})


def _merge_contiguous_ranges(entries: Iterator[dict]) -> Iterator[tuple[str, int, int]]:
    """Yield ``(member, start, end)`` for each run of contiguous entries."""
    member, start, end = None, 0, 0
    for entry in entries:
        if (entry["member"], entry["position"]) != (member, end):
            if member:
                yield member, start, end
            member, start = entry["member"], entry["position"]
        end = entry["position"] + entry["length"]
    yield member, start, end


def _open_content_stream(name: str, chunks: Iterator[bytes]) -> BinaryIO:
    stream = open_chunk_stream(chunks)
    return gzip.GzipFile(fileobj=stream, mode="rb") if name.endswith(".gz") else stream


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(package) as file:
            yield file
    except (
        ValueError,
        KeyError,
        EOFError,
        gzip.BadGzipFile,
        struct.error,
        zlib.error,
    ) as error:
        raise ValueError(f"Can't read the package {package}: {error!r}") from error


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_rows(rows: Iterable[dict]) -> Iterator[dict]:
    """Group rows into columnar batches of bounded size."""
    buffer, buffer_bytes = [], 0
    for row in itertools.chain(rows, [None]):
        if buffer and (row is None or buffer_bytes >= BATCH_BYTES):
            yield {name: [record[name] for record in buffer] for name in buffer[0]}
            buffer, buffer_bytes = [], 0
        if row is not None:
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + len(row.get("payload", b""))
