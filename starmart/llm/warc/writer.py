"""Write a DataFrame of pages as WACZ packages (ZIP archives of WARC files), one per task."""

import gzip
import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct

from starmart.llm.columns import fingerprint
from starmart.llm.warc.records import (
    PAGE_ID_FIELD,
    REVISIT_PROFILE,
    format_index_line,
    format_record,
)
from starmart.operators.joins import join_lookup
from starmart.sources.files import Folder
from starmart.sources.ranges import READ_CHUNK_BYTES, resolve_arrow_path
from starmart.staging import workspace
from starmart.workers import map_batches

DEFAULT_URL = "about:blank"

_UNSAFE_URL_CHAR_PATTERN = re.compile(r"^!|[\x00-\x20\x7F]")
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP_LEVEL = 4


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    member_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder; return the count.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response record and the rest as
    revisit records that reference it. Each record is gzipped separately and indexed. The writer
    rolls over to a new WARC member once the current one reaches ``member_bytes``.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``; spaces and control characters in URLs are percent-encoded. Null ids
    sort last, ties on id are broken by a hash of the URL, and exact duplicate rows each produce
    the same record. Empty input produces a folder with no packages.

    Each package is written to a temporary file and renamed on completion, so a retried task
    overwrites the previous attempt's output.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    filesystem, path = resolve_arrow_path(target.address)
    filesystem.create_dir(path)

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    records = (
        pages.select(col("page_id").cast("long"), "url", payload)
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record_id", fingerprint("page_id", "url", "digest"))
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_package, target.address, member_bytes, capture_time
    )
    with workspace(pages.sparkSession, "revisits") as staging:
        dedup_candidates = records.filter(length("payload") >= min_revisit_bytes).drop(
            "payload"
        )
        revisits = staging.stage(_find_revisits(staging.stage(dedup_candidates)))
        counts = map_batches(
            join_lookup(records, revisits, "record_id"), write_partition, "records long"
        )
        return staging.stage(counts).agg(F.sum("records")).first()[0] or 0


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each duplicate record to its ``original``, the first record with the same digest."""
    first_record = F.min(struct(col("page_id").isNull(), "page_id", "record_id", "url"))
    originals = records.groupBy("digest").agg(
        first_record.alias("original"), count("*").alias("n")
    )
    return (
        join_lookup(records, originals.filter("n > 1"), "digest", "inner")
        .filter(col("record_id") != col("original.record_id"))
        .select(
            "record_id", struct("original.record_id", "original.url").alias("original")
        )
        .distinct()
    )


def _write_package(
    folder: str, member_bytes: int, moment: datetime, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filesystem, path = resolve_arrow_path(folder)
    name = f"part-{TaskContext.get().partitionId():05}"
    temp_path = f"{path}/.{name}-{uuid.uuid4().hex}.draft"
    with (
        filesystem.open_output_stream(
            temp_path, buffer_size=READ_CHUNK_BYTES
        ) as stream,
        zipfile.ZipFile(stream, "w") as archive,
    ):
        writer = _PackageWriter(archive, moment)
        while first_page is not None:
            writer.add_member(itertools.chain([first_page], pages), member_bytes)
            first_page = next(pages, None)
        writer.describe()
    filesystem.move(temp_path, f"{path}/{name}.wacz")
    yield {"records": [writer.records]}


class _PackageWriter:
    """Writes WARC members to an open ZIP archive, each followed by its CDXJ index."""

    def __init__(self, archive: zipfile.ZipFile, moment: datetime):
        self.records = 0
        self._archive, self._moment = archive, moment
        self._resources = []
        self._numbers = itertools.count()

    def add_member(self, pages: Iterable[dict], member_bytes: int) -> None:
        """Write one WARC member and its index, consuming pages until it reaches ``member_bytes``."""
        stem = f"data-{next(self._numbers):05}"
        name = f"{stem}.warc.gz"
        index_lines = []
        size = 0
        digest = hashlib.sha256()
        with self._archive.open(f"archive/{name}", "w", force_zip64=True) as member:
            for page in pages:
                record = gzip.compress(self._record(page), _GZIP_LEVEL, mtime=0)
                entry = {
                    "url": _format_target_uri(page["url"]),
                    "mime": "warc/revisit" if page["original"] else "text/html",
                    "digest": f"sha256:{page['digest']}",
                    "filename": name,
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(format_index_line(self._moment, entry))
                digest.update(record)
                if (size := size + member.write(record)) >= member_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        self._archive.writestr(f"indexes/{stem}.cdxj", index, zipfile.ZIP_DEFLATED)
        self._list(f"archive/{name}", size, digest.hexdigest())
        self._list(
            f"indexes/{stem}.cdxj", len(index), hashlib.sha256(index).hexdigest()
        )
        self.records += len(index_lines)

    def describe(self) -> None:
        """Write the ``datapackage.json`` manifest listing all members."""
        manifest = {"profile": "data-package", "resources": self._resources}
        self._archive.writestr(
            "datapackage.json", json.dumps(manifest), zipfile.ZIP_DEFLATED
        )

    def _list(self, path: str, size: int, digest: str) -> None:
        name = path.rpartition("/")[2]
        self._resources.append(
            {"name": name, "path": path, "bytes": size, "hash": f"sha256:{digest}"}
        )

    def _record(self, page: dict) -> bytes:
        original = page["original"]
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _format_urn(page["record_id"]),
            "WARC-Date": f"{self._moment:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": _format_target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            PAGE_ID_FIELD: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
        if not original:
            return format_record(fields, http_header + page["payload"])
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(original["record_id"]),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": fields["WARC-Date"],
        }
        return format_record(fields | revisit_fields, http_header)


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=4).urn}>"


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_URL_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or DEFAULT_URL
    )
