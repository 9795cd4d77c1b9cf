"""Parse and serialize WARC 1.1 records (ISO 28500) and CDXJ index lines."""

import base64
import hashlib
import json
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO

# Extension header that holds the id of the record's source page.
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ (\d{3})")
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse WARC records from a stream. They are length-delimited, so payloads are binary-safe."""
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {version[:20]!r}")
        fields = _parse_fields(stream)
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut short")
        is_http = fields.get("content-type", "").startswith("application/http")
        status_match = _HTTP_STATUS_PATTERN.match(block) if is_http else None
        page_id = fields.get(PAGE_ID_FIELD.lower())
        payload = block[_HEADER_END_PATTERN.search(block).end() :] if is_http else block
        record_type = fields.get("warc-type")
        digest = fields.get("warc-payload-digest")
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": record_type,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "page_id": int(page_id) if page_id else None,
            "original_record_id": fields.get("warc-refers-to"),
            "stated_digest": digest,
            "intact": (
                _verify_digest(payload, digest)
                if digest and record_type != "revisit"
                else None
            ),
            "http_status": int(status_match[1]) if status_match else None,
            "payload": payload,
        }


def format_index_line(captured_at: datetime, entry: Mapping[str, object]) -> str:
    """Format a CDXJ line: a SURT-style sort key (reversed host), timestamp and JSON entry."""
    key = str(entry["url"]).lower()
    if url_match := _URL_PATTERN.match(key):
        host, port, path_and_query = url_match.groups("")
        key = f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index(stream: BinaryIO) -> Iterator[dict]:
    """Yield the entries of a CDXJ index, each with its ``timestamp``."""
    for line in stream:
        if not line.isspace() and not line.startswith(b"!"):
            _, timestamp, entry = line.split(b" ", 2)
            yield json.loads(entry) | {"timestamp": timestamp.decode()}


def _verify_digest(payload: bytes, declared_digest: str) -> bool | None:
    """Check the payload against a hex or Base32 digest. Return None for unsupported algorithms."""
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, payload, usedforsecurity=False).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected in (digest.hex(), base32_digest, base32_digest.rstrip("="))


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to an empty line, lowercasing names and joining continuation lines."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t")
    return fields
