"""Byte-range reads within Spark tasks, for files on shared disks, HDFS or object stores."""

import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

READ_CHUNK_BYTES = 4 << 20

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.S
)
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_arrow_path(uri)
    return filesystem.open_input_file(path)


def read_range(file: pa.NativeFile, start: int, length: int) -> Iterator[bytes]:
    """Yield exactly the given byte range, in reads of at most ``READ_CHUNK_BYTES``."""
    if start < 0 or start + length > file.size():
        raise ValueError(f"Bytes {start} to {start + length} lie outside the file")
    for offset in range(start, start + length, READ_CHUNK_BYTES):
        yield file.read_at(min(READ_CHUNK_BYTES, start + length - offset), offset)


def open_chunk_stream(chunks: Iterator[bytes]) -> io.BufferedReader:
    """Wrap byte chunks in a buffered stream that can be read by line or by length."""
    return io.BufferedReader(_ChunkReader(chunks), 1 << 16)


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        num_bytes = min(len(buffer), len(remaining))
        buffer[:num_bytes], self._rest = remaining[:num_bytes], remaining[num_bytes:]
        return num_bytes
