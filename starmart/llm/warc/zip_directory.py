"""Locate and read ZIP or ZIP64 members through the central directory, using only range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from starmart.sources.ranges import READ_CHUNK_BYTES, open_chunk_stream, read_range

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: struct.Struct

    def parse(self, data: bytes) -> tuple:
        if len(data) != self.layout.size or not data.startswith(self.signature):
            raise ValueError(
                f"The ZIP directory is damaged: expected {self.signature!r}"
            )
        return self.layout.unpack(data)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.parse(b"".join(read_range(file, offset, self.layout.size)))


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_EOCD = _RecordFormat(b"PK\x05\x06", struct.Struct("<4xH6xIIH"))
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", struct.Struct("<16xI20xQQ"))
_CENTRAL_DIRECTORY_HEADER = _RecordFormat(
    b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
)
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_FIELD = 0x0001
_SEE_ZIP64_FIELD = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    encrypted: bool
    crc: int
    size: int
    packed_size: int
    header_position: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the central directory entries of a ZIP file, reading only the end of the file."""
    size, start = _locate_central_directory(file)
    stream = open_chunk_stream(read_range(file, start, size))
    while header := stream.read(_CENTRAL_DIRECTORY_HEADER.layout.size):
        flags, method, crc, compressed_size, uncompressed_size, *lengths, offset = (
            _CENTRAL_DIRECTORY_HEADER.parse(header)
        )
        name, extra, _ = (stream.read(length) for length in lengths)
        yield ZipMember(
            name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            method,
            bool(flags & _ENCRYPTED),
            crc,
            *_resolve_zip64_values((uncompressed_size, compressed_size, offset), extra),
        )


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the byte offset of a member's data.

    Reads the local header, whose length may differ from that of the central directory entry.
    """
    if member.encrypted:
        raise ValueError(f"{member.name} is encrypted")
    lengths = _LOCAL_HEADER.read(file, member.header_position)
    return member.header_position + _LOCAL_HEADER.layout.size + sum(lengths)


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    chunks = read_range(file, read_data_offset(file, member), member.packed_size)
    crc = 0
    for chunk in chunks if member.method == STORED else _decompress_chunks(chunks):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} fails its checksum")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and start offset of the central directory."""
    tail_length = min(
        file.size(),
        _ZIP64_EOCD_LOCATOR.layout.size + _EOCD.layout.size + _MAX_COMMENT_BYTES,
    )
    tail = b"".join(read_range(file, file.size() - tail_length, tail_length))
    eocd_offset = _find_eocd_offset(tail)
    disk_number, size, start, _ = _EOCD.layout.unpack_from(tail, eocd_offset)
    locator = tail[:eocd_offset][-_ZIP64_EOCD_LOCATOR.layout.size :]
    if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
        disk_number, size, start = _ZIP64_EOCD.read(
            file, *_ZIP64_EOCD_LOCATOR.parse(locator)
        )
    if disk_number:
        raise ValueError("The ZIP file is split over several files")
    return size, start


def _find_eocd_offset(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record within ``tail``.

    The archive comment may also contain the signature, so use the last match whose declared
    comment ends exactly at the end of the file.
    """
    offset = len(tail)
    while (offset := tail.rfind(_EOCD.signature, 0, offset)) >= 0:
        comment_length = len(tail) - offset - _EOCD.layout.size
        if (
            comment_length >= 0
            and _EOCD.layout.unpack_from(tail, offset)[-1] == comment_length
        ):
            return offset
    raise ValueError("There is no ZIP directory")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    sentinel_count = values.count(_SEE_ZIP64_FIELD)
    while sentinel_count:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{sentinel_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return list(values)


def _decompress_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk and not decompressor.eof:
            yield decompressor.decompress(chunk, READ_CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()
