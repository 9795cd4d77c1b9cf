"""Tests for ZIP central directory parsing and WACZ round trips. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from starmart.llm import warc
from starmart.llm.warc.records import format_record, parse_records
from starmart.llm.warc.zip_directory import (
    read_data_offset,
    read_directory,
    read_member,
)
from starmart.sources.literal import create_literal_df
from tests.llm.corpus import make_text, with_conflicting_columns
from tests.support import assert_rows_equal

ZIP_MEMBERS = {
    "archive/é.warc": b"stored " * 50,
    "empty": b"",
    "indexes/a.cdxj": b"deflated " * 900,
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def read_warc_index(spark, directory):
    return warc.read_index(warc.find_packages(spark, str(directory)))


def build_zip_archive(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            compress = name.startswith("indexes")
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if compress else zipfile.ZIP_STORED
            )
    return buffer.getvalue()


def build_resource_record(url: str, block: bytes) -> bytes:
    return format_record({"WARC-Type": "resource", "WARC-Target-URI": url}, block)


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06 looks like the end of a ZIP file"]
)
def test_reads_members_via_central_directory(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    content = build_zip_archive(ZIP_MEMBERS, comment)
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    members = list(read_directory(file))
    assert {
        member.name: b"".join(read_member(file, member)) for member in members
    } == ZIP_MEMBERS
    assert read_data_offset(file, members[0]) == content.index(b"stored")


def test_reads_members_at_offsets_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as archive:
            archive.writestr("far", b"content")
    with pa.OSFile(sparse_file.name) as file:
        (member,) = read_directory(file)
        assert (member.header_position, *read_member(file, member)) == (
            5 << 30,
            b"content",
        )


def test_parser_uses_content_length_and_unfolds_headers():
    inner = build_resource_record("inner", b"x")
    folded = b"WARC/1.0\nwarc-target-uri: a\n  b\ncontent-length: 1\n\ny\n\n"
    records = parse_records(io.BytesIO(build_resource_record("outer", inner) + folded))
    assert [(record["url"], record["payload"]) for record in records] == [
        ("outer", inner),
        ("a b", b"y"),
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(io.BytesIO(inner[:-5])))


def test_edge_case_pages_round_trip_with_revisits_resolved(
    spark, tmp_path, many_slices
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    cases = [
        ((5, "http://a.example/5", at_threshold), "revisit", 2),
        ((2, "http://a.example/2", at_threshold), "response", None),
        ((2, "http://a.example/2", at_threshold), "response", None),
        ((None, "http://a.example/none", at_threshold), "revisit", 2),
        ((6, "http://a.example/6", below_threshold), "response", None),
        ((7, "http://a.example/6", below_threshold), "response", None),
        ((8, None, None), "response", None),
        (
            (9, "http://a.example/a b\r\nWARC-Type: x", embedded_header),
            "response",
            None,
        ),
        ((10, "", make_text(900_000, 1)), "response", None),
        *[
            ((page_id, "http://hot.example/", at_threshold), "revisit", 2)
            for page_id in range(100, 400)
        ],
    ]
    pages_df = make_pages_df(spark, [page for page, *_ in cases])
    assert warc.write_packages(pages_df, f"{tmp_path}/a b", member_bytes=5000) == len(
        cases
    )
    records = warc.resolve_revisits(
        warc.read_records(read_warc_index(spark, tmp_path), stripe_bytes=3000)
    )
    assert_rows_equal(
        records.select("page_id", "payload", "record_type", "original_page_id"),
        [(page[0], (page[2] or "").encode(), *expected) for page, *expected in cases],
    )
    assert_rows_equal(
        records.filter("page_id between 8 and 10").select("url"),
        [
            ("about:blank",),
            ("http://a.example/a%20b%0D%0AWARC-Type:%20x",),
            ("about:blank",),
        ],
    )


def test_packages_are_interoperable_and_support_range_reads(spark, tmp_path):
    rows = [(i, f"https://www.b.example/{i}", make_text(50, i)) for i in range(40)]
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    warc.write_packages(
        make_pages_df(spark, rows).coalesce(1), str(tmp_path), captured_at=captured_at
    )
    (package,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(package) as archive:
        assert archive.testzip() is None
        manifest = json.loads(archive.read("datapackage.json"))
        resource_paths = [resource["path"] for resource in manifest["resources"]]
        assert (
            gzip.decompress(archive.read(resource_paths[0])).count(b"WARC/1.1\r\n")
            == 40
        )
        assert archive.read(resource_paths[1]).startswith(
            b"example,b)/0 20240506070809 {"
        )

    index = read_warc_index(spark, tmp_path)
    partition_ids = warc.read_records(index, stripe_bytes=1000).select(
        spark_partition_id()
    )
    assert partition_ids.distinct().count() > 1
    target_entry = index.filter(col("url") == rows[7][1])
    # Zero out all other records so that only a read limited to the target byte range can succeed.
    content = bytearray(package.read_bytes())
    for entry in index.subtract(target_entry).collect():
        content[entry.position : entry.position + entry.length] = bytes(entry.length)
    package.write_bytes(content)
    actual = warc.read_records(target_entry).select("page_id", "http_status", "payload")
    assert_rows_equal(actual, [(7, 200, rows[7][2].encode())])
    with pytest.raises(Exception, match="Can't read the package"):
        warc.read_records(index).collect()


def test_reads_third_party_packages_with_gzipped_or_missing_indexes(spark, tmp_path):
    first, second, third = (
        build_resource_record(name, name.encode()) for name in ("one", "two", "three")
    )
    entry = {
        "url": "two",
        "filename": "a.warc",
        "offset": str(len(first)),
        "length": len(second),
    }
    index = f"!meta 0 {{}}\ntwo 1 {json.dumps(entry)}\n"
    members = {
        "archive/a.warc": first + second,
        "archive/b.warc.gz": gzip.compress(third) * 2,
        "indexes/index.cdx.gz": gzip.compress(index.encode()),
    }
    (tmp_path / "foreign.zip").write_bytes(build_zip_archive(members))
    records = warc.read_records(read_warc_index(spark, tmp_path))
    assert_rows_equal(records.select("payload"), [(b"two",), (b"three",), (b"three",)])


@pytest.mark.parametrize(
    ("digest", "intact"),
    [
        (f"sha256:{hashlib.sha256(b'body').hexdigest()}", True),
        (f"SHA-1:{base64.b32encode(hashlib.sha1(b'body').digest()).decode()}", True),
        (f"sha256:{hashlib.sha256(b'another body').hexdigest()}", False),
        ("unheard-of:00", None),
        (None, None),
    ],
)
def test_verifies_payload_digest(digest, intact):
    record = format_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest}, b"body"
    )
    assert next(parse_records(io.BytesIO(record)))["intact"] is intact


def test_revisits_without_refers_to_are_resolved_by_digest(spark, tmp_path):
    header_names = (
        "WARC-Record-ID",
        "WARC-Type",
        "WARC-Payload-Digest",
        "WARC-Refers-To",
    )
    cases = [
        (("a", "response", "x:1", None), b"one", b"one"),
        (("b", "response", None, None), b"two", b"two"),
        (("c", "revisit", "x:1", None), b"", b"one"),
        (("d", "revisit", "x:1", "b"), b"", b"two"),
        (("e", "revisit", "x:9", None), b"", None),
        (("f", "revisit", None, None), b"", None),
    ]
    member = b"".join(
        format_record(dict(zip(header_names, fields)), block)
        for fields, block, _ in cases
    )
    (tmp_path / "foreign.wacz").write_bytes(
        build_zip_archive({"archive/a.warc": member})
    )
    records = warc.resolve_revisits(warc.read_records(read_warc_index(spark, tmp_path)))
    assert_rows_equal(
        records.select("record_id", "payload"),
        [(fields[0], payload) for fields, _, payload in cases],
    )


def test_handles_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    assert warc.write_packages(make_pages_df(spark, []), f"{tmp_path}/none") == 0
    assert (
        warc.resolve_revisits(
            warc.read_records(read_warc_index(spark, tmp_path))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_packages(make_pages_df(spark, []), str(tmp_path))
