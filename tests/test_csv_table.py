"""Compare external CSV parsing with Python's csv module on synthetic, partly malformed data."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from starmart.sources.csv_blocks import CsvBlock
from starmart.sources.csv_table import CsvTable

RAW_CSV_FIELDS = [
    "plain",
    "",
    '5" tv',
    '"x\ny"',
    '"a\r\n,""b""\n"',
    '"é,"',
    '""',
    '"q"r"',
    '"\n"',
]


def parse_csv(text: str) -> list[tuple]:
    return [
        tuple(record) for record in csv.reader(io.StringIO(text, newline="")) if record
    ]


def create_csv_table(
    spark, path, text: str, range_bytes: int | None = None
) -> CsvTable:
    path.write_bytes(text.encode())
    return CsvTable(spark, str(path), range_bytes)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(['"', '"', ",", "\n", "\r\n", "a", "é"]), max_size=25))
def test_block_parsing_matches_python_csv_reader(tokens):
    text = "".join(tokens) + "\n"
    if CsvBlock(text.encode()).ends_quoted:
        text += '"\n'
    block = CsvBlock(text.encode())
    columns = [block.field(i, block.widths > i).to_pylist() for i in range(26)]
    assert [
        row[:width] for row, width in zip(zip(*columns), block.widths)
    ] == parse_csv(text)


@pytest.mark.parametrize("range_bytes", [None, 700, 1001])
def test_scan_preserves_records_and_file_order_for_any_split_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(0)
    records = [
        ",".join([str(i), *rng.choices(RAW_CSV_FIELDS, k=2)]) for i in range(600)
    ]
    records[300] = '300,"' + "1,looks like,a record\n" * 200 + '",long'
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\n\r\n"]) for line in ["n,a,b", *records]
    )
    table = create_csv_table(
        spark, tmp_path / "sellers[1].csv", "\ufeff" + text.rstrip(), range_bytes
    )
    rows = table.scan(table.columns).withColumn("task", spark_partition_id()).collect()
    assert [tuple(table.header), *(row[1:4] for row in sorted(rows))] == parse_csv(text)
    assert len({row.task for row in rows}) > (8 if range_bytes else 0)


def test_part_files_may_differ_in_line_endings_and_compression_but_not_in_header(
    spark, tmp_path
):
    (tmp_path / "0").write_bytes(b'k,"v\n"\r\n1,a\n2,b\n')
    (tmp_path / "1").write_bytes(b"")
    (tmp_path / "2.gz").write_bytes(gzip.compress(b'\nk,"v\n"\n3,c\r\n4,d'))
    records = CsvTable(spark, str(tmp_path)).records()
    assert (records.columns, records.collect()) == (
        ["k", "v\n"],
        list(zip("1234", "abcd")),
    )
    (tmp_path / "3").write_bytes(b"v,k\n")
    with pytest.raises(PythonException, match="has the header"):
        CsvTable(spark, str(tmp_path)).records().collect()


def test_field_count_mismatch_raises_or_is_reported_as_malformed(spark, tmp_path):
    table = create_csv_table(
        spark, tmp_path / "t.csv", 'id,value\no1,84,90\r\no2,"1,5"\n"o\n3"\n'
    )
    with pytest.raises(
        PythonException, match="byte 9 of .*t.csv has 3 fields instead of 2"
    ):
        table.records().collect()
    rows = table.scan(["value"], keep_malformed=True).collect()
    assert [(row[1], row.fault and row.fault[1:]) for row in rows] == [
        (None, (9, 2, 3, "o1", "o1,84,90")),
        ("1,5", None),
        (None, (28, 2, 1, "o\n3", '"o\n3"')),
    ]


@pytest.mark.parametrize("range_bytes", [None, 50])
def test_unterminated_quote_raises(spark, tmp_path, range_bytes):
    table = create_csv_table(
        spark, tmp_path / "t.csv", 'a,b\n1,"open\n' + "2,x\n" * 50, range_bytes
    )
    with pytest.raises((PythonException, ValueError), match="never closes"):
        table.records().collect()


def test_reads_record_larger_than_block_size(spark, tmp_path):
    long_text = "line\n" * 1_000_000
    table = create_csv_table(spark, tmp_path / "t.csv", f'a,b\n1,"{long_text}"\n2,x\n')
    assert table.records().collect() == [("1", long_text), ("2", "x")]
