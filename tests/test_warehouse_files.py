"""Tests for warehouse table formats and compression."""

import pytest

from starmart.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, get_parquet_codecs


@pytest.mark.parametrize(
    ("table_format", "codecs"), [("parquet", {"ZSTD"}), ("json", set())]
)
def test_parquet_tables_use_zstd_compression(spark, tmp_path, table_format, codecs):
    warehouse = Warehouse(
        spark, f"stored_as_{table_format}", str(tmp_path), table_format
    )
    warehouse.publish({"numbers": spark.range(10)})
    assert_rows_equal(warehouse.read("numbers"), spark.range(10))
    assert get_parquet_codecs(tmp_path) == codecs
