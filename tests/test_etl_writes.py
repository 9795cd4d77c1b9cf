"""Test that the ETL writes star tables only to their two sinks and replaces all or none of them."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from starmart.plans.etl import run_etl
from starmart.sources.csv_files import create_csv_reader
from starmart.sources.schemas import EXPORTS
from starmart.sources.star_csv import save_tables
from starmart.sources.warehouse import Warehouse
from tests.support import assert_rows_equal


def test_only_exports_are_staged(spark, odd_exports, tmp_path, monkeypatch):
    staged_tables = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        staged_tables.append(path.rpartition("/")[2])
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    result = run_etl(spark, odd_exports, str(tmp_path), Warehouse(spark, "unstaged"))
    assert sorted(staged_tables) == sorted(EXPORTS)
    assert result.published == result.saved


def test_failed_write_leaves_all_saved_tables_unchanged(spark, tmp_path):
    save_tables(spark, dict.fromkeys("ab", spark.range(1)), str(tmp_path))
    failing_df = spark.range(1).selectExpr("1 div id AS id")
    with pytest.raises((PySparkException, Py4JJavaError)):
        save_tables(spark, {"a": spark.range(5), "b": failing_df}, str(tmp_path))
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["a.csv", "b.csv"]
    for name in "ab":
        assert_rows_equal(
            create_csv_reader(spark).csv(f"{tmp_path}/{name}.csv"), [("0",)]
        )
