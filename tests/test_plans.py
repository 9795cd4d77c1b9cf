"""End-to-end tests for the multi-step pipelines and the CLI."""

import shutil

import pytest
from pyspark.sql.functions import col, explode

from starmart import Marketplace
from starmart.catalog import QUERIES
from starmart.cli import DATABASE_ENV_VAR, main
from starmart.plans.etl import run_etl
from starmart.plans.report_suite import REPORTS, build_chart_data, run_reports
from starmart.quality.quarantine import (
    INVALID_COLUMNS_FIELD,
    get_default_quarantine_dir,
)
from starmart.sources import star_csv
from starmart.sources.csv_files import normalize_nulls
from starmart.sources.files import Folder
from starmart.sources.parquet import read_table, read_tables
from starmart.sources.schemas import SOURCES
from starmart.sources.warehouse import Warehouse
from starmart.star.schemas import REPORTING_TABLES
from tests.support import assert_rows_equal, run_sql_definition, sample_dir


def test_etl_writes_both_sinks_and_is_idempotent(spark, odd_dir, odd_exports, tmp_path):
    warehouse = Warehouse(spark, "rebuilt")
    star_dir = str(tmp_path / "star")
    tables = read_tables(spark, odd_dir, SOURCES)
    first_run, second_run = (
        run_etl(spark, odd_exports, star_dir, warehouse, tables["sentiment_lexicon"])
        for _ in "12"
    )
    assert first_run == second_run
    assert second_run.saved == second_run.published
    assert second_run.read["raw_order_reviews"] == tables["raw_order_reviews"].count()
    normalized_tables = {name: normalize_nulls(df) for name, df in tables.items()}
    for name, expected_df in Marketplace.from_tables(normalized_tables).star().items():
        assert_rows_equal(warehouse.read(name), expected_df)
        assert_rows_equal(
            star_csv.load_table(spark, star_dir, name), warehouse.read(name)
        )


def test_etl_reports_warehouse_failure_and_still_writes_csv(
    spark, odd_exports, tmp_path
):
    (tmp_path / "file").write_text("not a folder")
    warehouse = Warehouse(spark, "unreachable", str(tmp_path / "file" / "db"))
    result = run_etl(spark, odd_exports, str(tmp_path / "star"), warehouse)
    outcomes = {
        (r.sink, r.status, r.row_count is None) for r in result.summary(spark).collect()
    }
    assert outcomes == {("csv", "ok", False), ("warehouse", "failed", True)}
    saved_df = star_csv.load_table(spark, str(tmp_path / "star"), "dim_order")
    assert saved_df.count() == result.saved["dim_order"] > 0


def test_publish_failure_does_not_block_other_tables(spark, odd_exports, tmp_path):
    class FailingDimDateWarehouse(Warehouse):
        def replace(self, name, df):
            super().replace(
                name, df.select("no_such_column") if name == "dim_date" else df
            )

    result = run_etl(
        spark, odd_exports, str(tmp_path), FailingDimDateWarehouse(spark, "partial")
    )
    assert result.published == result.saved | {"dim_date": None}


def test_report_suite_saves_all_reports_and_overwrites_on_rerun(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    star_dir = str(tmp_path / "star")
    star_tables = Marketplace.from_parquet(spark, data_dir).star(REPORTING_TABLES)
    star_csv.save_tables(spark, star_tables, star_dir)
    run_reports(spark, star_dir, str(tmp_path / "reports"))
    results = run_reports(spark, star_dir, str(tmp_path / "reports"))
    assert len(results) == 13
    for name in REPORTS:
        assert_rows_equal(results[name], run_sql_definition(name, data_dir))
    labels = {(row.report, row.label) for row in build_chart_data(results).collect()}
    assert {("low_rating_share", "all"), ("review_scores", "5")} <= labels
    assert ("monthly_revenue", "2023-01-01") in labels


def test_quarantine_stores_full_rows_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    for _ in range(2):
        report_df = QUERIES["quarantine_unreadable_values"](
            spark, odd_dir, str(tmp_path)
        )
    quarantined_df = spark.read.parquet(str(tmp_path / "raw_orders"))
    assert (
        quarantined_df.drop(INVALID_COLUMNS_FIELD)
        .exceptAll(read_table(spark, odd_dir, "raw_orders"))
        .isEmpty()
    )
    assert_rows_equal(
        quarantined_df.select(
            col("file_row").cast("string"), explode(INVALID_COLUMNS_FIELD)
        ),
        report_df.filter("table_name = 'raw_orders'")
        .select("row_ref", "column_name")
        .collect(),
    )


def test_reruns_reuse_default_quarantine_dir(spark, odd_dir):
    def run_and_list_quarantine_dirs() -> list[str]:
        QUERIES["quarantine_unreadable_values"](spark, odd_dir)
        names = Folder(spark, spark.conf.get("spark.sql.warehouse.dir")).names()
        return [name for name in names if name.startswith("quarantine")]

    initial_dirs = run_and_list_quarantine_dirs()
    assert get_default_quarantine_dir(spark, odd_dir).rpartition("/")[2] in initial_dirs
    assert run_and_list_quarantine_dirs() == initial_dirs


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_cli_pipeline_from_exports_to_reports(
    spark, run, odd_exports, tmp_path, monkeypatch
):
    exports_dir = shutil.copytree(odd_exports, tmp_path / "exports")
    (exports_dir / "raw_orders.csv").rename(exports_dir / "orders_2024.csv")
    monkeypatch.setenv(DATABASE_ENV_VAR, "from_environment")
    assert "orders_2024" in run("explore", exports_dir)
    assert "raw_sellers" in run("preview", exports_dir)
    assert "raw_orders" in run("recognize", exports_dir)

    # Append a synthetic malformed record with an unquoted comma in its amount.
    with (exports_dir / "raw_order_payments.csv").open("a") as payments_file:
        payments_file.write("broken,1,voucher,1,84,90\n")
    assert "broken,1,voucher,1,84,90" in run("screen", exports_dir, tmp_path / "held")
    options = [
        "--quarantine",
        tmp_path / "held",
        "--database-location",
        tmp_path / "db",
    ]
    summary = run("etl", exports_dir, tmp_path / "star", *options)
    assert summary.count(" ok|") == 20
    assert spark.read.parquet(f"{tmp_path}/held/malformed_records").count() == 1
    assert (
        spark.table("from_environment.fact_payment")
        .filter("order_id = 'broken'")
        .isEmpty()
    )
    assert "fact_payment" in run("attach", tmp_path / "db", "--database", "reopened")
    assert spark.table("from_environment.dim_order").count() > 0
    assert "monthly_revenue" in run("reports", tmp_path / "star", tmp_path / "reports")


def test_cli_export_and_publish(spark, run, odd_dir, tmp_path):
    expected_payments = run_sql_definition("fact_payment", odd_dir)
    assert f"fact_payment|{len(expected_payments):>9}" in run(
        "export", odd_dir, tmp_path
    )
    assert "decimal(28,2)" in run(
        "publish", odd_dir, "--database", "published", "--rows", 100
    )
    assert_rows_equal(spark.table("published.fact_payment"), expected_payments)


def test_cli_commands_on_parquet_tables(spark, run, odd_dir, tmp_path):
    assert (
        run("build", odd_dir, tmp_path / "star", "--build-id", "1").count("built") == 10
    )
    assert "dim_" not in run("compare", tmp_path / "star", tmp_path / "star")
    run(
        "query",
        "quarantine_unreadable_values",
        odd_dir,
        "--quarantine",
        tmp_path / "held",
    )
    assert (tmp_path / "held" / "raw_orders").is_dir()
    assert "voucher" in run(
        "query", "payment_mix", odd_dir, "--output", tmp_path / "mix"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "mix")),
        run_sql_definition("payment_mix", odd_dir),
    )
    store_dir = tmp_path / "orders"
    options = ["--batch-id", "1", "--tables", odd_dir, "--rows", 1_000]
    assert "untouched" in run("merge", "dim_order", odd_dir, store_dir, *options)
    assert "dim_review" in run(
        "refresh", odd_dir, tmp_path / "current", "--batch-id", "1"
    )

    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "live"
    read_table(spark, odd_dir, "raw_order_items").write.parquet(
        str(input_dir / "raw_order_items")
    )
    with pytest.raises(ValueError, match="static tables"):
        run("stream", "monthly_revenue", input_dir, output_dir)
    assert "2024-" in run(
        "stream", "monthly_revenue", input_dir, output_dir, "--tables", odd_dir
    )
