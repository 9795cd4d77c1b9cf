"""Tests for CSV and warehouse I/O. All test files are synthetic, some deliberately malformed."""

import csv
import json
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, nullif

from starmart import Marketplace
from starmart.quality.profile import profile_export_completeness, count_non_null_values
from starmart.sources import csv_folder, star_csv
from starmart.sources.csv_files import create_csv_reader, write_csv
from starmart.sources.exports import read_export, read_exports, discover_exports
from starmart.sources.files import Folder, escape_glob_path, temporary_folder
from starmart.sources.journal import CommitLog
from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import EXPORTS
from starmart.sources.warehouse import Warehouse
from starmart.star.schemas import REPORTING_TABLES, STAR_TABLES
from tests.support import assert_rows_equal, connect_duckdb

TRANSLATION_HEADER = "product_category_name,product_category_name_english\n"


def write_text_file(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(',"\\\r\n\t #aé😊\0', max_size=6) | st.just("N/A"), min_size=100
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("csv") / "table.csv"
    df = create_literal_df(
        spark, [(t, 1, t) for t in texts], "a string, n int, b string"
    )
    assert write_csv(df, str(path)) == len(texts)
    loaded_df = create_csv_reader(spark).schema(df.schema).csv(str(path))
    assert_rows_equal(loaded_df, [(t or None, 1, t or None) for t in texts])
    stdlib_values = []
    for part_file in sorted(path.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            stdlib_values += [record["b"] for record in csv.DictReader(file)]
    assert stdlib_values == texts


def test_csv_round_trip_preserves_single_column_null_row(spark, tmp_path):
    df = create_literal_df(spark, [(None,), (1.5,)], "share double")
    write_csv(df, str(tmp_path / "one.csv"))
    assert_rows_equal(
        create_csv_reader(spark).schema(df.schema).csv(str(tmp_path / "one.csv")), df
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_export_columns_are_resolved_by_name(spark, tmp_path, newline):
    lines = [
        "\ufeffprice,extra.note,seller_id,order_id,order_item_id,product_id,shipping_limit_date,"
        "freight_value",
        '1.005,x,"a, ""b""\\\nc\r\n", o ,2.0,N/A,soon,"8,5"',
        ",,,,,,,",
    ]
    path = write_text_file(tmp_path / "items.csv", newline.join(lines))
    assert_rows_equal(
        read_export(spark, path, EXPORTS["raw_order_items"]),
        [
            (" o ", 2, None, 'a, "b"\\\nc\r\n', "soon", Decimal("1.01"), None),
            (None,) * 7,
        ],
    )


def test_file_row_is_ordered_by_part_name_then_line(spark, tmp_path):
    export_dir = tmp_path / "two words" / "names.csv"
    expected = []
    for part, row_count in enumerate([3, 400, 0, 1, 50, 2, 7, 90, 5, 30, 11, 4]):
        names = [f"{part}-{line}" for line in range(row_count)]
        records = "".join(f"{name},\n" for name in names)
        write_text_file(
            export_dir / f"part {part:02} é.csv", TRANSLATION_HEADER + records
        )
        expected += names
    rows = read_export(
        spark, str(export_dir), EXPORTS["category_translation"]
    ).collect()
    assert len({row.file_row for row in rows}) == len(rows)
    assert [row.product_category_name for row in sorted(rows)] == expected


def test_exports_are_discovered_by_header(spark, odd_exports, tmp_path):
    for i, name in enumerate(EXPORTS):
        shutil.copy(f"{odd_exports}/{name}.csv", tmp_path / f"_file[{i}].csv")
    write_text_file(tmp_path / "raw_orders.csv", "order_id,order_status\n")
    expected = {name: f"_file[{i}].csv" for i, name in enumerate(EXPORTS)}
    assert discover_exports(spark, str(tmp_path)) == expected

    shutil.copy(tmp_path / expected["raw_sellers"], tmp_path / "again.csv")
    with pytest.raises(ValueError, match="raw_sellers fits .* and again.csv"):
        discover_exports(spark, str(tmp_path))
    overrides = {"raw_sellers": "again.csv"}
    assert discover_exports(spark, str(tmp_path), overrides) == expected | overrides

    ambiguous_header = [
        *EXPORTS["raw_sellers"].required,
        *EXPORTS["raw_customers"].required,
    ]
    write_text_file(tmp_path / "again.csv", ",".join(ambiguous_header))
    with pytest.raises(
        ValueError, match="again.csv fits raw_customers and raw_sellers"
    ):
        discover_exports(spark, str(tmp_path))


def test_missing_exports_and_columns_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders.csv"):
        read_exports(spark, str(tmp_path))
    with pytest.raises(ValueError, match="No such export: orders"):
        read_exports(spark, str(tmp_path), {"orders": "orders.csv"})
    with pytest.raises(ValueError, match="product_category_name_english"):
        path = write_text_file(tmp_path / "names.csv", "product_category_name\nx\n")
        read_export(spark, path, EXPORTS["category_translation"])


def test_export_row_counts_match_source_tables(spark, odd_dir, odd_exports):
    profile_rows = profile_export_completeness(
        read_exports(spark, odd_exports)
    ).collect()
    conn = connect_duckdb(odd_dir)
    assert {(row.table_name, row.row_count) for row in profile_rows} == {
        (name, len(conn.sql(f"FROM {name}").fetchall())) for name in EXPORTS
    }
    assert all(0 < row.non_null_count < row.row_count for row in profile_rows)


def test_schema_inference_picks_types_compatible_with_all_values(spark, tmp_path):
    write_text_file(
        tmp_path / "a.csv",
        "\ufeffid,unit.price,day,at,flag,code,void\n"
        "1,2,2024-01-31,2024-01-31,TRUE,7,\n"
        'N/A,2.5e0,null,2024-02-01 10:00:00,false,"7\nb",NaN\n',
    )
    write_text_file(tmp_path / "header_only.csv", "x\n")
    write_text_file(tmp_path / "b.txt", "x\n1\n")
    write_text_file(tmp_path / "sub" / "c.csv", "x\n1\n")
    tables = csv_folder.load_folder(spark, str(tmp_path))
    assert list(tables) == ["a", "header_only"]
    assert tables["a"].collect() == [
        (1, 2.0, date(2024, 1, 31), datetime(2024, 1, 31), True, "7", None),
        (None, 2.5, None, datetime(2024, 2, 1, 10), False, "7\nb", None),
    ]
    assert csv_folder.describe_folder(spark, str(tmp_path)).collect() == [
        ("a", "id", 1, "bigint", 2, 1),
        ("a", "unit.price", 2, "double", 2, 0),
        ("a", "day", 3, "date", 2, 1),
        ("a", "at", 4, "timestamp_ntz", 2, 0),
        ("a", "flag", 5, "boolean", 2, 0),
        ("a", "code", 6, "string", 2, 0),
        ("a", "void", 7, "string", 2, 2),
        ("header_only", "x", 1, "string", 0, 0),
    ]


def test_profiling_handles_unnamed_and_duplicate_columns_and_empty_files(
    spark, tmp_path
):
    write_text_file(tmp_path / "indexed.csv", ",n,n\r\n0,1,x\r\n")
    write_text_file(tmp_path / "nothing.csv", "")
    profile_rows = csv_folder.describe_folder(spark, str(tmp_path)).collect()
    assert [row.inferred_type for row in profile_rows] == ["bigint", "bigint", "string"]
    assert csv_folder.preview_folder(spark, str(tmp_path)).first().first_value == "0"


def test_preview_spans_multiple_part_files(spark, tmp_path):
    write_text_file(tmp_path / "long.csv" / "0.csv", "k,v\nz,1\nz,1\n")
    write_text_file(tmp_path / "long.csv" / "1.csv", "k,v\n")
    write_text_file(tmp_path / "long.csv" / "2.csv", "k,v\nNULL,2\n007,3\na,4\nb,5\n")
    write_text_file(tmp_path / "short.csv", "k\nonly\n")
    rows = csv_folder.preview_folder(spark, str(tmp_path)).collect()
    first_values = ["z", "z", None, "007", "a"]
    expected = [("long", i, value) for i, value in enumerate(first_values, start=1)]
    assert [row[:3] for row in rows] == [*expected, ("short", 1, "only")]
    assert json.loads(rows[2].record) == {"k": None, "v": "2"}


def test_star_tables_round_trip_and_overwrite_on_save(spark, odd_dir, tmp_path):
    star_tables = Marketplace.from_parquet(spark, odd_dir).star()
    star_csv.save_tables(spark, star_tables, str(tmp_path / "new"))
    row_counts = star_csv.save_tables(spark, star_tables, str(tmp_path / "new"))
    for name, df in star_tables.items():
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        loaded_df = star_csv.load_table(spark, str(tmp_path / "new"), name)
        assert_rows_equal(
            loaded_df, df.withColumns({c: nullif(c, lit("")) for c in string_cols})
        )
        assert row_counts[name] == loaded_df.count()


def test_reporting_rejects_missing_tables_and_invalid_timestamps(spark, tmp_path):
    def write_table(name: str, *records: str) -> None:
        write_text_file(
            tmp_path / f"{name}.csv", "\n".join([",".join(STAR_TABLES[name]), *records])
        )

    with pytest.raises(FileNotFoundError, match="dim_review"):
        star_csv.load_reporting_tables(spark, str(tmp_path))
    for name in REPORTING_TABLES:
        write_table(name)
    write_table("dim_order", "o,c,s,2024-01-01 10:00:00,unused,,,")
    assert (
        star_csv.load_reporting_tables(spark, str(tmp_path))["dim_order"].count() == 1
    )
    for invalid_record in (
        "o,c,s,N/A,,,,",
        "o,c,s,,,,2023-02-30 10:15:00,",
        "o,c,s,,,,,soon",
    ):
        write_table("dim_order", invalid_record)
        with pytest.raises(ValueError, match="1 unreadable time"):
            star_csv.load_reporting_tables(spark, str(tmp_path))


def test_publish_overwrites_data_and_schema_and_preserves_other_tables(spark, tmp_path):
    warehouse = Warehouse(spark, "publishing", str(tmp_path / "a db"))
    warehouse.publish({"kept": spark.range(2), "changed": spark.range(5)})
    notes_df = create_literal_df(spark, [("",), (None,)], "note string")
    warehouse.publish({"changed": notes_df, "bare": notes_df.limit(0)})
    assert_rows_equal(
        count_non_null_values(
            {name: warehouse.read(name) for name in ("kept", "changed", "bare")}
        ),
        [
            ("kept", "id", 1, "bigint", 2, 2),
            ("changed", "note", 1, "string", 2, 1),
            ("bare", "note", 1, "string", 0, 0),
        ],
    )
    assert (tmp_path / "a db" / "kept.versions").is_dir()


def test_publish_succeeds_when_table_files_exist_without_catalog_entry(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "numbers"))
    warehouse = Warehouse(spark, "forgetful", str(tmp_path))
    warehouse.publish({"numbers": spark.range(2)})
    assert warehouse.read("numbers").count() == 2


def test_failed_write_preserves_previous_table_in_both_sinks(spark, tmp_path):
    path = str(tmp_path / "n[1].csv")
    warehouse = Warehouse(spark, "safe", str(tmp_path / "db"))
    failing_df = spark.range(100).filter(assert_true(col("id") < 50).isNull())
    for write in (
        lambda df: write_csv(df, path),
        lambda df: warehouse.publish({"n": df}),
    ):
        write(spark.range(3))
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
    assert_rows_equal(
        create_csv_reader(spark).schema("id bigint").csv(escape_glob_path(path)),
        spark.range(3),
    )
    assert_rows_equal(warehouse.read("n"), spark.range(3))

    reopened = Warehouse(spark, "never_seen", str(tmp_path / "db"))
    assert reopened.attach() == reopened.attach() == ["n"]
    assert_rows_equal(spark.table("never_seen.n"), spark.range(3))


def test_attach_requires_warehouse_and_publish_warns_on_non_persistent_catalog(
    spark, tmp_path, caplog
):
    warehouse = Warehouse(spark, "fleeting", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="holds no warehouse"):
        warehouse.attach()
    warehouse.publish({})
    assert "must attach fleeting" in caplog.text


def test_commit_log_finds_latest_entry_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == (0, None)
    for version in range(1, 20):
        commit_log.write(version, {"n": version})
        assert (
            commit_log.latest()
            == CommitLog(spark, str(tmp_path)).latest()
            == (version, {"n": version})
        )


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "absent"))
    assert folder.names() == []
    folder.create_json("a.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("a.json", {})
    assert folder.read_json("a.json") == {"é": 1}


def test_temporary_folder_is_removed_on_error_without_affecting_others(spark):
    with temporary_folder(spark, "work") as active_dir:
        with pytest.raises(ZeroDivisionError), temporary_folder(
            spark, "work"
        ) as failed_dir:
            Folder(spark, failed_dir).create_json("a.json", {})
            raise ZeroDivisionError
        parent, _, name = active_dir.rpartition("/")
        assert Folder(spark, parent).has(name)
        assert not Folder(spark, parent).has(failed_dir.rpartition("/")[2])
