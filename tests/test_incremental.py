"""Test that incremental loads match a full rebuild regardless of batching, replays and failures."""

from itertools import groupby

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart import Marketplace
from starmart.incremental.dimensions import CustomerDimension, GeolocationDimension
from starmart.incremental.facts import OrderLineFact
from starmart.incremental.star import IncrementalStar
from starmart.incremental.store import DEFAULT_BUCKETS, TableSpec, TableStore
from starmart.sources.literal import create_literal_df
from starmart.sources.schemas import EXPORTS
from starmart.star.facts import fact_order_item
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    split_into_random_batches,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def market(spark, odd_dir):
    return Marketplace.from_parquet(spark, odd_dir)


def get_sorted_updates(market) -> list:
    distinct_updates = {
        row for row in market.typed("order_updates").collect() if row.order_id
    }
    return sorted(
        distinct_updates, key=lambda row: (row.order_id, row.updated_at, row.update_id)
    )


@pytest.mark.parametrize("max_folders", [2, 10])
def test_append_upsert_and_snapshot_write_modes(spark, tmp_path, max_folders):
    tables = {
        "log": TableSpec(KEY_VALUE_SCHEMA),
        "keyed": TableSpec(KEY_VALUE_SCHEMA, key="key"),
        "last": TableSpec(KEY_VALUE_SCHEMA, snapshot=True),
    }
    store = TableStore(spark, str(tmp_path), tables, max_folders)
    assert store.read("keyed").collect() == []
    batches = [
        [("a", 1), ("a", 1), ("b", 1), (None, 1)],
        [("a", 2)],
        [],
        [("a", 3), (None, 3)] * 2,
    ]
    for batch_id, batch in enumerate(batches):
        changes = dict.fromkeys(
            tables, create_literal_df(spark, batch, KEY_VALUE_SCHEMA)
        )
        assert store.apply(str(batch_id), changes.copy)
        assert not store.apply("0", changes.copy)
    assert_rows_equal(store.read("log"), [row for batch in batches for row in batch])
    assert_rows_equal(store.read("keyed"), [("b", 1), (None, 1), *batches[-1]])
    assert_rows_equal(store.read("last"), batches[-1])
    keys_df = create_literal_df(spark, [("a",), (None,)], "key string")
    assert_rows_equal(store.read("keyed", keys=keys_df), [("a", 3)] * 2)


def test_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    store = TableStore(
        spark,
        str(tmp_path),
        {"t": TableSpec(KEY_VALUE_SCHEMA, key="key")},
        max_folders=2,
    )
    rows = [(f"k{i}", 0) for i in range(200)]
    store.apply("all", lambda: {"t": create_literal_df(spark, rows, KEY_VALUE_SCHEMA)})
    files_before = set(store.read("t").inputFiles())
    bucket_files = set(
        store.read("t", create_literal_df(spark, [("k0",)], "key string")).inputFiles()
    )
    assert (len(files_before), len(bucket_files)) == (DEFAULT_BUCKETS, 1)

    for value in (1, 2):
        store.apply(
            str(value),
            {"t": create_literal_df(spark, [("k0", value)], KEY_VALUE_SCHEMA)}.copy,
        )
    files_after = set(store.read("t").inputFiles())
    assert (len(files_after), files_before - files_after) == (
        DEFAULT_BUCKETS,
        bucket_files,
    )
    assert_rows_equal(store.read("t"), [("k0", 2), *rows[1:]])
    assert [store.has_batch(batch_id) for batch_id in ("all", "1", "2", "3")] == [
        True
    ] * 3 + [False]


def test_failed_batch_preserves_last_committed_version(spark, tmp_path):
    store = TableStore(
        spark,
        str(tmp_path),
        {"a": TableSpec(KEY_VALUE_SCHEMA), "b": TableSpec(KEY_VALUE_SCHEMA)},
    )
    valid_df = create_literal_df(spark, [("k", 1)], KEY_VALUE_SCHEMA)
    failing_df = spark.range(1).selectExpr(
        "'k' AS key", "cast(1 div id AS int) AS value"
    )
    store.apply("1", lambda: {"a": valid_df, "b": valid_df})
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.apply("2", lambda: {"a": valid_df, "b": failing_df})
    assert store.read("a").count() == store.read("b").count() == 1
    assert store.apply("2", lambda: {"a": valid_df, "b": valid_df})
    assert store.read("a").count() == store.read("b").count() == 2


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), {"a": TableSpec(KEY_VALUE_SCHEMA)})

    def build_changes_after_concurrent_commit():
        store.apply(
            "fast",
            lambda: {"a": create_literal_df(spark, [("fast", 1)], KEY_VALUE_SCHEMA)},
        )
        return {"a": create_literal_df(spark, [("slow", 1)], KEY_VALUE_SCHEMA)}

    with pytest.raises(FileExistsError):
        store.apply("slow", build_changes_after_concurrent_commit)
    assert_rows_equal(store.read("a"), [("fast", 1)])


def test_customer_dimension_keeps_first_record_across_batches(
    spark, market, odd_dir, tmp_path
):
    customers = market.typed("raw_customers")
    for batch_id, (first_row, last_row) in enumerate(
        [(0, 90), (91, 400), (401, 9_999), (91, 400)]
    ):
        batch = customers.filter(col("file_row").between(first_row, last_row))
        CustomerDimension(spark, str(tmp_path)).merge(str(batch_id), batch)
    result = CustomerDimension(spark, str(tmp_path)).read()
    assert_rows_equal(result, run_sql_definition("dim_customer", odd_dir))


def test_geolocation_merge_is_order_independent_and_idempotent(
    spark, market, odd_dir, tmp_path
):
    batches = split_into_random_batches(market.points, 3)
    applied = [
        GeolocationDimension(spark, str(tmp_path)).merge(
            str(batch_id), batches[batch_id]
        )
        for batch_id in (2, 0, 1, 0)
    ]
    assert applied == [True, True, True, False]
    result = GeolocationDimension(spark, str(tmp_path)).read()
    assert_rows_equal(
        result.drop("point_count"), run_sql_definition("dim_geolocation", odd_dir)
    )
    total_points = result.agg(F.sum("point_count")).first()[0]
    assert total_points == len(run_sql_definition("address_points", odd_dir))


def test_order_line_fact_matches_full_rebuild_after_each_batch(spark, market, tmp_path):
    fact = OrderLineFact(spark, str(tmp_path))
    sources = (market.lines, market.order_rows, market.payments)
    ingested = [df.limit(0) for df in sources]
    for batch_id, batch in enumerate(
        zip(*[split_into_random_batches(df, 3) for df in sources])
    ):
        assert fact.merge(str(batch_id), *batch)
        assert not fact.merge(str(batch_id), *batch)
        ingested = [old.union(new) for old, new in zip(ingested, batch, strict=True)]
        assert_rows_equal(fact.read(), fact_order_item(*ingested))


def test_incremental_star_schema_matches_full_rebuild(spark, market, tmp_path):
    def split_export(name: str) -> list:
        df = market.stored(name)
        if not EXPORTS[name].ordered:
            return split_into_random_batches(df, 2)
        split_row = 2 if name == "category_translation" else 100
        return [
            df.filter(col("file_row") < split_row),
            df.filter(col("file_row") >= split_row),
        ]

    star = IncrementalStar(spark, str(tmp_path))
    batches_by_export = {name: split_export(name) for name in EXPORTS}
    lexicon = {"sentiment_lexicon": market.stored("sentiment_lexicon")}
    for batch_id in (0, 1, 0):
        batch = {name: batches[batch_id] for name, batches in batches_by_export.items()}
        star.merge(str(batch_id), Marketplace.from_tables(batch | lexicon))
    for name, rebuilt_df in market.star().items():
        assert_rows_equal(star.read(name), rebuilt_df)
