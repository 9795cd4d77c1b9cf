"""Tests for shuffle behavior and file output when TableStore writes a batch."""

import pytest

from starmart.incremental.store import (
    BUCKETS_SETTING,
    BULK_ROWS_PER_BUCKET,
    TableSpec,
    TableStore,
)
from tests.support import assert_rows_equal, get_parquet_codecs, measure_shuffle_bytes


@pytest.mark.parametrize(
    ("size", "is_shuffled"), [(100, True), (2 * BULK_ROWS_PER_BUCKET, False)]
)
def test_only_small_batches_are_shuffled_on_write(
    spark, configure, tmp_path, size, is_shuffled
):
    configure({BUCKETS_SETTING: "2"})
    store = TableStore(spark, str(tmp_path), {"t": TableSpec("id bigint", key="id")})
    df = spark.range(size, numPartitions=2)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: store.apply("1", {"t": df}.copy, sized_by=df)
    )
    assert (shuffle_bytes > measure_shuffle_bytes(spark, df.count)) == is_shuffled
    store.apply("2", {"t": spark.range(10)}.copy)
    assert_rows_equal(store.read("t"), df)
    assert_rows_equal(store.read("t", keys=spark.range(9, 11)), [(9,), (10,)])
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}
