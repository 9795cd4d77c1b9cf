"""Helpers for reading file streams and starting checkpointed streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.incremental.store import TableStore
from starmart.runtime import temporary_settings
from starmart.sources.schemas import SOURCES

# State never expires, so store it on disk rather than the heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table's Parquet directory as a stream with its declared column types."""
    source = SOURCES[table]
    reader = spark.readStream.schema(source.stored_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return source.convert(reader.parquet(folder))


def start_append_stream(
    df: DataFrame,
    root: str,
    trigger_interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to the Parquet table read by :func:`read_appended_table`.

    The file sink's metadata log excludes files from failed attempts, giving exactly-once output.
    """
    writer = df.writeStream.format("parquet").option("path", f"{root}/rows")
    return _start_query(
        df.sparkSession, writer, root, trigger_interval, state_partitions
    )


def read_appended_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the table written by :func:`start_append_stream`."""
    return spark.read.schema(schema).parquet(f"{root}/rows")


def start_merge_stream(
    df: DataFrame,
    store: TableStore,
    compute_changes: Callable[[DataFrame], Mapping[str, DataFrame]],
    trigger_interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch's changes into a store. Replays after a restart are idempotent."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.apply(str(batch_id), lambda: compute_changes(batch)):
            # An upstream stateful operator commits its state only if the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()

    writer = df.writeStream.foreachBatch(merge_batch)
    return _start_query(
        df.sparkSession, writer, store.root, trigger_interval, state_partitions
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    root: str,
    trigger_interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config at startup, so the overrides can be temporary.
    with temporary_settings(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{root}/progress")
            .start()
        )
