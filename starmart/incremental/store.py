"""Parquet tables that are updated together atomically, exactly once per batch.

A batch writes only its own rows to new folders, then commits a single manifest listing each table's
folders. No changes are visible until the manifest exists, so a job can fail at any point and be
safely rerun. Nothing is overwritten or deleted.

Rows are hash-bucketed and sorted by key. A batch reads, writes and compacts only the buckets that
contain its keys.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starmart.operators.joins import join_lookup
from starmart.runtime import PARQUET_COMPRESSION_OPTIONS, run_concurrently
from starmart.sources.files import Folder, escape_glob_path
from starmart.sources.journal import CommitLog
from starmart.sources.literal import create_literal_df

logger = logging.getLogger(__name__)

MAX_FOLDERS_PER_BUCKET = 32
# The bucket count is fixed when a store is first written. Aim for about 1 GB per bucket.
BUCKETS_SETTING = "spark.starmart.store.buckets"
DEFAULT_BUCKETS = 8
# Batches are shuffled by bucket to avoid small files. The shuffle is skipped given at least this
# many rows per bucket and at most this many buckets: each task writes its own file per bucket.
BULK_ROWS_PER_BUCKET = 50_000
MAX_BULK_BUCKETS = 32

# Maps each bucket of a table to its folders, oldest first.
type Folders = dict[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and write mode. By default, a batch's rows are appended.

    With a ``key`` they are upserted, replacing all stored rows with the same non-null key. With
    ``snapshot`` they replace the whole table. ``found_by`` is an append-only table's lookup column.
    """

    schema: str
    key: str | None = None
    snapshot: bool = False
    found_by: str | None = None

    @property
    def bucket_column(self) -> str | None:
        """The column to bucket by, or None if the table is a single bucket."""
        return self.key or self.found_by


class TableStore:
    """A single-writer store for the tables under ``root``.

    A bucket is compacted into one folder before it exceeds ``max_folders``. Thresholds are
    staggered across buckets so that they aren't all compacted in the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, TableSpec],
        max_folders: int = MAX_FOLDERS_PER_BUCKET,
    ):
        self._spark = spark
        self.root = root
        self._tables = tables
        self._max_folders = max_folders
        self._manifests = CommitLog(spark, f"{root}/manifests")
        self._earlier_batches = Folder(spark, f"{root}/batches")

    def apply(
        self,
        batch_id: str,
        get_changes: Callable[[], Mapping[str, DataFrame]],
        sized_by: DataFrame | None = None,
    ) -> bool:
        """Commit the rows ``get_changes`` returns per table, unless the batch was already applied.

        ``sized_by`` is the batch's main input. If it is large, all writes skip the shuffle.
        """
        version, manifest = self._manifest()
        if self.has_batch(batch_id):
            logger.info("Batch %s is already in %s", batch_id, self.root)
            return False
        changes = get_changes()
        num_buckets = manifest["buckets"]
        is_bulk = (
            sized_by is not None
            and num_buckets <= MAX_BULK_BUCKETS
            and sized_by.count() >= num_buckets * BULK_ROWS_PER_BUCKET
        )

        def write_table(name: str) -> Folders:
            return self._added(name, changes[name], manifest, version + 1, is_bulk)

        updated_folders = run_concurrently(self._spark, write_table, changes)
        # A manifest records only its own batch id, so write a marker for the previous batch first.
        if version:
            with suppress(FileExistsError):
                self._earlier_batches.create(_get_marker_name(manifest["batch"]), b"")
        folders = manifest["folders"] | updated_folders
        self._manifests.write(
            version + 1, manifest | {"batch": batch_id, "folders": folders}
        )
        return True

    def is_empty(self) -> bool:
        """Return True if no batch has been applied yet."""
        return self._manifest()[0] == 0

    def has_batch(self, batch_id: str) -> bool:
        """Return True if the batch has been applied."""
        is_latest = self._manifest()[1]["batch"] == batch_id
        return is_latest or self._earlier_batches.has(_get_marker_name(batch_id))

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last committed batch, optionally filtered to ``keys``.

        ``keys`` holds distinct values of the table's bucket column. If it is small enough, Spark
        broadcasts it and filters the matching buckets without a shuffle.
        """
        return self._resolved(name, self._folders(name, keys), keys)

    def read_buckets(self, name: str, keys: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the keys hash to, including a null key's bucket."""
        return self._resolved(name, self._folders(name, keys))

    def _manifest(self) -> tuple[int, dict]:
        version, manifest = self._manifests.latest()
        if manifest is None:
            num_buckets = int(
                self._spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            return 0, {"batch": None, "buckets": num_buckets, "folders": {}}
        if "buckets" not in manifest:
            raise ValueError(
                f"{self.root} was stored without buckets; load it into a new folder"
            )
        return version, manifest

    def _folders(self, name: str, keys: DataFrame | None) -> Folders:
        _, manifest = self._manifest()
        folders = manifest["folders"].get(name, {})
        if keys is None or not folders:
            return folders
        key_buckets = (
            keys.select(self._bucket(name, manifest["buckets"])).distinct().collect()
        )
        return {
            bucket: folders[bucket] for (bucket,) in key_buckets if bucket in folders
        }

    def _bucket(self, name: str, num_buckets: int) -> Column:
        key = self._tables[name].bucket_column
        return (pmod(xxhash64(key), lit(num_buckets)) if key else lit(0)).cast("string")

    def _resolved(
        self, name: str, folders: Folders, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given buckets, dropping rows superseded by a later version (merge-on-read)."""
        table = self._tables[name]
        if not folders:
            return create_literal_df(self._spark, [], table.schema)
        reader = self._spark.read.schema(f"{table.schema}, _version bigint")
        paths = [
            [escape_glob_path(f"{self.root}/{d}") for d in dirs]
            for dirs in folders.values()
        ]
        df = reader.parquet(*(path for dirs in paths for path in dirs))
        if keys is not None:
            df = join_lookup(df, keys, table.bucket_column, "left_semi")
        if table.key and (deltas := [path for dirs in paths for path in dirs[1:]]):
            latest = (
                reader.parquet(*deltas)
                .groupBy(table.key)
                .agg(F.max("_version").alias("_last"))
            )
            df = join_lookup(df, latest, table.key).filter(
                "_last IS NULL OR _version = _last"
            )
        return df.select(StructType.fromDDL(table.schema).names)

    def _added(
        self, name: str, df: DataFrame, manifest: dict, version: int, is_bulk: bool
    ) -> Folders:
        """Write a batch's rows, compact where needed, and return the table's updated folders."""
        folders = (
            {}
            if self._tables[name].snapshot
            else dict(manifest["folders"].get(name, {}))
        )
        for bucket, added in self._write(
            name, df, manifest["buckets"], version, is_bulk
        ).items():
            folders[bucket] = [*folders.get(bucket, ()), *added]
        to_compact = {
            b: dirs for b, dirs in folders.items() if len(dirs) > self._limit(b)
        }
        if to_compact:
            folders |= self._write(
                name, self._resolved(name, to_compact), manifest["buckets"], version
            )
        return folders

    def _limit(self, bucket: str) -> int:
        return self._max_folders - int(bucket) % max(self._max_folders // 2, 1)

    def _write(
        self,
        name: str,
        df: DataFrame,
        num_buckets: int,
        version: int,
        is_bulk: bool = False,
    ) -> Folders:
        table = self._tables[name]
        df = df.to(StructType.fromDDL(table.schema)).withColumns(
            {
                "_version": lit(version).cast("bigint"),
                "_bucket": self._bucket(name, num_buckets),
            }
        )
        if column := table.bucket_column:
            if not is_bulk:
                # Unlike a plain repartition, rebalancing splits a skewed bucket across tasks.
                df = df.hint("rebalance", "_bucket")
            df = df.sortWithinPartitions("_bucket", column)
        folder = f"{name}/{version:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.options(**PARQUET_COMPRESSION_OPTIONS).partitionBy("_bucket")
        writer.parquet(f"{self.root}/{folder}")
        return {
            entry.removeprefix("_bucket="): [f"{folder}/{entry}"]
            for entry in Folder(self._spark, f"{self.root}/{folder}").names()
            if entry.startswith("_bucket=")
        }


def _get_marker_name(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()
