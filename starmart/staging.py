"""Stage intermediate tables in shared storage for the duration of a multi-step job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import stage, temporary_settings
from starmart.sources.files import temporary_folder

# Upstream shuffle files are never read again once a table is written. Without this setting they
# would stay on executor disks until a later garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StagingArea:
    """A directory of intermediate Parquet tables.

    If an executor is lost, only its tasks in the current step need to be recomputed.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._numbers = itertools.count()

    def stage(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` and return a DataFrame backed by the staged files."""
        with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return stage(rows, f"{self.folder}/{next(self._numbers)}")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[StagingArea]:
    """Yield a staging area that is deleted on exit; ``materialize`` any results needed later."""
    with temporary_folder(spark, purpose) as folder:
        yield StagingArea(folder)
