"""A commit log stored as consecutively numbered JSON files. The highest version is current."""

from bisect import bisect_left

from pyspark.sql import SparkSession

from starmart.sources.files import Folder


class CommitLog:
    """An append-only log of immutable records. Writing the next version commits it."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen = 0

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its record, or ``(0, None)`` if the log is empty.

        Uses exponential search from the last seen version to avoid listing the folder.
        """
        version, step = self._seen, 1
        while not self._is_free(version + step):
            version, step = version + step, 2 * step
        version += bisect_left(
            range(version + 1, version + step), True, key=self._is_free
        )
        self._seen = version
        return version, (
            self._folder.read_json(_format_commit_filename(version))
            if version
            else None
        )

    def write(self, version: int, record: dict) -> None:
        """Commit a record as the next version. Fails if another job already wrote that version."""
        self._folder.create_json(_format_commit_filename(version), record)

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(_format_commit_filename(version))


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"
