"""Directory listings, small JSON files and temporary folders on any Spark-supported file system."""

import json
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from starmart.runtime import new_scratch_path

# Hidden folder next to an output that holds backups of its previous versions.
BACKUP_SUFFIX = ".replaced"


class Folder:
    """A folder on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._system, self._location = _resolve_hadoop_path(spark, f"{self.path}/")

    @property
    def address(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same on every node."""
        return self._system.makeQualified(self._location).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._system.exists(self._location):
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_json(self, name: str) -> dict:
        """Read a record written by :meth:`create_json`."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, record: dict) -> None:
        """Write a record to a new JSON file using :meth:`create`."""
        self.create(name, json.dumps(record).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a hidden staging file and renaming it."""
        staging_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(staging_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str) -> JavaObject:
        return _resolve_hadoop_path(self._spark, f"{self.path}/{name}")[1]


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a uniquely named folder in shared storage and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the block succeeds.

    Existing output is moved to the ``BACKUP_SUFFIX`` folder in case a reader needs it restored.
    """
    filesystem, target = _resolve_hadoop_path(spark, Folder(spark, path).address)
    parent = target.getParent().toString()
    suffix = f"{time.time():.0f}-{uuid.uuid4().hex[:8]}"
    _, staging_path = _resolve_hadoop_path(spark, f"{parent}/.draft-{suffix}")
    _, backup_path = _resolve_hadoop_path(
        spark, f"{parent}/{BACKUP_SUFFIX}/{target.getName()}-{suffix}"
    )
    try:
        yield staging_path.toString()
        if target_existed := filesystem.exists(target):
            filesystem.mkdirs(backup_path.getParent())
            if not filesystem.rename(target, backup_path):
                raise OSError(f"Could not move {path} out of the way")
        if not filesystem.rename(staging_path, target):
            if target_existed:
                filesystem.rename(backup_path, target)
            raise OSError(f"Could not put the new {path} in place")
    finally:
        filesystem.delete(staging_path, True)


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a path like ``a[1]`` literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return Hadoop's ``FileSystem`` and ``Path`` objects, for which PySpark has no wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
