"""Utilities for running the library's Python functions on Arrow batches in Spark tasks."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.runtime import get_shared_dir
from starmart.sources.files import Folder

# Spark defaults to 64 MB per batch, and several copies of each batch are held off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_prepared_contexts = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to all executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _prepare_lock:
        # If the library was imported from an archive, --py-files has already distributed it.
        if sc in _prepared_contexts or not package_dir.is_dir():
            return
        shared_dir = Folder(spark, get_shared_dir(spark))
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        shared_dir.create(archive_name, _zip_package(package_dir))
        sc.addPyFile(f"{shared_dir.address}/{archive_name}")
        _prepared_contexts.add(sc)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column names to arrays or lists."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(columns, arrow_schema).to_batches()
        # Python workers are reused between tasks, so release buffers before going idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, spark_schema)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
