"""A lossless, parallel reader for external CSV tables that behaves the same at any input size.

Spark's built-in reader can't split a file with quoted line breaks, and assumes one line ending for
a whole table. This reader divides a file into byte-range splits. Whether a split begins inside a
quoted field depends on all preceding bytes, so tasks first scan each split under both quote states.
Chaining the summaries, two small rows per split, gives the exact record where each parsing task
must start.
"""

import codecs
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.csv_blocks import CsvBlock
from starmart.sources.files import Folder
from starmart.sources.ranges import open_chunk_stream, resolve_arrow_path
from starmart.sources.schemas import FILE_ROW
from starmart.workers import map_batches

FAULT_COLUMN = "fault"
MIN_RANGE_BYTES = 4 << 20
MAX_RANGE_BYTES = 128 << 20

_BLOCK_BYTES, _READ_BYTES = 2 << 20, 1 << 18
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst")
_FAULT_SCHEMA = (
    "file string, byte_offset bigint, expected_fields int, found_fields int, "
    "first_field string, raw_record string"
)


class _FileSplit(NamedTuple):
    """The lines of a file that start within the byte range ``[start, stop)``."""

    system: fs.FileSystem
    path: str
    first_row: int
    start: int
    stop: float


class CsvTable:
    """A UTF-8 CSV file with a header, or a folder of such part files ordered by file name.

    ``header`` holds the raw column names. Paths are treated as literals, never as glob patterns. A
    compressed file is read by a single task. Unterminated quotes and mismatched part file headers
    raise errors.
    """

    def __init__(self, spark: SparkSession, path: str, range_bytes: int | None = None):
        self._spark, self.path = spark, path
        filesystem, arrow_path = resolve_arrow_path(Folder(spark, path).address)
        sizes = _get_file_sizes(filesystem, arrow_path)
        self._sizes = list(sizes.values())
        self._files = [
            _FileSplit(filesystem, file_path, i * (2**62 // len(sizes)), 0, math.inf)
            for i, file_path in enumerate(sizes)
        ]
        bytes_per_core = sum(self._sizes) // spark.sparkContext.defaultParallelism
        self._range_bytes = range_bytes or min(
            max(bytes_per_core, MIN_RANGE_BYTES), MAX_RANGE_BYTES
        )
        self.header = next(
            filter(None, (_read_header(file)[0] for file in self._files)), []
        )

    @property
    def columns(self) -> list[str]:
        """The header names, with the column index appended to empty or duplicate names."""
        lowercase_names = [name.lower() for name in self.header]
        return [
            (
                name
                if name and lowercase_names.count(name.lower()) == 1
                else f"{name or '_c'}{i}"
            )
            for i, name in enumerate(self.header)
        ]

    def records(self) -> DataFrame:
        """Read all records as string columns. A record with the wrong field count fails the job."""
        return self.scan(self.columns).drop(FILE_ROW).toDF(*self.columns)

    def head(self, limit: int) -> DataFrame:
        """Return the first ``limit`` :meth:`records`, reading only the start of the table."""
        parse = partial(
            _parse_split, self.header, range(len(self.header)), False, block_bytes=0
        )

        def read_head(files: list[_FileSplit]) -> Iterable[dict]:
            return itertools.islice(
                itertools.chain.from_iterable(map(parse, files)), limit
            )

        df = self._in_tasks(
            [[self._files]], read_head, self._schema(len(self.header), False)
        )
        return df.drop(FILE_ROW).toDF(*self.columns)

    def scan(self, columns: Sequence[str], keep_malformed: bool = False) -> DataFrame:
        """Return ``file_row`` followed by the given columns as ``_0``, ``_1`` and so on.

        ``file_row`` increases monotonically in file order but is not consecutive.

        With ``keep_malformed``, a record whose field count differs from the header's does not fail
        the job. Its columns are null and the ``fault`` struct, otherwise null, describes the error.
        """
        places = [self.columns.index(name) for name in columns]
        parse = partial(_parse_split, self.header, places, keep_malformed)
        return self._in_tasks(
            self._plan(), parse, self._schema(len(places), keep_malformed)
        )

    def _plan(self) -> list[list[_FileSplit]]:
        """Assign record-aligned splits to tasks. Small files are packed into shared tasks."""
        split_bytes = self._range_bytes
        packed_bytes = 0
        bins = {}
        splits_by_file = []
        for file, size in zip(self._files, self._sizes, strict=True):
            if size <= split_bytes or file.path.endswith(_COMPRESSED_SUFFIXES):
                bins.setdefault(packed_bytes // split_bytes, []).append(file)
                packed_bytes += size
            else:
                starts = range(0, size, split_bytes)
                splits_by_file.append(
                    [
                        file._replace(start=start, stop=start + split_bytes)
                        for start in starts
                    ]
                )
        if not splits_by_file:
            return list(bins.values())
        summaries_df = self._in_tasks(
            [[split] for splits in splits_by_file for split in splits],
            _scan_split_boundaries,
            "first_row long, start long, starts_quoted boolean, record long, ends_quoted boolean",
        )
        summaries = {row[:3]: row[3:] for row in summaries_df.collect()}
        return [
            *bins.values(),
            *(
                [split]
                for splits in splits_by_file
                for split in _align_splits(splits, summaries)
            ),
        ]

    def _in_tasks[T](
        self, tasks: list[list[T]], func: Callable[[T], Iterable[dict]], schema: str
    ) -> DataFrame:
        def run_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                for item in tasks[task_id]:
                    yield from func(item)

        task_ids = self._spark.range(len(tasks), numPartitions=len(tasks) or 1)
        return map_batches(task_ids, run_tasks, schema)

    @staticmethod
    def _schema(num_columns: int, with_fault: bool) -> str:
        fault_ddl = [f"{FAULT_COLUMN} struct<{_FAULT_SCHEMA}>"] if with_fault else []
        return ", ".join(
            [
                f"{FILE_ROW} bigint",
                *(f"_{i} string" for i in range(num_columns)),
                *fault_ddl,
            ]
        )


def _get_file_sizes(filesystem: fs.FileSystem, path: str) -> dict[str, int]:
    file_info = filesystem.get_file_info(path)
    if file_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    if file_info.is_file:
        return {path: file_info.size}
    entries = filesystem.get_file_info(fs.FileSelector(path))
    return {
        entry.path: entry.size
        for entry in sorted(entries, key=lambda part: part.path)
        if entry.is_file and not entry.base_name.startswith((".", "_"))
    }


def _read_line_blocks(
    part: _FileSplit, block_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a split as blocks of complete lines with their byte offsets, stripping any BOM."""
    is_compressed = part.path.endswith(_COMPRESSED_SUFFIXES)
    opener = (
        part.system.open_input_stream if is_compressed else part.system.open_input_file
    )
    with opener(part.path) as file:
        skip = file.read if is_compressed else file.seek
        skip(max(part.start - 1, 0))
        stream = open_chunk_stream(
            iter(partial(file.read, max(block_bytes, _READ_BYTES)), b"")
        )
        offset = part.start and part.start - 1 + len(stream.readline())
        while offset < part.stop:
            if not (
                lines := stream.read(min(block_bytes, part.stop - offset - 1))
                + stream.readline()
            ):
                return
            bom_len = (
                len(codecs.BOM_UTF8)
                if offset == 0 and lines.startswith(codecs.BOM_UTF8)
                else 0
            )
            yield offset + bom_len, lines[bom_len:] + (
                b"" if lines.endswith(b"\n") else b"\n"
            )
            offset += len(lines)


def _read_record_blocks(
    part: _FileSplit, block_bytes: int
) -> Iterator[tuple[int, CsvBlock]]:
    """Yield record-aligned blocks from a record-aligned split, buffering incomplete records."""
    pending = []
    for offset, lines in _read_line_blocks(part, block_bytes):
        block = CsvBlock(lines, starts_quoted=bool(pending))
        if not len(block.record_ends):
            pending.append(lines)
            continue
        yield offset - sum(map(len, pending)), (
            CsvBlock(b"".join([*pending, lines])) if pending else block
        )
        pending = [lines[block.record_ends[-1] :]] if block.ends_quoted else []
    if pending:
        raise ValueError(f"{part.path} has a quote that never closes")


def _read_header(file: _FileSplit) -> tuple[list[str], int]:
    """Return the fields of a file's first record and the byte offset after it."""
    for offset, block in _read_record_blocks(file, 0):
        if len(block.widths):
            fields = [block.field(i, np.ones(1, bool)) for i in range(block.widths[0])]
            return [field[0].as_py() for field in fields], offset + int(
                block.record_ends[0]
            )
    return [], 0


def _scan_split_boundaries(part: _FileSplit) -> Iterator[dict]:
    """Yield the split's first record offset and final quote state for each initial quote state."""
    record_offsets, quote_states = [None, None], [False, True]
    for offset, lines in _read_line_blocks(part, _BLOCK_BYTES):
        blocks = {state: CsvBlock(lines, state) for state in set(quote_states)}
        for i, state in enumerate(quote_states):
            if record_offsets[i] is None and not state:
                record_offsets[i] = offset
            elif record_offsets[i] is None and len(blocks[state].record_ends):
                record_offsets[i] = offset + int(blocks[state].record_ends[0])
        quote_states = [blocks[state].ends_quoted for state in quote_states]
    yield {
        "first_row": [part.first_row] * 2,
        "start": [part.start] * 2,
        "starts_quoted": [False, True],
        "record": record_offsets,
        "ends_quoted": quote_states,
    }


def _align_splits(splits: list[_FileSplit], summaries: dict) -> list[_FileSplit]:
    """Align a file's splits to record boundaries, dropping any that fall inside a single record."""
    starts, is_quoted = {0}, False
    for split in splits:
        record_offset, is_quoted = summaries[split.first_row, split.start, is_quoted]
        starts.add(record_offset or 0)
    if is_quoted:
        raise ValueError(f"{splits[0].path} has a quote that never closes")
    bounds = itertools.pairwise([*sorted(starts), math.inf])
    return [splits[0]._replace(start=start, stop=stop) for start, stop in bounds]


def _parse_split(
    header: list[str],
    places: Sequence[int],
    keep_malformed: bool,
    part: _FileSplit,
    block_bytes: int = _BLOCK_BYTES,
) -> Iterator[dict]:
    file_header, data_start = _read_header(part._replace(start=0, stop=math.inf))
    if file_header and file_header != header:
        raise ValueError(
            f"{part.path} has the header {file_header} instead of {header}"
        )
    for block_offset, block in _read_record_blocks(
        part._replace(start=max(part.start, data_start)), block_bytes
    ):
        offsets, is_valid = block_offset + block.spans[0], block.widths == len(header)
        columns = {
            f"_{i}": block.field(field_index, is_valid)
            for i, field_index in enumerate(places)
        }
        if keep_malformed:
            columns[FAULT_COLUMN] = _build_fault_array(
                block, part.path, offsets, len(header)
            )
        elif not is_valid.all():
            offset = offsets[~is_valid][0]
            field_count = block.widths[~is_valid][0]
            location = f"The record at byte {offset} of {part.path}"
            raise ValueError(
                f"{location} has {field_count} fields instead of {len(header)}"
            )
        if len(offsets):
            yield {FILE_ROW: part.first_row + offsets} | columns


def _build_fault_array(
    block: CsvBlock, path: str, offsets: np.ndarray, expected_fields: int
) -> pa.StructArray:
    is_malformed = block.widths != expected_fields
    fields = {
        "file": pa.repeat(path, len(offsets)),
        "byte_offset": offsets,
        "expected_fields": np.full(len(offsets), expected_fields, np.int32),
        "found_fields": block.widths.astype(np.int32),
        "first_field": block.field(0, is_malformed),
        "raw_record": block.as_written(is_malformed),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), fields, mask=pa.array(~is_malformed)
    )
