"""ZIP-packaged web archives: WARC members stored without ZIP compression, plus CDXJ indexes."""

from starmart.llm.warc.reader import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from starmart.llm.warc.writer import write_packages

__all__ = [
    "find_packages",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_packages",
]
