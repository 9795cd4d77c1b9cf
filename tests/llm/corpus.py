"""Synthetic text and small DataFrames for the corpus tests."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.sources.literal import create_literal_df
from tests.support import sample_dir

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "_key_hash",
        "digest",
        "node",
        "component",
        "bucket",
        "block",
        "position",
    ),
    *("start", "bytes", "chunk", "stratum", "uniform", "copy", "added", "count", "a.b"),
)


def make_words(count: int, seed: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnoé", k=6)) for _ in range(count)]


def make_text(count: int, seed: int) -> str:
    """Generate a single line of ``count`` random words."""
    return " ".join(make_words(count, seed))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that conflict with internal ones."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column, using its name as a literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    """Assert that collected rows retain the values set by :func:`with_conflicting_columns`."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a small sample table without Spark."""
    table = pq.read_table(f"{sample_dir('sf0.01')}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def find_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[Hashable]:
    """Return the minimum non-null ID in each row's connected component. Edges use row indices."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
