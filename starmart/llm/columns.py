"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    lpad,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)

from starmart.llm.arrays import byte_lengths, list_lengths, slice_by_size
from starmart.operators.joins import join_lookup
from starmart.workers import prepare_workers


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the given columns."""
    hashes = [lpad(F.hex(xxhash64(lit(salt), *columns)), 16, "0") for salt in (0, 1)]
    return unhex(concat(*hashes))


def content_digest(content: Column | str) -> Column:
    """Return the SHA-256 digest of a string or binary value, truncated to 128 bits."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key() -> Column:
    """Hash id and text into a key that identifies a document even if ids are null or duplicated."""
    return fingerprint("doc_id", "text").alias("key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element wherever an array lambda references it.
    """
    return transform(array(value), lambda x: body(x))[0]


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with the extra ``columns``."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct into columns, adding or replacing those in ``updates``."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def join_on_document_key(df: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``df`` to a results table with at most one row per :func:`document_key`.

    Results grow with the corpus, so they are never broadcast: a sort-merge join works at any scale.
    """
    return join_lookup(df, results.hint("merge"), "key", how)


def with_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join its results."""
    return join_on_document_key(pack_rows(docs, document_key()), results, "left")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    packed = pack_rows(df, struct.alias("added"))
    return unpack_rows(
        packed, {c: packed["added"][c] for c in packed.select("added.*").columns}
    )


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on bounded slices, sized by the first column."""
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        get_lengths = (
            list_lengths if pa.types.is_list(columns[0].type) else byte_lengths
        )
        slices = slice_by_size(get_lengths(columns[0]))
        return pa.concat_arrays(
            [kernel(*(column[s] for column in columns)) for s in slices]
        )

    return arrow_udf(apply, data_type)
