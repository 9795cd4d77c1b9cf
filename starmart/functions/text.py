"""Tokenization, blank checks and text normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def has_letter(text: Column) -> Column:
    """Check whether the text contains at least one Unicode letter."""
    return text.rlike(r"\p{L}")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only Unicode whitespace; null if the text is null."""
    return ~text.rlike(r"(?U)\S")


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents, and collapse and trim whitespace.

    Spark has no Unicode normalization, so that step runs in an Arrow UDF. Apply this to distinct
    values rather than to every row.
    """

    @arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    unaccented = regexp_replace(normalize_nfd(lower(text)), r"\p{M}+", "")
    return trim(regexp_replace(unaccented, r"(?U)\s+", " "))
