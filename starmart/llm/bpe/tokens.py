"""Encode and decode DataFrames of documents. Rows are processed independently, without a shuffle.

The vocabulary is broadcast; its size matches the vocabulary file, regardless of corpus size.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.bpe.vocabulary import Vocabulary
from starmart.llm.columns import make_arrow_udf, expand_struct

_TOKENS_SCHEMA = "token_ids array<int>, token_offsets array<int>"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, each token's starting byte in the UTF-8 text.

    The offsets map any token range back to its bytes. There are no special tokens. Null or empty
    texts yield no tokens, and long texts are never truncated. Each input row, including duplicates,
    produces one output row. If two pairs have equal rank, the left one is merged first.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> pa.Array:
        tokens = vocab_bc.value.encode(texts)
        return pa.StructArray.from_arrays(tokens, ["token_ids", "token_offsets"])

    return expand_struct(
        docs, make_arrow_udf(docs.sparkSession, kernel, _TOKENS_SCHEMA)("text")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes and add them as ``decoded``.

    The column is binary because a token range may end mid-character. Null lists, null ids and
    out-of-vocabulary ids all decode to empty bytes.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: vocab_bc.value.decode(ids), "binary"
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, to validate a vocabulary against a corpus."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> pa.Array:
        ids, _ = vocab_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocab_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    udf = make_arrow_udf(
        docs.sparkSession, kernel, "token_ids array<int>, decoded binary"
    )
    return expand_struct(docs, udf("text"))
