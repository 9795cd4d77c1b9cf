"""Reversible, keyed pseudonymization of PII in a text corpus.

A pseudonym depends only on the key and the original value. Equal values therefore map to the same
pseudonym across documents, tasks and runs, with no lookup table and no shuffle.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.columns import make_arrow_udf, expand_struct
from starmart.llm.pii.feistel import FeistelPermutation
from starmart.llm.pii.formats import PII_FORMATS, KEY_ID_PREFIX, PiiFormat

PII_KINDS = frozenset(fmt.kind for fmt in PII_FORMATS)
MIN_KEY_BYTES = 16

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_RESULT_SCHEMA = "text string, pii array<struct<kind:string,start:int,end:int>>"
# Prefilter: every PII value contains a _TELLTALE match within _LEAD characters of its start.
_TELLTALE = re.compile(f"[0-9@]|{KEY_ID_PREFIX}")
_LEAD = 64


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add a ``pii`` column of ``(kind, start, end)`` spans.

    Payment cards, IBANs, US social security numbers, Brazilian and Spanish identity numbers, phone
    numbers, IP addresses, dates, email addresses and credentials are replaced with valid values of
    the same format. Lengths are preserved, so the spans (zero-based, end-exclusive character
    offsets) apply to both the input and the output. A credential's span includes its label. Numbers
    that fail checksum or range validation are left unchanged, as are passwords without a digit.
    When two matches overlap, the earlier one takes precedence.

    Null texts stay null and have no spans, texts are never truncated, and each input row produces
    one output row. This hides values from anyone without the key, but it is not anonymization: the
    frequency and context of each value remain visible.
    """
    return _rewrite_documents(docs, FeistelPermutation(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and kinds."""
    return _rewrite_documents(docs, FeistelPermutation(key, inverse=True), kinds)


class PiiRewriter:
    """Detects and replaces PII values that match the given formats."""

    def __init__(self, formats: Sequence[PiiFormat], permutation: FeistelPermutation):
        self._formats = formats
        self._permutation = permutation
        alternatives = "|".join(f"({fmt.pattern})" for fmt in formats)
        self._pattern = re.compile(f"(?<![A-Za-z0-9])(?:{alternatives})", re.ASCII)

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and the spans that were replaced."""
        parts, spans, last_end = [], [], 0
        for start in chain.from_iterable(_iter_candidate_starts(text)):
            if start < last_end or not (match := self._pattern.match(text, start)):
                continue
            matched_format = self._formats[match.lastindex - 1]
            if replacement := matched_format.replace(match[0], self._permutation):
                parts += [text[last_end:start], replacement]
                spans.append((matched_format.kind, *match.span()))
                last_end = match.end()
        return "".join([*parts, text[last_end:]]), spans

    def rewrite_all(self, texts: pa.Array) -> pa.StructArray:
        """Apply :meth:`rewrite` to a column, decoding only the texts that match the prefilter."""
        encoded = texts.cast(pa.binary())
        is_candidate = pc.match_substring_regex(encoded, _TELLTALE.pattern).fill_null(
            False
        )
        values = encoded.to_numpy(zero_copy_only=False)
        spans = [[] for _ in values]
        for row in np.flatnonzero(is_candidate):
            text, spans[row] = self.rewrite(
                values[row].decode(errors="surrogateescape")
            )
            values[row] = text.encode(errors="surrogateescape")
        rewritten = pa.array(values, pa.binary()).view(pa.string())
        return pa.StructArray.from_arrays(
            [rewritten, pa.array(spans, _SPANS_TYPE)], ["text", "pii"]
        )


def _iter_candidate_starts(text: str) -> Iterator[range]:
    """Yield ordered, disjoint ranges of candidate start offsets up to each prefilter match."""
    last_end = 0
    for match in _TELLTALE.finditer(text):
        yield range(max(last_end, match.start() - _LEAD), match.end())
        last_end = match.end()


def _rewrite_documents(
    docs: DataFrame, permutation: FeistelPermutation, kinds: Collection[str]
) -> DataFrame:
    if len(permutation.key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")
    if not kinds or not PII_KINDS.issuperset(kinds):
        raise ValueError(f"Choose kinds from {', '.join(sorted(PII_KINDS))}")
    rewriter = PiiRewriter(
        [fmt for fmt in PII_FORMATS if fmt.kind in kinds], permutation
    )
    return expand_struct(
        docs,
        make_arrow_udf(docs.sparkSession, rewriter.rewrite_all, _RESULT_SCHEMA)("text"),
    )
