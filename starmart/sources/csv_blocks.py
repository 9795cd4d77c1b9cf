"""Vectorized parsing of records and fields from a block of CSV bytes.

A quote opens a quoted field only as the field's first byte; elsewhere in an unquoted field it is a
literal. Inside a quoted field, a doubled quote is an escaped quote and a lone one closes the field.
A record ends at an unquoted LF or CRLF, and line endings may be mixed.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]|"")*)"(.*)$'


class CsvBlock:
    """A block of complete CSV lines, the first of which may begin inside a quoted field."""

    def __init__(self, lines: bytes, starts_quoted: bool = False):
        self._data = data = np.frombuffer(lines, np.uint8)
        quotes = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        # An even-length run of quotes leaves the quote state unchanged. An odd-length run closes
        # an open quoted field, or else opens one if it is at the start of a field. So an odd run
        # toggles the state at a possible field start and resets it to unquoted anywhere else.
        self._runs = runs = quotes[run_starts][
            np.diff(run_starts, append=len(quotes)) % 2 == 1
        ]
        is_toggle = (runs == 0) | (data[runs - 1] == _COMMA) | (data[runs - 1] == _LF)
        toggles = np.cumsum(is_toggle) + starts_quoted
        toggles_since_reset = toggles - np.maximum.accumulate(
            np.where(is_toggle, 0, toggles)
        )
        self._quoted = np.append(starts_quoted, toggles_since_reset % 2 == 1)

    @property
    def ends_quoted(self) -> bool:
        """Whether the block's last line break is inside a quoted field."""
        return bool(self._quoted[-1])

    @cached_property
    def record_ends(self) -> np.ndarray:
        """The byte offset after each record terminator."""
        return self._unquoted(_LF) + 1

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and stop offsets of each record, excluding line endings and blank lines."""
        starts = np.append(0, self.record_ends)[:-1]
        stops = self.record_ends - 1
        stops = stops - ((stops > starts) & (self._data[stops - 1] == _CR))
        return starts[stops > starts], stops[stops > starts]

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of fields in each record."""
        return self._commas.searchsorted(self.spans[1]) - self._first_commas + 1

    def field(self, index: int, mask: np.ndarray) -> pa.Array:
        """Return each record's field at ``index``, unquoted, or null where ``mask`` is false."""
        comma_indices = self._first_commas + index
        starts = (
            self._commas.take(comma_indices - 1, mode="clip") + 1
            if index
            else self.spans[0]
        )
        stops = np.minimum(self._commas.take(comma_indices, mode="clip"), self.spans[1])
        values = self._slices(starts, stops, mask)
        is_quoted = mask & (self._data.take(starts, mode="clip") == _QUOTE)
        if is_quoted.any():
            quoted = values.filter(is_quoted)
            inner, suffix = (
                pc.replace_substring_regex(quoted, _QUOTED_FIELD_PATTERN, f"\\{n}")
                for n in "12"
            )
            unquoted = pc.binary_join_element_wise(
                pc.replace_substring(inner, '""', '"'), suffix, b""
            )
            values = pc.replace_with_mask(values, pa.array(is_quoted), unquoted)
        return values.view(pa.string())

    def as_written(self, mask: np.ndarray) -> pa.Array:
        """Return the raw text of each record, or null where ``mask`` is false."""
        return self._slices(*self.spans, mask).view(pa.string())

    @cached_property
    def _commas(self) -> np.ndarray:
        return np.append(self._unquoted(_COMMA), len(self._data))

    @cached_property
    def _first_commas(self) -> np.ndarray:
        return self._commas.searchsorted(self.spans[0])

    def _unquoted(self, byte: int) -> np.ndarray:
        offsets = np.flatnonzero(self._data == byte)
        return offsets[~self._quoted[self._runs.searchsorted(offsets)]]

    def _slices(
        self, starts: np.ndarray, stops: np.ndarray, mask: np.ndarray
    ) -> pa.Array:
        """Extract byte ranges by splitting at each start and stop and taking alternate segments."""
        offsets = np.append(0, np.column_stack([starts, stops])[mask]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return segments.take(pa.array(2 * np.cumsum(mask) - 1, mask=~mask))
