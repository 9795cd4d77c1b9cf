r"""Regex-free pre-tokenization: split texts into the pieces that BPE merges.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is mapped to a symbol based on its class and two code points of lookahead. A small
finite automaton over those symbols marks where pieces start. It is not run sequentially: each
symbol is a state transition function, and function composition is associative, so a parallel prefix
scan computes the state before every symbol in a logarithmic number of array operations (Ladner and
Fischer, "Parallel Prefix Computation", 1980).
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SURROGATES = range(0xD800, 0xE000)


class Symbol(IntEnum):
    """The automaton's input symbol for a code point."""

    LETTER = 0
    NUMBER = 1
    MARK = 2
    BLANK = 3  # whitespace before more whitespace, or at the end of a text
    LAST_SPACE = 4  # U+0020 before non-whitespace
    LAST_BLANK = 5  # any other whitespace before non-whitespace
    SHORT_APOSTROPHE = 6  # before a one-letter contraction
    LONG_APOSTROPHE = 7  # before a two-letter contraction


class State(IntEnum):
    """The automaton's state, which determines the symbols that can extend the current piece."""

    CLOSED = 0
    LEADING_SPACE = 1
    LETTERS = 2
    NUMBERS = 3
    MARKS = 4
    BLANKS = 5
    ONE_MORE = 6
    TWO_MORE = 7


_START_STATE_BY_SYMBOL = {
    Symbol.LETTER: State.LETTERS,
    Symbol.NUMBER: State.NUMBERS,
    Symbol.MARK: State.MARKS,
    Symbol.BLANK: State.BLANKS,
    Symbol.LAST_SPACE: State.LEADING_SPACE,
    Symbol.LAST_BLANK: State.CLOSED,
    Symbol.SHORT_APOSTROPHE: State.ONE_MORE,
    Symbol.LONG_APOSTROPHE: State.TWO_MORE,
}


def transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if state in (State.ONE_MORE, State.TWO_MORE):
        return State.CLOSED if state == State.ONE_MORE else State.ONE_MORE, False
    is_apostrophe = symbol in (Symbol.SHORT_APOSTROPHE, Symbol.LONG_APOSTROPHE)
    if is_apostrophe and state in (State.LEADING_SPACE, State.MARKS):
        return State.MARKS, False
    next_state = _START_STATE_BY_SYMBOL[symbol]
    continues_piece = (
        state == State.LEADING_SPACE or state == next_state != State.CLOSED
    )
    return next_state, not continues_piece


class Automaton:
    """Lookup tables for :func:`transition` over the few hundred composed transition functions."""

    def __init__(self):
        transitions = [
            tuple(transition(state, symbol)[0] for state in State) for symbol in Symbol
        ]
        functions = [*transitions, tuple(State.CLOSED for _ in State)]
        self.restart = len(transitions)
        generators = list(functions)
        for first in functions:
            composed = {_compose(first, second) for second in generators}
            functions.extend(sorted(composed.difference(functions)))
        ids = {function: i for i, function in enumerate(functions)}
        products = [
            [ids[_compose(first, second)] for second in functions]
            for first in functions
        ]
        starts = [
            [transition(state, symbol)[1] for symbol in Symbol] for state in State
        ]
        self._composed = np.array(products, np.uint16)
        self._starts = np.array(
            [starts[function[State.CLOSED]] for function in functions]
        )

    def piece_starts(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the symbols that start a piece."""
        prev_symbols = np.roll(symbols, 1).astype(np.uint16)
        prev_symbols[text_starts] = self.restart
        return _entries(self._starts, self._prefixes(prev_symbols), symbols)

    def _prefixes(self, functions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of the functions under composition."""
        if len(functions) < 2:
            return functions
        pair_prefixes = self._prefixes(
            _entries(self._composed, functions[:-1:2], functions[1::2])
        )
        prefixes = functions.copy()
        evens = functions[2::2]
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = _entries(self._composed, pair_prefixes[: len(evens)], evens)
        return prefixes


def find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pieces in a buffer of concatenated UTF-8 texts."""
    if not len(data):
        return np.zeros(1, np.int64)
    is_char_start = np.append((data & 0xC0) != 0x80, True)
    is_char_start[text_offsets] = True
    positions = np.flatnonzero(is_char_start[:-1])
    char_offsets = np.unique(np.searchsorted(positions, text_offsets))
    symbols = _classify_code_points(
        _decode_code_points(data, positions), char_offsets[1:] - 1
    )
    return np.append(
        positions[_get_automaton().piece_starts(symbols, char_offsets[:-1])], len(data)
    )


def _decode_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the code point at each position. Invalid UTF-8 yields an arbitrary code point."""
    code_points = data[positions].astype(np.int32)
    multibyte = np.flatnonzero(code_points >= 0xC0)
    num_trailing = (
        1
        + (code_points[multibyte] >= 0xE0)
        + (code_points[multibyte] >= 0xF0).astype(np.int32)
    )
    value = code_points[multibyte] & (0x3F >> num_trailing)
    for offset in (1, 2, 3):
        bits = data.take(positions[multibyte] + offset, mode="clip") & 0x3F
        value = np.where(offset <= num_trailing, value << 6 | bits, value)
    code_points[multibyte] = np.minimum(value, sys.maxunicode)
    return code_points


def _classify_code_points(code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    symbols = _get_code_point_classes().take(code_points)
    has_next = np.ones(len(code_points), bool)
    has_next[text_ends] = False

    is_whitespace = symbols == np.uint8(Symbol.BLANK)
    last_ws = np.flatnonzero(is_whitespace & has_next & ~np.roll(is_whitespace, -1))
    symbols[last_ws] = np.where(
        code_points[last_ws] == 0x20, Symbol.LAST_SPACE, Symbol.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix):
            matches = matches[has_next[matches + offset]]
            matches = matches[code_points[matches + offset + 1] == letter]
        symbols[matches] = (
            Symbol.SHORT_APOSTROPHE if len(suffix) == 1 else Symbol.LONG_APOSTROPHE
        )
    return symbols


def _entries(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.int32) * table.shape[1] + columns)


def _compose(first: tuple[State, ...], second: tuple[State, ...]) -> tuple[State, ...]:
    return tuple(second[state] for state in first)


@cache
def _get_automaton() -> Automaton:
    return Automaton()


@cache
def _get_code_point_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    offsets = np.concatenate([[0], np.cumsum(widths)]).astype(np.int32)
    encoded = code_points.tobytes().decode("utf-32-le").encode()
    characters = pa.StringArray.from_buffers(
        len(code_points), pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    classes = np.full(len(code_points), Symbol.MARK, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = Symbol.LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = Symbol.NUMBER
    classes[list(WHITE_SPACE)] = Symbol.BLANK
    return classes
