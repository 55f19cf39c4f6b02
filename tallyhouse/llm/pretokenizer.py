r"""Regex-free pre-tokenization for byte-level BPE, which merges only within a pre-token.

Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the lookahead the pattern needs.
Each class maps to a transition function of a small finite automaton. Function composition is
associative, so a prefix scan computes the state at every position in a few vectorized operations.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Character classes. The QUOTE classes start a one- or two-letter contraction. The LAST classes mark
# whitespace that is immediately followed by non-whitespace.
(
    _LETTER,
    _NUMBER,
    _OTHER,
    _SHORT_QUOTE,
    _LONG_QUOTE,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
) = _CLASSES = range(8)
_START_OF_TEXT = len(_CLASSES)

# Automaton states, named for what the current pre-token can still consume.
_NOTHING, _LETTERS, _NUMBERS, _OTHERS, _BLANKS, _ANY_RUN, _ONE_MORE, _TWO_MORE = (
    _STATES
) = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Unicode's White_Space property.
_WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 15.1 and 16, which tokenizers support but older Python versions do not.
_RECENT_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D"
)
_RECENT_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


def find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token in concatenated UTF-8 texts delimited by `offsets`."""
    if not len(data):
        return np.zeros(0, np.int64)
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    classes = _classify_code_points(code_points, is_text_start)
    class_to_function, composition_table, final_state, is_piece_start = (
        _build_automaton()
    )
    state_after = final_state.take(
        _scan(class_to_function.take(classes), composition_table)
    )
    return char_offsets[_look_up(is_piece_start, np.roll(state_after, 1), classes)]


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    classes = _code_point_classes().take(code_points)

    is_whitespace = classes == _BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), _LAST_SPACE, _LAST_BLANK
    )

    quote_positions = np.flatnonzero(code_points == ord("'"))
    for contraction in _CONTRACTIONS:
        matches = quote_positions
        for lookahead, letter in enumerate(contraction, 1):
            matches = matches[~is_text_start[matches + lookahead]]
            matches = matches[code_points[matches + lookahead] == ord(letter)]
        classes[matches] = _SHORT_QUOTE if len(contraction) == 1 else _LONG_QUOTE

    classes[is_text_start[:-1]] += _START_OF_TEXT
    return classes


def _transition(state: int, char_class: int) -> tuple[bool, int]:
    """Return whether a code point of this class starts a new pre-token, and the next state."""
    if char_class >= _START_OF_TEXT:
        return _transition(_NOTHING, char_class - _START_OF_TEXT)
    if state in (_ONE_MORE, _TWO_MORE):
        return False, _NOTHING if state == _ONE_MORE else _ONE_MORE
    if char_class == _BLANK:
        return state != _BLANKS, _BLANKS
    if char_class in (_LAST_SPACE, _LAST_BLANK):
        return True, _ANY_RUN if char_class == _LAST_SPACE else _NOTHING
    run_state = {_LETTER: _LETTERS, _NUMBER: _NUMBERS}.get(char_class, _OTHERS)
    if state in (run_state, _ANY_RUN):
        return False, run_state
    return True, {_SHORT_QUOTE: _ONE_MORE, _LONG_QUOTE: _TWO_MORE}.get(
        char_class, run_state
    )


def _scan(functions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill in the even positions."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _scan(
        _look_up(composition_table, functions[:-1:2], functions[1::2]),
        composition_table,
    )
    prefixes[2::2] = _look_up(composition_table, prefixes[1:-1:2], functions[2::2])
    return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.intp(table.shape[1]) + columns)


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign an id to every reachable transition function, so that composition is a single table lookup."""

    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    classes = range(2 * _START_OF_TEXT)
    class_functions = [
        tuple(_transition(state, char_class)[1] for state in _STATES)
        for char_class in classes
    ]
    functions = set(class_functions)
    while (
        new_functions := {
            compose(first, second) for first in functions for second in class_functions
        }
        - functions
    ):
        functions |= new_functions
    function_ids = {function: index for index, function in enumerate(sorted(functions))}
    return (
        np.array([function_ids[function] for function in class_functions], np.uint16),
        np.array(
            [
                [function_ids[compose(first, second)] for second in function_ids]
                for first in function_ids
            ],
            np.uint16,
        ),
        np.array([function[_NOTHING] for function in function_ids], np.uint8),
        np.array(
            [
                [_transition(state, char_class)[0] for char_class in classes]
                for state in _STATES
            ]
        ),
    )


@cache
def _code_point_classes() -> np.ndarray:
    category_to_class = {"L": _LETTER, "N": _NUMBER}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (category_to_class.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )
    for char_class, spans in (
        (_BLANK, _WHITE_SPACE),
        (_LETTER, _RECENT_LETTERS),
        (_NUMBER, _RECENT_NUMBERS),
    ):
        for span in spans.split():
            first, _, last = span.partition("-")
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes
