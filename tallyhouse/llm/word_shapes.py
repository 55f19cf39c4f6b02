"""Tokenization and word-shape feature extraction for sequence labelling.

A token is a run of letters and digits plus any connectors between them, so an address or a number is
a single token and surrounding punctuation is excluded. Each line is one sequence. Because sequences
are decoded in parallel, very long lines are split into several, always between ordinary words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import run_start_mask, lengths_to_offsets

# Groups of words that precede PII or a non-PII number. Only the first eight bytes of a word are matched.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau mme madame monsieur señor señora sra",
    "dear name named signed author regards",
    "call phone tel fax mobile cell telefon",
    "card visa mastercard amex carte karte tarjeta",
    "token key api_key apikey secret password passwd bearer",
    "ssn security",
    "ip host server",
    "version order invoice isbn page commit checksum sha md5 ref chapter",
    "is was",
)

_LOWER, _UPPER, _DIGIT, _DOT, _DASH, _AT, _COLON, _SIGN = (1 << bit for bit in range(8))
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 4, 5, 7, 10, 13, 16, 20, 28, 48], np.arange(49), "right"
)
_MAX_DIGITS = 20
_MAX_SEQUENCE_TOKENS = 1_000


def _build_byte_lookup(values_by_chars: dict[str, int]) -> np.ndarray:
    lookup = np.zeros(256, np.uint8)
    for characters, value in values_by_chars.items():
        lookup[list(characters.encode("latin-1"))] = value
    return lookup


_NON_ASCII = "".join(map(chr, range(128, 256)))
_CHAR_CLASSES = _build_byte_lookup(
    {ascii_lowercase + _NON_ASCII: _LOWER, ascii_uppercase: _UPPER, digits: _DIGIT}
    | {".": _DOT, "-": _DASH, "@": _AT, ":": _COLON, "_+%/": _SIGN}
)
_EDGE_CHAR_CLASSES = _build_byte_lookup(
    {ascii_uppercase: 1, digits: 2, "+": 3, "()": 4, _NON_ASCII: 5}
)
_ADJACENT_CHAR_CLASSES = _build_byte_lookup(
    {" \t": 1, "\n\r": 2, "\"'`": 3, ".": 4, ",;": 5, ":=": 6, "$#": 7}
)

# Cardinality of each shape attribute: character classes, length bucket, digit count, first and last
# byte, preceding and following byte, and cue group.
_ATTRIBUTE_CARDINALITIES = (
    256,
    int(_LENGTH_BUCKETS.max()) + 1,
    _MAX_DIGITS + 1,
    6,
    6,
    8,
    8,
    len(CUE_WORDS) + 1,
)

# Context window: a token's features are the attributes of the tokens at these offsets (0 is the token itself).
CONTEXT_OFFSETS = (0, -1, 1, -2)
FEATURE_COUNT = len(CONTEXT_OFFSETS) * (
    sum(_ATTRIBUTE_CARDINALITIES) + len(_ATTRIBUTE_CARDINALITIES)
)


class Tokens(NamedTuple):
    """Token byte ranges, token counts per sequence, and each token's index into the distinct `shapes`."""

    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    shape: np.ndarray
    shapes: np.ndarray

    def context(self, context_offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices per distinct shape, and the shape index of each token's neighbour, at this offset."""
        attributes = np.column_stack(
            np.unravel_index(self.shapes, _ATTRIBUTE_CARDINALITIES)
        )
        shape_indices = np.roll(self.shape, -context_offset)
        sequence_bounds = lengths_to_offsets(self.lengths)
        for step in range(abs(context_offset)):
            edge_positions = (
                sequence_bounds[:-1] + step
                if context_offset < 0
                else sequence_bounds[1:] - 1 - step
            )
            shape_indices[edge_positions[self.lengths > step]] = len(attributes)
        return (
            np.vstack([attributes, _ATTRIBUTE_CARDINALITIES])
            + _feature_offsets(context_offset),
            shape_indices,
        )

    def features(self) -> np.ndarray:
        """Return the feature indices of each token."""
        return np.hstack(
            [
                features[shape_indices]
                for features, shape_indices in map(self.context, CONTEXT_OFFSETS)
            ]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each token, computing the sums once per distinct shape."""
        total = np.zeros((len(self.shape), weights.shape[1]), weights.dtype)
        for features, shape_indices in map(self.context, CONTEXT_OFFSETS):
            total += weights[features].sum(axis=1).take(shape_indices, axis=0)
        return total


def find_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Tokenize the UTF-8 texts delimited by `offsets`."""
    # Insert a newline before each text, and pad the end so that eight-byte cue reads stay in bounds.
    text_starts = offsets + np.arange(1, len(offsets) + 1)
    padded = np.append(
        np.insert(data, offsets, ord("\n")), np.full(8, ord("\n"), np.uint8)
    )
    char_classes = _CHAR_CLASSES.take(padded)
    token_bounds = np.flatnonzero(np.diff(_token_mask(padded, char_classes))) + 1
    starts = token_bounds[::2].copy()
    ends = token_bounds[1::2].copy()

    digit_counts = np.bincount(
        np.searchsorted(ends, np.flatnonzero(char_classes == _DIGIT), "right"),
        minlength=len(ends),
    )
    attributes = (
        np.bitwise_or.reduceat(char_classes, token_bounds)[::2],
        _LENGTH_BUCKETS.take(ends - starts, mode="clip"),
        np.minimum(digit_counts, _MAX_DIGITS),
        _EDGE_CHAR_CLASSES[padded[starts]],
        _EDGE_CHAR_CLASSES[padded[ends - 1]],
        _ADJACENT_CHAR_CLASSES[padded[starts - 1]],
        _ADJACENT_CHAR_CLASSES[padded[ends]],
        _cue_group_ids(padded, starts, ends),
    )
    shapes = pa.array(
        np.ravel_multi_index(attributes, _ATTRIBUTE_CARDINALITIES)
    ).dictionary_encode()

    line_bounds = np.searchsorted(starts, np.flatnonzero(padded == ord("\n")))
    lengths = _sequence_lengths(
        line_bounds, ordinary=(attributes[0] == _LOWER) & (attributes[-1] == 0)
    )
    padding_counts = np.repeat(
        np.arange(1, len(offsets)), np.diff(np.searchsorted(starts, text_starts))
    )
    shape_indices = shapes.indices.to_numpy()
    distinct_shapes = shapes.dictionary.to_numpy()
    return Tokens(
        starts - padding_counts,
        ends - padding_counts,
        lengths,
        shape_indices,
        distinct_shapes,
    )


def features_without_char_class(character: str) -> np.ndarray:
    """Return the feature indices that mark a token as lacking this character's class, e.g. no digits for "0"."""
    return np.flatnonzero(
        np.arange(_ATTRIBUTE_CARDINALITIES[0]) & _CHAR_CLASSES[ord(character)] == 0
    )


def features_without_cues(*cues: str) -> np.ndarray:
    """Return the feature indices that mark a token as not preceded by any word in these cues' groups."""
    group_ids = [
        group_id
        for group_id, words in enumerate(CUE_WORDS, 1)
        if set(cues) & set(words.split())
    ]
    return _feature_offsets(-1)[-1] + np.setdiff1d(
        np.arange(_ATTRIBUTE_CARDINALITIES[-1] + 1), group_ids
    )


def _feature_offsets(context_offset: int) -> np.ndarray:
    """Return each attribute's first feature index. Each attribute has an extra trailing slot for "no token"."""
    return (
        CONTEXT_OFFSETS.index(context_offset) * FEATURE_COUNT // len(CONTEXT_OFFSETS)
        + lengths_to_offsets(np.add(_ATTRIBUTE_CARDINALITIES, 1))[:-1]
    )


def _sequence_lengths(line_bounds: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    sequence_bounds = [line_bounds]
    for line in np.flatnonzero(np.diff(line_bounds) > _MAX_SEQUENCE_TOKENS):
        start = line_bounds[line] + _MAX_SEQUENCE_TOKENS
        end = line_bounds[line + 1]
        split_candidates = np.flatnonzero(
            ordinary[start - 1 : end - 1] & ordinary[start:end]
        )
        sequence_bounds.append(
            start
            + split_candidates[run_start_mask(split_candidates // _MAX_SEQUENCE_TOKENS)]
        )
    return np.diff(np.unique(np.concatenate(sequence_bounds)))


def _token_mask(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    in_token = (char_classes & _ALPHANUMERIC) > 0
    is_digit = char_classes == _DIGIT
    inner_bytes = data[1:-1]
    is_connector = (char_classes[1:-1] > _ALPHANUMERIC) & in_token[:-2] & in_token[2:]
    is_number_prefix = (
        (inner_bytes == ord("+")) | (inner_bytes == ord("("))
    ) & is_digit[2:]
    in_token[1:-1] |= (
        is_connector | is_number_prefix | (inner_bytes == ord(")")) & is_digit[:-2]
    )
    return in_token


def _cue_group_ids(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each token's 1-based group index in `CUE_WORDS`, or 0 if it is not a cue word."""
    group_by_prefix = {
        int.from_bytes(
            bytes(byte | 0x20 for byte in word.encode()[:8]), "little"
        ): group_id
        for group_id, words in enumerate(CUE_WORDS, 1)
        for word in words.split()
    }
    prefix_masks = np.array(
        [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
    ).take(ends - starts, mode="clip")
    lowercase_prefixes = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        starts
    ] | np.uint64(0x2020202020202020)
    match_indices = pc.index_in(
        lowercase_prefixes & prefix_masks, pa.array(list(group_by_prefix), pa.uint64())
    ).fill_null(-1)
    return np.take([*group_by_prefix.values(), 0], match_indices.to_numpy())
