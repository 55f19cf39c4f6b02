"""Suffix array construction with DC3, the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.batches import run_start_mask

# Three ranks must fit in one 64-bit sort key.
MAX_LENGTH = 1 << 21


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix, in lexicographic order. Symbols must be positive integers."""
    size = len(text)
    if size >= MAX_LENGTH:
        raise ValueError(f"at most {MAX_LENGTH - 1} symbols can be sorted at once")
    if size < 2:
        return np.arange(size)
    bit_width = max(int(text.max()), size).bit_length()
    padded = np.concatenate([text, np.zeros(3, np.int64)])

    sample = _sort_sample_suffixes(padded, size, bit_width)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    return _merge_suffixes(padded, rank, sample, size, bit_width)


def same_prefix_as_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each suffix shares its first `length` bytes with the previous one. All must be at least that long."""
    prefixes = np.ndarray(len(data) - length + 1, f"V{length}", data, strides=1)[
        suffixes
    ]
    return ~run_start_mask(prefixes.view(f"S{length}"))


def _sort_sample_suffixes(text: np.ndarray, size: int, bit_width: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by ranking their leading triples, recursing if there are ties."""
    # The mod-1 group ends with a padded triple, so rank comparisons never cross into the mod-2 group.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = (text[:-2] << 2 * bit_width | text[1:-1] << bit_width | text[2:])[sample]
    order = np.argsort(triples)
    is_new_triple = run_start_mask(triples[order])
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    return sample[sample < size]


def _merge_suffixes(
    text: np.ndarray, rank: np.ndarray, sample: np.ndarray, size: int, bit_width: int
) -> np.ndarray:
    """Sort the suffixes at positions 0 modulo 3 and merge them with the sorted sample suffixes.

    Advancing a mod-0 and a mod-1 suffix by one symbol puts both in the sample, where ranks break the
    tie. Comparing against a mod-2 suffix requires advancing by two symbols.
    """

    def pack_pair_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] << bit_width | rank[positions + 1]

    def pack_triple_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] << 2 * bit_width | pack_pair_key(positions + 1)

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(pack_pair_key(non_sample))]
    is_mod1 = sample % 3 == 1
    merged_indices = (
        np.arange(len(non_sample))
        + np.searchsorted(pack_pair_key(sample[is_mod1]), pack_pair_key(non_sample))
        + np.searchsorted(
            pack_triple_key(sample[~is_mod1]), pack_triple_key(non_sample)
        )
    )
    merged = np.full(size, -1)
    merged[merged_indices] = non_sample
    merged[merged < 0] = sample
    return merged
