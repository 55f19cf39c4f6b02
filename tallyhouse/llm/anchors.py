"""Assign identical text windows the same anchor, so their suffixes can be sorted in the same partition.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its fixed-length
substrings. Adjacent windows usually share an anchor, so a run of them can be shuffled as a single
byte range.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import run_start_mask, concat_ranges

MAX_WINDOWS_PER_RUN = 256

_WINDOWS_PER_BATCH = 1 << 16
_BYTE_HASHES = np.random.PCG64(1).random_raw(256)
_MULTIPLIERS = np.random.PCG64(2).random_raw(32) | np.uint64(1)
_POSITION_MASK = np.uint64(0xFFFFFF)


class AnchoredRuns(NamedTuple):
    """Runs of at most `MAX_WINDOWS_PER_RUN` consecutive windows that share an anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor occurs more than once in the run, which is always true for a periodic run.
    recurs: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[AnchoredRuns]:
    """Yield runs that cover every window of the texts delimited by `offsets` exactly once.

    Each run's start is relative to the start of its text.
    """
    batch_start = 0
    while batch_start + window <= len(data):
        # Align batches to text boundaries so that duplicate texts produce identical runs.
        text_end = offsets[
            np.searchsorted(offsets, batch_start + _WINDOWS_PER_BATCH, "right") - 1
        ]
        batch_end = (
            text_end if text_end > batch_start else batch_start + _WINDOWS_PER_BATCH
        )
        yield _compute_runs(
            data[batch_start : batch_end + window - 1],
            offsets - batch_start,
            window,
            anchor_length,
        )
        batch_start = batch_end


def _compute_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> AnchoredRuns:
    hashes = _substring_hashes(data, anchor_length)
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(indexed_hashes, window - anchor_length + 1)

    is_run_start = run_start_mask(minimizers)
    is_run_start[offsets[(offsets >= 0) & (offsets < len(minimizers))]] = True
    start = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], len(minimizers)), offsets[text_idx + 1] - window + 1
    )
    text_idx, start, end = (values[end > start] for values in (text_idx, start, end))
    anchor = hashes[minimizers[start] & _POSITION_MASK].view(np.int64)

    # Periodic text repeats its anchor every few bytes. Merge those runs, then split them into bounded chunks.
    run_idx = np.flatnonzero(run_start_mask(anchor) | run_start_mask(text_idx))
    n_merged = np.diff(run_idx, append=len(start))
    n_chunks = -((start[run_idx] - end[run_idx + n_merged - 1]) // MAX_WINDOWS_PER_RUN)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    run_idx = np.repeat(run_idx, n_chunks)
    n_merged = np.repeat(n_merged, n_chunks)
    start = start[run_idx] + chunk_idx * MAX_WINDOWS_PER_RUN
    n_windows = np.minimum(end[run_idx + n_merged - 1] - start, MAX_WINDOWS_PER_RUN)
    return AnchoredRuns(
        text_idx[run_idx],
        start - offsets[text_idx[run_idx]],
        n_windows,
        anchor[run_idx],
        n_merged > 1,
    )


def _doubling_steps(length: int) -> Iterator[int]:
    span = 1
    while span < length:
        step = min(span, length - span)
        yield step
        span += step


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = _BYTE_HASHES.take(data)
    for step, multiplier in zip(_doubling_steps(length), _MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values
