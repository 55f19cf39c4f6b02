"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized over a batch of sequences.

Sequences are concatenated and processed one time step at a time, longest first. Each step is a
single array operation on the sequences that are still active, so no padding is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges
from tallyhouse.llm.optimizer import minimise


@dataclass(frozen=True)
class LinearChainCRF:
    """Model weights: `emissions` is indexed by (feature, label) and `transitions` by (label, next label).

    The last row of `transitions` holds the start weights, which score the first label of a sequence.
    """

    emissions: np.ndarray
    transitions: np.ndarray


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.05,
    steps: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the log-likelihood minus `l2_penalty` times half the sum of squared weights.

    Args:
        features: the feature indices of each token.
        shape: the number of features and the number of labels.
    """
    order, step_slices = _pack_sequences(lengths)
    features, labels, n_features = features[order], labels[order], shape[0]
    patterns, pattern_idx = np.unique(features, axis=0, return_inverse=True)
    multi_hot = np.zeros((len(patterns), n_features), np.float32)
    np.put_along_axis(multi_hot, patterns, 1, axis=1)

    observed = np.zeros((shape[1] + 1, shape[1]))
    np.add.at(observed, (-1, labels[step_slices[0]]), 1)
    for prev, curr in pairwise(step_slices):
        np.add.at(observed, (labels[_continuing_slice(prev, curr)], labels[curr]), 1)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        scores = (multi_hot @ weights[:n_features])[pattern_idx]
        score_grad, expected = _forward_backward(
            scores.astype(float), weights[n_features:].astype(float), step_slices
        )
        score_grad[np.arange(len(labels)), labels] -= 1
        pattern_grad = np.column_stack(
            [np.bincount(pattern_idx, column) for column in score_grad.T]
        ).astype(np.float32)
        return (
            np.concatenate([multi_hot.T @ pattern_grad, expected - observed])
            + l2_penalty * weights
        )

    weights = minimise(
        compute_gradient,
        np.zeros((n_features + len(observed), shape[1]), np.float32),
        steps,
        rate=0.3,
    )
    return LinearChainCRF(weights[:n_features], weights[n_features:])


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label path for each sequence, given per-token emission scores."""
    order, step_slices = _pack_sequences(lengths)
    trellis = np.ascontiguousarray(scores.take(order, axis=0).T)
    trellis[:, step_slices[0]] += transitions[-1][:, None]
    for prev, curr in pairwise(step_slices):
        trellis[:, curr] += (
            trellis[:, None, _continuing_slice(prev, curr)] + transitions[:-1, :, None]
        ).max(axis=0)

    packed_labels = np.empty(len(order), np.intp)
    next_labels = np.zeros(0, np.intp)
    for curr in reversed(step_slices):
        trellis[:, curr][:, : len(next_labels)] += transitions[:-1, next_labels]
        next_labels = packed_labels[curr] = trellis[:, curr].argmax(axis=0)
    labels = np.empty_like(packed_labels)
    labels[order] = packed_labels
    return labels


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices ordered by time step, then by descending sequence length, and each step's slice."""
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=1))
    )
    starts = lengths_to_offsets(lengths)[longest_first]
    order = starts[concat_ranges(np.zeros_like(n_active), n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    return order, [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(n_active).tolist())
    ]


def _continuing_slice(prev: slice, curr: slice) -> slice:
    return slice(prev.start, prev.start + curr.stop - curr.start)


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    potentials, (*trans, start_trans) = np.exp(
        scores - scores.max(axis=1, keepdims=True)
    ), np.exp(transitions)
    trans = np.array(trans)

    forward = potentials.copy()
    for prev, curr in pairwise([None, *steps]):
        forward[curr] *= (
            start_trans
            if prev is None
            else forward[_continuing_slice(prev, curr)] @ trans
        )
        normalizer = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= normalizer
        potentials[curr] /= normalizer

    backward = np.ones_like(potentials)
    expected = np.zeros_like(trans)
    for curr, prev in pairwise(reversed(steps)):
        message = potentials[curr] * backward[curr]
        backward[_continuing_slice(prev, curr)] = message @ trans.T
        expected += forward[_continuing_slice(prev, curr)].T @ message
    marginals = forward * backward
    return marginals, np.vstack([expected * trans, marginals[steps[0]].sum(axis=0)])
