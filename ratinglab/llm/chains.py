"""Batched forward-backward algorithm for linear-chain sequence labelling."""

from __future__ import annotations

import numpy as np

from ratinglab.llm.text import lengths_to_offsets, offsets_to_segment_ids


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts summed over all chains.

    ``scores`` has one row of log potentials per position, ``transitions[a, b]`` is the log potential of label b
    following a, and ``offsets`` marks the chain boundaries. Chains are sorted by length, and each time step is
    vectorized across chains.
    """
    lengths = np.diff(offsets)
    chain_ids = offsets_to_segment_ids(offsets)
    time_steps = np.arange(len(scores)) - offsets[chain_ids]
    bounds = lengths_to_offsets(np.bincount(time_steps))
    packed_idx = (
        bounds[time_steps] + np.argsort(np.argsort(-lengths, kind="stable"))[chain_ids]
    )
    emissions = np.empty(scores.shape)
    exp_transitions = np.exp(transitions - transitions.max())
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    alpha = emissions.copy()
    beta = np.ones(scores.shape)
    ones = np.ones((len(exp_transitions), 1))
    bounds = bounds.tolist()
    step_slices = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]
    for previous, current in step_slices:
        current_alpha = alpha[current]
        current_alpha *= alpha[previous].dot(exp_transitions)
        current_alpha /= current_alpha.dot(ones)
    for previous, current in reversed(step_slices):
        unnormalized_beta = (emissions[current] * beta[current]).dot(exp_transitions.T)
        beta[previous] = unnormalized_beta / unnormalized_beta.dot(ones)
    dst_idx = np.flatnonzero(time_steps)
    left = alpha.take(packed_idx[dst_idx - 1], axis=0)
    right = (emissions * beta).take(packed_idx[dst_idx], axis=0)
    expected_counts = exp_transitions * (
        left / (left.dot(exp_transitions) * right).dot(ones)
    ).T.dot(right)
    marginals = (alpha * beta).take(packed_idx, axis=0)
    return marginals / marginals.dot(ones), expected_counts
