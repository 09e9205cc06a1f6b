"""Bigram probabilities for a language model's direct connections, estimated from smoothed corpus counts."""

from __future__ import annotations

import numpy as np

# Kneser-Ney discount, subtracted from each observed bigram count and redistributed over all bigrams.
DISCOUNT = 0.75


def adjacent_pairs(
    symbols: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the flat index into the (previous, current) symbol matrix for each token and each end of text.

    Args:
        symbols: Mapping from token id to symbol. The last id is the end-of-text token, which also precedes each text.
        ids: Concatenated token ids of the texts.
        offsets: Start offset of each text, followed by the end offset of the last text.
    """
    sequence = np.insert(symbols.take(ids), offsets, symbols[-1])
    return sequence[:-1] * (symbols.max() + 1) + sequence[1:]


def smooth_bigram_counts(
    bigram_counts: np.ndarray, unigram_probs: np.ndarray
) -> np.ndarray:
    """Return smoothed next-symbol probabilities per row, falling back to ``unigram_probs`` if all counts are zero."""
    is_seen = bigram_counts > 0
    backoff_counts = is_seen.sum(axis=0) + unigram_probs
    backoff_mass = np.maximum(DISCOUNT * is_seen.sum(axis=1, keepdims=True), DISCOUNT)
    smoothed_counts = (
        bigram_counts
        - DISCOUNT * is_seen
        + backoff_mass * (backoff_counts / backoff_counts.sum())
    )
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
