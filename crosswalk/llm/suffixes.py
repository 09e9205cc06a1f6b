"""Depth-limited suffix sorting over byte arrays, and minimizer signatures for bucketing suffixes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crosswalk.llm.batches import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    mix64,
    reduce_sliding_windows,
)

# The radix is 2**64.
DIGIT_BYTES = 8

# Compute signatures in chunks of this many suffixes so the working arrays fit in the CPU cache.
SUFFIXES_PER_CHUNK = 1 << 15


class SignatureRuns(NamedTuple):
    """Runs of consecutive suffixes that share the same minimizer occurrence within a text.

    Attributes:
        owners: Index of the text containing each run.
        starts: Offset of each run's first suffix within that text.
        sizes: Number of suffixes in each run.
        signatures: Hash of each run's minimizer.
    """

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first ``depth`` bytes using a stable MSD radix sort.

    Each pass reads one digit of every suffix in a non-singleton group and splits the groups whose digits differ.
    After the last pass, two suffixes share a group if and only if they have the same bucket and ``depth``-byte prefix.

    Args:
        data: Input byte array.
        starts: Suffix start offsets. Each suffix must have at least ``depth`` bytes.
        buckets: Bucket of each suffix. Suffixes in the same bucket must be contiguous.
        depth: Number of leading bytes to compare.

    Returns:
        The sort order as indices into ``starts``, and a boolean mask marking the group starts in that order.
    """
    digits = _extract_radix_digits(data)
    order = np.arange(len(starts))
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = buckets[1:] != buckets[:-1]
    for offset in range(0, depth, DIGIT_BYTES):
        active_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        sort_keys = _keep_leading_bytes(
            digits[offset:][starts[order[active_indices]]], depth - offset
        )
        is_group_start = is_boundary[active_indices]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(active_indices) + 1, bool)
        needs_split[
            group_ids[1:][(sort_keys[1:] != sort_keys[:-1]) & ~is_group_start[1:]]
        ] = True
        split_indices = np.flatnonzero(needs_split[group_ids])
        sorted_indices = split_indices[
            np.lexsort((sort_keys[split_indices], group_ids[split_indices]))
        ]
        order[active_indices[split_indices]] = order[active_indices[sorted_indices]]
        is_boundary[active_indices[split_indices[1:]]] |= (
            np.diff(sort_keys[sorted_indices]) != 0
        )
    return order, is_boundary[:-1]


def hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    span = min(width, DIGIT_BYTES)
    hashes = _keep_leading_bytes(
        _extract_radix_digits(data)[: max(0, len(data) - span + 1)], span
    )
    while span < width:
        step = min(span, width - span)
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * span)) + hashes[step:]
        span = span + step
    return mix64(hashes)


def compute_signature_runs(
    texts: pa.Array, depth: int, ngram_bytes: int
) -> SignatureRuns:
    """Group suffixes of at least ``depth`` bytes into runs by minimizer, the lowest-hash n-gram in that prefix.

    A signature depends only on the ``depth``-byte prefix. Two suffixes with equal prefixes never share a run, because
    the minimizer (the leftmost one on ties) is at the same relative offset in both.
    """
    data, offsets = get_byte_buffers(texts)
    position_mask = np.uint64(2 ** (SUFFIXES_PER_CHUNK + depth).bit_length() - 1)
    run_chunks = [np.zeros((len(SignatureRuns._fields), 0), np.int64)]
    for base in range(0, len(data) - depth + 1, SUFFIXES_PER_CHUNK):
        ngram_hashes = hash_byte_windows(
            data[base : base + SUFFIXES_PER_CHUNK + depth - 1], ngram_bytes
        )
        packed_keys = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = reduce_sliding_windows(
            packed_keys, depth - ngram_bytes + 1, np.minimum
        )
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(minimizers)]))]
            - base
        ] = True

        starts = np.flatnonzero(is_run_start)
        text_ids = np.searchsorted(offsets, base + starts, "right") - 1
        sizes = (
            np.minimum(
                np.append(starts[1:], len(minimizers)),
                offsets[text_ids + 1] - base - depth + 1,
            )
            - starts
        )
        signatures = ngram_hashes[minimizers[starts] & position_mask].view(np.int64)
        run_chunks.append(
            np.stack([text_ids, base + starts - offsets[text_ids], sizes, signatures])[
                :, sizes > 0
            ]
        )
    return SignatureRuns(*np.hstack(run_chunks))


def _extract_radix_digits(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at each byte offset, so numeric order matches lexicographic byte order."""
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _keep_leading_bytes(digits: np.ndarray, n_bytes: int) -> np.ndarray:
    return (
        digits
        if n_bytes >= DIGIT_BYTES
        else digits >> np.uint64(8 * (DIGIT_BYTES - n_bytes))
    )
