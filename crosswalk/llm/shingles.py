"""Weighted word shingles, ProbMinHash signatures and probability Jaccard similarity for a batch of texts.

The probability Jaccard similarity of two weight vectors is ``sum_i 1 / sum_j max(x_j / x_i, y_j / y_i)`` over their
common elements ``i`` (Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions", 2018). When no shingle repeats, it equals the standard Jaccard index.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosswalk.llm.batches import (
    GOLDEN_GAMMA,
    WordBatch,
    array_from_bytes,
    sizes_to_offsets,
    hash_ngrams,
    ranges,
    get_byte_buffers,
    mix64,
    make_struct_array,
)

# Maximum number of cells in one chunk of the text-by-shingle matrix.
MAX_CHUNK_CELLS = 1 << 21

SKETCH_SCHEMA = "bits binary, distinct long, total long"


class Shingles:
    """The distinct shingles of ``width`` lowercased words in each text.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.

    Attributes:
        hashes: Shingle hashes, sorted within each text.
        shares: Relative frequency of each shingle within its text.
        owners: Index of the text that each shingle belongs to.
        bounds: Start offset of each text's shingles, followed by the final end offset.
        totals: Number of shingles in each text, including duplicates.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = WordBatch(pc.utf8_lower(texts))
        starts = sizes_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], words.counts)] = words.hashes()
        totals = np.where(words.counts > 0, np.diff(starts) - width + 1, 0)
        all_hashes = hash_ngrams(padded, width)[ranges(starts[:-1], totals)]
        for start, end in pairwise(sizes_to_offsets(totals).tolist()):
            all_hashes[start:end].sort()

        text_indices = np.repeat(np.arange(len(texts)), totals)
        is_first = np.ones(len(all_hashes), bool)
        is_first[1:] = (all_hashes[1:] != all_hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        first_indices = np.flatnonzero(is_first)
        self.hashes = all_hashes[first_indices]
        self.owners = text_indices[first_indices]
        self.shares = (
            np.diff(first_indices, append=len(all_hashes)) / totals[self.owners]
        )
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.totals = totals

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature (Ertl, 2020) of ``size`` registers for each text.

        Two texts match in each register with probability equal to their probability Jaccard similarity. Every shingle
        seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random register, which stores
        the shingle with the earliest arrival. Sampling stops for a shingle once its arrival time passes the largest
        of these per-register minima, so most shingles in a long text need only one draw.
        """
        min_arrivals = np.full(len(self) * size, np.inf)
        register_hashes = np.zeros(len(self) * size, np.uint64)
        hashes = self.hashes
        text_indices = self.owners
        rates = self.shares
        last_arrivals = np.zeros(len(self.hashes))
        n_draws = 0
        while len(hashes):
            draw_numbers = np.arange(
                n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64
            ) + np.uint64(1)
            bits = mix64(hashes + GOLDEN_GAMMA * draw_numbers[:, None])
            uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
            arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / rates
            registers = text_indices * size + (
                (bits.view(np.int64) & 2**24 - 1) * size >> 24
            )
            np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
            min_indices = np.flatnonzero(arrivals == min_arrivals[registers])
            register_hashes[registers.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            active = np.flatnonzero(
                arrivals[-1] < min_arrivals.reshape(-1, size).max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            text_indices = text_indices[active]
            rates = rates[active]
            last_arrivals = arrivals[-1, active]
            n_draws += len(draw_numbers)
        return register_hashes.reshape(-1, size)

    def sketches(self, bitmap_words: np.ndarray) -> pa.Array:
        """Build a ``SKETCH_SCHEMA`` struct for each text, containing a bitmap and the text's shingle counts.

        ``bitmap_words`` gives the length of each bitmap in 64-bit words. Each distinct shingle flips one bit.
        """
        offsets = sizes_to_offsets(bitmap_words)
        bit_positions = 64 * offsets[self.owners] + (self.hashes >> np.uint64(1)).view(
            np.int64
        ) % (64 * bitmap_words[self.owners])
        bits = np.zeros(8 * offsets[-1], np.uint8)
        np.bitwise_xor.at(
            bits, bit_positions >> 3, (1 << (bit_positions & 7)).astype(np.uint8)
        )
        return make_struct_array(
            bits=array_from_bytes(bits, 8 * offsets, pa.binary()),
            distinct=np.diff(self.bounds),
            total=self.totals,
        )

    def similarity(self, left_index: int, right_index: int) -> float:
        """Return the exact probability Jaccard similarity of two texts in the batch."""
        left_slice, right_slice = (
            slice(self.bounds[index], self.bounds[index + 1])
            for index in (left_index, right_index)
        )
        _, left_matches, right_matches = np.intersect1d(
            self.hashes[left_slice], self.hashes[right_slice], True, return_indices=True
        )
        x = self.shares[left_slice][left_matches]
        y = self.shares[right_slice][right_matches]
        # Sorted by x / y, the max is the y term up to each shingle and the x term after it.
        # The weight of unshared shingles falls at either end of this ordering.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a square boolean matrix of candidate pairs whose similarity may reach ``threshold``.

        There are no false negatives and few false positives. If shared shingles account for fractions ``a`` and ``b``
        of two texts, their similarity is at most ``1 / (1/a + 1/b - 1)``, with equality when no shingle repeats.
        """
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(doc_freqs[shingle_ids] > 1)
        shared = shared[np.argsort(shingle_ids[shared])]
        columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[shared]]
        overlap = np.zeros((len(self), len(self)))
        chunk_width = max(1, MAX_CHUNK_CELLS // len(self))
        for start in range(0, np.count_nonzero(doc_freqs > 1), chunk_width):
            cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            chunk = np.zeros((len(self), columns[cells][-1] + 1 - start))
            chunk[self.owners[shared[cells]], columns[cells] - start] = self.shares[
                shared[cells]
            ]
            overlap += chunk @ np.sign(chunk).T
        overlap_product = overlap * overlap.T
        return (overlap_product > 0) & (
            overlap_product >= threshold * (overlap + overlap.T - overlap_product)
        )


class Sketches:
    """Equal-length bitmap sketches for pruning candidate pairs with no false negatives.

    A shared shingle flips the same bit in both sketches, so their Hamming distance is a lower bound on the number of
    unshared shingles (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins", 2020).
    """

    def __init__(self, sketches: pa.Array) -> None:
        self._bits = (
            get_byte_buffers(sketches.field("bits"))[0]
            .view(np.uint64)
            .reshape(len(sketches), -1)
        )
        self._distinct, self._totals = (
            sketches.field(name).to_numpy() for name in ("distinct", "total")
        )

    def partners(self, query_index: int, start: int, threshold: float) -> np.ndarray:
        """Return indices of texts from ``start`` onward whose similarity to the query text may reach ``threshold``."""
        hamming_distances = np.bitwise_count(
            self._bits[start:] ^ self._bits[query_index]
        ).sum(axis=1, dtype=np.int64)
        size_diffs = self._distinct[query_index] - self._distinct[start:]
        # Each shingle found in only one text reduces that text's overlap by at least one occurrence.
        query_overlap = 1 - np.maximum(hamming_distances + size_diffs, 0) / (
            2 * self._totals[query_index]
        )
        other_overlap = 1 - np.maximum(hamming_distances - size_diffs, 0) / (
            2 * self._totals[start:]
        )
        return start + np.flatnonzero(
            query_overlap * other_overlap
            >= threshold
            * (query_overlap + other_overlap - query_overlap * other_overlap)
        )
