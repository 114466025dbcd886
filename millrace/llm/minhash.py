"""Shingle sets, one-byte MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from millrace.llm.ragged import lengths_to_offsets, owners, chunk_slices, run_start_mask
from millrace.llm.words import TokenizedTexts, mix64

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 1 << 16


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    hashes, counts = TokenizedTexts(texts).gram_hashes(shingle_size)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(hashes) | run_start_mask(owners(counts))
    return hashes[distinct_mask], np.diff(lengths_to_offsets(distinct_mask)[offsets])


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters for signatures of ``bands * rows`` values, compared ``step`` values at a time.

    Two sets with Jaccard similarity ``s`` share no band with probability ``(1 - s ** rows) ** bands``: with
    the defaults, 3 in a million at 0.8. Lower thresholds need fewer rows. Only one byte of each minimum is
    stored, which can cause false matches but never false mismatches.
    """

    bands: int = 42
    rows: int = 6
    step: int = 36
    tolerance: float = 1e-6
    seed: int = 0

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of signature bytes per shingle set. All sets must be non-empty."""
        num_hashes = self.bands * self.rows
        multipliers, masks = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, num_hashes), dtype=np.uint32
        )
        minima = np.empty((num_hashes, len(sizes)), np.uint32)
        offsets = lengths_to_offsets(sizes)
        for chunk in chunk_slices(sizes, _CACHED_SHINGLES):
            chunk_shingles = shingles[
                offsets[chunk.start] : offsets[chunk.stop]
            ].astype(np.uint32)
            permuted = np.empty_like(chunk_shingles)
            set_starts = offsets[chunk] - offsets[chunk.start]
            for min_hashes, multiplier, mask in zip(minima, multipliers | 1, masks):
                np.bitwise_xor(chunk_shingles, mask, out=permuted)
                permuted *= multiplier
                np.minimum.reduceat(permuted, set_starts, out=min_hashes[chunk])
        return np.ascontiguousarray(mix64(minima.astype(np.uint64)).astype(np.uint8).T)

    def least_matches(self, threshold: float) -> dict[int, int]:
        """Map each number of compared values to the minimum matches a pair needs to remain a candidate.

        With a uniform prior and ``m`` matches in ``n`` values, the posterior similarity is
        Beta(m + 1, n - m + 1), so P(similarity >= threshold) equals P(Binomial(n + 1, threshold) <= m).
        """

        def required_matches(n: int) -> int:
            pmf = (
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(posterior < self.tolerance for posterior in accumulate(pmf))

        num_hashes = self.bands * self.rows
        return {
            n: required_matches(n)
            for n in [*range(self.step, num_hashes, self.step), num_hashes]
        }


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet ``min_matches`` at every step, pruning each pair as soon as it fails."""
    matches, start = np.zeros(len(left), np.int32), 0
    for stop, required in min_matches.items():
        values = signatures[:, start:stop]
        matches += (values[left] == values[right]).sum(axis=1, dtype=np.int32)
        keep_mask = matches >= required
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = stop
    return left, right
