"""An FM-index over one shard's passages, with vectorized search for batches of passages.

The Burrows-Wheeler transform is stored in a wavelet tree with one packed bit vector per level. Matching
statistics follow Ohlebusch, Gog and Kügel (2010): extend a match by backward search, and on failure
truncate it from the right by moving to the parent LCP (longest common prefix) interval.
"""

import numpy as np

from millrace.llm.ragged import lengths_to_offsets, concat_ranges, run_start_mask

_SEPARATOR = 0


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & self._masks[positions & 63]
        )


class WaveletTree:
    """A symbol sequence in wavelet matrix layout, least significant bit first.

    Each level is one pass of a stable radix sort. Following a symbol's bits through the levels therefore
    maps a position to the number of smaller symbols plus the symbol's rank, which is the LF mapping
    used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> level) & 1 == 1
            self._levels.append((BitVector(is_set), len(symbols) - int(is_set.sum())))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol and position, count all smaller symbols plus equal symbols before that position."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            positions = np.where(
                (symbols >> level) & 1, num_zeros + ones_before, positions - ones_before
            )
        return positions


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP of each suffix and the next.

    Separators are all treated as distinct, so the number of passes depends only on the longest passage.
    """
    is_separator = text == _SEPARATOR
    ranks = np.where(
        is_separator, np.cumsum(is_separator) - 1, text + is_separator.sum()
    ).astype(np.int32)
    ranks_by_level = []
    while True:
        rank_pairs = (ranks.astype(np.int64) << 32) | np.roll(
            ranks, -(1 << len(ranks_by_level))
        )
        ranks_by_level.append(ranks)
        suffix_array = np.argsort(rank_pairs)
        is_run_start = run_start_mask(rank_pairs[suffix_array])
        if is_run_start.all():
            break
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = np.cumsum(is_run_start)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value, and 0 for the rest."""
    indices = np.where(values > 0, np.arange(len(values)) - 1, 0).astype(np.int32)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices


class FMIndex:
    """An FM-index over passages given as a ragged array of positive symbols.

    Passages flagged in ``is_duplicated`` are counted as if they had been indexed twice.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, is_duplicated: np.ndarray
    ):
        text = np.full(len(symbols) + len(lengths), _SEPARATOR, np.int32)
        text[concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)] = symbols
        suffix_array, lcp = _sort_suffixes(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._doubled = BitVector(np.repeat(is_duplicated, lengths + 1)[suffix_array])
        self._shared = np.pad(lcp, 1).astype(np.min_scalar_type(lengths.max()))
        self._wider_first = _previous_smaller(self._shared)
        self._wider_stop = self._size - _previous_smaller(self._shared[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, occurrences: int
    ) -> np.ndarray:
        """Return the length of the longest match at each query position indexed at least ``occurrences`` times."""
        statistics = np.zeros(len(symbols), np.int64)
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1][lengths > 0]
        positions = offsets[1:][lengths > 0] - 1
        match_lengths = np.zeros(len(positions), np.int64)
        intervals = np.tile([[0], [self._size]], len(positions))
        while len(positions):
            extended = self._transform.sorted_places(symbols[positions], intervals)
            weighted_bounds = extended + self._doubled.rank(extended)
            can_extend = weighted_bounds[1] - weighted_bounds[0] >= occurrences
            must_shorten = ~can_extend & (match_lengths > 0)

            boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]], *intervals
            )
            intervals = np.where(
                can_extend,
                extended,
                [self._wider_first[boundary], self._wider_stop[boundary]],
            )
            match_lengths = np.where(
                can_extend, match_lengths + 1, self._shared[boundary]
            )
            statistics[positions] = match_lengths
            positions = positions - ~must_shorten

            active = positions >= starts
            starts = starts[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals[:, active]
        return statistics
