"""Vectorized whitespace tokenization and 64-bit n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from millrace.llm.ragged import lengths_to_offsets, concat_ranges, text_bytes

# A word is a run of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` bytes. ``data`` must contain at least ``length`` bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_hashes = mix64(
        np.ndarray(len(data), "<u8", padded, strides=(1,)) << 8 * max(8 - length, 0)
    )
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes *= _HASH_STEP
        hashes += block_hashes[offset : offset + len(hashes)]
    return hashes


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at ``text_offsets[t]`` in ``data`` and
    has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = text_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_offsets = 8 * concat_ranges(0, block_counts)
        remaining_lengths = (np.repeat(lengths, block_counts) - block_offsets).astype(
            np.uint64
        )
        word_blocks = uint64_view[
            np.repeat(self.starts, block_counts) + block_offsets
        ] << 8 * (8 - np.minimum(remaining_lengths, 8))
        return np.add.reduceat(
            mix64(mix64(word_blocks) + remaining_lengths * _HASH_STEP),
            lengths_to_offsets(block_counts)[:-1],
        )

    def gram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams, in order, and the n-gram count of each text.

        A text with at least one but fewer than ``n`` words produces a single n-gram of all its words.
        """
        padded_counts = np.where(self.counts > 0, np.maximum(self.counts, n), 0)
        padded_offsets = lengths_to_offsets(padded_counts)
        word_hashes = np.zeros(padded_offsets[-1] + n, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(n):
            ngram_hashes *= _HASH_STEP
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_counts = np.maximum(padded_counts - n + 1, 0)
        return (
            mix64(ngram_hashes[concat_ranges(padded_offsets[:-1], ngram_counts)]),
            ngram_counts,
        )
