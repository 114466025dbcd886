"""Feature extraction for the two views of the quality classifier.

The content view uses a document's words and characters. The metadata view uses only page-level properties:
source, language, and the sizes of the text and its lines. Features are scaled to roughly [0, 1].
"""

import string
import zlib

import numpy as np
import pyarrow as pa

from millrace.llm.ragged import lengths_to_offsets, owners, run_start_mask, text_bytes
from millrace.llm.words import TokenizedTexts, mix64

# Character classes whose frequencies are features. All remaining bytes form one extra class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8
# Scale down the source and language one-hot features so that they need many examples to have an effect.
_ONE_HOT_SCALE = 0.1
# Line lengths are binned by powers of two: under 4 bytes, under 8, under 16, and so on.
_LINE_LENGTH_BINS = 10


def _sqrt_frequencies(
    categories: np.ndarray, counts: np.ndarray, num_categories: int
) -> np.ndarray:
    """Return the square root of each category's relative frequency in each sequence of a ragged array."""
    histogram = np.bincount(
        owners(counts) * num_categories + categories,
        minlength=len(counts) * num_categories,
    )
    return np.sqrt(
        histogram.reshape(len(counts), num_categories) / np.maximum(counts, 1)[:, None]
    )


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of values that duplicate an earlier one in each sequence of a ragged array."""
    sorted_keys = np.sort((owners(counts) << 40) | (hashes >> 24).astype(np.int64))
    return np.diff(
        lengths_to_offsets(~run_start_mask(sorted_keys))[lengths_to_offsets(counts)]
    ) / np.maximum(counts, 1)


def content_features(texts: pa.Array) -> np.ndarray:
    """Compute character class, hashed word and word length frequencies, plus repetition rates."""
    words = TokenizedTexts(texts)
    hashes, counts = words.hashes(), words.counts
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHAR_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id

    prev_hashes = np.where(
        run_start_mask(owners(counts)), np.uint64(0), np.roll(hashes, 1)
    )
    length_bins = np.minimum((words.ends - words.starts - 1) // 3, 7)
    return np.column_stack(
        [
            _sqrt_frequencies(
                byte_to_class[words.data],
                np.diff(words.text_offsets),
                len(_CHAR_CLASSES) + 1,
            ),
            _sqrt_frequencies(
                (hashes % _WORD_BUCKETS).astype(np.int64), counts, _WORD_BUCKETS
            ),
            _sqrt_frequencies(length_bins, counts, 8),
            _sqrt_frequencies(hashes == prev_hashes, counts, 2)[:, 1] ** 2,
            _duplicate_fraction(hashes, counts),
            _duplicate_fraction(mix64(hashes) + prev_hashes, counts),
        ]
    ).astype(np.float32)


def _hashed_one_hot(values: pa.Array, num_buckets: int) -> np.ndarray:
    bucket_ids = [
        zlib.crc32(value or b"") % num_buckets
        for value in values.cast(pa.large_binary()).to_pylist()
    ]
    return _ONE_HOT_SCALE * np.eye(num_buckets)[bucket_ids]


def metadata_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array
) -> np.ndarray:
    """Compute hashed source and language, text size, line count, line length bins and compression ratio."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    line_counts = np.diff(np.searchsorted(line_offsets, offsets))
    length_bins = np.clip(
        np.log2(np.diff(line_offsets)).astype(np.int64) - 1, 0, _LINE_LENGTH_BINS - 1
    )
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [
            len(codec.compress(data[start:stop]))
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    return np.column_stack(
        [
            _hashed_one_hot(sources, _SOURCE_BUCKETS),
            _hashed_one_hot(languages, _LANGUAGE_BUCKETS),
            np.log1p(sizes) / 10,
            np.log1p(line_counts) / 5,
            _sqrt_frequencies(length_bins, line_counts, _LINE_LENGTH_BINS),
            np.minimum(compressed_sizes / np.maximum(sizes, 1), 1),
        ]
    ).astype(np.float32)
