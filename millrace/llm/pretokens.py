"""A vectorized implementation of the byte-level pre-tokenizer's split rule.

A pre-token is a run of letters, of digits or of other symbols, with at most one leading space; an
English contraction; or a run of whitespace, excluding its last character if anything follows.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.ragged import concat_ranges

# Suffixes that form a pre-token together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_NUM_CODE_POINTS = 0x110000


def _classify_character(character: str) -> int:
    """Classify a character by probing the tokenizers library, so that both use the same Unicode version."""
    splitter = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


class PreTokenizer:
    """Finds pre-token boundaries. Each ``reserved`` string is a single pre-token wherever it occurs."""

    def __init__(self, reserved: Collection[bytes]):
        longest_first = sorted(reserved, key=len, reverse=True)
        self._reserved = (
            re.compile(b"|".join(map(re.escape, longest_first))) if reserved else None
        )
        self._byte_kinds = bytes(
            _classify_character(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")
        self._wide_kinds: np.ndarray | None = None

    def split(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of all pre-tokens in the concatenated UTF-8 bytes of a batch of texts."""
        raw = data.tobytes()
        reserved_spans = self._reserved_spans(raw, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[reserved_spans.ravel()] = True

        char_classes = self._kinds(raw)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # The last character of a whitespace run becomes its own pre-token or, if it is a space, joins the next one.
        is_whitespace = char_classes == _SPACE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace & (data[:-1] < 0x80)
        is_start[1:-1] &= ~(is_last_whitespace & (data[:-1] == 0x20))
        multibyte_ends = np.flatnonzero(is_last_whitespace & (data[:-1] >= 0x80))
        is_start[multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)] = (
            True
        )

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

        is_start[
            concat_ranges(
                reserved_spans[:, 0] + 1,
                reserved_spans[:, 1] - reserved_spans[:, 0] - 1,
            )
        ] = False
        return np.flatnonzero(is_start)

    def _reserved_spans(self, raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._reserved and self._reserved.search(raw):
            for start, stop in zip(text_offsets, text_offsets[1:]):
                spans += [
                    match.span() for match in self._reserved.finditer(raw, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character that it belongs to."""
        char_classes = np.frombuffer(
            bytearray(raw.translate(self._byte_kinds)), np.uint8
        )
        data = np.frombuffer(raw + bytes(3), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        code_points = data[lead_offsets] & (0x7F >> widths)
        for offset in (1, 2, 3):
            code_points = np.where(
                offset < widths,
                (code_points << 6) | (data[lead_offsets + offset] & 0x3F),
                code_points,
            )

        if self._wide_kinds is None:
            self._wide_kinds = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.uint8)
        for code_point in np.unique(
            code_points[self._wide_kinds[code_points] == _UNKNOWN]
        ):
            self._wide_kinds[code_point] = _classify_character(chr(code_point))
        char_classes[concat_ranges(lead_offsets, widths)] = np.repeat(
            self._wide_kinds[code_points], widths
        )
        return char_classes
