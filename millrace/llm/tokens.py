"""Vectorized byte-pair encoding (BPE).

The distinct pre-tokens of a batch are stored as one ragged array of symbols. Each iteration applies the
lowest-ranked merge of every pre-token at once. A pre-token with no applicable merge is finished, and its
remaining symbols are its tokens. The token ids match those of the ``tokenizers`` library.

A pre-token needs one iteration per merge rank it uses. It is therefore first split between any two bytes
that no merge can join, so that a very long pre-token is processed as many short segments.
"""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from millrace.llm.kernels import ColumnBatch, map_texts
from millrace.llm.pretokens import PreTokenizer
from millrace.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    text_bytes,
)

# Larger chunks contain more duplicate words, and each distinct word is encoded only once per chunk.
TOKENIZER_CHUNK_BYTES = 4 << 20


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise a code point from 256 up."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


class BytePairEncoder:
    """Byte-level BPE encoder loaded from a ``tokenizers`` JSON file. Other tokenizer types are rejected.

    The file is read at construction time, so executors do not need a copy. Special-token strings in the
    input are encoded as their token ids, and no extra tokens are inserted.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        pair_ids = np.array(
            [[vocabulary[a], vocabulary[b]] for a, b in merges], np.int64
        ).reshape(-1, 2)
        self._pairs = pd.Index((pair_ids[:, 0] << 32) | pair_ids[:, 1])
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self._no_rank = len(merges)
        self._byte_ids = np.array(
            [vocabulary[character] for character in _byte_alphabet()], np.int32
        )
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )
        char_to_byte = {
            character: byte for byte, character in enumerate(_byte_alphabet())
        }
        self._is_seam = np.zeros(1 << 16, bool)
        self._is_seam[
            [char_to_byte[a[-1]] << 8 | char_to_byte[b[0]] for a, b in merges]
        ] = True
        self._special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._splitter = PreTokenizer(self._special)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        distinct_pre_tokens, indices, text_offsets = self._pre_tokens(texts)
        _, offsets = self._merge(distinct_pre_tokens)
        return np.diff(lengths_to_offsets(np.diff(offsets)[indices])[text_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        distinct_pre_tokens, indices, text_offsets = self._pre_tokens(texts)
        token_ids, offsets = self._merge(distinct_pre_tokens)
        encoded = pa.LargeListArray.from_arrays(offsets, token_ids).take(indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, and the texts as a ragged array of indices into them."""
        data, text_offsets = text_bytes(texts)
        offsets = self._splitter.split(data, text_offsets)
        dict_encoded = to_binary_array(data, offsets).dictionary_encode()
        return (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32) | right)
        return np.where(ranks < 0, self._no_rank, ranks).astype(np.int32)

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges and return each pre-token's token ids as a ragged array."""
        data, byte_offsets = text_bytes(pre_tokens)
        output_starts = byte_offsets[:-1]
        lengths = np.diff(byte_offsets)
        # A finished pre-token's symbols are written to the output starting at its original byte offset.
        output_ids = np.full(len(data), -1, np.int32)
        for content, token_id in self._special.items():
            if (idx := pc.index(pre_tokens, content).as_py()) >= 0:
                output_ids[output_starts[idx]] = token_id
        is_ordinary = output_ids[output_starts] < 0
        data = data[np.repeat(is_ordinary, lengths)]
        output_starts = output_starts[is_ordinary]
        lengths = lengths[is_ordinary]

        byte_pairs = (data.astype(np.intp) << 8) | np.roll(data, -1)
        is_segment_start = ~np.roll(self._is_seam[byte_pairs], 1)
        is_segment_start[lengths_to_offsets(lengths)[:-1]] = True
        output_starts = concat_ranges(output_starts, lengths)[is_segment_start]
        lengths = np.diff(np.flatnonzero(is_segment_start), append=len(data))

        # ranks[i] is the merge rank of symbols i and i + 1.
        symbols = self._byte_ids[data]
        ranks = self._byte_ranks[byte_pairs]
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == self._no_rank
            output_ids[concat_ranges(output_starts[is_done], lengths[is_done])] = (
                symbols[concat_ranges(offsets[:-1][is_done], lengths[is_done])]
            )

            min_ranks = np.repeat(min_ranks, lengths)
            is_active = min_ranks != self._no_rank
            merge_positions = _without_overlaps(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_positions] = True

            active_idx = np.flatnonzero(is_active)
            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int32)[~is_done]
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            output_starts = output_starts[~is_done]
            merged_idx = np.flatnonzero(is_merged[active_idx])
            stale_idx = np.concatenate(
                [
                    merged_idx[merged_idx > 0] - 1,
                    merged_idx[merged_idx < len(symbols) - 1],
                ]
            )
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])

        has_token = output_ids >= 0
        return output_ids[has_token], lengths_to_offsets(has_token)[byte_offsets]


def _without_overlaps(places: np.ndarray) -> np.ndarray:
    """Resolve overlapping merge positions, as in ``aaaa``, by keeping every other one from the left."""
    indices = np.arange(len(places))
    run_starts = np.maximum.accumulate(indices * run_start_mask(places - indices))
    return places[(indices - run_starts) & 1 == 0]


def sanitize_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, in a single scan with no shuffle.

    ``tokenizer`` is the path to a ``BytePairEncoder`` file. Each input row produces one output row, even with a null
    or duplicate id. Null text is treated as empty. Empty input produces no rows. Other columns are ignored.
    """
    encoder = BytePairEncoder(tokenizer)

    def count_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        return (
            chunk["doc_id"],
            pc.binary_length(chunk["text"]).fill_null(0),
            encoder.count(chunk["text"]),
        )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_texts(
        docs.select("doc_id", sanitize_utf8_text()),
        count_chunk,
        schema,
        chunk_bytes=TOKENIZER_CHUNK_BYTES,
    )
