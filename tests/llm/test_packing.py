"""Tests that packing plans stay within known bounds and packed sequences round-trip exactly."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.configurations import (
    best_fit_decreasing,
    plan_sequences,
    price_configurations,
)
from millrace.llm.inputs import default_tokenizer
from millrace.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import documents, random_text, load_shared_rows
from tests.support import assert_rows, data_dir


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        stops = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return pieces


def count_gapless_sequences(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_pricing_finds_best_configuration_per_length():
    prices = np.array([0, 0, 0, 1.0, 1.1, 0, 0, 3.0, 0, 0, 0])
    result = [
        sorted(filter(None, row)) for row in price_configurations(prices).tolist()
    ]
    assert result == [[3, 7], [3, 3, 4], [3, 7]]


@pytest.mark.parametrize("scale", [1, 50, 10**9])
def test_plan_covers_length_histogram_exactly(scale):
    rng = np.random.default_rng(scale)
    for capacity in (1, 2, 17, 64):
        histogram = rng.integers(0, 4 * scale, capacity + 1) * (
            rng.random(capacity + 1) < 0.6
        )
        histogram[0] = 0
        planned_counts = np.zeros_like(histogram)
        for lengths, count in plan_sequences(histogram).items():
            assert 0 < sum(lengths) <= capacity and count > 0
            np.add.at(planned_counts, list(lengths), count)
        assert planned_counts.tolist() == histogram.tolist()


def test_linear_program_beats_best_fit_decreasing_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert sum(best_fit_decreasing({}, histogram).values()) == 11_000
    assert sum(plan_sequences(histogram).values()) <= 9000 * 1.02


def test_edge_cases_round_trip_deterministically(spark, cramped_spark):
    rng = random.Random(3)
    rows = [(i, random_text(rng, rng.randint(1, 12))) for i in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (202, random_text(rng, 5000)),
    ]
    rows += [(300 + n_words, " a" * n_words) for n_words in (30, 31, 32, 63)]
    packed = pack_documents(documents(cramped_spark, rows), default_tokenizer(), 32, 2)
    assert_rows(
        packed.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(rows, 32),
    )

    pieces = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert count_gapless_sequences(pieces, 32) == len(sequences)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets and sequence.ids[
            4 * piece.offset :
        ].startswith(piece.ids)

    rerun = pack_documents(documents(spark, rows[::-1]), default_tokenizer(), 32, 2)
    assert Counter(rerun.collect()) == Counter(pieces)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), default_tokenizer(), 32, 2).count() == 0


def test_query_sequence_count_is_near_lower_bound(spark):
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(load_shared_rows("documents"), 1024)
    ]
    assert_rows([piece[:5] for piece in pieces], expected)
    assert (
        count_gapless_sequences(pieces, 1024)
        <= 1.003 * sum(piece.length for piece in pieces) / 1024
    )
