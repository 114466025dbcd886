"""Tests that source mixing matches an iterative reallocation reference and interleaves sources evenly."""

import random
from collections import Counter
from itertools import cycle

import pytest

from millrace.llm import queries
from millrace.llm.mixing import golden_stride, mix_sources, apply_mix
from tests.llm.corpus import documents, random_text, load_shared_rows, split_words
from tests.support import assert_rows, data_dir, make_df


def expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | shares
        capped_targets |= {
            source: float(max_epochs * sizes[source]) for source in over_cap
        }


def assert_meets_targets(result, rows) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), 1.5, 2
    )
    expected = [
        (row[0], len(split_words(row[1])), sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    assert_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in result],
        expected,
    )
    for row in result:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(
        ["big", "B", "é", "😀", "￮", "tiny", None], [30, 10, 10, 9, 8, 1, 8], k=300
    )
    rows = [
        (i, f" {random_text(rng, rng.randint(1, 40))}\n", "en", source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (400, None, None, "blank"),
        (401, " \n", None, "B"),
        (None, "no id", None, "B"),
    ]
    return rows + edge_cases + rows[:5] + [(402, random_text(rng, 3000), "en", "big")]


@pytest.fixture(scope="module")
def mix(cramped_spark, rows):
    return mix_sources(documents(cramped_spark, rows), (5, 2, 1), 1.5, 2, block_words=8)


def test_mix_meets_targets_and_is_deterministic_on_edge_cases(spark, rows, mix):
    result = mix.documents.collect()
    assert_meets_targets(result, rows)
    rerun = mix_sources(documents(spark, rows[::-1]), (5, 2, 1), 1.5, 2, block_words=8)
    assert_rows(rerun.documents, result)
    assert_rows(rerun.schedule, mix.schedule)


def test_every_schedule_prefix_preserves_source_proportions(mix):
    words_by_slot, source_by_slot = Counter(), {}
    for piece in mix.schedule.orderBy("slot", "offset").collect():
        assert (
            piece.offset == words_by_slot[piece.slot]
            and source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        )
        words_by_slot[piece.slot] += piece.length
    block_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    assert sum(n_words != 8 for n_words in words_by_slot.values()) <= len(block_counts)
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * count / len(words_by_slot)) < 4
            for name, count in block_counts.items()
        )


def test_mixed_documents_match_sampled_word_counts(cramped_spark, rows, mix):
    docs = documents(cramped_spark, rows)
    mixed = apply_mix(docs, mix)
    texts = {row[0]: row[1] for row in rows}
    actual_counts = Counter()
    expected_counts = Counter()
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text)
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in mix.documents.collect():
        expected_counts[row.doc_id] += row.taken
    assert mixed.columns == docs.columns and actual_counts == expected_counts


def test_accepts_weights_as_dataframe(spark):
    docs = documents(
        spark,
        [
            (i, "w " * 100, None, source)
            for i, source in enumerate(["a", "b", "c", None])
        ],
    )
    weights = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), (None, 3.0), ("absent", 9.0)],
    )
    result = mix_sources(docs, weights, budget=0.25).documents.select("source", "taken")
    assert_rows(result, [("a", 25), ("b", 0), ("c", 0), (None, 75)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), (5, 2, 1), 1.5, 2)
    assert_rows(mix.documents.select("target", "taken"), [(0.0, 0)] * len(rows))
    assert mix.schedule.count() == 0


def test_golden_stride_visits_every_slot():
    for n_slots in range(1, 300):
        stride = golden_stride(n_slots)
        assert len({slot * stride % n_slots for slot in range(n_slots)}) == n_slots


def test_query_meets_targets(spark):
    assert_meets_targets(
        queries.source_mix(spark, data_dir("sf0.01")).collect(),
        load_shared_rows("documents"),
    )
