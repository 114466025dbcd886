"""Test that document similarity search is exact within a tile and its shuffle volume is linear."""

import random

import pyarrow as pa
import pytest

from millrace.operators.best_holders import find_top_matches
from millrace.operators.similarity import _search_tiles
from tests.support import make_df, sorted_rows, count_shuffled_rows


def make_profiles(count: int) -> tuple[list[dict], list[dict]]:
    rng = random.Random(count)
    queries = []
    candidates = []
    for doc_id in rng.sample(range(count), count):
        terms = [
            "all",
            *sorted(set(rng.choices("bcdefghijk", range(1, 11), k=rng.randint(0, 4)))),
        ]
        queries.append(
            {"id": doc_id, "keywords": terms, "floor": rng.choice([0.0, 1.0, 2.5])}
        )
        candidates.append(
            {
                "id": doc_id,
                "terms": terms,
                "weights": [rng.randint(2, 6) / 4 for _ in terms],
            }
        )
    return queries, candidates


def brute_force(queries: list[dict], candidates: list[dict], k: int) -> list[tuple]:
    def iter_matches(query: dict):
        for candidate in candidates:
            score = sum(
                w
                for term, w in zip(candidate["terms"], candidate["weights"])
                if term in query["keywords"]
            )
            if score >= query["floor"]:
                yield -score, candidate["id"]

    return sorted_rows(
        [
            (q["id"], doc_id, -score)
            for q in queries
            for score, doc_id in sorted(iter_matches(q))[:k]
        ]
    )


@pytest.mark.parametrize("max_pairs", [7, 500, 10**6])
def test_tile_search_matches_brute_force_for_any_split_size(max_pairs):
    queries, candidates = make_profiles(150)
    matches = find_top_matches(
        pa.Table.from_pylist(queries), pa.Table.from_pylist(candidates), 5, max_pairs
    )
    assert sorted_rows(matches) == brute_force(queries, candidates, 5)


def test_candidates_with_common_term_are_not_shuffled_once_per_block(spark):
    queries, candidates = make_profiles(1000)
    queries_df = make_df(
        spark, "id bigint, keywords array<string>, floor double", queries
    )
    vectors_df = make_df(
        spark, "id bigint, terms array<string>, weights array<double>", candidates
    )

    def run_search() -> None:
        assert sorted_rows(
            _search_tiles(queries_df, vectors_df, 2, 50).drop("rank_no")
        ) == brute_force(queries, candidates, 2)

    assert count_shuffled_rows(spark, run_search) < 40 * len(candidates)
