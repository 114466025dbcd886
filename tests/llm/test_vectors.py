"""Test inner-product search and embedding deduplication against brute-force references."""

import math

import numpy as np
import pytest

from millrace.llm import embedding_dedup, neighbours, queries
from millrace.llm.embedding_dedup import (
    cosine_upper_bounds,
    link_near_duplicates,
    quantise,
)
from millrace.llm.neighbours import (
    RandomRotation,
    build_index,
    encode,
    search,
    signed_sums,
)
from millrace.llm.vectors import normalize_vectors
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    brute_force_components,
    load_shared_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, data_dir, make_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def to_valid_vector(vector) -> np.ndarray | None:
    values = np.array(vector or [], np.float32).astype(float)
    return values if np.isfinite(values).all() and values.any() else None


def brute_force_links(rows) -> list[tuple]:
    unit_vectors = [
        (
            None
            if (vector := to_valid_vector(row[1])) is None
            else vector / np.linalg.norm(vector)
        )
        for row in rows
    ]
    groups = [
        None if unit is None or row[2] is None else (row[2], len(unit))
        for row, unit in zip(rows, unit_vectors)
    ]
    return brute_force_components(
        [row[0] for row in rows],
        lambda i, j: groups[i]
        and groups[i] == groups[j]
        and unit_vectors[i] @ unit_vectors[j] >= 0.98,
    )


def brute_force_nearest(rows, query_stride: int, k: int) -> list[tuple]:
    vectors = {
        row[0]: vector
        for row in rows
        if row[0] is not None and (vector := to_valid_vector(row[1])) is not None
    }
    results = []
    for query_id, query in vectors.items():
        if query_id % query_stride == 0:
            candidates = [
                (-query @ v, vec_id)
                for vec_id, v in vectors.items()
                if vec_id != query_id and len(v) == len(query)
            ]
            results += [
                (query_id, rank, vec_id, -float(neg_score))
                for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
            ]
    return results


def embeddings(spark, rows):
    return with_clashing_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantised_cosine_upper_bound_is_valid_and_tight(width):
    unit_vectors, _ = normalize_vectors(
        np.random.default_rng(width).standard_normal((300, width))
    )
    slack = (
        cosine_upper_bounds(quantise(unit_vectors), quantise(unit_vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert 0 <= slack.min() and slack.max() < 0.03


def test_links_match_brute_force_with_small_tiles(cramped_spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((3, 16))
    vectors = [
        (centres[i % 3] + 0.15 * rng.standard_normal(16)) * (1 + i) for i in range(150)
    ]
    vectors = [vector.tolist() for vector in vectors]
    vectors += (
        [[math.cos(i / 11), math.sin(i / 11)] for i in range(40)]
        + vectors[:1] * 20
        + INVALID_VECTORS * 4
    )
    rows = [
        (1000 - i, vector, None if i % 25 == 7 else i % 2)
        for i, vector in enumerate(vectors)
    ]
    rows += [rows[3], (None, vectors[1], 1), (None, [5.0], 1)]
    assert_rows(
        link_near_duplicates(embeddings(cramped_spark, rows), 0.98, block_rows=16),
        brute_force_links(rows),
    )


def test_dedup_query_matches_brute_force(spark):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_links(load_shared_rows("embeddings"))
    ]
    assert_rows(queries.embedding_dedup(spark, data_dir("sf0.01")), expected)


def test_one_bit_estimates_are_unbiased_with_expected_standard_error():
    rng = np.random.default_rng(9)
    rotation = RandomRotation().matrix(48)
    vectors = rng.standard_normal((500, 48)) * rng.uniform(1, 9, (500, 1))
    query_vectors = rng.standard_normal((50, 48))
    code, scale, std_error = encode(vectors, rotation)
    unit_queries, _ = normalize_vectors(query_vectors)
    errors = (
        (unit_queries @ rotation) @ (2.0 * np.unpackbits(code, axis=1) - 1).T * scale
        - unit_queries @ vectors.T
    ) / std_error
    assert abs(errors.mean()) < 0.05 and 0.9 < errors.std() < 1.05


def test_search_handles_ties_and_edge_case_rows(cramped_spark):
    vectors = (
        [[1.0, 2.0]] * 12
        + [[-3.0, 1.0], [40.0, 0.0], [1.0, 2.0, 3.0], [7.0], [3.0, 2.0, 1.0]]
        + INVALID_VECTORS * 2
    )
    rows = [*enumerate(vectors), (0, vectors[0]), (None, [9.0, 9.0])]
    df = embeddings(cramped_spark, rows)
    actual = search(
        build_index(df), df.where("vec_id % 2 = 0"), 5, block_rows=6, block_queries=4
    )
    assert_rows(actual, brute_force_nearest(rows, 2, 5))


def assert_recall(actual, expected) -> None:
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [
        (score, expected_scores[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected_scores
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.99 * len(expected)
    assert all(math.isclose(*scores, rel_tol=1e-12) for scores in hits)


def test_recall_holds_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(10)
    vectors = (
        3 * rng.standard_normal((8, 32))[rng.integers(8, size=3000)]
        + rng.standard_normal((3000, 32))
    ) + 2
    rows = list(enumerate((vectors * rng.lognormal(0, 0.3, (3000, 1))).tolist()))
    df = embeddings(spark, rows)
    actual = search(build_index(df), df.where("vec_id % 50 = 0"), 10).collect()
    assert_recall(actual, brute_force_nearest(rows, 50, 10))


def test_search_query_meets_recall_target(spark):
    actual = queries.nearest_vectors(spark, data_dir("sf0.1")).collect()
    assert_recall(
        actual, brute_force_nearest(load_shared_rows("embeddings", "sf0.1"), 20, 20)
    )


def test_full_vectors_are_shuffled_only_to_candidate_tiles(spark, monkeypatch):
    rng = np.random.default_rng(5)
    shuffled_counts = []
    original_tally = embedding_dedup.tally_tiles
    vectors = rng.standard_normal((400, 48))
    vectors[:10] = vectors[10:20] + 0.01 * rng.standard_normal((10, 48))
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]

    def spy_tally_tiles(tiles, *args):
        shuffled_counts.append(tiles.count())
        return original_tally(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "tally_tiles", spy_tally_tiles)
    assert_rows(
        link_near_duplicates(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), 0.98, block_rows=40
        ),
        brute_force_links(rows),
    )
    assert shuffled_counts == [20]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert (
        link_near_duplicates(empty_df, 0.98).count()
        == search(build_index(empty_df), empty_df, 3).count()
        == 0
    )


def test_signed_sums_over_packed_bits_approximate_exact_sums():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 256, (200, 32), np.uint8)
    rotated = rng.standard_normal((20, 256))
    exact = rotated @ (2.0 * np.unpackbits(codes, axis=1) - 1).T
    assert (signed_sums(codes, rotated) - exact).std() < 0.15 * exact.std()


def test_few_candidates_are_reranked_despite_large_common_offset(spark, monkeypatch):
    rows = list(
        enumerate((50 + np.random.default_rng(4).standard_normal((3000, 96))).tolist())
    )
    rerank_counts = []
    original_rerank = neighbours._Tiles.rerank

    def spy_rerank(tiles, query_vectors, pairs, k):
        rerank_counts.append(pairs.count())
        return original_rerank(tiles, query_vectors, pairs, k)

    monkeypatch.setattr(neighbours._Tiles, "rerank", spy_rerank)
    # When two vectors share an id, the greater one is ignored.
    df = embeddings(spark, [*rows, (7, [99.0] * 96)])
    actual = search(build_index(df), df.where("vec_id % 100 = 0"), 10).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_nearest(rows, 100, 10)
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert sum(rerank_counts) < 0.1 * 30 * 3000
