"""Tests for manifests, multiproofs and audits, using a pure-Python Merkle tree reference."""

import random

import pytest
from pyspark.sql.functions import col, isnull, lit

from millrace.llm import queries
from millrace.llm.manifest import TOP_TREE_ID, Manifest, build_manifest
from millrace.llm.proofs import (
    audit_copy,
    compute_root_from_proof,
    build_multiproofs,
    proof_digest,
    add_merkle_proofs,
    find_unlisted_rows,
)
from tests.llm.corpus import documents, random_text
from tests.llm.merkle import expected_audit_rows, leaf_of
from tests.support import assert_rows


def summary(audit_df):
    return audit_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof"),
        "folded_root",
        "verified",
    )


def edge_case_documents() -> list[tuple]:
    rng = random.Random(3)
    # The last two sources sort in opposite orders in UTF-8 and UTF-16.
    sources = (
        ["hot"] * 1500
        + [None] * 10
        + [""] * 9
        + ["lone", "b", "b", "B", "～", "\U0001f600"]
    )
    sources += [f"small{i % 30}" for i in range(80)]
    ids = rng.sample(range(-500, 5000), len(sources))
    rows = [
        (doc_id, random_text(rng, 3), "en", source, 12)
        for doc_id, source in zip(ids, sources)
    ]
    rows += [
        (6000, None, None, "b", None),
        (6003, "", "", "b", 0),
        (6006, "-", "-", "b", -1),
        (None,) * 5,
    ]
    return rows + [
        (6001, "é\n" * 200_000, "fr", "hot", 1),
        (6001, "same id", "fr", "hot", 1),
        rows[0],
        rows[0],
    ]


def with_altered_text(row: tuple) -> tuple:
    """Simulate corruption by altering the text if the document's id is a multiple of three."""
    return (
        (row[0], f"{row[1]}!", *row[2:])
        if row[0] is not None and row[0] % 3 == 0
        else row
    )


@pytest.mark.parametrize(
    ("arity", "tile_nodes", "partition_leaves"), [(3, 9, 50), (2, 256, 1024), (5, 1, 7)]
)
def test_audit_matches_brute_force_on_edge_cases(
    cramped_spark, arity, tile_nodes, partition_leaves
):
    rows = edge_case_documents()
    manifest = build_manifest(documents(cramped_spark, rows), arity, tile_nodes)
    audit_df = audit_copy(
        manifest,
        documents(cramped_spark, list(map(with_altered_text, rows))),
        partition_leaves,
    )
    assert_rows(summary(audit_df), expected_audit_rows(rows, arity, with_altered_text))


@pytest.mark.parametrize("count", [0, 1, 4])
def test_audit_handles_empty_and_tiny_datasets(cramped_spark, count):
    rows = [(i, "text", "en", "only", 4) for i in range(count)]
    docs = documents(cramped_spark, rows)
    assert_rows(
        queries.audit_against_manifest(docs, docs), expected_audit_rows(rows, 3)
    )


ROWS = [(i, f"text {i}", "en", "a" if i < 27 else "b", 6) for i in range(30)]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    build_manifest(documents(spark, ROWS), 3).save(path)
    return Manifest.load(spark, path)


def test_multiproof_omits_nodes_derivable_from_leaves(saved):
    def get_proof_nodes(*doc_ids):
        nodes = build_multiproofs(
            saved, saved.leaves.where(col("doc_id").isin(*doc_ids))
        )
        return sorted(map(tuple, nodes.select("tree", "level", "position").collect()))

    assert get_proof_nodes(0, 1, 2, 4) == [
        (TOP_TREE_ID, 0, 1),
        (0, 0, 3),
        (0, 0, 5),
        (0, 1, 2),
        (0, 2, 1),
        (0, 2, 2),
    ]
    assert get_proof_nodes(*range(30)) == []


def test_proofs_of_sparse_leaves_reproduce_saved_root(saved):
    proofs_df = add_merkle_proofs(
        saved,
        saved.leaves.where(col("doc_id") % 7 == 0).withColumn("proof", lit(1)),
        10,
    )
    assert_rows(
        proofs_df.select("doc_id", compute_root_from_proof("leaf", "proof")),
        [(i, saved.root) for i in range(0, 30, 7)],
    )
    assert saved.root == expected_audit_rows(ROWS, 3)[0][3]


def test_detects_missing_moved_and_added_documents(spark, saved):
    moved = (*ROWS[1][:3], "b", 6)
    added = (99, "new", "en", "a", 3)
    copy_df = documents(spark, [moved, *ROWS[2:], added])
    failed_df = audit_copy(saved, copy_df).where(~col("verified"))
    result = failed_df.select("doc_id", "presented", isnull("folded_root"))
    assert_rows(result, [(0, None, True), (1, leaf_of(moved), False)])
    assert_rows(find_unlisted_rows(saved, copy_df).select("doc_id"), [(1,), (99,)])
