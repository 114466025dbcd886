"""Batched Merkle inclusion proofs using Octopus multiproofs (after Aumasson and Endignoux, 2018).

The proofs of adjacent leaves share most of their nodes. Each partition of leaves determines which
siblings cannot be computed from its own leaves, and only those are fetched, in a single join. The partition
then hashes up to the root once and builds every leaf's proof from the resulting nodes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    struct,
    transform,
)

from millrace.functions.columns import ColumnLike, as_column, holds
from millrace.llm.kernels import ColumnBatch
from millrace.llm.manifest import TOP_TREE_ID, Manifest, leaf_digest, parent_digest
from millrace.llm.parcels import map_by_address
from millrace.llm.ragged import lengths_to_offsets
from millrace.llm.staging import stage

# One entry per level: the concatenated digests of the node's left and right siblings.
PROOF_SCHEMA = "array<struct<before string, after string>>"
_NODE_KEY = ["tree", "level", "position"]


class _SiblingGroup(NamedTuple):
    """Nodes that share a parent. ``known`` lists the positions on the path from a leaf being proven to the root."""

    tree: int
    level: int
    positions: range
    known: list[int]


def _walk_to_root(
    arity: int, tree: int, width: int, positions: Iterable[int]
) -> Iterator[_SiblingGroup]:
    level, known = 0, sorted(set(positions))
    while width > 1:
        children_by_parent = {
            parent: list(children)
            for parent, children in groupby(known, lambda position: position // arity)
        }
        for parent, children in children_by_parent.items():
            yield _SiblingGroup(
                tree,
                level,
                range(arity * parent, min(arity * (parent + 1), width)),
                children,
            )
        level, known, width = level + 1, list(children_by_parent), -(-width // arity)


def _ancestor_sibling_groups(
    arity: int, sources: int, leaves: pa.RecordBatch
) -> tuple[list[_SiblingGroup], list[_SiblingGroup]]:
    """Return the sibling groups from the leaves to their subroots, and from the subroots to the root, bottom-up."""
    rows = sorted(
        zip(*(leaves[name].to_pylist() for name in ("tree", "width", "position")))
    )
    positions_by_tree = {
        key: [position for *_, position in tree_rows]
        for key, tree_rows in groupby(rows, lambda row: row[:2])
    }
    subtree_groups = [
        group
        for key, positions in positions_by_tree.items()
        for group in _walk_to_root(arity, *key, positions)
    ]
    return subtree_groups, list(
        _walk_to_root(
            arity, TOP_TREE_ID, sources, (tree for tree, _ in positions_by_tree)
        )
    )


def _find_missing_nodes(
    arity: int, sources: int, partition: int, leaves: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    subtree_groups, top_groups = _ancestor_sibling_groups(arity, sources, leaves)
    missing = [
        (partition, *group[:2], pos)
        for group in subtree_groups + top_groups
        for pos in group.positions
        if pos not in group.known
    ]
    if missing:
        yield list(zip(*missing))


def _build_partition_proofs(
    arity: int, sources: int, _: int, rows: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Compute the subroot, root and proof of each leaf in a partition from its leaves and the fetched nodes."""
    leaves = rows.filter(pc.is_valid(rows["row"]))
    digests = dict(
        zip(
            zip(*(rows[name].to_pylist() for name in _NODE_KEY)),
            rows["digest"].to_pylist(),
        )
    )
    steps, step_idx_by_node = [], {}

    def hash_sibling_groups(groups: list[_SiblingGroup]) -> None:
        for tree, level, positions, known in groups:
            siblings = [digests[tree, level, position] for position in positions]
            digests[tree, level + 1, positions[0] // arity] = parent_digest(siblings)
            for position in known:
                step_idx_by_node[tree, level, position] = len(steps)
                steps.append(
                    (
                        "".join(siblings[: position % arity]),
                        "".join(siblings[position % arity + 1 :]),
                    )
                )

    def get_path(tree: int, position: int) -> tuple[list[int], str]:
        """Return the indices of the proof steps from a leaf to the root of its tree, and that root's digest."""
        node, step_indices = (tree, 0, position), []
        while node in step_idx_by_node:
            step_indices.append(step_idx_by_node[node])
            node = tree, node[1] + 1, node[2] // arity
        return step_indices, digests[node]

    subtree_groups, top_groups = _ancestor_sibling_groups(arity, sources, leaves)
    hash_sibling_groups(subtree_groups)
    trees = leaves["tree"].to_pylist()
    subtree_paths, subroots = zip(*map(get_path, trees, leaves["position"].to_pylist()))
    digests |= {
        (TOP_TREE_ID, 0, tree): subroot for tree, subroot in zip(trees, subroots)
    }
    hash_sibling_groups(top_groups)
    top_paths = {tree: get_path(TOP_TREE_ID, tree) for tree in set(trees)}

    paths = [path + top_paths[tree][0] for path, tree in zip(subtree_paths, trees)]
    shared_steps = pa.array(
        steps, pa.struct([("before", pa.string()), ("after", pa.string())])
    )
    expanded_steps = shared_steps.take(
        pa.array([step_idx for path in paths for step_idx in path], pa.int64())
    )
    proofs = pa.LargeListArray.from_arrays(
        lengths_to_offsets(list(map(len, paths))), expanded_steps
    )
    yield leaves["row"], subroots, [top_paths[tree][1] for tree in trees], proofs


def _partition_leaves(leaves: DataFrame, partition_leaves: int) -> DataFrame:
    address = expr(f"ordinal div {partition_leaves}").alias("address")
    node_cols = (
        "tree",
        lit(0).alias("level"),
        "position",
        "width",
        col("leaf").alias("digest"),
    )
    return leaves.select(address, *node_cols, struct("*").alias("row"))


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, partition_leaves: int = 1024
) -> DataFrame:
    """Return the minimal set of nodes that proves all leaves of each partition, keyed by ``address``."""
    leaf_positions = _partition_leaves(leaves, partition_leaves).drop("digest", "row")
    schema = "address bigint, tree bigint, level int, position bigint"
    missing_nodes = map_by_address(
        leaf_positions,
        partial(_find_missing_nodes, manifest.arity, manifest.sources),
        schema,
    )
    return missing_nodes.hint("shuffle_hash").join(manifest.nodes, _NODE_KEY)


def add_merkle_proofs(
    manifest: Manifest, leaves: DataFrame, partition_leaves: int = 1024
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to all or some rows of ``manifest.leaves``. The input is read twice.

    Each partition holds the selected leaves from a range of ``partition_leaves`` consecutive leaves. A
    single-leaf dataset has an empty proof. Existing columns with those three names are replaced; others are kept.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    leaf_nodes = _partition_leaves(leaves, partition_leaves)
    all_nodes = leaf_nodes.unionByName(
        build_multiproofs(manifest, leaves, partition_leaves), allowMissingColumns=True
    )
    schema = f"row struct<{leaves.schema.toNullable().toDDL()}>, subroot string, root string, proof {PROOF_SCHEMA}"
    with_proofs = map_by_address(
        all_nodes,
        partial(_build_partition_proofs, manifest.arity, manifest.sources),
        schema,
    )
    return with_proofs.select("row.*", "subroot", "root", "proof")


def compute_root_from_proof(leaf: ColumnLike, proof: ColumnLike) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof. No manifest is required."""
    return aggregate(
        proof,
        as_column(leaf),
        lambda node, step: sha2(concat(step.before, node, step.after), 256),
    )


def proof_digest(proof: ColumnLike) -> Column:
    """Hash a proof's sibling digests, ordered bottom-up and left to right."""
    return sha2(
        concat_ws("", transform(proof, lambda step: concat(step.before, step.after))),
        256,
    )


def _join_copy_digests(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Return ``manifest.leaves`` with the digest of each leaf's matching row in the copy as ``presented``."""
    copy_digests = stage(
        copy.select(col("doc_id").alias("id"), leaf_digest().alias("leaf")).distinct()
    )
    altered = copy_digests.join(manifest.leaves.hint("merge"), "leaf", "left_anti")
    fallback_digests = altered.groupBy("id").agg(F.min("leaf").alias("stand_in"))
    intact = copy_digests.select("leaf", col("leaf").alias("intact"))
    matched = manifest.leaves.join(intact.hint("merge"), "leaf", "left")
    matched = matched.join(
        fallback_digests.hint("merge"), col("doc_id").eqNullSafe(col("id")), "left"
    )
    return matched.select(
        *manifest.leaves.columns, coalesce("intact", "stand_in").alias("presented")
    )


def audit_copy(
    manifest: Manifest, copy: DataFrame, partition_leaves: int = 1024
) -> DataFrame:
    """Verify a copy of the documents, returning every leaf with its proof, ``folded_root`` and ``verified`` flag.

    The root is recomputed from the copy's row and the manifest's proof. An identical row is used if there is
    one, otherwise the altered row with the same ``doc_id`` and the smallest digest. A document missing from
    the copy has a null ``folded_root`` and is not verified. For added rows, see ``find_unlisted_rows``.
    """
    with_proofs = add_merkle_proofs(
        manifest, stage(_join_copy_digests(manifest, copy)), partition_leaves
    )
    with_roots = with_proofs.withColumn(
        "folded_root", compute_root_from_proof("presented", "proof")
    )
    return with_roots.withColumn("verified", holds(col("folded_root") == manifest.root))


def find_unlisted_rows(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Return the rows of a copy that are not in the manifest because they were altered or added."""
    hashed = copy.select(leaf_digest().alias("leaf"), struct("*").alias("row"))
    return hashed.join(manifest.leaves, "leaf", "left_anti").select("row.*")
