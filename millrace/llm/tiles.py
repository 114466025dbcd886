"""Pairwise comparison within arbitrarily large groups, using bounded-size tiles instead of materializing all pairs.

Each group is hash-partitioned into blocks, and a tile contains one or two blocks. A tile emits one *tally*
per linked member: its link count within the tile and the ``root`` of its local connected component.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from millrace.llm.components import connected_components, merge_labels
from millrace.llm.kernels import map_groups
from millrace.llm.staging import join_aggregate, stage

# Takes a tile and two arrays of row indices. Yields batches of linked pairs, each as two arrays of row indices.
LinkFinder = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]

# Columns that identify a tile within a group.
TILE_KEY = ["low_block", "high_block"]


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile containing its block, so each pair is compared in exactly one tile.

    Each member must have a unique ``node`` and its group's block count in ``blocks``. The added ``side`` is
    0 in a single-block tile; otherwise it is negative for the low block and positive for the high block.
    """
    own_block = pmod(xxhash64("node"), col("blocks"))
    other_block = col("other")
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_columns = {
        "low_block": least(own_block, other_block),
        "high_block": greatest(own_block, other_block),
        "side": own_block - other_block,
    }
    return replicated.withColumns(tile_columns).drop("other", "blocks")


def min_node_per_label(nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return, for each node, the smallest node with the same label."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels]


def tally_tiles(
    tiles: DataFrame, by: Sequence[str], find_links: LinkFinder
) -> DataFrame:
    """Run ``find_links`` on every tile and return the tallies ``(node, root, links)``.

    ``tiles`` is the output of ``replicate_to_tiles``. Each row represents ``copies`` original rows.
    """

    def count_links(tile: pa.RecordBatch) -> Sequence[np.ndarray]:
        nodes, copies, side = (
            tile[name].to_numpy() for name in ("node", "copies", "side")
        )
        labels = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        left_rows = np.flatnonzero(side <= 0)
        right_rows = np.flatnonzero(side >= 0)
        for left, right in (
            find_links(tile, left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else ()
        ):
            is_canonical_pair = (left < right) | (side[left] != 0)
            left = left[is_canonical_pair]
            right = right[is_canonical_pair]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            merge_labels(labels, left, right)
        is_linked = link_counts > 0
        return (
            nodes[is_linked],
            min_node_per_label(nodes, labels)[is_linked],
            link_counts[is_linked],
        )

    return map_groups(
        tiles, [*by, *TILE_KEY], count_links, "node bigint, root bigint, links bigint"
    )


def tally_links(
    members: DataFrame, by: Sequence[str], find_links: LinkFinder
) -> DataFrame:
    """Replicate ``members`` to tiles and run ``tally_tiles``. See ``replicate_to_tiles`` for the required columns."""
    return tally_tiles(replicate_to_tiles(members), by, find_links)


def with_connected_components(classes: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``leader`` to a staged table of equivalence classes (``node``, ``copies``, ``first``).

    ``n_links`` is the number of other rows linked to each row of the class, including its own duplicates.
    ``leader`` is the minimum ``first`` in the class's connected component.
    """
    tallies = stage(tallies)
    link_counts = tallies.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(connected_components(tallies), "node", "left")
    linked_nodes = linked_nodes.withColumn("root", coalesce("root", "node")).join(
        classes.select("node", "first"), "node"
    )
    linked_nodes = stage(linked_nodes)
    leaders = linked_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    nodes_with_leaders = join_aggregate(linked_nodes, leaders, "root").select(
        "node", "links", "leader"
    )
    return classes.join(nodes_with_leaders, "node", "left").select(
        *classes.columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("leader", "first").alias("leader"),
    )
