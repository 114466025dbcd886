"""Merkle manifest for a dataset: one hash tree per source, plus a top-level tree over their subroots.

Digests are lower-case hex SHA-256, and each parent is the digest of its children's concatenated digests.
A node's *coordinate* is its ``tree``, its ``level`` above the leaves and its ``position`` in that level.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    zeroifnull,
)

from millrace.llm.kernels import ColumnBatch, map_group_batches
from millrace.llm.staging import stage, stage_with_row_ids
from millrace.operators.ordered import row_number, with_running_aggregates, total

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Id of the top-level tree, whose leaves are the subroots. A source's tree id is its subroot's position in it.
TOP_TREE_ID = -1

_NODE_SCHEMA = "tree bigint, level int, position bigint, width bigint, digest string"
# Sources with more leaves than this are treated as hot keys and numbered in slices.
_HOT_SOURCE_ROWS = 1000


class Manifest(NamedTuple):
    """The Merkle trees of a dataset and its overall ``root`` digest.

    ``leaves`` has one row per document: ``doc_id``, ``source``, ``leaf``, ``tree``, its ``position`` among that
    tree's ``width`` leaves, and its global ``ordinal``. ``nodes`` has the ``digest`` at every coordinate.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    sources: int
    arity: int

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. ``head`` is written last, so a partial write cannot be loaded."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        metadata = lit(self.root).cast("string"), lit(self.sources), lit(self.arity)
        self.leaves.sparkSession.range(1).select(*metadata).toDF(
            *self._fields[2:]
        ).write.parquet(f"{path}/head")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        metadata, leaves, nodes = (
            spark.read.parquet(f"{path}/{subdir}")
            for subdir in ("head", "leaves", "nodes")
        )
        return cls(leaves, nodes, *metadata.first())


def leaf_digest() -> Column:
    """Hash a row's ``LEAF_FIELDS``, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in LEAF_FIELDS)
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def parent_digest(children: Iterable[str]) -> str:
    """Hash the concatenated child digests. A single child is still rehashed."""
    return sha256("".join(children).encode()).hexdigest()


def _build_tile_levels(
    arity: int, height: int, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[ColumnBatch]:
    """Yield the nodes of the next ``height`` levels above each tile, stopping early at the tree's root."""
    digests = batch["digest"].to_pylist()
    new_nodes = []
    positions = batch["position"].to_numpy()
    first_rows = batch.take(tiles[:-1]).to_pydict()
    for (start, stop), tree, level, width in zip(
        pairwise(tiles), first_rows["tree"], first_rows["level"], first_rows["width"]
    ):
        order = start + np.argsort(positions[start:stop])
        level_digests, first_position, last_level = (
            [digests[i] for i in order],
            int(positions[order[0]]),
            level + height,
        )
        while width > 1 and level < last_level:
            level_digests = list(map(parent_digest, batched(level_digests, arity)))
            level, first_position, width = (
                level + 1,
                first_position // arity,
                -(-width // arity),
            )
            new_nodes += [
                (tree, level, position, width, digest)
                for position, digest in enumerate(level_digests, first_position)
            ]
    yield list(zip(*new_nodes))


def _build_trees(
    leaf_nodes: DataFrame, max_width: int, arity: int, tile_nodes: int
) -> DataFrame:
    """Build all tree nodes bottom-up from the leaves. Each pass reduces every aligned tile of a level to one node."""
    height, passes = 1, [leaf_nodes]
    while arity ** (height + 1) <= tile_nodes:
        height += 1
    while max_width > 1:
        frontier = passes[-1].where(
            (col("level") == height * (len(passes) - 1)) & (col("width") > 1)
        )
        tiled = frontier.withColumn("tile", expr(f"position div {arity**height}"))
        passes.append(
            stage(
                map_group_batches(
                    tiled,
                    ["tree", "tile"],
                    partial(_build_tile_levels, arity, height),
                    _NODE_SCHEMA,
                )
            )
        )
        max_width = -(-max_width // arity**height)
    return reduce(DataFrame.unionByName, passes)


def build_manifest(docs: DataFrame, arity: int, tile_nodes: int = 256) -> Manifest:
    """Build a Merkle manifest by hashing every document and combining ``arity`` adjacent nodes at a time.

    Leaves are sorted by ``doc_id`` within each source, and subroots by the bytes of their source. The last
    group in a level may have fewer children, and a single-leaf tree uses that leaf as its root. No task
    hashes more than ``tile_nodes`` nodes of a tree at once, regardless of source size.

    Null sources and ids sort first. Ties on id are broken by digest, and each duplicate row gets its own
    leaf. Null and empty fields hash differently. Empty input produces no leaves and a root of None.
    Columns outside ``LEAF_FIELDS`` are ignored.
    """
    if arity < 2:
        raise ValueError("a node has at least two children")
    hashed = stage_with_row_ids(
        docs.select("doc_id", "source", leaf_digest().alias("leaf")), "copy_no"
    )
    source_sizes = stage(hashed.groupBy("source").agg(count("*").alias("width")))
    trees = stage(
        with_running_aggregates(
            source_sizes,
            [],
            ["source"],
            stored=True,
            tree_no=row_number(),
            so_far=total("width"),
        )
    )
    num_sources, max_width = trees.agg(count("*"), zeroifnull(F.max("width"))).first()

    ranked = with_running_aggregates(
        hashed,
        ["source"],
        ["doc_id", "leaf", "copy_no"],
        True,
        _HOT_SOURCE_ROWS,
        leaf_no=row_number(),
    )
    positioned = ranked.join(
        trees.withColumnRenamed("source", "name"), col("source").eqNullSafe(col("name"))
    )
    positioned = positioned.withColumns(
        {"tree": col("tree_no") - 1, "position": col("leaf_no") - 1}
    )
    ordinal = (col("so_far") - col("width") + col("position")).alias("ordinal")
    leaves = stage(
        positioned.select(
            "doc_id", "source", "leaf", "tree", "position", "width", ordinal
        )
    )

    leaf_level = lit(0).alias("level")
    leaf_nodes = leaves.select(
        "tree", leaf_level, "position", "width", col("leaf").alias("digest")
    )
    nodes = _build_trees(leaf_nodes, max_width, arity, tile_nodes)
    top_leaf_columns = {
        "tree": lit(TOP_TREE_ID),
        "level": leaf_level,
        "position": col("tree"),
        "width": lit(num_sources),
    }
    top_nodes = _build_trees(
        stage(
            nodes.where(col("width") == 1)
            .withColumns(top_leaf_columns)
            .to(nodes.schema)
        ),
        num_sources,
        arity,
        tile_nodes,
    )
    root = top_nodes.where(col("width") == 1).agg(F.max("digest")).first()[0]
    return Manifest(leaves, nodes.unionByName(top_nodes), root, num_sources, arity)
