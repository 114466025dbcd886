"""A Jaccard self-join on word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Documents with identical shingle sets form an equivalence class, and only classes are compared.
2. Classes that match in a band of their MinHash signatures are candidates. Their signatures are
   compared incrementally, and a pair is pruned once it is unlikely to reach the threshold.
3. The remaining pairs group classes into connected components. Only these texts are read again, and
   their shingle intersections are counted exactly.

Both comparisons run in tiles that emit one row per class, so the pairs within a cluster of near duplicates
are never shuffled. Pairs are materialized only for large, sparse components, such as a chain of revisions,
where the cost then scales with the number of remaining pairs instead of quadratically with component size.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nullif,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from millrace.llm.components import connected_components, merge_labels
from millrace.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    fetch_texts,
    key_columns,
    select_keyed_rows,
    select_keyed_texts,
    split_by_bloom_filter,
    unpack_rows,
)
from millrace.llm.kernels import ColumnBatch, map_group_batches, map_texts
from millrace.llm.minhash import MinHash, shingle_sets, filter_candidate_pairs
from millrace.llm.ragged import (
    from_matrix,
    lengths_to_offsets,
    owners,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    to_matrix,
)
from millrace.llm.staging import (
    join_aggregate,
    stage,
    stage_with_row_ids,
    stage_and_clean_up,
)
from millrace.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    min_node_per_label,
    tally_links,
    with_connected_components,
)
from millrace.llm.words import mix64

# Two checksums over the shingle hashes that together fingerprint a shingle set.
_SET_HASH_COLUMNS = ["set_sum", "set_check"]
_SKETCH_SCHEMA = (
    f"{KEY_SCHEMA}, set_sum bigint, set_check bigint, n_bytes bigint, signature binary"
)
_PAIR_BATCH_SIZE = 1 << 15
_MATRIX_CELLS = 1 << 22
_BLOCK_BYTES = 2 << 20
# Per text, verifying about this many individual pairs costs as much as comparing against one more block.
_PAIRS_PER_BLOCK = 4


def _compute_sketches(
    words: int, minhash: MinHash, chunk: pa.RecordBatch
) -> ColumnBatch:
    shingles, sizes = shingle_sets(chunk["text"], words)
    chunk, sizes = chunk.filter(sizes > 0), sizes[sizes > 0]
    checksums = (
        np.add.reduceat(hashes, lengths_to_offsets(sizes)[:-1])
        for hashes in (shingles, mix64(shingles))
    )
    signatures = from_matrix(minhash.signatures(shingles, sizes))
    return (
        chunk["id"],
        chunk["digest"],
        *(checksum.view(np.int64) for checksum in checksums),
        chunk["n_bytes"],
        signatures,
    )


def _candidate_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Iterator[tuple]]:
    """Return the distinct nodes in a batch of tiles, their signatures, and chunks of candidate index pairs."""
    tile = owners(np.diff(tiles))
    batch = batch.take(np.lexsort((batch["side"].to_numpy(), tile)))
    side = batch["side"].to_numpy()
    nodes, first_rows, node_indices = np.unique(
        batch["node"].to_numpy(), return_index=True, return_inverse=True
    )

    # Pair each row with the later rows of its own block, or with all rows of the tile's second block.
    second_block_starts = tiles[:-1] + np.add.reduceat(
        side < 0, tiles[:-1], dtype=np.int64
    )
    pair_starts = np.where(
        side == 0, np.arange(len(side)) + 1, second_block_starts[tile]
    )
    pair_counts = np.where(side > 0, 0, tiles[1:][tile] - pair_starts)
    pairs = (
        (
            np.repeat(node_indices[rows], pair_counts[rows]),
            node_indices[concat_ranges(pair_starts[rows], pair_counts[rows])],
        )
        for rows in chunk_slices(pair_counts, _PAIR_BATCH_SIZE)
    )
    return nodes, to_matrix(batch["signature"])[first_rows], pairs


def _emit_spanning_forest(
    least_matches: dict[int, int], batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[ColumnBatch]:
    """Yield a spanning forest of the pairs that pass pruning, skipping pairs that are already connected."""
    nodes, signatures, pairs = _candidate_pairs(batch, tiles)
    labels = np.arange(len(nodes))
    for left, right in pairs:
        disconnected = labels[left] != labels[right]
        merge_labels(
            labels,
            *filter_candidate_pairs(
                signatures, left[disconnected], right[disconnected], least_matches
            ),
        )
    roots = min_node_per_label(nodes, labels)
    yield nodes[nodes != roots], roots[nodes != roots]


def _emit_surviving_pairs(
    least_matches: dict[int, int], batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[ColumnBatch]:
    nodes, signatures, pairs = _candidate_pairs(batch, tiles)
    for left, right in pairs:
        yield nodes[
            np.sort(
                filter_candidate_pairs(signatures, left, right, least_matches), axis=0
            )
        ]


def _band_entries(classes: DataFrame, minhash: MinHash, block_rows: int) -> DataFrame:
    """Return a row per class and shared LSH ``bucket``, with the bucket's size (``crowd``) and number of ``blocks``."""
    band_hashes = [
        xxhash64(
            lit(band), substring("signature", 1 + band * minhash.rows, minhash.rows)
        )
        for band in range(minhash.bands)
    ]
    entries = classes.select("node", explode(array(*band_hashes)).alias("bucket"))
    shared_buckets = stage(
        entries.groupBy("bucket").agg(count("*").alias("crowd")).where(col("crowd") > 1)
    )
    members = stage(entries.join(shared_buckets.hint("shuffle_hash"), "bucket"))
    return members.withColumn("blocks", ceil(col("crowd") / block_rows))


def _groups_to_verify(
    classes: DataFrame, threshold: float, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return the classes that still have a candidate after pruning, with the ``groups`` each is compared in.

    A group is a whole component, or a single pair from a sparse one. Each pair appears in at most one group.
    """
    entries = _band_entries(classes, minhash, block_rows)
    least_matches = minhash.least_matches(threshold)

    def prune_candidates(
        entries_df: DataFrame, emit: Callable[..., Iterator[ColumnBatch]]
    ) -> DataFrame:
        tiles = replicate_to_tiles(
            entries_df.drop("crowd").join(classes.select("node", "signature"), "node")
        )
        return map_group_batches(
            tiles,
            ["bucket", *TILE_KEY],
            partial(emit, least_matches),
            "node bigint, root bigint",
        )

    root_edges = connected_components(prune_candidates(entries, _emit_spanning_forest))
    components = root_edges.unionByName(
        root_edges.select(col("root").alias("node"), "root").distinct()
    )
    max_bucket_sizes = entries.groupBy("node").agg(F.max("crowd").alias("crowd"))
    members = stage(
        classes.select("node", "copies", "n_bytes", "first.*")
        .join(components, "node")
        .join(max_bucket_sizes, "node")
    )
    num_blocks = least(
        ceil(greatest(count("*") / block_rows, F.sum("n_bytes") / _BLOCK_BYTES)),
        count("*"),
    )
    is_sparse = (num_blocks > 1) & (avg("crowd") <= _PAIRS_PER_BLOCK * num_blocks)
    component_stats = members.groupBy("root").agg(
        num_blocks.alias("blocks"), is_sparse.alias("is_thin")
    )
    members = stage(join_aggregate(members, component_stats, "root"))

    def group_struct(*fields: Column | str) -> Column:
        return (
            struct(*fields)
            .cast("struct<family bigint, partner bigint, blocks bigint>")
            .alias("group")
        )

    grouped = members.where(~col("is_thin")).withColumn(
        "groups", array(group_struct("root", "root", "blocks"))
    )
    if not (sparse_members := members.where("is_thin")).isEmpty():
        pairs = prune_candidates(
            entries.join(sparse_members, "node", "left_semi"), _emit_surviving_pairs
        ).distinct()
        endpoints = pairs.select(
            group_struct("root", "node", lit(1)),
            explode(array("node", "root")).alias("node"),
        )
        sparse_grouped = sparse_members.join(
            endpoints.groupBy("node").agg(collect_list("group").alias("groups")), "node"
        )
        grouped = grouped.unionByName(stage(sparse_grouped))
    return grouped.select(*KEY_COLUMNS, "node", "copies", "groups")


def _verify_pairs(
    words: int,
    threshold: float,
    tile: pa.RecordBatch,
    rows: np.ndarray,
    columns: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs whose exact Jaccard similarity reaches ``threshold``, using text-shingle incidence matrix products."""
    shingles, sizes = shingle_sets(tile["text"], words)
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    text_indices = owners(sizes)[order][is_shared]
    shingle_indices = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(rows), len(columns)))
    chunk_width = 1 + _MATRIX_CELLS // len(sizes)
    for start in range(0, shingle_indices.max(initial=-1) + 1, chunk_width):
        chunk_slice = slice(
            *np.searchsorted(shingle_indices, [start, start + chunk_width])
        )
        incidence = np.zeros(
            (len(sizes), shingle_indices[chunk_slice][-1] - start + 1), np.float32
        )
        incidence[text_indices[chunk_slice], shingle_indices[chunk_slice] - start] = 1
        overlaps += incidence[rows] @ incidence[columns].T
    left, right = np.nonzero(
        overlaps / (np.add.outer(sizes[rows], sizes[columns]) - overlaps) >= threshold
    )
    yield rows[left], columns[right]


def _linked_documents(
    docs: DataFrame, words: int, threshold: float, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return each linked document key with its ``n_links`` and its component's minimum key as ``leader``."""

    def compute_links() -> DataFrame:
        texts = select_keyed_texts(docs)
        texts_with_size = texts.withColumn("n_bytes", octet_length("text"))
        sketches = stage(
            map_texts(
                texts_with_size,
                partial(_compute_sketches, words, minhash),
                _SKETCH_SCHEMA,
            )
        )
        representative = F.min(
            struct(struct(*KEY_COLUMNS).alias("first"), "n_bytes", "signature")
        ).alias("example")
        classes = sketches.groupBy(*_SET_HASH_COLUMNS).agg(
            representative, count("*").alias("copies")
        )
        classes = stage_with_row_ids(
            classes.select(*_SET_HASH_COLUMNS, "copies", "example.*"), "node"
        )

        members = fetch_texts(
            texts, _groups_to_verify(classes, threshold, minhash, block_rows)
        ).dropDuplicates(KEY_COLUMNS)
        members = members.select("node", "copies", "text", inline("groups"))
        link_counts = tally_links(
            members, ["family", "partner"], partial(_verify_pairs, words, threshold)
        )

        linked = with_connected_components(classes, link_counts).where(
            col("n_links") > 0
        )
        return (
            sketches.join(linked, _SET_HASH_COLUMNS)
            .select(*KEY_COLUMNS, "n_links", "leader")
            .distinct()
        )

    return stage_and_clean_up(docs.sparkSession, compute_links)


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_rows: int = 1024,
) -> DataFrame:
    """Link documents whose shingles of ``words`` words have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``class_id`` (the minimum id in the connected component) and ``n_links`` (the number
    of other rows linked directly) for each row. Words are not normalized, and shingles are compared by
    64-bit hash.

    A text with fewer words forms a single shingle. Null or blank texts are never linked. Rows with null or
    duplicate ids are treated as separate rows; ``class_id`` is null if every id in the component is null.
    Empty input produces empty output. Other columns are ignored.
    """
    linked = _linked_documents(docs, words, threshold, minhash, block_rows)
    rows = (
        docs.select("doc_id", *key_columns())
        .join(linked, KEY_COLUMNS, "left")
        .fillna(0, "n_links")
    )
    class_id = nullif(coalesce("leader.id", "id"), lit(NULL_ID_SENTINEL))
    return rows.select("doc_id", class_id.alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_rows: int = 1024,
) -> DataFrame:
    """Keep one row with the minimum id from each ``jaccard_join`` class, preserving all columns."""
    linked = _linked_documents(docs, words, threshold, minhash, block_rows)
    maybe_linked, unlinked = split_by_bloom_filter(select_keyed_rows(docs), linked)
    rows = maybe_linked.join(linked.hint("merge"), KEY_COLUMNS, "left")
    representatives = rows.where(col("leader") == struct(*KEY_COLUMNS)).dropDuplicates(
        KEY_COLUMNS
    )
    retained_dfs = (unlinked, rows.where(isnull("leader")), representatives)
    return reduce(DataFrame.union, map(unpack_rows, retained_dfs))
