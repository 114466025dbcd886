"""Maximum inner product search with randomly rotated one-bit quantization (after Gao and Long, 2024).

Each vector's residual from the centroid is rotated into a higher-dimensional space, and its signs are packed
into a binary code. With two correction factors, the code gives an unbiased estimate of any inner product and a
high-probability error bound. Only the codes are scanned for every query. The top estimates are scored exactly
first, followed by every vector whose upper bound reaches the ``k``-th of those scores. Every row is indexed.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm.kernels import ColumnBatch, map_batches, map_groups
from millrace.llm.ragged import (
    from_matrix,
    owners,
    chunk_slices,
    concat_ranges,
    to_matrix,
)
from millrace.llm.staging import stage
from millrace.llm.vectors import normalize_vectors, is_valid_vector
from millrace.operators.ranking import top_k_per_group

# Rotated query components are quantized to this many bits, which adds about 2% to the variance of an estimate.
_QUERY_BITS = 4
_STRIP_PAIRS = 1 << 17
_EXACT_BATCH_VALUES = 1 << 19
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_EMPTY_PAIRS = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)


class RandomRotation(NamedTuple):
    """A seeded random rotation that each task can generate locally, for vectors of any dimension."""

    min_bits: int = 256
    seed: int = 0

    def matrix(self, width: int) -> np.ndarray:
        """Return a matrix with ``width`` orthonormal rows and one column per code bit."""
        num_bits = -(-max(width, self.min_bits) // 64) * 64
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((num_bits, width))
        )
        return (q * np.sign(np.diag(r))).T


class OneBitIndex(NamedTuple):
    """The vectors with their ``code``, ``scale`` and ``spread``, the centroid per ``width``, and the rotation."""

    rows: DataFrame
    centres: DataFrame
    rotation: RandomRotation


def encode(
    vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's packed sign bits and its two correction factors, ``scale`` and ``spread``.

    For a unit query, ``scale`` times the signed sum of its rotated components estimates the inner
    product, with a standard deviation of at most ``spread``.
    """
    is_zero = ~vectors.any(axis=1)
    unit_vectors, norms = normalize_vectors(vectors + is_zero[:, None])
    rotated = unit_vectors @ rotation
    norms = norms * ~is_zero
    num_bits = rotation.shape[1]
    l1_norms = np.abs(rotated).sum(axis=1)
    spread = norms * np.sqrt(np.maximum(num_bits / l1_norms**2 - 1, 0) / (num_bits - 1))
    return np.packbits(rotated > 0, axis=1), norms / l1_norms, spread


def signed_sums(codes: np.ndarray, rotated: np.ndarray) -> np.ndarray:
    """Approximate the dot product of each rotated query with each code's sign vector.

    The codes stay packed: each bit plane of the quantized query costs one AND and one popcount per word.
    """
    minimum = rotated.min(axis=1, keepdims=True)
    step = np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
    quantized = np.rint((rotated - minimum) / step).astype(np.uint8)
    words = np.ascontiguousarray(codes.view(np.uint64).T)
    masked_sums = np.zeros((len(rotated), len(codes)), np.int32)
    for bit in reversed(range(_QUERY_BITS)):
        masked_sums *= 2
        for plane, word in zip(
            np.packbits(quantized >> bit & 1, axis=1).view(np.uint64).T, words
        ):
            masked_sums += np.bitwise_count(plane[:, None] & word)
    sign_totals = 2.0 * np.bitwise_count(words).sum(axis=0) - rotated.shape[1]
    return (
        step * (2 * masked_sums - quantized.sum(axis=1, keepdims=True, dtype=np.int32))
        + minimum * sign_totals
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.where(is_valid_vector("embedding") & isnotnull("vec_id"))
    deduped = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduped.withColumn("width", array_size("embedding"))


def _compute_centroids(vectors: DataFrame) -> DataFrame:
    components = vectors.select("width", posexplode("embedding").alias("at", "value"))
    means = components.groupBy("width", "at").agg(avg("value").alias("mean"))
    return means.groupBy("width").agg(
        sort_array(collect_list(struct("at", "mean")))["mean"].alias("centre")
    )


def build_index(
    vectors: DataFrame, rotation: RandomRotation = RandomRotation()
) -> OneBitIndex:
    """Build a one-bit index over the ``embedding`` column.

    Rows are dropped if their ``vec_id`` is null, or their vector is null, empty or zero or contains a
    null or non-finite component. Duplicate ids keep the lexicographically smallest vector. Empty input
    produces an empty index. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        get_matrix = cache(rotation.matrix)
        for batch in batches:
            for width in batch["width"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["width"], width))
                residuals = to_matrix(rows["embedding"]) - to_matrix(rows["centre"])
                code, scale, spread = encode(residuals, get_matrix(width))
                yield rows["width"], rows["vec_id"], rows["embedding"], from_matrix(
                    code
                ), scale, spread

    vectors = stage(_deduplicate_vectors(vectors))
    centroids = stage(_compute_centroids(vectors))
    embedding_type = vectors.select("embedding").dtypes[0][1]
    schema = f"width int, vec_id bigint, embedding {embedding_type}, code binary, scale double, spread double"
    return OneBitIndex(
        stage(map_batches(vectors.join(centroids, "width"), encode_batches, schema)),
        centroids,
        rotation,
    )


def _scan_codes(
    rotation: RandomRotation, choose: Callable[..., np.ndarray], tile: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the pairs in a tile that ``choose`` selects by estimated score. Rows with a null code are queries."""
    query_rows = tile.filter(tile["code"].is_null())
    indexed = tile.filter(tile["code"].is_valid())
    candidates = [_EMPTY_PAIRS]
    if query_rows.num_rows and indexed.num_rows:
        ids = indexed["vec_id"].to_numpy()
        codes = to_matrix(indexed["code"])
        scales = indexed["scale"].to_numpy()
        queries = to_matrix(query_rows["embedding"])
        rotated = normalize_vectors(queries)[0] @ rotation.matrix(queries.shape[1])
        for chunk in chunk_slices(np.full(len(queries), len(ids)), _STRIP_PAIRS):
            estimates = signed_sums(codes, rotated[chunk]) * scales
            query_idx, row_idx = np.nonzero(
                choose(estimates, query_rows[chunk], indexed)
            )
            candidates.append(
                (
                    query_rows["vec_id"][chunk].to_numpy()[query_idx],
                    ids[row_idx],
                    estimates[query_idx, row_idx],
                )
            )
    return [np.concatenate(parts) for parts in zip(*candidates)]


def _select_top_estimates(
    count: int, estimates: np.ndarray, *_: pa.RecordBatch
) -> np.ndarray:
    kth = max(estimates.shape[1] - count, 0)
    return estimates >= np.partition(estimates, kth, axis=1)[:, [kth]]


def _select_above_floor(
    deviations: float,
    estimates: np.ndarray,
    asking: pa.RecordBatch,
    indexed: pa.RecordBatch,
) -> np.ndarray:
    """Return a mask of the pairs whose upper bound reaches the ``floor`` of their query in ``asking``.

    Estimates are for a unit query and a residual from the centroid, so each ``floor`` is converted to match.
    """
    unit_queries, norms = normalize_vectors(to_matrix(asking["embedding"]))
    floors = asking["floor"].to_numpy() / norms
    centroid_scores = (unit_queries * to_matrix(asking["centre"])).sum(axis=1)
    tolerance = 1e-12 * (np.abs(floors) + np.abs(centroid_scores))
    return (
        estimates + deviations * indexed["spread"].to_numpy()
        >= (floors - centroid_scores - tolerance)[:, None]
    )


def _rerank_exact(k: int, tile: pa.RecordBatch) -> list[np.ndarray]:
    """Score each query's candidates (the ``wanted`` column) exactly and return its top ``k`` in the tile."""
    query_rows = tile.filter(tile["wanted"].is_valid())
    indexed = tile.filter(tile["wanted"].is_null()).sort_by("vec_id")
    queries = to_matrix(query_rows["embedding"])
    vectors = to_matrix(indexed["embedding"])
    counts = pc.list_value_length(query_rows["wanted"]).to_numpy()
    ids = query_rows["wanted"].flatten().to_numpy()
    query_idx = owners(counts)
    row_idx = np.searchsorted(indexed["vec_id"].to_numpy(), ids)
    scores = np.empty(len(ids))
    for chunk in chunk_slices(np.full(len(ids), queries.shape[1]), _EXACT_BATCH_VALUES):
        scores[chunk] = np.multiply(
            queries[query_idx[chunk]], vectors[row_idx[chunk]], dtype=np.float64
        ).sum(axis=1)
    top_k = np.lexsort((ids, -scores, query_idx))[concat_ranges(0, counts) < k]
    return [
        query_rows["vec_id"].to_numpy()[query_idx[top_k]],
        ids[top_k],
        scores[top_k],
    ]


class _Tiles(NamedTuple):
    """Hash-partitions the indexed ``rows`` and the queries into blocks by id. A tile pairs one block of each."""

    rows: DataFrame
    row_blocks: int
    query_blocks: int

    def estimate(
        self,
        queries: DataFrame,
        rotation: RandomRotation,
        choose: Callable[..., np.ndarray],
    ) -> DataFrame:
        """Scan the codes of every row block for every query block and return the pairs ``choose`` selects."""
        codes = self.rows.drop("embedding").withColumn(
            "row_block", _block("vec_id", self.row_blocks)
        )
        query_rows = queries.withColumn(
            "query_block", _block("vec_id", self.query_blocks)
        )
        sides = _replicate_to_blocks(
            codes, "query_block", self.query_blocks
        ), _replicate_to_blocks(query_rows, "row_block", self.row_blocks)
        return _map_tiles(*sides, partial(_scan_codes, rotation, choose)).where(
            col("query_id") != col("vec_id")
        )

    def rerank(self, queries: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` pairs by exact score. Vectors are shuffled only to tiles that need them."""
        candidates = pairs.groupBy(
            col("query_id").alias("asker"),
            _block("vec_id", self.row_blocks).alias("row_block"),
        )
        candidates = candidates.agg(
            collect_set("vec_id").alias("wanted")
        ).withColumnRenamed("asker", "vec_id")
        candidates = stage(
            candidates.withColumn("query_block", _block("vec_id", self.query_blocks))
        )
        required_ids = candidates.select(
            "row_block", "query_block", explode("wanted").alias("vec_id")
        ).distinct()
        sides = required_ids.join(
            self.rows.select(*queries.columns), "vec_id"
        ), candidates.join(queries, "vec_id")
        return _top_k_per_query(_map_tiles(*sides, partial(_rerank_exact, k)), k)


def _block(id_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(num_blocks)).cast("int")


def _replicate_to_blocks(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
    return df.withColumn(block_col, explode(sequence(lit(0), lit(num_blocks - 1))))


def _map_tiles(
    rows: DataFrame,
    queries: DataFrame,
    kernel: Callable[[pa.RecordBatch], list[np.ndarray]],
) -> DataFrame:
    combined = rows.unionByName(queries, allowMissingColumns=True)
    return map_groups(
        combined, ["width", "row_block", "query_block"], kernel, _PAIR_SCHEMA
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def search(
    index: OneBitIndex,
    queries: DataFrame,
    k: int,
    deviations: float = 1.9,
    block_rows: int = 16_384,
    block_queries: int = 2048,
) -> DataFrame:
    """Find the ``k`` indexed rows with the largest inner product with each query's ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, which is exact in double
    precision. Ties go to the smaller id. A query never matches the row with its own ``vec_id`` or vectors
    of another dimension; a query without candidates produces no rows. Queries are filtered and deduplicated
    as in ``build_index``. The error bounds span ``deviations`` standard deviations.

    Each query block is paired with the codes of each index block in a tile, so neither side is broadcast.
    """
    queries = stage(_deduplicate_vectors(queries))
    # Identical vectors tie, so only those with the k + 1 smallest ids can appear in any query's top k.
    rows = stage(
        top_k_per_group(index.rows, ["embedding"], ["vec_id"], k + 1).drop("rank_no")
    )
    tiles = _Tiles(
        rows, 1 + rows.count() // block_rows, 1 + queries.count() // block_queries
    )

    shortlist = _top_k_per_query(
        tiles.estimate(
            queries, index.rotation, partial(_select_top_estimates, 3 * k + 1)
        ),
        3 * k,
    )
    scored = tiles.rerank(queries, shortlist, k)
    aggregates = F.min("score").alias("floor"), collect_list("vec_id").alias("known")
    floors = stage(scored.groupBy(col("query_id").alias("vec_id")).agg(*aggregates))
    bounded_queries = queries.join(floors.drop("known"), "vec_id").join(
        index.centres, "width"
    )
    candidates = tiles.estimate(
        bounded_queries, index.rotation, partial(_select_above_floor, deviations)
    ).drop("score")
    pairs = candidates.union(floors.select("vec_id", explode("known")))
    return tiles.rerank(queries, pairs, k).select("query_id", "rank", "vec_id", "score")
