"""Near-duplicate detection for embeddings, using tiled int8 matrix products with rigorous error bounds.

A unit vector ``x`` is quantised as ``s * c + e`` with int8 codes ``c``. By the Cauchy-Schwarz inequality,
``x . y`` exceeds ``s_x * s_y * (c_x . c_y)`` by at most ``|e_x| + |e_y| + |e_x| * |e_y|``. Only pairs whose
upper bound reaches the threshold are recomputed in double precision, and there are no false negatives.

Each tile receives its members' codes. A full vector is shuffled only to tiles where it has a candidate pair.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    first,
    isnotnull,
    lit,
    xxhash64,
)

from millrace.llm.kernels import ColumnBatch, map_batches, map_groups
from millrace.llm.ragged import from_matrix, to_matrix
from millrace.llm.staging import stage, stage_with_row_ids, stage_and_clean_up
from millrace.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    tally_tiles,
    with_connected_components,
)
from millrace.llm.vectors import normalize_vectors, is_valid_vector

_INT8_MAX = 127
_STRIP_ROWS = 128
_EXACT_BATCH_VALUES = 1 << 19
# Much larger than any floating-point error accumulated while computing the bound.
_ROUNDING_TOLERANCE = 1e-9
_QUANTISED_SCHEMA = (
    "group bigint, blocks bigint, node bigint, codes binary, scale double, error double"
)
# Columns that identify one member of one tile.
_TILE_MEMBER_KEY = ["group", *TILE_KEY, "side", "node"]


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with the norms of their quantisation errors."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def take(self, rows: np.ndarray) -> "Quantised":
        """Return the vectors at the given row indices."""
        return Quantised(*(field[rows] for field in self))


def quantise(unit_vectors: np.ndarray) -> Quantised:
    """Quantise unit vectors to int8 with a per-vector scale."""
    scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return Quantised(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def cosine_upper_bounds(left: Quantised, right: Quantised) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair."""
    # BLAS has no integer matmul, but float arithmetic is exact for integers that fit in the mantissa.
    dtype = np.float32 if left.codes.shape[1] * _INT8_MAX**2 < 1 << 24 else np.float64
    bounds = (left.codes.astype(dtype) @ right.codes.astype(dtype).T) * np.outer(
        left.scales, right.scales
    )
    bounds += np.outer(1 + left.errors, 1 + right.errors)
    bounds -= 1 - _ROUNDING_TOLERANCE
    return bounds


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        widths = batch["width"].to_numpy()
        for width in np.unique(widths):
            rows = batch.filter(widths == width)
            codes, scales, errors = quantise(
                normalize_vectors(to_matrix(rows["embedding"]))[0]
            )
            yield rows["group"], rows["blocks"], rows["node"], from_matrix(
                codes.view(np.uint8)
            ), scales, errors


def _candidate_pairs(
    threshold: float, quantised: Quantised, rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose cosine upper bound reaches the threshold, excluding self-pairs."""
    quantised_columns = quantised.take(columns)
    for start in range(0, len(rows), _STRIP_ROWS):
        strip = rows[start : start + _STRIP_ROWS]
        is_candidate = (
            cosine_upper_bounds(quantised.take(strip), quantised_columns) >= threshold
        )
        left, right = np.nonzero(is_candidate & (strip[:, None] != columns))
        yield strip[left], columns[right]


def _prefilter_tile(threshold: float, tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the keys of the tile members that appear in at least one candidate pair."""
    quantised = Quantised(
        to_matrix(tile["codes"]).view(np.int8),
        tile["scale"].to_numpy(),
        tile["error"].to_numpy(),
    )
    side = tile["side"].to_numpy()
    is_candidate = np.zeros(tile.num_rows, bool)
    for left, right in _candidate_pairs(
        threshold, quantised, np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    ):
        is_candidate[left] = is_candidate[right] = True
    return [tile[name].to_numpy()[is_candidate] for name in _TILE_MEMBER_KEY]


def _find_candidates(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compare all codes within each label and width, and return the tile members that need exact verification."""
    groups_df = distinct_df.groupBy("label", "width").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    members_df = distinct_df.join(
        stage_with_row_ids(groups_df, "group"), ["label", "width"]
    )
    quantised_df = map_batches(
        members_df.select("group", "blocks", "node", "width", "embedding"),
        _quantise_batches,
        _QUANTISED_SCHEMA,
    )
    schema = ", ".join(f"{name} bigint" for name in _TILE_MEMBER_KEY)
    return stage(
        map_groups(
            replicate_to_tiles(quantised_df),
            ["group", *TILE_KEY],
            partial(_prefilter_tile, threshold),
            schema,
        )
    )


def _find_links(
    threshold: float, tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    unit_vectors, _ = normalize_vectors(to_matrix(tile["embedding"]))
    batch_size = 1 + _EXACT_BATCH_VALUES // unit_vectors.shape[1]
    for candidates in _candidate_pairs(
        threshold, quantise(unit_vectors), rows, columns
    ):
        for start in range(0, len(candidates[0]), batch_size):
            left, right = (
                indices[start : start + batch_size] for indices in candidates
            )
            is_match = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            yield left[is_match], right[is_match]


def link_near_duplicates(
    vectors_df: DataFrame, threshold: float, block_rows: int = 4096
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows linked directly)
    and ``component_id`` (the smallest id in its connected component). Identical vectors are deduplicated
    before comparison. Labels of any size are processed in tiles of two blocks of about ``block_rows`` rows
    each; the cost is quadratic in the number of distinct vectors per label.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different dimensions are never linked. Rows with null or duplicate ids
    are treated as separate rows; ``component_id`` is null if every id in the component is null. Empty
    input produces empty output. Other columns are ignored.
    """
    is_valid = is_valid_vector("embedding") & isnotnull("label")
    content_hashes = [
        xxhash64(lit(seed), "embedding").alias(f"hash{seed}") for seed in (1, 2)
    ]
    dedup_key = ["label", "hash1", "hash2"]
    valid_df = vectors_df.where(is_valid).select(
        "vec_id", "embedding", "label", *content_hashes
    )

    def link_distinct_vectors() -> DataFrame:
        aggregates = F.min("vec_id").alias("first"), count("*").alias("copies")
        distinct_df = valid_df.groupBy(*dedup_key).agg(
            *aggregates, first("embedding").alias("embedding")
        )
        distinct_df = stage_with_row_ids(
            distinct_df.withColumn("width", array_size("embedding")), "node"
        )
        tiles_df = _find_candidates(distinct_df, threshold, block_rows).join(
            distinct_df.select("node", "copies", "embedding"), "node"
        )
        tile_results_df = tally_tiles(
            tiles_df, ["group"], partial(_find_links, threshold)
        )
        return with_connected_components(distinct_df, tile_results_df).select(
            *dedup_key, "n_links", "leader"
        )

    linked_df = valid_df.join(
        stage_and_clean_up(vectors_df.sparkSession, link_distinct_vectors), dedup_key
    )
    invalid_df = vectors_df.where(~is_valid).select("vec_id", lit(0), "vec_id")
    return linked_df.select(
        "vec_id", "n_links", col("leader").alias("component_id")
    ).union(invalid_df)
