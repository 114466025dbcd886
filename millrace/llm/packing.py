"""Pack tokenized documents into as few fixed-size sequences as possible.

Only the histogram of piece lengths is collected to the driver. The plan built from it assigns a slot to
the ``n``-th piece of each length, so ranking the pieces within each length is enough to place them all.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    struct,
)

from millrace.llm.configurations import Configuration, plan_sequences
from millrace.llm.kernels import ColumnBatch, map_texts
from millrace.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from millrace.llm.staging import stage_with_row_ids
from millrace.llm.tokens import (
    TOKENIZER_CHUNK_BYTES,
    BytePairEncoder,
    sanitize_utf8_text,
)
from millrace.operators.ordered import row_number, with_running_aggregates
from millrace.sources.scratch import broadcast_if_few_rows

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# A length with more pieces than this is a hot key, and is ranked in slices across multiple tasks.
_HOT_ROWS = 1000


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize, append ``end_id``, and split into ``capacity``-token pieces. Only the first piece may be shorter."""
    encoder = BytePairEncoder(tokenizer)

    def split_into_pieces(chunk: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = owners(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        packed = to_binary_array(
            ids.view(np.uint8), lengths_to_offsets(ids.itemsize * (stop - start))
        )
        return chunk["doc_id"].take(doc_idx), piece_idx, start, stop - start, packed

    return map_texts(
        docs.select("doc_id", sanitize_utf8_text()),
        split_into_pieces,
        _PIECE_SCHEMA,
        chunk_bytes=TOKENIZER_CHUNK_BYTES,
    )


def _build_layout(spark: SparkSession, plan: dict[Configuration, int]) -> DataFrame:
    """Build a lookup table that maps piece ranks to sequences and offsets, one row per configuration and length."""
    rows = []
    placed_counts = Counter()
    num_sequences = 0
    for lengths, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            rows.append(
                (
                    length,
                    placed_counts[length] + 1,
                    placed_counts[length] + per_sequence * count,
                    per_sequence,
                    num_sequences,
                    offset,
                )
            )
            placed_counts[length] += per_sequence * count
            offset += per_sequence * length
        num_sequences += count
    columns = [
        "slot_length",
        "first_rank",
        "last_rank",
        "each",
        "first_sequence",
        "first_offset",
    ]
    layout = spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
    return broadcast_if_few_rows(layout, len(rows))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Assign every piece of every document to a sequence of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (the piece's token offset in the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), their CRC-32 ``checksum``,
    ``sequence_id`` and ``offset``. Sequence ids are consecutive from 0. Sequences with the same
    configuration are adjacent, so shuffle them before training.

    A null or empty text becomes one piece containing ``end_id``. Every row is packed, even with a null or
    duplicate id. Pieces of equal length are placed in id order, so the result is deterministic. Empty input
    produces no pieces. Other columns are ignored.
    """
    pieces = tokenize_and_split(docs, tokenizer, capacity, end_id)
    pieces = stage_with_row_ids(pieces.withColumn("checksum", crc32("ids")), "row")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    layout = _build_layout(docs.sparkSession, plan_sequences(histogram))

    order_by = ["doc_id", "piece", "start", "checksum", "row"]
    ranked = with_running_aggregates(
        pieces, ["length"], order_by, stored=True, hot_rows=_HOT_ROWS, rank=row_number()
    )
    length = col("length")
    rank = col("rank")
    per_sequence = col("each")
    join_condition = (length == col("slot_length")) & rank.between(
        col("first_rank"), col("last_rank")
    )
    slot_idx = rank - col("first_rank")
    return ranked.join(layout, join_condition).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "checksum",
        (col("first_sequence") + call_function("div", slot_idx, per_sequence)).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_idx % per_sequence * length).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_documents`` to one row per sequence, with its ``ids`` and piece ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
