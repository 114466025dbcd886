"""Remove byte sequences that occur in an earlier document, using a distributed suffix array.

Shuffling costs about 25 bytes per suffix, so the corpus is first filtered by coarse and fine passes of
``find_shared_passages``. These drop text that cannot be a repeat and deduplicate the remaining passages, keeping
each with its *owner*: the smallest id that contains it. The suffixes of all remaining passages are then sorted
globally with the difference-cover algorithm. Adjacent suffixes with equal prefixes form a run, and every suffix
whose owner is greater than the run's minimum owner marks the start of a repeat.

Prefixes are compared by 64-bit hash. Only adjacent suffixes are compared, so the probability of any false
match is the number of suffixes divided by 2^64.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from millrace.llm.difference_cover import (
    BLOCKS_SCHEMA,
    SUFFIX_FIELDS,
    TextBounds,
    BlockedText,
    sort_suffixes,
)
from millrace.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    select_keyed_texts,
    join_decisions,
)
from millrace.llm.kernels import ColumnBatch, map_texts
from millrace.llm.parcels import (
    UINT64_LIMIT,
    PARCEL_SCHEMA,
    RecordLayout,
    map_by_address,
)
from millrace.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    text_bytes,
)
from millrace.llm.sample_sort import MAX_BUCKETS
from millrace.llm.shared_bytes import WindowShard, find_shared_passages
from millrace.llm.staging import small_tasks, stage, stage_and_clean_up
from millrace.llm.words import rolling_hashes

_SPANS_SCHEMA = "array<struct<first bigint, stop bigint>>"
_BLOCKS_PER_BUCKET = 2


def _build_span_lists(
    counts: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays([first, stop], ["first", "stop"])
    return pa.LargeListArray.from_arrays(lengths_to_offsets(counts), spans)


def _build_block(block: int, passages: pa.RecordBatch) -> Iterator[ColumnBatch]:
    data, offsets = text_bytes(passages["text"])
    yield [block], [data.tobytes()], [offsets], [passages["id"].to_numpy()]


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _concatenate_passages(
    passages: DataFrame, size: int, block_bytes: int
) -> BlockedText:
    """Concatenate the passages into blocks that also record their ``offsets`` and ``owners``."""
    num_blocks = size // block_bytes + 1
    assigned_passages = passages.withColumn("address", pmod("digest", lit(num_blocks)))
    blocks = stage(
        map_by_address(
            assigned_passages,
            _build_block,
            f"{BLOCKS_SCHEMA}, offsets array<bigint>, owners array<bigint>",
        )
    )
    max_block_bytes = blocks.agg(F.max(array_max("offsets"))).first()[0] or 0
    return BlockedText(blocks, num_blocks, TextBounds(256, size, max_block_bytes))


def _add_prefix_hashes(
    length: int, row: pa.RecordBatch, suffixes: np.ndarray
) -> np.ndarray:
    """Keep suffixes with at least ``length`` bytes left in their passage, and add their prefix hash and owner."""
    offsets = row["offsets"].flatten().to_numpy()
    window_counts = np.diff(offsets) - length + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    prefix_hashes = rolling_hashes(text_bytes(row["symbols"])[0], length).view(np.int64)
    return np.vstack(
        [
            suffixes.take(positions, axis=1),
            prefix_hashes[positions],
            np.repeat(row["owners"].flatten().to_numpy(), window_counts),
        ]
    )


def _compare_adjacent_suffixes(
    span: int, bucket: int, suffixes: np.ndarray, splitters: np.ndarray
) -> Iterator[ColumnBatch]:
    """Yield the start offsets of repeats, keyed by block.

    The first and last runs may continue in other buckets. Their suffixes with the minimum local owner are
    emitted with their prefix hash and owner, so they can be compared with the minimum across buckets.
    """
    prefix_hashes, owner_ids = suffixes[SUFFIX_FIELDS:]
    run_starts = np.flatnonzero(run_start_mask(prefix_hashes))
    min_owners = np.minimum.reduceat(owner_ids, run_starts)
    run_idx = owners(np.diff(run_starts, append=len(owner_ids)))

    def build_batch(
        mask: np.ndarray, prefix_hash: int | None = None, owner_id: int | None = None
    ) -> ColumnBatch:
        blocks, offsets = np.divmod(suffixes[0, mask], span)
        addresses, records = RecordLayout(span).parcels(blocks, [offsets])
        return (
            addresses,
            records,
            [prefix_hash] * len(addresses),
            [owner_id] * len(addresses),
        )

    yield build_batch(owner_ids > min_owners[run_idx])
    for boundary_run in {0, len(run_starts) - 1}:
        yield build_batch(
            (run_idx == boundary_run) & (owner_ids == min_owners[boundary_run]),
            prefix_hashes[run_starts[boundary_run]],
            min_owners[boundary_run],
        )


def _find_spans_in_block(
    length: int, span: int, _: int, rows: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield each passage in a block with its owner and the spans covered by repeats."""
    block = rows.filter(pc.is_valid(rows["symbols"]))
    offsets = block["offsets"].flatten().to_numpy()
    repeat_starts = np.sort(RecordLayout(span).decode(rows["records"])[0])
    passage_idx = np.searchsorted(offsets, repeat_starts, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(repeat_starts - np.arange(len(repeat_starts)))
        | run_start_mask(passage_idx)
    )
    first = repeat_starts[run_starts] - offsets[passage_idx[run_starts]]
    stop = first + np.diff(run_starts, append=len(repeat_starts)) + length - 1
    spans = _build_span_lists(
        np.bincount(passage_idx[run_starts], minlength=len(offsets) - 1), first, stop
    )
    yield to_binary_array(text_bytes(block["symbols"])[0], offsets), block[
        "owners"
    ].flatten(), spans


def _find_spans_by_suffix_array(
    passages: DataFrame, size: int, length: int, bucket_size: int
) -> DataFrame:
    """Return each passage's key and the ``spans`` that also occur in a passage with a smaller owner id."""
    text = _concatenate_passages(passages, size, -(-bucket_size // _BLOCKS_PER_BUCKET))
    span = text.shape.span
    suffix_array = sort_suffixes(
        text,
        length,
        bucket_size,
        partial(_add_prefix_hashes, length),
        (UINT64_LIMIT, UINT64_LIMIT),
    )
    candidates = stage(
        suffix_array.scan(
            partial(_compare_adjacent_suffixes, span),
            f"{PARCEL_SCHEMA}, prefix bigint, id bigint",
        )
    )

    boundary_runs = candidates.where(isnotnull("prefix"))
    min_owners = boundary_runs.groupBy("prefix").agg(F.min("id").alias("id"))
    repeats = candidates.where(isnull("prefix")).unionByName(
        boundary_runs.join(min_owners, ["prefix", "id"], "left_anti")
    )
    blocks = text.blocks.withColumnRenamed("block", "address")
    repeats_and_blocks = repeats.drop("prefix", "id").unionByName(
        blocks, allowMissingColumns=True
    )
    passage_spans = map_by_address(
        repeats_and_blocks,
        partial(_find_spans_in_block, length, span),
        f"text binary, id bigint, spans {_SPANS_SCHEMA}",
    )
    return passage_spans.select("id", xxhash64("text").alias("digest"), "spans")


def _repeated_spans(
    texts: DataFrame, size: int, passes: Sequence[WindowShard], bucket_size: int
) -> DataFrame:
    """Return the text key and byte ``span`` for each run of repeated windows."""
    spark, (current_pass, *remaining_passes) = texts.sparkSession, passes
    occurrences = stage_and_clean_up(
        spark, lambda: find_shared_passages(texts, size, current_pass)
    )
    distinct_passages = occurrences.groupBy(col("passage").alias("text")).agg(
        F.min("id").alias("id")
    )
    passages = stage(distinct_passages.withColumn("digest", xxhash64("text")))
    if remaining_passes:
        refined_spans = _collect_spans_by_key(
            _repeated_spans(
                passages, _total_text_bytes(passages), remaining_passes, bucket_size
            )
        )
        owner_spans = passages.select(*KEY_COLUMNS).join(
            refined_spans.hint("merge"), KEY_COLUMNS, "left"
        )
    else:
        owner_spans = _find_spans_by_suffix_array(
            passages, _total_text_bytes(passages), current_pass.length, bucket_size
        )

    owner_spans = owner_spans.select(
        "id", col("digest").alias("name"), coalesce("spans", array()).alias("spans")
    )
    hashed_occurrences = occurrences.select(
        *KEY_COLUMNS,
        "start",
        xxhash64("passage").alias("name"),
        F.length("passage").alias("bytes"),
    )
    # In any document other than its owner, the entire passage is a repeat.
    full_span = array(struct(lit(0), "bytes")).cast(_SPANS_SCHEMA)
    spans = hashed_occurrences.join(
        owner_spans.hint("merge"), ["id", "name"], "left"
    ).select("*", inline(coalesce("spans", full_span)))
    span = struct(
        *((col("start") + col(field)).alias(field) for field in ("first", "stop"))
    )
    return spans.select(*KEY_COLUMNS, span.alias("span"))


def _collect_spans_by_key(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*KEY_COLUMNS).agg(collect_set("span").alias("spans"))


def _remove_spans(chunk: pa.RecordBatch) -> ColumnBatch:
    data, offsets = text_bytes(chunk["text"])
    doc_idx = owners(pc.list_value_length(chunk["spans"]).fill_null(0).to_numpy())
    first, stop = (
        np.sort(offsets[doc_idx] + endpoints.to_numpy())
        for endpoints in chunk["spans"].flatten().flatten()
    )
    is_span_start = run_start_mask(doc_idx) | (first > np.roll(stop, 1))
    doc_idx, first, stop = (
        doc_idx[is_span_start],
        first[is_span_start],
        stop[np.roll(is_span_start, -1)],
    )

    segment_lengths = np.diff(
        np.stack([first, stop], axis=1).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_counts = np.bincount(doc_idx, minlength=chunk.num_rows)
    cumulative_removed = lengths_to_offsets(stop - first)[
        lengths_to_offsets(span_counts)
    ]
    spans = _build_span_lists(
        span_counts, first - offsets[doc_idx], stop - offsets[doc_idx]
    )
    return (
        chunk["doc_id"],
        to_binary_array(remaining_bytes, offsets - cumulative_removed),
        np.diff(offsets),
        np.diff(cumulative_removed),
        spans,
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int, bucket_size: int = 1 << 19, shares: int | None = None
) -> DataFrame:
    """Remove every sequence of ``length`` bytes that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, the remaining bytes in ``kept``, ``n_bytes`` and ``n_removed`` of the
    UTF-8 text, and the maximal removed ``spans`` as half-open intervals. A span may end inside a multibyte
    character, so ``kept`` is binary; use ``make_valid_utf8`` to convert it to text.

    Each task sorts about ``bucket_size`` suffixes at a time. If the corpus could need more than
    ``MAX_BUCKETS`` buckets, its windows are split into ``shares`` shards, each with its own suffix array.
    Equal windows go to the same shard, so neither parameter affects the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null ids sort last.
    Repeats within one text or between rows with the same id, including duplicate rows, are not removed.
    Empty input produces no rows. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    size = _total_text_bytes(texts)
    shares = shares or size // (MAX_BUCKETS * bucket_size) + 1

    def find_shard_spans(shard_idx: int) -> DataFrame:
        # Deduplicating passages makes many windows unique, so a second fine pass roughly halves the text again.
        passes = [
            WindowShard(length, (length + 1) // 2, shard_idx, shares),
            *[WindowShard(length, length)] * 2,
        ]
        return stage_and_clean_up(
            spark, lambda: _repeated_spans(texts, size, passes, bucket_size)
        )

    with small_tasks(spark):
        spans = stage(
            _collect_spans_by_key(
                reduce(DataFrame.unionByName, map(find_shard_spans, range(shares)))
            )
        )
    docs_with_spans = join_decisions(
        docs.select("doc_id", "text", *key_columns()), spans
    ).drop(*KEY_COLUMNS)
    schema = f"doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, spans {_SPANS_SCHEMA}"
    return map_texts(docs_with_spans, _remove_spans, schema)
