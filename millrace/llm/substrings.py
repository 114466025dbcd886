"""Remove repeated word sequences from a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is partitioned by content.
The *anchor* (minimizer) of a window is the minimum hash of the short n-grams inside it; equal windows
have equal anchors. Consecutive windows with the same anchor form a *passage*, and all passages with the
same anchor go to the same shard. Anchors that occur only once in the corpus are filtered out, so most
of the text is never searched.

Each shard indexes its distinct passages and queries that index with the same passages. A window is a
repeat if its matching statistic reaches the window length. Hashes are used only for partitioning;
matches are determined by comparing the words themselves.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    decode,
    encode,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from millrace.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    fetch_texts,
    key_columns,
    select_keyed_texts,
    join_decisions,
)
from millrace.llm.fm_index import FMIndex
from millrace.llm.kernels import ColumnBatch, map_group_batches, map_texts
from millrace.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    chunk_slices,
    concat_ranges,
    run_start_mask,
)
from millrace.llm.staging import stage, stage_and_clean_up
from millrace.llm.words import TokenizedTexts, sliding_minimum

# Repetitive text can keep the same anchor indefinitely, so passages are capped at this many windows.
_PASSAGE_WINDOWS = 256
_SHARD_BYTES = 2 << 20
_SPANS_SCHEMA = "array<struct<first bigint, stop bigint>>"


def _find_anchors(window: int, chunk: pa.RecordBatch) -> ColumnBatch:
    """Return each passage's document key, start word index, window count, anchor and anchor occurrence count."""
    ngram_size = (window + 2) // 3
    ngrams_per_window = window - ngram_size + 1
    words = TokenizedTexts(chunk["text"])
    ngram_hashes, ngram_counts = words.gram_hashes(ngram_size)
    window_counts = np.maximum(words.counts - window + 1, 0)
    doc_idx = owners(window_counts)
    window_starts = concat_ranges(0, window_counts)
    first_ngram_idx = lengths_to_offsets(ngram_counts)[doc_idx] + window_starts
    anchors = sliding_minimum(ngram_hashes, ngrams_per_window)[first_ngram_idx]

    run_starts = np.flatnonzero(
        run_start_mask(anchors) | (window_starts % _PASSAGE_WINDOWS == 0)
    )
    passage_windows = np.diff(run_starts, append=len(anchors))
    passage_ngrams = passage_windows + ngrams_per_window - 1
    is_anchor = ngram_hashes[
        concat_ranges(first_ngram_idx[run_starts], passage_ngrams)
    ] == np.repeat(anchors[run_starts], passage_ngrams)
    anchor_counts = np.diff(
        lengths_to_offsets(is_anchor)[lengths_to_offsets(passage_ngrams)]
    )
    keys = chunk.select(KEY_COLUMNS).take(doc_idx[run_starts]).columns
    return (
        *keys,
        window_starts[run_starts],
        passage_windows,
        anchors[run_starts].view(np.int64),
        anchor_counts,
    )


def _extract_passages(window: int, chunk: pa.RecordBatch) -> ColumnBatch:
    """Extract the words of each candidate passage in ``wanted``, joined by single spaces."""
    passage_counts = pc.list_value_length(chunk["wanted"]).to_numpy()
    starts, window_counts, anchors = chunk["wanted"].flatten().flatten()
    stops = (starts.to_numpy() + window_counts.to_numpy() + window - 1).tolist()
    word_slices = list(map(slice, starts.to_numpy().tolist(), stops))
    offsets = lengths_to_offsets(passage_counts)
    passages = []
    for text, first, stop in zip(
        chunk["text"].cast(pa.large_binary()).to_pylist(), offsets, offsets[1:]
    ):
        words = text.split()
        passages += [
            b" ".join(words[word_slice]) for word_slice in word_slices[first:stop]
        ]
    return (
        *chunk.select(KEY_COLUMNS).take(owners(passage_counts)).columns,
        starts,
        anchors,
        passages,
    )


def _search_shards(
    window: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[ColumnBatch]:
    """Yield the word intervals covered by repeated windows in each passage."""
    group_bytes = np.add.reduceat(
        pc.binary_length(batch["words"]).to_numpy(), groups[:-1]
    )
    for group_slice in chunk_slices(group_bytes, _SHARD_BYTES):
        shard = batch[groups[group_slice.start] : groups[group_slice.stop]]
        words = pc.split_pattern(shard["words"], b" ")
        lengths = pc.list_value_length(words).to_numpy()
        symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
        index = FMIndex(symbols, lengths, shard["copies"].to_numpy() > 1)
        # A passage always matches itself, so a repeat requires two occurrences.
        repeat_positions = np.flatnonzero(
            index.matching_statistics(symbols, lengths, occurrences=2) >= window
        )

        passage_idx = owners(lengths)[repeat_positions]
        run_starts = np.flatnonzero(
            run_start_mask(repeat_positions - np.arange(len(repeat_positions)))
            | run_start_mask(passage_idx)
        )
        first = (
            repeat_positions[run_starts]
            - lengths_to_offsets(lengths)[passage_idx[run_starts]]
        )
        stop = first + np.diff(run_starts, append=len(repeat_positions)) + window - 1
        yield shard["passage"].take(passage_idx[run_starts]), first, stop


def _passage_hash() -> Column:
    return unhex(md5("words")).alias("passage")


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return passages.groupBy("anchor", "words").agg(F.sum("copies").alias("copies"))


def _find_repeats(passages: DataFrame, window: int) -> DataFrame:
    """Return ``passage``, ``first`` and ``stop`` for each repeated span in the deduplicated passages."""
    search = partial(_search_shards, window)
    schema = "passage binary, first bigint, stop bigint"
    return map_group_batches(
        passages.select("*", _passage_hash()), ["anchor"], search, schema
    )


def _find_repeats_by_window(passages: DataFrame, window: int) -> DataFrame:
    """Run ``_find_repeats`` on hot anchors too large for one shard, partitioning each window by its own hash."""
    tokenized = passages.select(
        _passage_hash(),
        "copies",
        split(decode("words", "ISO-8859-1"), " ").alias("all"),
    )
    window_starts = sequence(lit(1), array_size("all") - window + 1)
    window_texts = transform(
        window_starts,
        lambda start: encode(
            array_join(F.slice("all", start, window), " "), "ISO-8859-1"
        ),
    )
    windows = tokenized.select(
        col("passage").alias("parent"),
        "copies",
        posexplode(window_texts).alias("first", "words"),
    )
    repeats = _find_repeats(
        _deduplicate_passages(windows.withColumn("anchor", xxhash64("words"))), window
    )
    occurrences = windows.select(_passage_hash(), "parent", "first")
    matches = occurrences.join(
        repeats.select("passage").hint("shuffle_hash"), "passage"
    )
    return matches.select(
        col("parent").alias("passage"), "first", (col("first") + window).alias("stop")
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Collect each document's passages whose anchor occurs more than once in the corpus."""
    schema = f"{KEY_SCHEMA}, start int, windows int, anchor bigint, sightings int"
    anchors = stage(map_texts(texts, partial(_find_anchors, window), schema))
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("sightings").alias("all"))
        .where(col("all") > 1)
    )
    candidates = anchors.join(
        stage(repeated_anchors.select("anchor")).hint("shuffle_hash"), "anchor"
    )
    return candidates.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "windows", "anchor")).alias("wanted")
    )


def _repeated_spans(
    texts: DataFrame, window: int, max_anchor_passages: int
) -> DataFrame:
    """Return the repeated word ``spans`` of each document that has any. Spans may overlap."""
    spark = texts.sparkSession
    candidates = fetch_texts(
        texts,
        stage_and_clean_up(spark, lambda: _find_candidate_passages(texts, window)),
    )
    schema = f"{KEY_SCHEMA}, start bigint, anchor bigint, words binary"
    occurrences = stage(
        map_texts(candidates, partial(_extract_passages, window), schema)
    )

    passages = stage(_deduplicate_passages(occurrences.withColumn("copies", lit(1))))
    hot_anchors = stage(
        passages.groupBy("anchor").count().where(col("count") > max_anchor_passages)
    )
    repeats = _find_repeats(passages.join(hot_anchors, "anchor", "left_anti"), window)
    if not hot_anchors.isEmpty():
        repeats = repeats.unionByName(
            _find_repeats_by_window(
                passages.join(hot_anchors, "anchor", "left_semi"), window
            )
        )

    matches = occurrences.select(*KEY_COLUMNS, "start", _passage_hash()).join(
        stage(repeats), "passage"
    )
    span = struct(
        *((col("start") + col(field)).alias(field) for field in ("first", "stop"))
    )
    return matches.groupBy(*KEY_COLUMNS).agg(collect_set(span).alias("spans"))


def _remove_spans(chunk: pa.RecordBatch) -> ColumnBatch:
    words = TokenizedTexts(chunk["text"])
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(chunk["spans"]).fill_null(0).to_numpy()
    )
    start_counts, stop_counts = (
        np.bincount(
            base_offsets + endpoints.to_numpy(), minlength=len(words.starts) + 1
        )
        for endpoints in chunk["spans"].flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0

    removed_idx = np.flatnonzero(is_removed)
    doc_idx = owners(words.counts)[removed_idx]
    run_starts = np.flatnonzero(
        run_start_mask(removed_idx - np.arange(len(removed_idx)))
        | run_start_mask(doc_idx)
    )
    doc_idx = doc_idx[run_starts]
    first = removed_idx[run_starts]
    stop = first + np.diff(run_starts, append=len(removed_idx))
    span_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=chunk.num_rows))
    spans = pa.StructArray.from_arrays(
        [first - words.offsets[doc_idx], stop - words.offsets[doc_idx]],
        ["first", "stop"],
    )

    # Remove each span together with its trailing whitespace.
    next_word_starts = np.append(words.starts, len(words.data))[stop]
    removed_lengths = (
        np.minimum(next_word_starts, words.text_offsets[doc_idx + 1])
        - words.starts[first]
    )
    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[first], removed_lengths)
    )
    return (
        chunk["doc_id"],
        to_binary_array(
            remaining_bytes,
            words.text_offsets - lengths_to_offsets(removed_lengths)[span_offsets],
        ),
        words.counts,
        np.diff(lengths_to_offsets(is_removed)[words.offsets]),
        pa.LargeListArray.from_arrays(span_offsets, spans),
    )


def remove_repeated_substrings(
    docs: DataFrame, window: int, max_anchor_passages: int = 5000
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. For each row, returns ``doc_id``,
    the remaining ``text``, the original word count ``n_words``, the removed word count ``n_removed``, and
    the removed ``spans`` as half-open intervals of word indices. To limit skew, an anchor with more than
    ``max_anchor_passages`` distinct passages is repartitioned by window; this does not change the result.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with null or
    duplicate ids count as separate documents, so every window of a duplicate row is a repeat. Empty
    input produces no rows. Other columns are ignored.
    """
    spans = stage_and_clean_up(
        docs.sparkSession,
        lambda: _repeated_spans(select_keyed_texts(docs), window, max_anchor_passages),
    )
    docs_with_spans = join_decisions(
        docs.select("doc_id", "text", *key_columns()), spans
    ).drop(*KEY_COLUMNS)
    schema = f"doc_id bigint, text binary, n_words bigint, n_removed bigint, spans {_SPANS_SCHEMA}"
    return map_texts(docs_with_spans, _remove_spans, schema).withColumn(
        "text", col("text").cast("string")
    )
