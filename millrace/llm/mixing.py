"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated if necessary, and split into fixed-size
blocks. The mix is a sequence of slots. Golden-ratio points, mapped through the cumulative weights, assign
a source to each slot, and a source's ``n``-th slot takes its ``n``-th block. As a result, any contiguous
range of the mix contains the sources in approximately their overall proportions.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.documents import unpack_rows
from millrace.llm.staging import stage, stage_with_row_ids
from millrace.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from millrace.operators.ordered import (
    partition_aggregate,
    row_number,
    with_running_aggregates,
    shuffle_partition_count,
    total,
)

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 200
# Bin size, in points, for turning the point-to-source range join into an equi-join.
_CELL_POINTS = 1024
# Sources with more documents or slots than this are treated as hot keys and split across tasks.
_HOT_ROWS = 1000


class Mix(NamedTuple):
    """The result of ``mix_sources``. Sizes are in words.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``taken`` (including repeats) and ``draw``, its shuffle sort key. ``schedule`` defines the
    read order: each row places ``length`` words of ``doc_id``, beginning at word ``start`` of that
    document, at word ``offset`` within ``slot``.
    """

    documents: DataFrame
    schedule: DataFrame
    seed: int


def _div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("stream")


def _shuffle_key(seed: int) -> Column:
    """Return the seeded hash that determines a document's shuffle order."""
    return xxhash64(lit(seed), "doc_id", "source", "text").alias("draw")


def _assign_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "stream", "left").fillna(0, "weight")
    weight_array = lit([float(weight) for weight in weights])
    numbered = with_running_aggregates(
        sources, [], [isnull("stream.source"), "stream.source"], number=row_number()
    )
    return numbered.withColumn(
        "weight", weight_array[(col("number") - 1) % len(weights)]
    ).drop("number")


def with_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target``, each source's share by ``weight`` of ``budget`` times the total ``source_size``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    water-filling. Sources reach their cap in order of size per unit of weight. Assuming the wrong number
    of capped sources underestimates the words per unit of weight, so the correct level is the maximum.
    """
    size = col("source_size")
    weight = col("weight")
    cap = (max_epochs * size).cast("double")
    cumulative = with_running_aggregates(
        sources,
        [],
        [weight == 0, try_divide(cap, weight), "stream"],
        full_words=total(cap, inclusive=False),
        full_weight=total(weight, inclusive=False),
        all_words=partition_aggregate(F.sum, size),
        all_weight=partition_aggregate(F.sum, weight),
    )
    cumulative = stage(cumulative.fillna(0, ["full_words", "full_weight"]))
    remaining_words = budget * col("all_words") - col("full_words")
    candidate_levels = when(
        weight > 0, try_divide(remaining_words, col("all_weight") - col("full_weight"))
    )
    words_per_weight = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    return cumulative.select(
        *sources.columns, least(cap, words_per_weight * weight).alias("target")
    )


def golden_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride coprime to ``num_slots`` and near ``num_slots`` over the golden ratio.

    The points ``slot * stride % num_slots`` are golden-ratio points snapped to an integer grid. They form a
    permutation, so each source gets exactly its share of the slots. Smaller terms in the continued
    fraction of ``stride / num_slots`` give a more uniform distribution.
    """

    def discrepancy_score(stride: int) -> float:
        dividend, quotient_sum = num_slots, 0
        while stride:
            quotient_sum += dividend // stride
            dividend, stride = stride, dividend % stride
        return quotient_sum if dividend == 1 else math.inf

    ideal = round(num_slots * _GOLDEN_FRACTION)
    candidates = range(
        max(1, ideal - _MAX_STRIDE_CANDIDATES), ideal + _MAX_STRIDE_CANDIDATES
    )
    return min(
        candidates, key=lambda stride: (discrepancy_score(stride), abs(stride - ideal))
    )


def schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign a slot to each of a source's ``blocks``, returning ``slot``, ``source_no`` and ``block``."""
    spark = sources.sparkSession
    sources = sources.where(col("blocks") > 0)
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0

    stop = col("stop")
    start = stop - col("blocks")
    cells = sequence(_div(start, _CELL_POINTS), _div(stop - 1, _CELL_POINTS))
    source_ranges = with_running_aggregates(
        sources, [], ["stream"], stored=True, stop=total("blocks")
    )
    source_ranges = source_ranges.select(
        "source_no", "stop", "blocks", explode(cells).alias("cell")
    )

    point = (
        col("id").cast("decimal(19)") * golden_stride(num_slots) % max(num_slots, 1)
    ).cast("bigint")
    points = spark.range(0, num_slots, 1, shuffle_partition_count(spark)).select(
        col("id").alias("slot"), point.alias("point")
    )
    points = points.withColumn("cell", _div(col("point"), _CELL_POINTS))
    assigned = points.join(source_ranges.hint("shuffle_hash"), "cell").where(
        col("point").between(start, stop - 1)
    )
    ranked = with_running_aggregates(
        assigned.select("slot", "source_no"),
        ["source_no"],
        ["slot"],
        hot_rows=_HOT_ROWS,
        rank=row_number(),
    )
    return ranked.select("slot", "source_no", (col("rank") - 1).alias("block"))


def _block_pieces(positioned_docs: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, based on their ``position`` in their source's first epoch."""
    position = col("position")
    quota = col("quota")
    source_size = col("source_size")
    selected = positioned_docs.where((col("size") > 0) & (position < quota))
    doc_epochs = selected.withColumn(
        "first", explode(sequence(position, quota - 1, source_size))
    )

    doc_start = col("first")
    doc_stop = least(doc_start + col("size"), quota)
    blocks = sequence(_div(doc_start, block_words), _div(doc_stop - 1, block_words))
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return doc_epochs.withColumn("block", explode(blocks)).withColumns(
        {
            "offset": piece_start - block_start,
            "start": piece_start - doc_start,
            "length": least(doc_stop, block_start + block_words) - piece_start,
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Build a mix of ``budget`` times the word count of ``docs``, sampling each ``source`` by its weight.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get weight 0, or a
    list that is cycled over the sources in code point order, nulls last. Each source contributes its target
    rounded to a whole word, so its last block may be partial and may end mid-document.

    A null source is treated as a regular source. Null or blank texts have size 0 and are never sampled.
    Rows with null or duplicate ids are all included. The shuffle order is a hash of ``seed`` and the row,
    so results are deterministic. Empty input produces an empty mix, and extra columns are ignored.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    doc_sizes = stage_with_row_ids(
        docs.select(
            "doc_id", _source_join_key(), _shuffle_key(seed), size.alias("size")
        ),
        "row_no",
    )

    sources = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources = with_source_targets(
        _assign_weights(stage(sources), weights), budget, max_epochs
    )
    quota = F.round("target").cast("bigint")
    sources = sources.withColumns(
        {"quota": quota, "blocks": _div(quota + block_words - 1, block_words)}
    )
    sources = stage_with_row_ids(sources, "source_no")

    order_by = ["draw", "doc_id", "row_no"]
    shuffled = with_running_aggregates(
        doc_sizes,
        ["stream"],
        order_by,
        stored=True,
        hot_rows=_HOT_ROWS,
        end=total("size"),
    )
    derived_columns = {
        "position": col("end") - col("size"),
        "source": col("stream.source"),
    }
    positioned_docs = stage(
        shuffled.join(sources, "stream").withColumns(derived_columns)
    )
    pieces = _block_pieces(positioned_docs, block_words).join(
        schedule_slots(sources), ["source_no", "block"]
    )

    sampled_words = pieces.groupBy("row_no").agg(F.sum("length").alias("taken"))
    documents = positioned_docs.join(sampled_words, "row_no", "left").fillna(0, "taken")
    return Mix(
        documents.select(
            "doc_id", "source", "size", "source_size", "target", "taken", "draw"
        ),
        pieces.select("slot", "offset", "source", "doc_id", "start", "length"),
        seed,
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate ``text`` after its first ``num_words`` words."""
    words_with_whitespace = split(
        text, f"(?<!{WHITESPACE_PATTERN})(?!^)(?={WHITESPACE_PATTERN})"
    )
    return array_join(F.slice(words_with_whitespace, 1, num_words.cast("int")), "")


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs`` once for every time that ``mix`` samples it.

    If the mix uses only a prefix of a document, ``text`` is truncated to that prefix.
    """
    size = col("size")
    taken = col("taken")
    words = col("words")
    join_key = struct("draw", "doc_id").alias("key")
    words_per_epoch = transform(
        sequence(lit(0), taken - 1, size), lambda offset: least(size, taken - offset)
    )
    samples = mix.documents.where(taken > 0).select(
        join_key, "size", explode(words_per_epoch).alias("words")
    )
    rows = docs.select(
        struct(_shuffle_key(mix.seed), "doc_id").alias("key"), struct("*").alias("row")
    )
    sampled_rows = rows.dropDuplicates(["key"]).join(stage(samples), "key")
    text = when(words < size, _truncate_to_words(col("row.text"), words)).otherwise(
        col("row.text")
    )
    return unpack_rows(sampled_rows, text=text)
