"""Phrase and phrase-prefix queries. These require a positional index.

Queries are DataFrames with a ``search_id`` and an array of ``terms``. Matching returns one row per
query, document and matching ``field``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    substring,
    transform,
    when,
)

from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.scoring import idf, bm25_tf_saturation
from millrace.operators.index import Index
from millrace.operators.ranking import top_k_per_group
from millrace.sources.scratch import (
    broadcast_if_few_rows,
    broadcast_if_small,
    materialize,
)

# Maximum number of leading characters used as the join key between a prefix and the vocabulary.
_PREFIX_KEY_LENGTH = 4


def _explode_term_positions(queries: DataFrame) -> DataFrame:
    length = size("terms").alias("length")
    return queries.select("search_id", length, posexplode("terms").alias("at", "term"))


def _slop_from_start(start: Column, slots: Column, no_match_slop: int) -> Column:
    """Return the largest term offset from an exact phrase at ``start``. ``slots`` must be sorted by term."""

    def make_state(
        term: Column, matched_position: Column, max_offset: Column
    ) -> Column:
        return struct(
            term.alias("term"),
            matched_position.alias("taken"),
            max_offset.alias("spread"),
        )

    # Greedily assign each slot its term's first unused position at or after the exact-phrase position.
    def assign_position(acc: Column, slot: Column) -> Column:
        expected_position = start + slot["at"]
        min_position = greatest(
            expected_position, when(slot["term"] == acc["term"], acc["taken"] + 1)
        )
        matched_position = array_min(
            F.filter(slot["positions"], lambda position: position >= min_position)
        )
        offset = coalesce(matched_position - expected_position, lit(no_match_slop))
        return make_state(
            slot["term"], matched_position, greatest(acc["spread"], offset)
        )

    return aggregate(slots, make_state(lit(""), lit(0), lit(0)), assign_position)[
        "spread"
    ]


def phrase_matches(index: Index, queries: DataFrame, slop: int) -> DataFrame:
    """Return the documents that contain a query's terms within ``slop`` moves of the exact phrase.

    The ``slop`` column is the number of moves: 1 for an intervening word, 2 for transposed adjacent terms.
    """
    postings = index.postings_for(_explode_term_positions(queries)).join(
        broadcast_if_few_rows(_explode_term_positions(queries)), "term"
    )
    candidates = postings.groupBy("search_id", "length", index.doc_id, "field").agg(
        sort_array(collect_list(struct("term", "at", "positions"))).alias("slots")
    )
    slots = col("slots")
    exact_starts = transform(
        slots[0]["positions"], lambda position: position - slots[0]["at"]
    )
    starts = flatten(
        transform(exact_starts, lambda start: sequence(start - slop, start))
    )
    min_slop = array_min(
        transform(starts, lambda start: _slop_from_start(start, slots, slop + 1))
    )
    with_slop = with_column_evaluated_once(
        candidates.where(size(slots) == col("length")), "slop", min_slop
    )
    return with_slop.where(col("slop") <= slop).select(
        "search_id", index.doc_id, "field", "slop"
    )


def phrase_prefix_matches(
    index: Index, queries: DataFrame, max_expansions: int
) -> DataFrame:
    """Return the documents that contain a query as a phrase, treating its last term as a prefix.

    Includes the earliest ``start_position`` and the ``completed_term`` of that match.
    """
    slots = _explode_term_positions(queries)
    is_last = col("at") == col("length") - 1
    query_prefixes = broadcast_if_few_rows(
        slots.where(is_last).withColumnRenamed("term", "typed")
    )
    prefix_keys = array_distinct(
        array(*(substring("term", 1, n + 1) for n in range(_PREFIX_KEY_LENGTH)))
    )
    vocabulary = (
        index.terms.select("term").distinct().withColumn("_start", explode(prefix_keys))
    )
    join_condition = [
        col("_start") == substring("typed", 1, _PREFIX_KEY_LENGTH),
        startswith("term", "typed"),
    ]
    completions = vocabulary.join(query_prefixes, join_condition)
    expansions = top_k_per_group(
        completions, ["search_id"], ["term"], max_expansions
    ).select(*slots.columns)
    query_terms = broadcast_if_small(
        materialize(slots.where(~is_last).unionByName(expansions))
    )

    postings = (
        index.postings_for(query_terms)
        .join(query_terms, "term")
        .withColumn("position", explode("positions"))
    )
    hit_key = ["search_id", index.doc_id, "field"]
    starts = postings.groupBy(
        *hit_key, "length", (col("position") - col("at")).alias("start")
    ).agg(count("*").alias("filled"), F.max(when(is_last, col("term"))).alias("ending"))
    return (
        starts.where(col("filled") == col("length"))
        .groupBy(*hit_key)
        .agg(
            F.min("start").alias("start_position"),
            min_by("ending", "start").alias("completed_term"),
        )
    )


def phrase_scores(
    index: Index, matches: DataFrame, boosts: Mapping[str, float]
) -> DataFrame:
    """Score phrase matches by their best boosted field. Each match must list its matched ``terms``."""
    hit_key = ["search_id", index.doc_id]
    matched_terms = matches.select(
        *hit_key, "field", explode(array_distinct("terms")).alias("term")
    )
    postings = matched_terms.join(index.postings, [index.doc_id, "field", "term"])
    # Broadcast the field statistics, which have only one row per field.
    with_stats = postings.join(index.terms, ["field", "term"]).join(
        broadcast(index.fields), "field"
    )
    weight = idf(col("df"), col("n_docs")) * bm25_tf_saturation(
        col("tf"), col("doc_len"), col("avg_len")
    )
    field_scores = (
        F.sum(when(col("field") == name, weight * boost))
        for name, boost in boosts.items()
    )
    return with_stats.groupBy(*hit_key).agg(
        array_max(array(*field_scores)).alias("score")
    )
