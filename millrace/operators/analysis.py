"""Text analysis as DataFrame transformations. Dictionaries are lookup tables applied with joins.

A token table has a document id, ``position``, ``term`` and ``next_term`` (the following token).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    map_from_entries,
    nvl2,
    posexplode,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from millrace.functions.columns import holds, with_column_evaluated_once
from millrace.functions.text import strip_accents, normalise_text, inclusive_range
from millrace.operators.changes import first_by_key
from millrace.operators.joins import with_global_aggregates
from millrace.sources.scratch import broadcast_if_small


def with_accent_folded_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Add a ``terms`` column containing the text's normalized terms with accents stripped."""
    folded_terms = array_remove(split(strip_accents("_plain"), " "), "")
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "_plain", normalise_text(text_col)),
        "terms",
        folded_terms,
    ).drop("_plain")


def explode_tokens(docs: DataFrame, doc_id_col: str) -> DataFrame:
    """Explode each document's ``terms`` into one row per token."""
    tokens = docs.select(
        doc_id_col, "terms", posexplode("terms").alias("position", "term")
    )
    return tokens.withColumn("next_term", get("terms", col("position") + 1)).drop(
        "terms"
    )


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens whose ``term`` is a stop word. Position gaps are preserved, and phrases cannot span them."""
    stop_terms = broadcast_if_small(stop_words.select("term").distinct())
    gaps = stop_terms.select(col("term").alias("next_term"), lit(True).alias("_gap"))
    filtered_tokens = tokens.join(stop_terms, "term", "left_anti").join(
        gaps, "next_term", "left"
    )
    return filtered_tokens.withColumn(
        "next_term", when(isnull("_gap"), col("next_term"))
    ).drop("_gap")


def expand_synonyms(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace each token with every ``replacement`` for its ``term``. Two-word rules add tokens without replacing any."""
    rule_words = split("term", " ", 2)
    synonyms = rules.groupBy(
        get(rule_words, 0).alias("term"), get(rule_words, 1).alias("second")
    ).agg(collect_set("replacement").alias("words"))
    is_single_word = isnull("second")
    synonyms_by_first_word = synonyms.groupBy("term").agg(
        F.max(when(is_single_word, col("words"))).alias("_alone"),
        map_from_entries(
            collect_list(when(~is_single_word, struct("second", "words")))
        ).alias("_paired"),
    )
    replacements = coalesce("_alone", array("term"))
    phrase_synonyms = coalesce(try_element_at("_paired", "next_term"), array())
    tokens_with_synonyms = tokens.join(
        broadcast_if_small(synonyms_by_first_word), "term", "left"
    )
    return tokens_with_synonyms.withColumn(
        "term", explode(concat(replacements, phrase_synonyms))
    ).drop("_alone", "_paired")


def stem(tokens: DataFrame, rules: DataFrame, min_stem: int = 3) -> DataFrame:
    """Replace each token's longest matching suffix (a rule's ``term``) with its ``replacement``, at most once."""
    rule = struct(
        -length("term"), "rule_id", col("term").alias("suffix"), "replacement"
    )
    last_char = substring("term", -1, 1).alias("_last")
    rules_by_last_char = rules.groupBy(last_char).agg(
        sort_array(collect_list(rule)).alias("_rules")
    )
    term = col("term")

    def apply_rule(rule: Column) -> Column:
        stem_length = length(term) - length(rule["suffix"])
        is_applicable = term.endswith(rule["suffix"]) & (stem_length >= min_stem)
        return when(
            is_applicable, concat_ws("", left(term, stem_length), rule["replacement"])
        )

    stemmed = coalesce(get(array_compact(transform("_rules", apply_rule)), 0), term)
    tokens_with_rules = tokens.select("*", last_char).join(
        broadcast_if_small(rules_by_last_char), "_last", "left"
    )
    return (
        with_column_evaluated_once(tokens_with_rules, "_stem", stemmed)
        .withColumn("term", col("_stem"))
        .select(*tokens.columns)
    )


def segment_words(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Segment each distinct ``word`` into dictionary terms by greedy left-to-right longest match.

    Returns ``segment_no``, ``term``, ``tag``, ``replacement`` and ``pieces`` for each segment.
    If no term matches at the current position, the remainder becomes a final segment tagged UNKNOWN.
    """
    entries = first_by_key(dictionary.where(col("term") != ""), ["term"], ["rule_id"])
    distinct_words = with_global_aggregates(
        words.select("word").distinct(), dictionary, longest=F.max(length("term"))
    )
    start, size = col("start"), col("size")
    max_size = least(greatest("longest", lit(1)), length("word") - start + 1)
    substrings = distinct_words.withColumn(
        "start", explode(inclusive_range(1, length("word")))
    )
    substrings = substrings.withColumn("size", explode(inclusive_range(1, max_size)))
    substrings = substrings.withColumn("term", substring("word", start, size))
    candidates = substrings.join(broadcast_if_small(entries), "term", "left")
    match = struct(
        start, (-size).alias("shortness"), "term", "tag", "replacement", "pieces"
    )
    matches = sort_array(collect_list(when(isnotnull("rule_id"), match)))

    def next_start(selected: Column) -> Column:
        last_match = try_element_at(selected, lit(-1))
        return coalesce(last_match["start"] - last_match["shortness"], lit(1))

    def append_if_adjacent(selected: Column, match: Column) -> Column:
        return when(
            match["start"] == next_start(selected), array_append(selected, match)
        ).otherwise(selected)

    word_matches = candidates.groupBy("word").agg(matches.alias("matches"))
    word_matches = with_column_evaluated_once(
        word_matches,
        "taken",
        aggregate("matches", F.slice("matches", 1, 0), append_if_adjacent),
    )
    remainder = substr("word", next_start(col("taken")))
    segments = when(remainder == "", col("taken")).otherwise(
        array_append("taken", None)
    )
    return word_matches.select(
        "*", posexplode(segments).alias("segment_no", "segment")
    ).select(
        "word",
        "segment_no",
        coalesce("segment.term", remainder).alias("term"),
        nvl2("segment", "segment.tag", lit("UNKNOWN")).alias("tag"),
        "segment.replacement",
        "segment.pieces",
    )


def segments_to_tokens(segments: DataFrame, stop_tags: Sequence[str]) -> DataFrame:
    """Return a ``token`` for each segment without a stop tag, plus one for each of its compound pieces."""
    segment_token = coalesce("replacement", lower("term"))
    tokens = posexplode(array_prepend(coalesce("pieces", array()), segment_token))
    filtered_segments = segments.where(~holds(col("tag").isin(*stop_tags)))
    pieces = filtered_segments.select(
        "word", "segment_no", tokens.alias("piece_no", "token"), "tag"
    )
    return pieces.where(isnotnull("token"))


def find_duplicate_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return rows with a duplicate key, along with ``group_size`` and the given per-key ``aggregates``."""
    groups = df.groupBy(key).agg(count("*").alias("group_size"), *aggregates)
    duplicates = df.join(groups.where(col("group_size") > 1), key)
    return duplicates.select(*df.columns, *groups.columns[1:])
