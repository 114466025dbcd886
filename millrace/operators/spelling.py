"""Fuzzy term matching, spelling correction and autocomplete.

Queries are DataFrames with a ``search_id`` and an array of ``terms``.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    map_from_entries,
    posexplode,
    product,
    struct,
    substring,
    transform,
    when,
)

from millrace.functions.columns import (
    all_matching_rules,
    or_zero,
    with_column_evaluated_once,
)
from millrace.functions.text import auto_fuzziness, edit_distance
from millrace.operators.ranking import top_k_per_group
from millrace.sources.scratch import broadcast_if_few_rows, materialize

# Join keys are built from a prefix of this length, which bounds the number of keys per term.
_KEY_LENGTH = 7
_KEYS_PER_TERM = 29
# Completion join keys have at most this many characters, which bounds the number of keys per query.
_PREFIX_KEY_LENGTH = 4
_KEYS_PER_PREFIX = 10


def _deletion_keys(term_col: str) -> Column:
    def build_deletion_sql(positions: tuple[int, ...]) -> str:
        expr = f"substring({term_col}, 1, {_KEY_LENGTH})"
        for position in reversed(positions):
            expr = f"overlay({expr}, '', {position}, 1)"
        return expr

    positions = range(1, _KEY_LENGTH + 1)
    keys = ", ".join(
        build_deletion_sql(deleted)
        for count in range(3)
        for deleted in combinations(positions, count)
    )
    return explode(F.expr(f"array_distinct(array({keys}))"))


def fuzzy_match_terms(
    query_words: DataFrame, vocabulary: DataFrame, max_edits: Column
) -> DataFrame:
    """Join each ``typed`` word to the vocabulary rows whose ``term`` is within ``max_edits``, adding ``edits``.

    Uses symmetric deletion: two words within two edits always share a key after deleting up to two
    characters from each prefix. Joining on those keys misses no pair; full words are then compared.
    """
    words = query_words.select("typed", _deletion_keys("typed").alias("_key"))
    words = broadcast_if_few_rows(words, _KEYS_PER_TERM * query_words.count())
    candidates = vocabulary.withColumn("_key", _deletion_keys("term")).join(
        words, "_key"
    )
    similar_length = F.abs(F.length("typed") - F.length("term")) <= max_edits
    pairs = candidates.where(similar_length).drop("_key").distinct()
    with_edits = with_column_evaluated_once(
        pairs, "edits", edit_distance("typed", "term")
    )
    return with_edits.where(col("edits") <= max_edits)


def edit_distance_order() -> list[Column]:
    """Return the sort order for fuzzy matches: fewest edits, then highest document frequency."""
    return [col("edits"), desc("df"), col("term")]


def same_first_char(a: str, b: str) -> Column:
    """Check whether two string columns start with the same character."""
    return substring(a, 1, 1) == substring(b, 1, 1)


def _find_corrections(query_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    matches = fuzzy_match_terms(query_words, vocabulary, lit(2))
    return matches.where(same_first_char("typed", "term") & (col("edits") > 0))


def term_suggestions(
    queries: DataFrame, vocabulary: DataFrame, size: int = 5, min_length: int = 4
) -> DataFrame:
    """Suggest corrections for each query word from a vocabulary of ``term`` and ``df``, in three modes.

    ``always`` considers every correction, ``popular`` only those more frequent than the word, and
    ``missing`` every correction of a word that is not in the vocabulary.
    """
    words = queries.select("search_id", explode(array_distinct("terms")).alias("typed"))
    words = words.where(F.length("typed") >= min_length)
    word_frequencies = vocabulary.select(
        col("term").alias("typed"), col("df").alias("own_df")
    )
    corrections = _find_corrections(words, vocabulary).join(
        word_frequencies, "typed", "left"
    )
    modes = {
        "always": lit(True),
        "popular": col("df") > or_zero("own_df"),
        "missing": isnull("own_df"),
    }
    by_mode = corrections.withColumn("mode", explode(all_matching_rules(modes)))
    return top_k_per_group(
        by_mode, ["typed", "mode"], edit_distance_order(), size
    ).join(words, "typed")


def _explode_bigrams(terms_col: str) -> Column:
    count = greatest(F.size(terms_col) - 1, lit(0))
    bigrams = arrays_zip(F.slice(terms_col, 1, count), F.slice(terms_col, 2, count))
    return inline(bigrams).alias("first_word", "second_word")


def _candidate_phrases(
    queries: DataFrame, vocabulary: DataFrame, alternatives: int
) -> DataFrame:
    """Generate variants of each query with zero, one or two words replaced by their closest corrections."""
    words = queries.select("search_id", posexplode("terms").alias("at", "typed"))
    top_corrections = top_k_per_group(
        _find_corrections(words, vocabulary),
        ["typed"],
        edit_distance_order(),
        alternatives,
    )
    options = words.join(top_corrections, "typed").groupBy("search_id")
    options = options.agg(collect_list(struct("at", "term")).alias("options"))

    option = explode(array_append("options", None))
    option_pairs = (
        queries.join(options, "search_id")
        .withColumn("one", option)
        .withColumn("two", option)
    )
    selected_options = array_compact(array("one", "two"))
    replacements = map_from_entries(selected_options)
    return option_pairs.where(isnull("two") | (col("one.at") < col("two.at"))).select(
        "search_id",
        transform("terms", lambda term, i: coalesce(replacements[i], term)).alias(
            "terms"
        ),
        F.size(selected_options).alias("changed_terms"),
    )


def phrase_suggestions(
    queries: DataFrame, corpus: DataFrame, size: int = 3, alternatives: int = 5
) -> DataFrame:
    """Suggest phrases with one or two words corrected, ranked by bigram counts in ``corpus``.

    Both DataFrames have ``terms``. A phrase's score is the product of (1 + count) over its bigrams,
    and must exceed both 1 and half the score of the original query.
    """
    vocabulary = corpus.select(explode(array_distinct("terms")).alias("term"))
    vocabulary = vocabulary.groupBy("term").agg(F.count("*").alias("df"))
    phrases = _candidate_phrases(queries, vocabulary, alternatives)
    bigram_key = ["first_word", "second_word"]
    phrase_bigrams = materialize(phrases.select("*", _explode_bigrams("terms")))
    bigram_counts = (
        corpus.select(_explode_bigrams("terms"))
        .join(phrase_bigrams, bigram_key, "left_semi")
        .groupBy(*bigram_key)
        .count()
    )
    by_phrase = phrase_bigrams.join(bigram_counts, bigram_key, "left").groupBy(
        *phrases.columns
    )
    scored = by_phrase.agg(product(or_zero("count") + 1).alias("score"))

    score = col("score")
    num_changed = col("changed_terms")
    original_score = F.max(when(num_changed == 0, score)).over(
        Window.partitionBy("search_id")
    )
    with_baseline = scored.withColumns(
        {"own": original_score, "suggestion": array_join("terms", " ")}
    )
    suggestions = with_baseline.where(
        (num_changed > 0) & (score > 1) & (score > col("own") / 2)
    ).drop("own")
    return top_k_per_group(
        suggestions, ["search_id"], [score.desc(), num_changed, "suggestion"], size
    )


def _prefix_keys(text_col: str, length: int, edits: int) -> Column:
    """Build join keys from the first character plus each ``length - 1`` subsequence of the next few.

    Two strings whose prefixes match within ``edits`` edits share at least one key.
    """
    subsequences = combinations(range(2, length + edits + 1), length - 1)
    keys = (
        " || ".join(
            f"substring({text_col}, {position}, 1)" for position in (1, *positions)
        )
        for positions in subsequences
    )
    return F.expr(f"array({', '.join(keys)})")


def completion_suggestions(
    queries: DataFrame, entries: DataFrame, size: int = 5
) -> DataFrame:
    """Return the top distinct ``suggestion`` values that complete each query, by fewest edits, then ``weight``.

    The first character must match exactly; after it, longer queries may contain up to two typos.
    """
    length = F.length("typed")
    max_edits = auto_fuzziness("typed")
    # The (key length, max edits) combinations that a query can have.
    key_specs = [(1, 0), (2, 0), (2, 1), (3, 1), (4, 1), (4, 2)]
    key_length = least(length - max_edits, lit(_PREFIX_KEY_LENGTH))
    query_keys = (
        when((key_length == n) & (max_edits == edits), _prefix_keys("typed", n, edits))
        for n, edits in key_specs
    )
    prefixes = queries.where(F.size("terms") > 0).select(
        "search_id", array_join("terms", " ").alias("typed")
    )
    keyed_queries = with_column_evaluated_once(
        prefixes, "_asked", array_distinct(coalesce(*query_keys))
    )
    keyed_queries = broadcast_if_few_rows(
        keyed_queries.withColumn("_key", explode("_asked")),
        _KEYS_PER_PREFIX * prefixes.count(),
    )

    distinct_entries = entries.groupBy("suggestion").agg(
        F.max("weight").alias("weight")
    )
    entry_keys = concat(
        *(_prefix_keys("suggestion", n, edits) for n, edits in dict(key_specs).items())
    )
    keyed_entries = with_column_evaluated_once(
        distinct_entries, "_offered", array_distinct(entry_keys)
    ).withColumn("_key", explode("_offered"))
    # Cheap prefilter: at equal length, each edit adds at most 2 to the plain Levenshtein distance.
    passes_prefilter = levenshtein("typed", left("suggestion", length), 4).between(
        0, 2 * max_edits
    )
    is_min_shared_key = col("_key") == array_min(array_intersect("_asked", "_offered"))
    pairs = keyed_entries.join(keyed_queries, "_key").where(
        passes_prefilter & is_min_shared_key
    )

    suggestion_prefix = left("suggestion", length + max_edits)
    is_exact_prefix = col("suggestion").startswith(col("typed"))
    edits = when(is_exact_prefix, 0).otherwise(
        edit_distance("typed", suggestion_prefix, to_prefix=True)
    )
    matches = with_column_evaluated_once(pairs, "edits", edits).where(
        col("edits") <= max_edits
    )
    matches = matches.select("search_id", "suggestion", "edits", "weight")
    return top_k_per_group(
        matches, ["search_id"], ["edits", desc("weight"), "suggestion"], size
    )
