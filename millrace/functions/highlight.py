"""Highlighting of query terms in search results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    split,
    transform,
    when,
)

from millrace.functions.columns import ColumnLike
from millrace.functions.text import WORD_CHARACTER, terms, tokens

HIGHLIGHT_TAGS = ("<mark>", "</mark>")


def highlight_terms(
    text: ColumnLike, query_terms: ColumnLike, tags: tuple[str, str] = HIGHLIGHT_TAGS
) -> Column:
    """Wrap each word in tags if its lowercase form is in the ``query_terms`` array."""
    segments = tokens(text, f"{WORD_CHARACTER}+|[^{WORD_CHARACTER}]+")

    def highlight_segment(segment: Column) -> Column:
        wrapped = concat(lit(tags[0]), segment, lit(tags[1]))
        return when(array_contains(query_terms, lower(segment)), wrapped).otherwise(
            segment
        )

    return array_join(transform(segments, highlight_segment), "")


def fragments(
    text: ColumnLike,
    query_terms: ColumnLike,
    fragment_size: int = 150,
    max_fragments: int = 3,
    tags: tuple[str, str] = HIGHLIGHT_TAGS,
) -> Column:
    """Return the first ``max_fragments`` sentences that contain a query term, with highlighting.

    Long sentences are split into chunks of up to ``fragment_size`` characters, each a separate fragment.
    """
    sentences = split(text, "(?<=[.!?]) ")
    chunks = flatten(
        transform(sentences, lambda s: tokens(s, f"(?s).{{1,{fragment_size}}}"))
    )
    matching = F.filter(chunks, lambda chunk: arrays_overlap(terms(chunk), query_terms))
    snippets = transform(
        F.slice(matching, 1, max_fragments),
        lambda chunk: highlight_terms(chunk, query_terms, tags),
    )
    return coalesce(snippets, array())
