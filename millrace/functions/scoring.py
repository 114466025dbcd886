"""Relevance scoring: BM25, and boost functions based on a document's other fields."""

from collections.abc import Sequence
from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    floor,
    greatest,
    least,
    lit,
    ln,
    log10,
    md5,
    sqrt,
    substring,
    try_divide,
    when,
)

from millrace.functions.columns import ColumnLike, as_column

# BM25 parameters for term-frequency saturation and length normalisation.
BM25_K1 = 1.2
B = 0.75

_MODIFIERS = {
    "none": lambda value: value,
    "log1p": lambda value: log10(1 + value),
    "sqrt": sqrt,
    "square": lambda value: value * value,
}
_COMBINERS = {"sum": add, "multiply": mul, "max": greatest, "min": least}


def idf(doc_freq: Column, n_docs: Column) -> Column:
    """Return the inverse document frequency of a term that occurs in ``doc_freq`` of ``n_docs`` documents."""
    return ln(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_tf_saturation(tf: Column, doc_len: Column, avg_len: Column) -> Column:
    """Return the BM25 term-frequency component for a term in one document."""
    return (
        (BM25_K1 + 1) * tf / (tf + BM25_K1 * (1 - B + B * try_divide(doc_len, avg_len)))
    )


def min_should_match(percent: ColumnLike, term_count: Column) -> Column:
    """Return how many query terms must match: ``percent`` of ``term_count``, rounded down, and at least one."""
    return greatest(lit(1), floor(as_column(percent).cast("long") * term_count / 100))


def weight_if(condition: Column, weight: float | Column) -> Column:
    """Return ``weight`` where the condition is true, otherwise 0."""
    return when(condition, weight).otherwise(0.0)


def demote_if(score: Column, condition: Column, factor: float) -> Column:
    """Scale the score down by ``factor`` where the condition is true."""
    return score * when(condition, factor).otherwise(1.0)


def gauss_decay(
    value: ColumnLike, origin: float, scale: float, decay: float = 0.5
) -> Column:
    """Return a Gaussian decay: 1 at ``origin`` and for nulls, falling to ``decay`` at a distance of ``scale``."""
    distance = (as_column(value).cast("double") - origin) / scale
    return coalesce(F.pow(lit(decay), distance * distance), lit(1.0))


def field_value_factor(
    value: ColumnLike, factor: float = 1, modifier: str = "none", missing: float = 0
) -> Column:
    """Compute a boost from a numeric field, such as sales or rating. Negative values are clamped to 0."""
    clamped_value = greatest(
        coalesce(as_column(value).cast("double"), lit(missing)), lit(0.0)
    )
    return _MODIFIERS[modifier](factor * clamped_value)


def seeded_random(row_id: ColumnLike, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the row ID."""
    digest = md5(concat(lit(f"{seed}:"), as_column(row_id).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def combine_boosts(
    boosts: Sequence[Column], mode: str = "sum", cap: float | None = None
) -> Column:
    """Combine boosts using ``sum``, ``avg``, ``multiply``, ``max`` or ``min``, optionally limited to ``cap``."""
    combined = (
        reduce(add, boosts) / len(boosts)
        if mode == "avg"
        else reduce(_COMBINERS[mode], boosts)
    )
    return combined if cap is None else least(combined, lit(cap))


def apply_boost(score: Column, boost: Column, mode: str = "multiply") -> Column:
    """Combine a text score with its boost using a ``combine_boosts`` mode; ``replace`` returns only the boost."""
    return boost if mode == "replace" else combine_boosts([score, boost], mode)
