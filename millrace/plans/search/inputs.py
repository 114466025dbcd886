"""Helpers for loading saved searches as queries and indexing the catalogue's searchable fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat_ws,
    flatten,
    isnull,
    size,
    transform,
)

from millrace.functions.columns import all_of, with_column_evaluated_once
from millrace.functions.scoring import min_should_match
from millrace.functions.text import prefixes, terms
from millrace.operators.index import Index, build_index, open_index
from millrace.sources.catalog import read_table
from millrace.sources.scratch import broadcast_if_small

# Derived fields with custom analysers. Any other field maps directly to a table column.
NAME_PREFIXES = "name_prefixes"
PROFILE = "profile"


def tokenize_columns(*columns: str) -> Column:
    """Tokenize string or string-array columns into a single array of terms."""
    return terms(concat_ws(" ", *columns))


def analyse_field(field: str) -> Column:
    """Return the expression that produces the index terms for a searchable field."""
    if field == NAME_PREFIXES:
        return flatten(transform(terms("name"), lambda term: prefixes(term, 2, 10)))
    return (
        tokenize_columns("name", "category", "brand", "tags")
        if field == PROFILE
        else tokenize_columns(field)
    )


def get_product_index(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str],
    index_path: str | None = None,
    positions: bool = False,
    wanted: DataFrame | None = None,
) -> Index:
    """Load ``fields`` from the index at ``index_path``, or build an index for this run if no path is given."""
    if index_path is None:
        products = read_table(spark, data_dir, "products", spread=True)
        analysed_fields = {field: analyse_field(field) for field in fields}
        return build_index(products, "product_id", analysed_fields, positions, wanted)
    index = open_index(spark, index_path).only(*fields)
    if missing_fields := set(fields) - {row.field for row in index.fields.collect()}:
        raise ValueError(
            f"the index at {index_path} lacks the fields {sorted(missing_fields)}"
        )
    return index


def parse_queries(searches: DataFrame) -> DataFrame:
    """Add each search's ``terms`` and ``required``, the minimum number of distinct terms that must match."""
    tokenized = with_column_evaluated_once(
        searches, "terms", tokenize_columns("query_text")
    )
    distinct_term_count = size(array_distinct("terms"))
    return tokenized.withColumn(
        "required", min_should_match("min_match_pct", distinct_term_count)
    )


def load_saved_queries(
    spark: SparkSession, data_dir: str, kind: str = "search"
) -> DataFrame:
    """Load the saved searches of the given ``kind`` and parse them into queries."""
    return parse_queries(
        read_table(spark, data_dir, "saved_searches").where(col("kind") == kind)
    )


def apply_search_filters(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the hits that pass their search's filters. ``hits`` must include the product columns."""
    search_filters = broadcast_if_small(
        searches.withColumnRenamed("category", "wanted_category")
    )
    predicates = {
        "wanted_category": col("category") == col("wanted_category"),
        "brands": (size("brands") == 0) | array_contains("brands", col("brand")),
        "price_min": col("price") >= col("price_min"),
        "price_max": col("price") <= col("price_max"),
        "in_stock": col("is_available") == col("in_stock"),
    }
    matches_filters = all_of(
        isnull(filter_col) | predicate for filter_col, predicate in predicates.items()
    )
    return hits.join(search_filters, "search_id").where(matches_filters)
