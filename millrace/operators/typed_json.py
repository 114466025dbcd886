"""Schema inference for JSON: each path takes the type of its first value, and later values must conform to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from millrace.functions.times import parse_iso_timestamp
from millrace.operators.mappings import COLUMN_TYPES, DynamicTemplate, mapped_type

# Value column for each type. Any other type named by a template is stored as text.
VALUE_COLUMNS = {
    name: f"{name}_value" for name in ("text", "long", "float", "date", "boolean")
}

_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?)?\z"
)


def explode_leaves(documents_df: DataFrame, leaves_col: str) -> DataFrame:
    """Explode the leaves from ``with_json_leaves`` into rows, adding ``place``, ``time`` and ``detected_type``."""
    other_cols = documents_df.drop(leaves_col).columns
    leaves_df = documents_df.select(
        *other_cols, posexplode(leaves_col).alias("place", "leaf")
    ).select(*other_cols, "place", "leaf.*")
    kind = col("kind")
    is_date_string = (kind == "string") & col("text").rlike(_DATE_PATTERN)
    detected_type = (
        when(isnotnull("time"), "date")
        .when(kind == "string", "text")
        .when((kind == "long") & isnull("whole"), "float")
        .otherwise(kind)
    )
    parsed_df = leaves_df.withColumn(
        "time", when(is_date_string, parse_iso_timestamp("text", allow_date=True))
    )
    return parsed_df.withColumn("detected_type", detected_type)


def first_seen_mapping(
    leaves_df: DataFrame,
    order_cols: Sequence[str],
    templates: Sequence[DynamicTemplate],
) -> DataFrame:
    """Return each ``path`` with its first value's ``order_cols`` and ``detected_type``, and its ``mapped_type``."""
    first_seen_df = leaves_df.groupBy("path").agg(
        F.min(struct(*order_cols, "place", "detected_type")).alias("first")
    )
    return (
        first_seen_df.select("path", "first.*")
        .drop("place")
        .withColumn("mapped_type", mapped_type(templates))
    )


def cast_leaf_values(
    leaves_df: DataFrame, key: Sequence[str], mapping_df: DataFrame
) -> DataFrame:
    """Cast each leaf into the ``VALUE_COLUMNS`` column for its ``mapped_type``, numbered per document and path.

    Text accepts any value verbatim, and float accepts any number. A value that does not match its type is
    flagged ``is_misfit``, and all values of its document are flagged ``rejected``.
    """
    target_type = col("mapped_type")
    text = col("text")
    casts = {
        "text": when(~target_type.isin(*VALUE_COLUMNS) | (target_type == "text"), text),
        "long": when(target_type == "long", col("whole")),
        "float": when(
            (target_type == "float") & col("kind").isin("long", "float"),
            text.cast("double"),
        ),
        "date": when(target_type == "date", col("time")),
        "boolean": when(
            (target_type == "boolean") & (col("kind") == "boolean"), text == "true"
        ),
    }
    values_df = leaves_df.join(mapping_df.select("path", "mapped_type"), "path").select(
        *key,
        "path",
        "place",
        "mapped_type",
        *(value.alias(VALUE_COLUMNS[name]) for name, value in casts.items()),
    )
    is_type_mismatch = coalesce(
        *(col(name).cast("string") for name in VALUE_COLUMNS.values())
    ).isNull()
    validated_df = values_df.withColumn("is_misfit", is_type_mismatch)
    validated_df = validated_df.withColumn(
        "rejected", bool_or("is_misfit").over(Window.partitionBy(*key))
    )
    value_no = row_number().over(Window.partitionBy(*key, "path").orderBy("place"))
    return validated_df.withColumn("value_no", value_no).drop("place")


def _most_frequent_fields(values_df: DataFrame, limit: int) -> list[Row]:
    """Return the most frequent paths, deduplicated ignoring case because Spark column names are case-insensitive."""
    field_stats_df = (
        values_df.where(col("path") != "")
        .groupBy("path", "mapped_type")
        .agg(
            count("*").alias("values"),
            bool_or(~col("rejected") & (col("value_no") > 1)).alias("repeats"),
        )
    )
    top_fields = field_stats_df.orderBy(desc("values"), "path").limit(limit).collect()
    return sorted(
        {field.path.upper().lower(): field for field in reversed(top_fields)}.values()
    )


def build_typed_documents(
    documents_df: DataFrame, values_df: DataFrame, key: Sequence[str], max_columns: int
) -> DataFrame:
    """Add a ``fields`` struct with a typed column per path to each document, using the ``cast_leaf_values`` output.

    A path with multiple values in any document becomes an array. Only the ``max_columns`` most frequent
    paths get a column; the typed values of the remaining paths are kept in the ``other_fields`` map.
    """
    fields = _most_frequent_fields(values_df, max_columns)
    sorted_values = sort_array(
        collect_list(struct("value_no", *VALUE_COLUMNS.values()))
    ).alias("values")
    path_values_df = (
        values_df.where(~col("rejected"))
        .repartition(*key)
        .groupBy(*key, "path")
        .agg(sorted_values)
    )
    value_maps_df = path_values_df.groupBy(*key).agg(
        map_from_entries(collect_list(struct("path", "values"))).alias("_values")
    )

    def build_field_column(field: Row) -> Column:
        value_col = VALUE_COLUMNS[
            field.mapped_type if field.mapped_type in COLUMN_TYPES else "text"
        ]
        field_values = try_element_at("_values", lit(field.path))[value_col]
        return (field_values if field.repeats else get(field_values, 0)).alias(
            field.path
        )

    typed_cols = (
        [struct(*map(build_field_column, fields)).alias("fields")] if fields else []
    )
    other_fields = map_filter(
        "_values", lambda path, _: ~path.isin([field.path for field in fields])
    )
    return documents_df.join(value_maps_df, list(key), "left").select(
        *documents_df.columns, *typed_cols, other_fields.alias("other_fields")
    )
