"""Schema validation and inference for schemaless JSON documents, based on field mappings."""

from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from millrace.functions.columns import first_matching_rule
from millrace.functions.json_leaves import with_json_leaves
from millrace.functions.predicates import wildcard

# Spark SQL type for each mapping type. Unlisted mapping types are treated as strings.
COLUMN_TYPES = {
    "boolean": "boolean",
    "long": "bigint",
    "float": "double",
    "date": "timestamp",
    "text": "string",
}

_DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?=[T ]|\z)"


class FieldMapping(NamedTuple):
    """Parsing rules for one document field.

    ``read`` parses the value's text into the output column. A value that cannot be parsed, or a
    non-string under ``strings_only``, rejects the document with ``error`` if set and becomes null
    otherwise. ``null_value`` replaces nulls, and text longer than ``ignore_above`` is dropped.
    """

    read: Callable[[Column], Column] = lambda text: text
    error: str | None = None
    strings_only: bool = False
    null_value: object = None
    ignore_above: int | None = None


class DynamicTemplate(NamedTuple):
    """Assigns a type to fields whose path and detected type match the two wildcard patterns."""

    pattern: str
    detected: str
    mapped: str


def apply_mapping(
    df: DataFrame,
    document_col: str,
    fields: Mapping[str, FieldMapping],
    dynamic: str = "strict",
) -> DataFrame:
    """Add a column per field of a ``map<string, variant>`` document, and its first ``error``.

    Undeclared fields fail the document (``strict``), are dropped (``ignore``) or are kept as JSON
    in ``extra`` (``keep``).
    """
    if dynamic not in ("strict", "ignore", "keep"):
        raise ValueError(f"unknown handling of undeclared fields: {dynamic}")
    undeclared = map_filter(document_col, lambda name, _: ~name.isin(*fields))
    errors = {"no_doc": isnull(document_col)}
    if dynamic == "strict":
        errors["unknown_field"] = size(undeclared) > 0
    columns = {"extra": to_json(undeclared)} if dynamic == "keep" else {}
    for name, field in fields.items():
        raw = try_element_at(document_col, lit(name))
        text = try_variant_get(raw, "$", "string")
        value = field.read(text)
        if field.strings_only:
            value = when(schema_of_variant(raw) == "STRING", value)
        if field.error:
            errors[field.error] = text.isNotNull() & value.isNull()
        if field.ignore_above is not None:
            value = when(length(text) <= field.ignore_above, value)
        columns[name] = when(text.isNull(), lit(field.null_value)).otherwise(value)
    return df.withColumns(columns | {"error": first_matching_rule(errors)})


def infer_mapping(df: DataFrame, by: str, json_col: str) -> DataFrame:
    """Count the JSON objects in each group that have a leaf with each ``path`` and ``detected_type``."""

    def detect_type(leaf: Column) -> Column:
        parsed_date = nullif(
            regexp_extract(leaf["text"], _DATE_PREFIX_PATTERN, 0), lit("")
        ).try_cast("date")
        detected_type = (
            when(leaf["kind"] != "string", leaf["kind"])
            .when(parsed_date.isNotNull(), "date")
            .otherwise("text")
        )
        return struct(leaf["path"].alias("path"), detected_type.alias("detected_type"))

    documents = with_json_leaves(df.select(by, json_col), json_col, "leaves")
    fields = documents.select(
        by, inline(array_distinct(transform("leaves", detect_type)))
    )
    return fields.groupBy(by, "path", "detected_type").agg(
        count("*").alias("doc_count")
    )


def mapped_type(templates: Sequence[DynamicTemplate]) -> Column:
    """Return an inferred field's type from the first matching template, falling back to its detected type."""
    detected_type = col("detected_type")
    candidates = (
        when(
            wildcard("path", template.pattern)
            & wildcard(detected_type, template.detected),
            template.mapped,
        )
        for template in templates
    )
    return coalesce(*candidates, detected_type)


def apply_templates(df: DataFrame, templates: Sequence[DynamicTemplate]) -> DataFrame:
    """Cast each column to the type from its first matching template. Values that cannot be cast become null."""
    mapping_types = {column_type: name for name, column_type in COLUMN_TYPES.items()}
    casts = {
        name: col(f"`{name}`").try_cast(COLUMN_TYPES.get(template.mapped, "string"))
        for template in reversed(templates)
        for name, dtype in df.dtypes
        if fnmatchcase(name, template.pattern)
        and fnmatchcase(mapping_types.get(dtype, dtype), template.detected)
    }
    return df.withColumns(casts)
