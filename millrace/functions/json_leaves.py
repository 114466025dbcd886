"""Flatten JSON objects of any depth and size into leaf values, preserving number formatting.

Typical records are parsed in the JVM. Spark's parser limits nesting, normalizes numbers such as ``1.50``
and sorts keys, so records whose result would be affected fall back to a small Python UDF.
"""

import json
import re
from collections.abc import Iterable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    forall,
    isnotnull,
    isnull,
    left,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_count,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.functions.columns import holds, with_column_evaluated_once
from millrace.functions.payloads import with_parsed_json

# ``kind`` is boolean, string, long (any integer value) or float. ``whole`` is set for a long that fits in 64 bits.
LEAVES_SCHEMA = "array<struct<path string, kind string, text string, whole bigint>>"

_MAX_JVM_DEPTH = 4
_JVM_SAFE_TOKENS = (
    r"[\s{}\[\],]|true|false|null",
    # Exclude keys containing a dot: their path could collide with another, making key order significant.
    r'"[^"\\.]*+"\s*+:',
    r'"(?:[^"\\]++|\\(?!u[dD][89a-fA-F]).)*+"',
    r"(?:0|-?[1-9]\d{0,17}|-0(?=\.))(?:\.(?!0{6})\d{0,17}[1-9])?(?![\d.eE])",
)
_JVM_SAFE_PATTERN = rf"\A\s*+\{{(?:{'|'.join(_JVM_SAFE_TOKENS)})*+\z"

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _parse_number(text: str) -> tuple[str, str, int | None]:
    """Return a number's kind, original text and int64 value. Integers are detected from the literal's digits."""
    mantissa, _, exponent = text.lower().partition("e")
    integer_part, _, fraction = mantissa.lstrip("-").partition(".")
    if not (significant_digits := (integer_part + fraction).rstrip("0")):
        return "long", text, 0
    if len(significant_digits) - len(integer_part) > float(exponent or 0):
        return "float", text, None
    fits_int64 = abs(float(text)) <= 2**63 and -(2**63) <= Decimal(text) < 2**63
    return "long", text, int(Decimal(text)) if fits_int64 else None


def _deduplicate_keys(members: list[tuple]) -> dict:
    """Build a dict in which a duplicate key takes the value and position of its last occurrence."""
    deduplicated = {}
    for key, value in members:
        deduplicated.pop(key, None)
        deduplicated[key] = value
    return deduplicated


def _decode(text: str, nested_values: Iterable = ()):
    """Decode JSON, replacing each ``NaN`` placeholder with the next item of ``nested_values``.

    Any extra ``NaN`` raises ``ValueError``, since it is not valid JSON.
    """
    values = iter(nested_values)

    def resolve_placeholder(constant: str):
        for value in values:
            return value
        raise ValueError(f"{constant} is not JSON")

    hooks = {
        "parse_int": _parse_number,
        "parse_float": _parse_number,
        "object_pairs_hook": _deduplicate_keys,
    }
    return json.loads(text, parse_constant=resolve_placeholder, **hooks)


def _decode_iteratively(text: str):
    """Decode one container at a time, innermost first, to avoid recursion."""
    stack, offset = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            stack[-1][0].append(f"{text[offset : token.start()]} NaN ")
            stack.append(([], []))
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            parts, nested_values = stack.pop()
            stack[-1][1].append(
                _decode("".join(parts) + text[offset : token.end()], nested_values)
            )
            offset = token.end()
    if len(stack) > 1:
        raise ValueError("a container is not closed")
    return _decode("".join(stack[0][0]) + text[offset:], stack[0][1])


def leaves(text: str) -> list[tuple] | None:
    """Return the leaves (see ``LEAVES_SCHEMA``) in document order; None unless the text is a single JSON object.

    Unpaired surrogates, which a string column cannot store, are replaced with U+FFFD.
    """
    try:
        try:
            document = _decode(text)
        except RecursionError:
            document = _decode_iteratively(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    leaf_records = []
    stack = list(reversed(document.items()))
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key}", child) for key, child in reversed(value.items())
            ]
        elif isinstance(value, list):
            stack += [(path, child) for child in reversed(value)]
        elif isinstance(value, bool):
            leaf_records.append((path, "boolean", json.dumps(value), None))
        elif isinstance(value, str):
            leaf_records.append((path, "string", _SURROGATE.sub("\ufffd", value), None))
        elif value is not None:
            leaf_records.append((path, *value))
    return [(_SURROGATE.sub("\ufffd", path), *rest) for path, *rest in leaf_records]


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _child_nodes(node: Column) -> Column:
    """Return an object's members or an array's elements; wrap any other node in a single-element array."""
    members = map_entries(try_variant_get(node["value"], "$", "map<string, variant>"))
    elements = try_variant_get(node["value"], "$", "array<variant>")
    return coalesce(
        transform(
            members,
            lambda member: _make_node(
                concat_ws(".", node["path"], member["key"]), member["value"]
            ),
        ),
        transform(elements, lambda element: _make_node(node["path"], element)),
        array(node),
    )


def _node_to_leaf(node: Column) -> Column:
    """Convert a node to a leaf. ``text`` is null for a JSON null, and ``kind`` is null for an unexpanded container."""
    kind_by_type_prefix = expr(
        "map('BOO', 'boolean', 'STR', 'string', 'BIG', 'long', 'DEC', 'float')"
    )
    kind = try_element_at(
        kind_by_type_prefix, left(schema_of_variant(node["value"]), lit(3))
    )
    text = try_variant_get(node["value"], "$", "string")
    return struct(node["path"].alias("path"), kind.alias("kind"), text.alias("text"))


def with_native_json_leaves(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add a ``LEAVES_SCHEMA`` column using Spark's native parser; null for text it cannot parse losslessly."""
    parsed_df = with_parsed_json(
        with_column_evaluated_once(
            df, "_text", when(col(text).rlike(_JVM_SAFE_PATTERN), col(text))
        ),
        "_text",
        "_json",
    )
    root = when(
        isnotnull("_json"), array(_make_node(lit(None).cast("string"), col("_json")))
    )
    nodes_df = with_column_evaluated_once(
        parsed_df, "_brackets", regexp_count("_text", lit(r"[\[{]"))
    ).withColumn("_nodes", root)
    for depth in range(_MAX_JVM_DEPTH):
        children = flatten(transform("_nodes", _child_nodes))
        nodes_df = nodes_df.withColumn(
            "_nodes", when(col("_brackets") > depth, children).otherwise(col("_nodes"))
        )
    nodes_df = with_column_evaluated_once(
        nodes_df,
        "_found",
        F.filter(
            transform("_nodes", _node_to_leaf), lambda leaf: leaf["text"].isNotNull()
        ),
    )

    def with_integer_value(leaf: Column) -> Column:
        return leaf.withField(
            "whole", when(leaf["kind"] == "long", leaf["text"].cast("bigint"))
        )

    is_fully_expanded = forall("_found", lambda leaf: leaf["kind"].isNotNull())
    return with_column_evaluated_once(
        nodes_df,
        output_col,
        when(is_fully_expanded, transform("_found", with_integer_value)),
    ).select(*df.columns, output_col)


def with_json_leaves(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add a ``LEAVES_SCHEMA`` column of non-null leaves; null unless the text is a single JSON object.

    Paths are dot-separated keys, and array elements share the array's path. Leaves with the same path are
    in document order. A duplicate key keeps its last value.
    """
    spark_type = DataType.fromDDL(LEAVES_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def extract_leaves(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and leaves(text) for text in texts.to_pylist()], arrow_type
        )

    fallback_text = when(isnull(output_col) & holds(col(text).contains("{")), col(text))
    fallback_leaves = arrow_udf(extract_leaves, spark_type)(
        make_valid_utf8(fallback_text)
    )
    leaves_df = with_column_evaluated_once(
        with_native_json_leaves(df, text, output_col),
        "_leaves",
        coalesce(output_col, fallback_leaves),
    )
    return leaves_df.select(*df.columns, col("_leaves").alias(output_col))
