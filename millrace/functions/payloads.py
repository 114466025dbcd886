"""Parse JSON text against a declared schema, with strict syntax checks and lenient type casting.

``from_json`` ignores content after the first value, returns partial results for truncated text and
rejects quoted numbers. Here the entire text must be a single JSON value, and a field that cannot
be cast to its declared type becomes null without affecting other fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from millrace.functions.columns import ColumnLike, as_column, with_column_evaluated_once
from millrace.functions.times import parse_iso_timestamp

_NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
_INTEGER_PATTERN = r"\A\s*([+-]?\d+)(?:\.0*)?\s*\z"


def number(text: ColumnLike, kind: DataType | str = "double") -> Column:
    """Parse text as a decimal number; null for anything else, including NaN and infinity literals."""
    return regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(kind)


def parse_integer(text: ColumnLike, kind: DataType | str = "bigint") -> Column:
    """Parse text as an integer, allowing a zero fractional part; null for anything else."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(kind)


def _parse_with_checksum(text: ColumnLike) -> Column:
    # The parser stops after the first value. Wrapping the text in an array with a trailing checksum
    # forces it to consume the entire text, so extra content fails the parse or the checksum check.
    checksum = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))


def _checksum_matches(parsed: ColumnLike, text: ColumnLike) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def is_valid_json(text: ColumnLike) -> Column:
    """Check whether the entire text is exactly one JSON value."""
    return _checksum_matches(_parse_with_checksum(text), text)


def with_parsed_json(df: DataFrame, text: ColumnLike, output_col: str) -> DataFrame:
    """Add the parsed JSON as a variant column; null unless the entire text is exactly one JSON value."""
    parsed_df = with_column_evaluated_once(df, "_parsed", _parse_with_checksum(text))
    value = try_variant_get("_parsed", "$[0]", "variant")
    validated_value = when(_checksum_matches("_parsed", text), value)
    return with_column_evaluated_once(parsed_df, output_col, validated_value).drop(
        "_parsed"
    )


def with_typed_body(df: DataFrame, variant_col: str, schema: str) -> DataFrame:
    """Add an ``is_object`` flag and a ``body`` struct with the JSON value's fields cast to ``schema``.

    Numbers may be quoted and timestamps are ISO 8601. Fields declared as a variant or a map are
    passed through unchanged, so a missing field can be distinguished from an explicit null.
    """
    body_schema = DataType.fromDDL(f"struct<{schema}>")
    raw_fields = try_variant_get(
        variant_col, "$", _to_string_schema(body_schema).simpleString()
    )
    new_columns = {
        "is_object": isnotnull("_fields"),
        "body": _cast_to_schema(col("_fields"), body_schema),
    }
    return (
        with_column_evaluated_once(df, "_fields", raw_fields)
        .withColumns(new_columns)
        .drop("_fields")
    )


def with_parsed_body(df: DataFrame, text: ColumnLike, schema: str) -> DataFrame:
    """Parse JSON text and add ``is_object`` and ``body`` (see ``with_typed_body``)."""
    text = as_column(text)
    # Parse failures are slow, so skip text that cannot be a JSON object.
    parsed_df = with_parsed_json(df, when(text.contains("{"), text), "_json")
    return with_typed_body(parsed_df, "_json", schema).drop("_json")


def _to_string_schema(kind: DataType) -> DataType:
    if isinstance(kind, StructType):
        return StructType(
            [StructField(f.name, _to_string_schema(f.dataType)) for f in kind]
        )
    if isinstance(kind, ArrayType):
        return ArrayType(_to_string_schema(kind.elementType))
    return kind if isinstance(kind, (MapType, VariantType)) else StringType()


def _cast_to_schema(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return struct(
            *(_cast_to_schema(value[f.name], f.dataType).alias(f.name) for f in kind)
        )
    if isinstance(kind, ArrayType):
        return transform(
            value, lambda element: _cast_to_schema(element, kind.elementType)
        )
    if isinstance(kind, IntegralType):
        return parse_integer(value, kind)
    if isinstance(kind, FractionalType):
        return number(value, kind)
    if isinstance(kind, TimestampType):
        return parse_iso_timestamp(value, allow_date=True)
    if isinstance(kind, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    return value
