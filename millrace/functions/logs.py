"""Expressions for log text: line formats, log levels, secret redaction, message templates and IP addresses."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    when,
    xxhash64,
)

from millrace.functions.columns import (
    ColumnLike,
    as_column,
    sum_columns,
    with_column_evaluated_once,
)
from millrace.functions.text import collapse_whitespace

# Keys whose values are secrets, and the placeholder that replaces those values.
SECRET_KEYS = ("password", "token", "secret", "key")
REDACTED = "***REDACTED***"


class LineFormat(NamedTuple):
    """A Java regular expression matching a full line, and the names of its capture groups in order."""

    pattern: str
    names: tuple[str, ...]


APPLICATION_START_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d"
APPLICATION_LOG_FORMAT = LineFormat(
    r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?)"
    r" (TRACE|DEBUG|INFO|WARN|ERROR|FATAL) (.*)",
    ("time", "level", "text"),
)
# Common Log Format, plus the optional quoted referrer and user agent of the Combined Log Format.
ACCESS_LOG_FORMAT = LineFormat(
    r'([^ "]+) [^ "]+ [^ "]+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]'
    r' "([^ "]+) ([^ "]+) [^ "]+" (\d{3}) (\d+|-)(?:( )"([^"]*)" "([^"]*)")?',
    (
        "client",
        "time",
        "method",
        "path",
        "status",
        "bytes",
        "combined",
        "referrer",
        "agent",
    ),
)
CONTAINER_LOG_FORMAT = LineFormat(
    r"([^ ]+) (stdout|stderr) [^ ]+ (.*)", ("time", "stream", "text")
)
CONTAINER_FILENAME_FORMAT = LineFormat(
    r"(?:.*/)?([^_/]+)_([^_/]+)_([^/]+)-[^-/]+\.log", ("pod", "namespace", "container")
)
BRACKETED_START_PATTERN = r"\A\[\d{4}"
SERVER_LOG_FORMAT = LineFormat(
    r"\[([^\]]*)\]\[([^\]]*)\]\[([^\]]*)\] \[([^\]]*)\] (.*)",
    ("time", "level", "component", "node", "text"),
)
GC_LOG_FORMAT = LineFormat(
    r"\[([^\]]*)\]\[ *(\d+(?:\.\d+)?)s *\]\[([^\]]*)\] (.*)",
    ("time", "seconds", "component", "text"),
)


def delimited_format(
    field_names: Sequence[str], delimiters: Sequence[str]
) -> LineFormat:
    """Build a format in which each field follows a literal delimiter. The last field captures the rest of the line."""
    escaped_delimiters = [
        re.escape(delimiter)
        for delimiter, _ in zip(delimiters, field_names, strict=True)
    ]
    # Atomic groups prevent backtracking past the first delimiter match, so non-matching lines fail fast.
    fields_pattern = "".join(
        f"(?>(.*?){delimiter})" for delimiter in escaped_delimiters[1:]
    )
    return LineFormat(
        f"{escaped_delimiters[0]}{fields_pattern}(.*)", tuple(field_names)
    )


def with_parsed_fields(
    df: DataFrame, line: ColumnLike, line_format: LineFormat, output_col: str
) -> DataFrame:
    """Add a struct of the line's parsed fields, all null if the line does not match the format."""
    # Extracting groups individually would run the regex once per group. Lines contain no newlines,
    # so a single replacement can prefix every group with a newline and the result can be split on it.
    replacement = "".join(f"\n${i + 1}" for i in range(len(line_format.names)))
    parts = split(
        regexp_replace(line, rf"(?s)\A{line_format.pattern}\z", replacement), "\n"
    )
    fields = (
        get("_parts", i + 1).alias(field) for i, field in enumerate(line_format.names)
    )
    return (
        with_column_evaluated_once(df, "_parts", parts)
        .withColumn(output_col, struct(*fields))
        .drop("_parts")
    )


def extract_log_level(text: ColumnLike) -> Column:
    """Return the first log level found in free text, or UNKNOWN."""
    level = regexp_substr(text, lit("ERROR|WARN|INFO|DEBUG"))
    return coalesce(level, lit("UNKNOWN"))


def redact(text: ColumnLike, keys: Sequence[str] = SECRET_KEYS) -> Column:
    """Mask the value after each ``key=``, matching keys case-insensitively."""
    keys_pattern = "|".join(map(re.escape, keys))
    return regexp_replace(text, rf"(?i)((?:{keys_pattern})=)\S+", f"$1{REDACTED}")


def message_template(text: ColumnLike) -> Column:
    """Return the message with numbers and IDs masked and whitespace collapsed."""
    masked = regexp_replace(
        text, r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "<*>"
    )
    return collapse_whitespace(masked)


def ipv4_to_long(address: ColumnLike) -> Column:
    """Convert a dotted-decimal IPv4 address to a long; null for invalid input."""
    address = as_column(address)
    octet_pattern = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
    octets = split(address, r"\.")
    value = sum_columns(
        get(octets, i).try_cast("long") * 256 ** (3 - i) for i in range(4)
    )
    return when(address.rlike(rf"\A{octet_pattern}(?:\.{octet_pattern}){{3}}\z"), value)


def is_sampled(row_id: ColumnLike, n: int) -> Column:
    """Return true for a deterministic, hash-based sample of about one in ``n`` IDs."""
    return pmod(xxhash64(row_id), lit(n)) == 0
