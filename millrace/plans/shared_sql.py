"""DuckDB SQL fragments shared by the reference queries of several domains."""

NOW = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"

ORDERS = """(
    SELECT *, quantity * price AS amount, make_timestamptz(order_time * 1000) AS ordered_at
    FROM order_stream)"""

EVENTS = "(SELECT DISTINCT * FROM user_events)"

CURRENT_PROFILES = """(
    SELECT * FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT deleted)"""


def json_object(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def messages(*topics: str) -> str:
    """Return a subquery for the distinct records in ``topics`` whose payload, ``j``, is a JSON object."""
    topic_list = ", ".join(f"'{topic}'" for topic in topics)
    return f"""(
        SELECT * FROM (
            SELECT DISTINCT topic, partition_no, offset_no, ts, record_key,
                {json_object("payload")} AS j
            FROM topic_records WHERE topic IN ({topic_list}))
        WHERE j IS NOT NULL)"""


def text(path: str, source: str = "j") -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({source}, '$.{path}')"


def number(path: str, source: str = "j", kind: str = "DOUBLE") -> str:
    """Return SQL that extracts a JSON field as a number, whether or not it is quoted."""
    return f"TRY_CAST({text(path, source)} AS {kind})"


def whole(path: str, source: str = "j", kind: str = "BIGINT") -> str:
    """Return SQL that extracts a JSON field as an integer, or null if it is not one."""
    value = number(path, source)
    return f"if({value} = floor({value}), {number(path, source, kind)}, NULL)"


def iso_time(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp, or yields null if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d([.,]\d+)?(Z|[+-]\d\d:?\d\d)?"
    )
    truncated = rf"regexp_replace(replace({expr}, ',', '.'), '(\.\d{{6}})\d+', '\1')"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({truncated} AS TIMESTAMPTZ), NULL)"


def window_start(ts: str, seconds: int | str) -> str:
    """Return SQL for the start of the tumbling window containing ``ts``, which must not predate the Unix epoch."""
    window_micros = f"({seconds}::BIGINT * 1000000)"
    return f"make_timestamptz(epoch_us({ts}) // {window_micros} * {window_micros})"


def terms(expr: str) -> str:
    """Return SQL that splits a string into lowercase alphanumeric tokens."""
    tokens = rf"regexp_extract_all(coalesce({expr}, ''), '[\p{{L}}\p{{N}}]+')"
    return f"list_transform({tokens}, lambda run: lower(run))"
