"""Merge log lines into multiline records and enrich them from lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    nvl2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from millrace.functions.logs import ipv4_to_long
from millrace.operators.joins import join_narrowest_range
from millrace.operators.ordered import (
    partition_aggregate,
    with_running_aggregates,
    total,
)
from millrace.sources.scratch import broadcast_if_small

# Length of the term prefix used as the join key between rules and user agents.
_RULE_KEY_LENGTH = 4
_MAX_IPV4 = 2**32 - 1


def merge_multiline_records(
    lines: DataFrame, by: Sequence[str], is_record_start: Column
) -> DataFrame:
    """Merge continuation lines, such as stack traces, with the line that starts their record.

    ``lines`` has ``line_no`` and ``line``, one row per line of each source ``by``. The first line of a
    source always starts a record. Returns a 1-based ``record_no``, the first ``line_no`` and
    ``line``, ``line_count``, and ``continuation``: the remaining lines, each prefixed with a newline.
    """
    flagged = with_running_aggregates(
        lines.select(*by, "line_no", "line", is_record_start.alias("opens")),
        by,
        ["line_no"],
        opened=total(col("opens").cast("long")),
        first_line=partition_aggregate(F.min, struct("line_no", "opens")),
    )
    record_no = col("opened") + (~col("first_line.opens")).cast("long")
    records = flagged.groupBy(*by, record_no.alias("record_no")).agg(
        sort_array(collect_list(struct("line_no", "line"))).alias("lines")
    )
    continuation_lines = F.slice(col("lines.line"), 2, size("lines"))
    return records.select(
        *by,
        "record_no",
        col("lines")[0]["line_no"].alias("line_no"),
        col("lines")[0]["line"].alias("line"),
        size("lines").cast("long").alias("line_count"),
        array_join(array_prepend(continuation_lines, ""), "\n").alias("continuation"),
    )


def with_ip_location(df: DataFrame, ip_col: str, ip_ranges: DataFrame) -> DataFrame:
    """Add the location columns of the narrowest range that contains each IPv4 address."""
    clipped = ip_ranges.withColumns(
        {
            "ip_from": greatest("ip_from", lit(0)),
            "ip_to": least("ip_to", lit(_MAX_IPV4)),
        }
    )
    return join_narrowest_range(
        df, ipv4_to_long(ip_col), clipped, ("ip_from", "ip_to"), "range_id"
    )


def parse_user_agents(
    df: DataFrame, agent_col: str, rules: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Add a column per kind with the replacement of the first rule whose term occurs in the user agent.

    Each distinct user agent is resolved once, by equi-joining its short substrings to the term
    prefixes, so this scales to any number of rules. ``df`` is read twice.
    """
    user_agent = col(agent_col)

    def substrings(length: int) -> Column:
        return transform(
            sequence(lit(1), F.length(user_agent)),
            lambda pos: substring(user_agent, pos, length),
        )

    join_keys = array_distinct(concat(*map(substrings, range(_RULE_KEY_LENGTH + 1))))
    agents = (
        df.select(agent_col)
        .dropna()
        .distinct()
        .select(agent_col, explode(join_keys).alias("_key"))
    )
    keyed_rules = rules.where(col("kind").isin(*kinds)).withColumn(
        "_key", substring("term", 1, _RULE_KEY_LENGTH)
    )
    matches = agents.join(broadcast_if_small(keyed_rules), "_key").where(
        user_agent.contains(col("term"))
    )
    rule = struct("rule_id", "replacement")
    first_matches = matches.groupBy(agent_col).agg(
        *(F.min(when(col("kind") == kind, rule)).alias(kind) for kind in kinds)
    )
    parsed_columns = (
        nvl2(kind, f"{kind}.replacement", when(user_agent.isNotNull(), "Other")).alias(
            kind
        )
        for kind in kinds
    )
    return df.join(first_matches, agent_col, "left").select(
        *df.columns, *parsed_columns
    )
