"""Read-side views: role-based row and column filtering, and unions of multiple tables."""

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


class Role(NamedTuple):
    """A role's SQL row filter and its glob patterns for allowed and denied fields."""

    rows: str = "true"
    allow: Sequence[str] = ("*",)
    deny: Sequence[str] = ()


def apply_role_filters(df: DataFrame, role: Role) -> DataFrame:
    """Return the rows and fields visible to a role. Deny overrides allow, and ``a.b`` denies a nested field.

    This only filters the DataFrame; access to the source must be restricted with storage permissions.
    """

    def matches_any(name: str, patterns: Sequence[str]) -> bool:
        return any(fnmatchcase(name, pattern) for pattern in patterns)

    def drop_denied_fields(name: str) -> Column:
        denied_fields = [
            path.split(".", 1)[1] for path in role.deny if path.startswith(f"{name}.")
        ]
        return (
            col(name).dropFields(*denied_fields).alias(name)
            if denied_fields
            else col(name)
        )

    visible_cols = [
        c
        for c in df.columns
        if matches_any(c, role.allow) and not matches_any(c, role.deny)
    ]
    return df.where(role.rows).select(*map(drop_denied_fields, visible_cols))


def union_tables(
    tables: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Union tables by column name, tagging each row with its source table. Missing columns are null."""
    tagged_dfs = (df.withColumn(source_col, lit(name)) for name, df in tables.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)
