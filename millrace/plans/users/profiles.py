"""Jobs that process the user profile changelog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from millrace.functions.columns import holds, with_column_evaluated_once
from millrace.functions.text import sound_key
from millrace.operators.analysis import find_duplicate_keys
from millrace.operators.changes import compare_tables, latest_by_key
from millrace.plans.shop import PROFILE_ORDER, get_current_profiles
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize
from millrace.sources.topics import to_keyed_json, parse_payload
from millrace.streaming.job import Job
from millrace.streaming.upkeep import propagate_changes, merge

USER_KEY = ["user_id"]
PROFILE_FIELDS = ("username", "email", "loyalty_level", "region", "registered_at")
TRACKED_FIELDS = ("username", "email", "loyalty_level", "monthly_spend")


def profile_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain the current ``users`` table from the changelog.

    Tombstones are kept in ``last_changes`` so that a late-arriving older change cannot restore a deleted user.
    """
    job = Job(spark, data_dir, output, progress)
    changes = job.stream("user_profiles")
    last_changes = job.table("last_changes", USER_KEY)
    users = job.table("users", USER_KEY)
    job.run(
        changes.select(
            *USER_KEY, "change_id", "changed_at", *PROFILE_FIELDS, "deleted"
        ),
        merge(last_changes, lambda df: latest_by_key(df, USER_KEY, PROFILE_ORDER)),
        propagate_changes(
            last_changes,
            users,
            lambda df: df.where(~holds(col("deleted"))).drop("deleted"),
        ),
    )
    return users.read()


def profile_change_capture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish the inserts, updates and deletes between the user snapshot at ``since`` and the current one."""
    job = Job(spark, data_dir, output)
    changelog = job.read("user_profiles")
    old_snapshot = get_current_profiles(
        changelog.where(col("changed_at") < since), *TRACKED_FIELDS
    )
    diff = compare_tables(
        old_snapshot,
        get_current_profiles(changelog, *TRACKED_FIELDS),
        "user_id",
        TRACKED_FIELDS,
    )
    changes = diff.dropna(subset=["operation"])
    records = job.save(
        "changes", changes.select(*to_keyed_json("user_id", *changes.columns))
    )
    image_columns = (
        col(f"change.{image}.{field}").alias(f"{image}_{field}")
        for image in ("before", "after")
        for field in TRACKED_FIELDS
    )
    published = with_column_evaluated_once(
        records, "change", parse_payload(changes.schema)
    )
    return published.select("change.user_id", "change.operation", *image_columns)


def sound_alike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with similar-sounding names, grouping by phonetic key to avoid pairwise comparison."""
    users = get_current_profiles(
        read_table(spark, data_dir, "user_profiles"), "username"
    )
    keyed = with_column_evaluated_once(users, "sound_key", sound_key("username"))
    keyed = materialize(keyed.where(col("sound_key") != ""))
    return find_duplicate_keys(
        keyed, "sound_key", count_distinct("username").alias("spellings")
    )
