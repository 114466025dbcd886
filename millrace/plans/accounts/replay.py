"""Rebuild account state by replaying account events.

Events are parsed into ledger entries. An entry with an ``opening`` resets the account to that balance
and sets its ``owner``. ``change`` is the balance delta, a non-null ``status`` replaces the previous one,
and ``events`` is the number of events the entry represents. Snapshots are replayed as ledger entries too.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from millrace.functions.columns import or_zero, map_values_with_lookup
from millrace.operators.changes import first_by_key, last_where, latest_by_key
from millrace.operators.ordered import (
    latest,
    row_number,
    with_running_aggregates,
    total,
)
from millrace.operators.views import union_tables
from millrace.sources.scratch import materialize
from millrace.sources.topics import POSITION_COLUMNS, TIME_ORDER, decode
from millrace.streaming.job import Job
from millrace.streaming.upkeep import propagate_changes, maintain_top_k, recompute_tail

ACCOUNT_KEY = ["account_id"]
ACCOUNT_EVENT_SCHEMA = """
    eventType string, aggregateId string, metadata struct<version bigint>,
    data struct<owner string, initialBalance bigint, amount bigint>"""

CREATED = "ACCOUNT_CREATED"
AMOUNT_SIGNS = {"MONEY_DEPOSITED": 1, "MONEY_WITHDRAWN": -1}
STATUS_BY_EVENT = {CREATED: "ACTIVE", "ACCOUNT_CLOSED": "CLOSED"}
INITIAL_STATUS = "INACTIVE"
STATE_COLUMNS = ["event_count", "owner", "balance", "status"]
PROJECTION_SCHEMA = """struct<
    version bigint, owner string, balance bigint, status string, transaction_count bigint, last_updated timestamp>"""


def parse_ledger_entries(records_df: DataFrame) -> DataFrame:
    """Parse account events into ledger entries, without deduplicating them."""
    event_type = col("body.eventType")
    entries = decode(records_df, ["account-events"], ACCOUNT_EVENT_SCHEMA).select(
        col("body.aggregateId").alias("account_id"),
        "body.metadata.version",
        *TIME_ORDER,
        event_type.alias("type"),
        when(event_type == CREATED, or_zero("body.data.initialBalance")).alias(
            "opening"
        ),
        "body.data.owner",
        or_zero(
            map_values_with_lookup(event_type, AMOUNT_SIGNS) * col("body.data.amount")
        ).alias("change"),
        map_values_with_lookup(event_type, STATUS_BY_EVENT).alias("status"),
        lit(1).cast("long").alias("events"),
    )
    return entries.dropna(subset=["account_id", "version"])


def _deduplicate_versions(entries: DataFrame) -> DataFrame:
    return first_by_key(entries, ["account_id", "version"], TIME_ORDER).drop(
        *POSITION_COLUMNS
    )


def compute_final_state(entries: DataFrame) -> DataFrame:
    """Return each account's state after all its entries. Only aggregates are needed, so there is no per-account sort."""
    is_opening = isnotnull("opening")
    last_opening_df = (
        entries.where(is_opening)
        .groupBy("account_id")
        .agg(F.max("version").alias("opened"))
    )
    is_since_opening = col("version") >= coalesce("opened", "version")
    latest_status = last_where(isnotnull("status"), "status", ["version"])
    return (
        entries.join(last_opening_df, "account_id", "left")
        .groupBy("account_id")
        .agg(
            last_where(is_opening, "owner", ["version"]).alias("owner"),
            F.sum(when(is_since_opening, or_zero("opening") + col("change"))).alias(
                "balance"
            ),
            coalesce(latest_status, lit(INITIAL_STATUS)).alias("status"),
            count_if(is_since_opening & col("type").isin(*AMOUNT_SIGNS)).alias(
                "transaction_count"
            ),
            max_by("ts", "version").alias("last_updated"),
            F.sum("events").alias("event_count"),
            F.max("version").alias("version"),
            bool_or(is_opening).alias("was_opened"),
        )
    )


def build_snapshots(entries: DataFrame, snapshot_interval: int) -> DataFrame:
    """Return a snapshot of each account's state and ``version`` after every ``snapshot_interval`` events."""
    running_df = with_running_aggregates(
        entries.select("account_id", "version", "opening", "owner", "change", "status"),
        ACCOUNT_KEY,
        ["version"],
        stored=True,
        event_count=row_number(),
        moved=total("change"),
        status=latest("status"),
    )
    is_opening = isnotnull("opening")
    is_snapshot = col("event_count") % snapshot_interval == 0
    opening_state = when(
        is_opening, struct("owner", (col("opening") - col("moved")).alias("offset"))
    )
    filled_df = with_running_aggregates(
        running_df.where(is_opening | is_snapshot),
        ACCOUNT_KEY,
        ["version"],
        start=latest(opening_state),
    )
    return filled_df.where(is_snapshot).select(
        "account_id",
        "version",
        "event_count",
        "start.owner",
        (col("moved") + or_zero("start.offset")).alias("balance"),
        coalesce("status", lit(INITIAL_STATUS)).alias("status"),
    )


def restore(
    snapshots_df: DataFrame, entries: DataFrame, as_of_version: int | None = None
) -> DataFrame:
    """Restore each account's state from its latest snapshot and later entries, optionally as of a past version."""
    if as_of_version is not None:
        version_filter = col("version") <= as_of_version
        snapshots_df = snapshots_df.where(version_filter)
        entries = entries.where(version_filter)
    latest_snapshots_df = latest_by_key(snapshots_df, ACCOUNT_KEY, ["version"])
    snapshot_versions_df = snapshots_df.groupBy("account_id").agg(
        F.max("version").alias("covered")
    )
    new_entries_df = entries.join(snapshot_versions_df, "account_id", "left").where(
        isnull("covered") | (col("version") > col("covered"))
    )
    opening_entries_df = latest_snapshots_df.withColumnsRenamed(
        {"balance": "opening", "event_count": "events"}
    )
    replay_df = new_entries_df.unionByName(
        opening_entries_df.withColumn("change", lit(0)), allowMissingColumns=True
    )
    return compute_final_state(replay_df).select("account_id", *STATE_COLUMNS)


def account_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot_interval: int = 10,
    as_of_version: int | None = None,
) -> DataFrame:
    """Save a snapshot every ``snapshot_interval`` events, and restore each account's state from the snapshots."""
    job = Job(spark, data_dir, output)
    entries = materialize(
        _deduplicate_versions(
            parse_ledger_entries(job.read("topic_records", spread=True))
        )
    )
    snapshots_df = job.save("snapshots", build_snapshots(entries, snapshot_interval))
    states_by_kind = {
        "snapshot": snapshots_df,
        "current": restore(snapshots_df, entries, as_of_version),
    }
    return union_tables(states_by_kind, "kind").select(
        "account_id", "kind", *STATE_COLUMNS
    )


def _apply_new_entries(entries: DataFrame) -> DataFrame:
    """Compute each account's ``latest`` state by applying newer entries to its ``carried`` state, if any."""
    prev_state = col("carried")
    version = col("version")
    delta_df = compute_final_state(
        entries.where(prev_state.isNull() | (version > prev_state["version"]))
    )
    prev_states_df = entries.where(version == prev_state["version"]).select(
        "account_id", "carried"
    )
    reset_state = struct(
        version, "owner", "balance", "status", "transaction_count", "last_updated"
    )
    merged_state = struct(
        version,
        prev_state["owner"],
        prev_state["balance"] + col("balance"),
        coalesce(nullif("status", lit(INITIAL_STATUS)), prev_state["status"]),
        prev_state["transaction_count"] + col("transaction_count"),
        "last_updated",
    )
    state = when(col("was_opened"), reset_state.cast(PROJECTION_SCHEMA)).otherwise(
        merged_state.cast(PROJECTION_SCHEMA)
    )
    return delta_df.join(prev_states_df, "account_id", "left").select(
        "account_id", version, state.alias("latest")
    )


def _build_history(entries: DataFrame) -> DataFrame:
    """Return deduplicated entries of known types from account creation onward.

    The last entry of each account holds the ``state`` to resume from.
    """
    start_version = F.min(
        when(isnotnull("carried") | (col("type") == CREATED), col("version"))
    )
    known_events_df = materialize(
        _deduplicate_versions(entries).where(
            col("type").isin(*AMOUNT_SIGNS, *STATUS_BY_EVENT)
        )
    )
    with_start_df = known_events_df.join(
        known_events_df.groupBy("account_id").agg(start_version.alias("created")),
        "account_id",
    )
    valid_df = with_start_df.where(col("version") >= col("created")).drop("created")
    state = coalesce(
        "latest", when(col("version") == col("carried.version"), col("carried"))
    )
    with_latest_df = valid_df.join(
        _apply_new_entries(valid_df), ["account_id", "version"], "left"
    )
    return with_latest_df.withColumn("state", state).drop("carried", "latest")


def _get_current_states(history: DataFrame) -> DataFrame:
    states_df = history.groupBy("account_id").agg(F.max("state").alias("state"))
    return states_df.select("account_id", "state.*").drop("version")


def account_projection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Incrementally maintain each created account's state and ledger history, and the top ten accounts by balance."""
    job = Job(spark, data_dir, output, progress)
    history = job.table("history", [*ACCOUNT_KEY, "version"])
    accounts = job.table("accounts", ACCOUNT_KEY)
    state = col("state")
    job.run(
        parse_ledger_entries(job.stream("topic_records", spread=True)),
        recompute_tail(
            job.table("events", ACCOUNT_KEY),
            history,
            _build_history,
            state.isNotNull(),
            state,
            PROJECTION_SCHEMA,
        ),
        propagate_changes(history, accounts, _get_current_states),
        maintain_top_k(accounts, job.table("richest"), "balance", 10),
    )
    return accounts.read()
