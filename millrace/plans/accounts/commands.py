"""Process account commands in order, since each rejection affects the outcome of later commands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from millrace.functions.columns import (
    first_matching_rule,
    holds,
    or_zero,
    map_values_with_lookup,
)
from millrace.operators.guarded import _MAX_GROUP_ROWS
from millrace.sources.scratch import materialize
from millrace.sources.topics import POSITION_COLUMNS, TIME_ORDER, decode, to_keyed_json
from millrace.streaming.job import Job
from millrace.streaming.upkeep import propagate_changes, recompute_tail

COMMAND_SCHEMA = "type string, accountId string, owner string, initialBalance bigint, amount bigint, to string"

CREATE = "CREATE_ACCOUNT"
DEPOSIT = "DEPOSIT_MONEY"
WITHDRAW = "WITHDRAW_MONEY"
TRANSFER = "TRANSFER_MONEY"
# Event type emitted for each type of accepted command.
EVENT_TYPES = {
    CREATE: "ACCOUNT_CREATED",
    DEPOSIT: "MONEY_DEPOSITED",
    WITHDRAW: "MONEY_WITHDRAWN",
}


def _has_type(*command_types: str) -> Column:
    return col("type").isin(*command_types)


def _parse_commands(records_df: DataFrame, command_types: Sequence[str]) -> DataFrame:
    amount = when(_has_type(CREATE), or_zero("initialBalance")).otherwise(col("amount"))
    decoded_df = decode(records_df, ["account-commands"], COMMAND_SCHEMA).select(
        *TIME_ORDER, "body.*"
    )
    return decoded_df.where(_has_type(*command_types) & isnotnull("accountId")).select(
        *TIME_ORDER,
        col("accountId").alias("account_id"),
        "type",
        "owner",
        amount.alias("amount"),
        col("to").alias("payee"),
    )


def _with_account_exists(
    df: DataFrame, commands: DataFrame, account_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true if the account in ``account_col`` was created before the row's command."""
    sort_key = struct(*TIME_ORDER)
    creates_by_account = commands.where(_has_type(CREATE)).groupBy(
        col("account_id").alias(account_col)
    )
    joined_df = df.join(
        creates_by_account.agg(F.min(sort_key).alias("_created")), account_col, "left"
    )
    return joined_df.withColumn(output_col, holds(col("_created") < sort_key)).drop(
        "_created"
    )


def _validate_commands(df: DataFrame, is_active: Column) -> DataFrame:
    """Add ``refusal`` from balance-independent checks, plus the ``change`` and required balance of valid commands."""
    amount = col("amount")
    rejection_rules = {
        "already_created": _has_type(CREATE) & col("was_open"),
        "not_active": ~_has_type(CREATE) & ~is_active,
        "bad_amount": ~_has_type(CREATE) & ~holds(amount > 0),
    }
    is_valid = isnull("refusal")
    is_debit = is_valid & _has_type(WITHDRAW, TRANSFER)
    guard_cols = {
        "change": when(is_debit, -amount).when(is_valid, amount).otherwise(0),
        "at_least": when(is_debit, amount),
    }
    return df.withColumn("refusal", first_matching_rule(rejection_rules)).withColumns(
        guard_cols
    )


def _rejection_reason() -> Column:
    return coalesce("refusal", when(~col("applied"), "insufficient_funds"))


def decide_commands(commands: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each single-account command, with the balance before and after it.

    The ``carried`` column is the account's balance before these commands, or null if it did not exist.
    """
    deduped_df = commands.drop("payee").distinct()
    was_open = col("was_open")
    starting_balance = or_zero("carried")
    flagged_df = _with_account_exists(deduped_df, commands, "account_id", "was_open")
    validated_df = _validate_commands(
        flagged_df.withColumn("was_open", was_open | isnotnull("carried")), was_open
    )
    validated_df = validated_df.withColumn(
        "at_least", col("at_least") - starting_balance
    )
    balance_after = starting_balance + col("total")
    balance_before = balance_after - when(col("applied"), col("change")).otherwise(0)
    return _MAX_GROUP_ROWS(validated_df, "account_id", TIME_ORDER).select(
        *deduped_df.drop("carried").columns,
        coalesce(_rejection_reason(), lit("accepted")).alias("outcome"),
        when(was_open, balance_before).alias("balance_before"),
        when(was_open | _has_type(CREATE), balance_after).alias("balance_after"),
    )


def _events(decisions: DataFrame) -> DataFrame:
    payload = struct(
        "owner",
        when(_has_type(CREATE), col("amount")).alias("initialBalance"),
        when(~_has_type(CREATE), col("amount")).alias("amount"),
    )
    record_cols = to_keyed_json(
        "account_id",
        map_values_with_lookup("type", EVENT_TYPES).alias("eventType"),
        col("account_id").alias("aggregateId"),
        payload.alias("data"),
    )
    return decisions.where(col("outcome") == "accepted").select(
        "account_id", *TIME_ORDER, *record_cols
    )


def account_commands(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Accept or reject create, deposit and withdraw commands, and emit an event for each accepted one.

    A late-arriving command triggers recomputation of only the subsequent decisions for its account.
    """
    job = Job(spark, data_dir, output, progress)
    commands = job.table("commands", ["account_id"])
    key_cols = ["account_id", *TIME_ORDER]
    decisions = job.table("decisions", key_cols)
    events = job.table("events", key_cols)
    job.run(
        _parse_commands(job.stream("topic_records", spread=True), list(EVENT_TYPES)),
        recompute_tail(
            commands, decisions, decide_commands, carry=col("balance_before")
        ),
        propagate_changes(decisions, events, _events),
    )
    return decisions.read().select(
        *POSITION_COLUMNS, "account_id", "type", "outcome", "balance_after"
    )


def settle_transfers(commands: DataFrame) -> DataFrame:
    """Return the debit, credit or rejected legs of each transfer, as if all commands were applied sequentially."""
    deduped_df = materialize(commands.drop("owner").distinct())
    flagged_df = _with_account_exists(deduped_df, deduped_df, "account_id", "was_open")
    non_transfers_df = _validate_commands(
        flagged_df.where(~_has_type(TRANSFER)), col("was_open")
    ).where(isnull("refusal"))
    transfers_df = _with_account_exists(
        flagged_df.where(_has_type(TRANSFER)), deduped_df, "payee", "payee_open"
    )

    # The credit leg is a second row on the payee's account, applied if and only if the debit leg is.
    is_valid = isnull("refusal")
    is_credit = col("follows")
    credit_flags = explode(when(is_valid, lit([False, True])).otherwise(lit([False])))
    legs_df = _validate_commands(
        transfers_df, col("was_open") & col("payee_open")
    ).withColumn("follows", credit_flags)
    legs_df = legs_df.withColumns(
        {
            "account_id": when(is_credit, col("payee")).otherwise(col("account_id")),
            "change": when(is_credit, col("amount")).otherwise(col("change")),
            "at_least": when(~is_credit, col("at_least")),
            "link": when(is_valid, concat_ws(":", *POSITION_COLUMNS)),
        }
    )
    ledger_df = legs_df.unionByName(non_transfers_df, allowMissingColumns=True).drop(
        "payee", "payee_open", "amount"
    )
    is_accepted = _rejection_reason().isNull()
    settled_df = _MAX_GROUP_ROWS(ledger_df, "account_id", TIME_ORDER)
    return settled_df.where(_has_type(TRANSFER) & (is_accepted | ~is_credit)).select(
        *POSITION_COLUMNS,
        first_matching_rule(
            {"rejected": ~is_accepted, "credit": is_credit}, "debit"
        ).alias("leg"),
        "account_id",
        when(is_accepted, col("change")).otherwise(0).alias("change"),
        when(col("was_open"), col("total")).alias("balance_after"),
        _rejection_reason().alias("reason"),
    )


def transfer_settlement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Settle transfers between accounts. All legs are stored in one atomic write."""
    job = Job(spark, data_dir, output)
    commands = _parse_commands(
        job.read("topic_records", spread=True), [*EVENT_TYPES, TRANSFER]
    )
    return job.save("legs", settle_transfers(commands))
