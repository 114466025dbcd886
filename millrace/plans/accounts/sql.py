"""DuckDB reference queries for the account jobs."""

from millrace.plans.shared_sql import messages, text, whole

# Account state after each event; ``life`` is the running count of ACCOUNT_CREATED events.
_STATES = f"""(
    WITH events AS (
        SELECT {text("aggregateId")} AS account_id, {whole("metadata.version")} AS version, ts,
            {text("eventType")} AS kind, {text("data.owner")} AS named,
            coalesce(CASE kind WHEN 'ACCOUNT_CREATED' THEN {whole("data.initialBalance")}
                WHEN 'MONEY_DEPOSITED' THEN {whole("data.amount")}
                WHEN 'MONEY_WITHDRAWN' THEN -{whole("data.amount")} END, 0) AS money
        FROM {messages("account-events")} WHERE account_id IS NOT NULL AND version IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY account_id, version ORDER BY ts, partition_no, offset_no) = 1),
    lives AS (
        SELECT *, count(*) FILTER (kind = 'ACCOUNT_CREATED') OVER w AS life,
            count(*) OVER w AS event_count
        FROM events WINDOW w AS (PARTITION BY account_id ORDER BY version))
    SELECT *, if(life > 0, first_value(named) OVER w, NULL) AS owner,
        sum(money) OVER w::BIGINT AS balance,
        CASE WHEN bool_or(kind = 'ACCOUNT_CLOSED') OVER w THEN 'CLOSED'
            WHEN life > 0 THEN 'ACTIVE' ELSE 'INACTIVE' END AS status,
        count(*) FILTER (kind IN ('MONEY_DEPOSITED', 'MONEY_WITHDRAWN')) OVER w
            AS transaction_count
    FROM lives WINDOW w AS (PARTITION BY account_id, life ORDER BY version))"""

ACCOUNT_STATES = f"""
SELECT account_id, owner, balance, status, transaction_count, ts AS last_updated
FROM {_STATES}
WHERE life > 0
    AND kind IN ('ACCOUNT_CREATED', 'MONEY_DEPOSITED', 'MONEY_WITHDRAWN', 'ACCOUNT_CLOSED')
QUALIFY version = max(version) OVER (PARTITION BY account_id)"""

ACCOUNT_SNAPSHOTS = f"""
WITH states AS {_STATES}
SELECT account_id, 'snapshot' AS kind, event_count, owner, balance, status
FROM states WHERE event_count % 10 = 0
UNION ALL
SELECT account_id, 'current', event_count, owner, balance, status
FROM states QUALIFY version = max(version) OVER (PARTITION BY account_id)"""

COMMAND_OUTCOMES = f"""
WITH RECURSIVE commands AS MATERIALIZED (
    SELECT partition_no, offset_no, {text("accountId")} AS account_id, {text("type")} AS type,
        {whole("amount")} AS amount, coalesce({whole("initialBalance")}, 0) AS opening,
        row_number() OVER (PARTITION BY account_id ORDER BY ts, partition_no, offset_no) AS n
    FROM {messages("account-commands")}
    WHERE account_id IS NOT NULL AND type IN ('CREATE_ACCOUNT', 'DEPOSIT_MONEY', 'WITHDRAW_MONEY')),
steps AS (
    SELECT DISTINCT account_id, 0::BIGINT AS n, '' AS outcome, NULL::BIGINT AS balance FROM commands
    UNION ALL
    SELECT c.account_id, c.n,
        CASE WHEN type = 'CREATE_ACCOUNT' THEN if(balance IS NULL, 'accepted', 'already_created')
            WHEN balance IS NULL THEN 'not_active'
            WHEN coalesce(amount, 0) <= 0 THEN 'bad_amount'
            WHEN type = 'WITHDRAW_MONEY' AND amount > balance THEN 'insufficient_funds'
            ELSE 'accepted' END AS verdict,
        CASE WHEN verdict <> 'accepted' THEN balance WHEN type = 'CREATE_ACCOUNT' THEN opening
            WHEN type = 'DEPOSIT_MONEY' THEN balance + amount ELSE balance - amount END
    FROM steps s JOIN commands c ON c.account_id = s.account_id AND c.n = s.n + 1)
SELECT partition_no, offset_no, account_id, type, outcome, balance AS balance_after
FROM commands JOIN steps USING (account_id, n)"""
