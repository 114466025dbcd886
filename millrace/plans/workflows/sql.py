"""DuckDB SQL reference queries for the workflow jobs."""

from millrace.plans.shared_sql import NOW, messages, text, whole

_SAGA_ENTRIES = f"""(
    SELECT record_key AS saga_id, {whole("sequence")} AS seq, {text("event.type")} AS kind,
        {text("event.step")} AS step, ts
    FROM {messages("saga-logs")} WHERE saga_id IS NOT NULL AND seq IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY saga_id, seq ORDER BY ts, partition_no, offset_no) = 1)"""

_STEPS = "['CREATE_ORDER', 'PROCESS_PAYMENT', 'RESERVE_INVENTORY', 'PREPARE_SHIPPING']"

SAGA_STATES = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY saga_id ORDER BY seq) AS n FROM {_SAGA_ENTRIES}),
moves(origin, kind, target) AS (VALUES
    ('INITIAL', 'START', 'EXECUTING'),
    ('EXECUTING', 'SUCCESS', 'EXECUTING'),
    ('EXECUTING', 'COMPLETE', 'COMPLETED'),
    ('EXECUTING', 'FAIL', 'COMPENSATING'),
    ('EXECUTING', 'TIMEOUT', 'COMPENSATING'),
    ('COMPENSATING', 'COMPENSATE_SUCCESS', 'COMPENSATING'),
    ('COMPENSATING', 'COMPENSATE_COMPLETE', 'COMPENSATED'),
    ('COMPENSATING', 'COMPENSATE_FAIL', 'FAILED')),
walk AS (
    SELECT DISTINCT saga_id, 0::BIGINT AS n, 'INITIAL' AS state FROM entries
    UNION ALL
    SELECT e.saga_id, e.n, target
    FROM walk w JOIN entries e ON e.saga_id = w.saga_id AND e.n = w.n + 1
        JOIN moves m ON origin = state AND m.kind = e.kind),
ends AS (FROM walk QUALIFY n = max(n) OVER (PARTITION BY saga_id))
SELECT w.saga_id, state, state IN ('COMPLETED', 'COMPENSATED', 'FAILED') AS terminal,
    w.n AS applied_count, seq AS invalid_sequence, kind AS invalid_type
FROM ends w LEFT JOIN entries e ON e.saga_id = w.saga_id AND e.n = w.n + 1"""

COMPENSATION_COMMANDS = f"""
WITH entries AS {_SAGA_ENTRIES},
failures AS (
    SELECT saga_id, min(seq) AS failure FROM entries WHERE kind IN ('FAIL', 'TIMEOUT') GROUP BY 1),
completed AS (
    SELECT saga_id, step, failure, min(seq) AS first_seq FROM entries JOIN failures USING (saga_id)
    WHERE kind = 'SUCCESS' AND seq < failure AND list_contains({_STEPS}, step) GROUP BY 1, 2, 3)
SELECT saga_id, row_number() OVER (PARTITION BY saga_id ORDER BY first_seq DESC)::INT AS undo_no,
    step,
    ['CancelOrder', 'RefundPayment', 'ReleaseInventory', 'CancelShipping'][
        list_position({_STEPS}, step)] AS command,
    EXISTS (
        FROM entries e WHERE e.saga_id = c.saga_id AND e.step = c.step AND seq > failure
            AND kind = 'COMPENSATE_SUCCESS') AS done
FROM completed c"""

STEP_TIMEOUTS = f"""
WITH entries AS {_SAGA_ENTRIES},
issued AS (
    SELECT saga_id, seq, ts, {_STEPS}[
        CASE kind WHEN 'START' THEN 1 WHEN 'SUCCESS' THEN list_position({_STEPS}, step) + 1 END]
            AS asked
    FROM entries),
answered AS (
    SELECT i.saga_id, i.seq AS sequence, asked AS step, i.ts AS issued_at,
        arg_min(r.ts, r.seq) AS replied_at
    FROM issued i LEFT JOIN entries r
        ON r.saga_id = i.saga_id AND r.step = asked AND r.seq > i.seq
            AND kind IN ('SUCCESS', 'FAIL')
    WHERE asked IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT * FROM answered WHERE coalesce(replied_at, {NOW}) > issued_at + INTERVAL 30 SECOND"""
