"""A small delivery must cost about the same however long the history before it is."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from millrace.plans.accounts.commands import account_commands
from millrace.plans.accounts.replay import account_projection
from millrace.plans.activity.streams import (
    activity_hopping,
    cart_abandonment,
    click_sessions,
)
from millrace.plans.logs.hosts import failing_hosts
from millrace.plans.logs.ingest import app_log_ingest
from millrace.plans.metrics.alerts import sustained_alerts
from millrace.plans.metrics.inventory import metric_rollups
from millrace.plans.orders.lifecycle import order_stats, order_view
from millrace.plans.sales.totals import category_kpis, customer_month_summary
from millrace.plans.sales.windows import fraud_alerts, sliding_spend
from millrace.plans.topics.traffic import topic_traffic
from millrace.sources.catalog import SCHEMAS
from tests.support import make_df, write_input, write_inputs, count_io_rows

HISTORY_SIZES = (6000, 60_000)
# The largest group that a job redoes here is one day: about 40 cart additions, or 50 bands of readings.
SMALL_BATCH_ROWS = 100


def _topic_record_exprs(topic: str, payload: str) -> dict[str, str]:
    place = {
        "topic": f"'{topic}'",
        "partition_no": "0",
        "offset_no": "id",
        "ts": "timestamp_seconds(id)",
    }
    return place | {"payload": f"to_json(named_struct({payload}))"}


# Each job's streamed table, and SQL for its made-up rows from their number, ``id``.
SAMPLES = {
    "metric": "'up'",
    "labels": "map('pod', 'a')",
    "ts": "timestamp_seconds(60 * id)",
    "reading": "0",
}
EVENTS = {
    "event_id": "id",
    "user_id": "'u'",
    "product_id": "'p'",
    "ts": "timestamp_seconds(2000 * id)",
}
ORDER_CREATED_EVENTS = _topic_record_exprs(
    "order-events",
    "'eventType', 'ORDER_CREATED', 'orderId', md5(string(id)), 'totalAmount', 5",
)
# One session that never ends, and one buyer whose orders all fall in April.
CLICKS = EVENTS | {"ts": "timestamp_seconds(60 * id)", "page_url": "md5(string(id))"}
PURCHASES = {
    "record_id": "id",
    "user_id": "'u'",
    "product_id": "md5(string(id))",
    "quantity": "1",
    "price": "5",
} | {"order_time": "1711929600000 + 36000 * id"}
REQUESTS = {
    "log_id": "id",
    "ts": "timestamp_seconds(id)",
    "host": "('h', '')",
    "http": "('', 500 - id % 2, '', 0)",
}
JOB_INPUTS = {
    failing_hosts: ("service_logs", REQUESTS),
    topic_traffic: ("topic_records", ORDER_CREATED_EVENTS),
    activity_hopping: ("user_events", CLICKS),
    fraud_alerts: ("order_stream", PURCHASES),
    sliding_spend: ("order_stream", PURCHASES),
    customer_month_summary: ("order_stream", PURCHASES),
    sustained_alerts: ("metric_samples", SAMPLES),
    metric_rollups: ("metric_samples", SAMPLES | {"reading": "id % 97"}),
    click_sessions: ("user_events", CLICKS),
    cart_abandonment: ("user_events", EVENTS | {"event_type": "'add_to_cart'"}),
    app_log_ingest: (
        "log_lines",
        {
            "file_path": "'a'",
            "line_no": "id",
            "log_type": "'application'",
            "line": "'2024-04-30 10:00:00 INFO x'",
        },
    ),
    account_commands: (
        "topic_records",
        _topic_record_exprs(
            "account-commands",
            "'type', if(id = 0, 'CREATE_ACCOUNT', 'DEPOSIT_MONEY'), 'accountId', 'a'",
        ),
    ),
    account_projection: (
        "topic_records",
        _topic_record_exprs(
            "account-events",
            """'eventType', if(id = 0, 'ACCOUNT_CREATED', 'MONEY_DEPOSITED'), 'aggregateId', 'a',
            'metadata', named_struct('version', id)""",
        ),
    ),
    order_view: ("topic_records", ORDER_CREATED_EVENTS),
    order_stats: ("topic_records", ORDER_CREATED_EVENTS),
    category_kpis: (
        "order_stream",
        {"record_id": "id", "user_id": "md5(string(id))", "order_time": "id"},
    ),
}


def _rows(
    spark, table: str, columns: dict[str, str], first: int, stop: int
) -> pa.Table:
    fields = make_df(spark, SCHEMAS[table], []).schema
    values = (
        expr(columns.get(field.name, "null")).cast(field.dataType).alias(field.name)
        for field in fields
    )
    return spark.range(first, stop).select(*values).toArrow()


@pytest.fixture(scope="module")
def next_runs(request, spark, tmp_path_factory):
    """For each selected job and history, a run that takes up one more row. Histories are built side by side."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("increments")
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def prepare(job, history: int):
        table, columns = JOB_INPUTS[job]
        data, output = (
            str(folder / f"{job.__name__}-{history}" / part)
            for part in ("data", "output")
        )
        write_inputs(data, order_stream=[], products=[])
        job(
            session,
            write_input(data, table, _rows(spark, table, columns, 0, history)),
            output,
        )
        write_input(data, table, _rows(spark, table, columns, history, history + 1))
        return lambda: job(session, data, output)

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: [pool.submit(prepare, job, history) for history in HISTORY_SIZES]
            for job in jobs
        }


@pytest.mark.parametrize("job", JOB_INPUTS, ids=lambda job: job.__name__)
def test_one_more_row_costs_the_same_after_ten_times_the_history(spark, next_runs, job):
    (read, written), (read_later, written_later) = (
        count_io_rows(spark, run.result()) for run in next_runs[job]
    )
    assert written_later == written < SMALL_BATCH_ROWS
    assert read_later <= max(2 * read, HISTORY_SIZES[0])


def test_200_new_keys_read_none_of_the_stored_state(spark, tmp_path):
    def deliver(first: int, stop: int) -> int:
        data = write_input(
            tmp_path / "data",
            "topic_records",
            _rows(spark, "topic_records", ORDER_CREATED_EVENTS, first, stop),
        )
        return count_io_rows(
            spark, lambda: order_view(spark, data, tmp_path / "output")
        )[0]

    deliver(0, HISTORY_SIZES[-1])
    assert deliver(HISTORY_SIZES[-1], HISTORY_SIZES[-1] + 200) < 20 * 200
