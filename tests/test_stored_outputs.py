"""Test the side output tables that jobs write, using hand-computed expected results.

All rows are synthetic, including the secrets and the malformed text.
"""

import json
from datetime import date
from decimal import Decimal

from millrace.plans.accounts.replay import account_projection
from millrace.plans.catalog.replicas import replica_reconcile
from millrace.plans.catalog.reports import tenant_usage
from millrace.plans.catalog.writes import product_bulk_apply, versioned_writes
from millrace.plans.logs.ingest import (
    access_log_ingest,
    container_log_ingest,
    server_log_ingest,
)
from millrace.plans.metrics.alerts import host_report, sustained_alerts
from millrace.plans.orders.enrichment import orders_enriched
from millrace.plans.orders.lifecycle import order_view
from millrace.plans.sales.totals import category_kpis, look_up_users, user_order_totals
from millrace.plans.security.logins import login_count_anomalies
from millrace.plans.topics.offsets import topic_retention
from tests.odd_rows import NOON, after, events, lines, orders, records, samples
from tests.support import (
    assert_rows,
    make_df,
    write_input,
    write_inputs,
    count_io_rows,
    stored,
)


def test_balance_ranking_reflects_deposits_and_withdrawals(spark, tmp_path):
    def make_event(
        account_id: int, version: int, event_type: str, amount: int
    ) -> tuple:
        data = {"initialBalance": amount, "amount": amount}
        return "k", {
            "eventType": event_type,
            "aggregateId": str(account_id),
            "data": data,
            "metadata": {"version": version},
        }

    batches = [
        (
            [make_event(i, 1, "ACCOUNT_CREATED", i) for i in range(12)],
            [11, 10, 9, 8, 7, 6, 5, 4, 3, 2],
        ),
        ([make_event(0, 3, "MONEY_DEPOSITED", 50)], [0, 11, 10, 9, 8, 7, 6, 5, 4, 3]),
        ([make_event(0, 2, "MONEY_WITHDRAWN", 60)], [11, 10, 9, 8, 7, 6, 5, 4, 3, 2]),
    ]
    for batch_id, (messages, expected_ranking) in enumerate(batches):
        input_dir = write_input(
            tmp_path / "data",
            "topic_records",
            records("account-events", *messages, first_offset=20 * batch_id),
        )
        account_projection(spark, input_dir, tmp_path)
        ranked_df = stored(spark, tmp_path, "richest").select("rank_no", "account_id")
        assert_rows(ranked_df, list(enumerate(map(str, expected_ranking), 1)))
    history_df = stored(spark, tmp_path, "history").where("account_id = '0'")
    assert_rows(history_df.select("version", "change"), [(1, 0), (2, -60), (3, 50)])


def test_rebuilt_order_view_matches_incremental_view(spark, tmp_path):
    def make_message(event_type: str, order_id: str, amount: float = 0) -> tuple:
        return order_id, {
            "eventType": event_type,
            "orderId": order_id,
            "totalAmount": amount,
        }

    batches = [
        records(
            "order-events",
            make_message("ORDER_CREATED", "a", 10),
            make_message("ORDER_CREATED", "b", 5),
        ),
        records(
            "payment-events",
            make_message("PAYMENT_SUCCESS", "a"),
            make_message("PAYMENT_SUCCESS", "c"),
            first_offset=5,
        ),
        records(
            "shipping-events", make_message("SHIPPING_INITIATED", "a"), first_offset=9
        ),
    ]
    for batch in batches:
        incremental_df = order_view(
            spark,
            write_input(tmp_path / "data", "topic_records", batch),
            tmp_path / "kept",
        )
    assert_rows(
        order_view(spark, tmp_path / "data", tmp_path / "rebuilt", rebuild=True),
        incremental_df,
    )
    for output in ("kept", "rebuilt"):
        statuses_df = stored(spark, tmp_path / output, "statuses").select(
            "status", "order_count", "revenue"
        )
        assert_rows(statuses_df, [("PENDING", 1, 5.0), ("SHIPPED", 1, 10.0)])


def test_cancelled_orders_appear_in_side_output_kpis_and_user_totals(spark, tmp_path):
    order_rows = orders(
        ("u", "p", 10.0, 0), ("u", "p", 30.0, 1), ("v", "p", 5.0, 2), first_id=0
    )
    order_rows[1]["status"] = "CANCELLED"
    input_dir = write_inputs(
        tmp_path / "data", order_stream=order_rows, products=[], user_profiles=[]
    )
    orders_enriched(spark, input_dir, tmp_path / "enriched")
    assert_rows(
        stored(spark, tmp_path / "enriched", "cancelled").select(
            "record_id", "total_amount"
        ),
        [(1, 30.0)],
    )

    category_kpis(spark, input_dir, tmp_path / "kpis")
    statuses_df = stored(spark, tmp_path / "kpis", "kpis").where("scope = 'status'")
    counts_df = statuses_df.select("bucket", "order_count", "unique_customers")
    assert_rows(counts_df, [("CANCELLED", 1, 1), ("COMPLETED", 2, 2)])

    def run_lookup() -> None:
        assert_rows(
            look_up_users(spark, tmp_path / "totals", ["u", "nobody"]),
            [("u", 2, 40.0, 20.0, "2024-04")],
        )

    user_order_totals(spark, input_dir, tmp_path / "totals")
    write_input(input_dir, "order_stream", orders(("u", "p", 99.0, 3)))
    assert count_io_rows(spark, run_lookup)[1] == 0


def test_conflicting_writes_do_not_update_catalog(spark, tmp_path):
    writes = [
        ("p", {"action": "index", "version": version, "doc": {"name": f"v{version}"}})
        for version in (3, 7, 4)
    ]
    product = {"product_id": "p", "name": "old", "doc_version": 3}
    input_dir = write_inputs(
        tmp_path / "data",
        products=[product],
        topic_records=records("product-ops", *writes),
    )
    versioned_writes(spark, input_dir, tmp_path)
    catalog_df = stored(spark, tmp_path, "catalog").select(
        "mode", "name", "doc_version"
    )
    assert_rows(catalog_df, [("external", "v7", 7), ("match", "v4", 5)])
    conflicts_df = (
        stored(spark, tmp_path, "writes")
        .where("outcome = 'conflict'")
        .select("mode", "version")
    )
    assert_rows(conflicts_df, [("external", 3), ("external", 4), ("match", 7)])


def test_bulk_apply_continues_after_failed_operation(spark, tmp_path):
    operations = records(
        "product-ops",
        ("a", {"action": "create", "doc": {"name": "again"}}),
        ("a", {"action": "update", "doc": {"price": "2.5", "stock": None}}),
        ("b", {"action": "update", "doc": {"name": "lost"}}),
        ("b", {"action": "update", "doc": {"name": 7}, "doc_as_upsert": True}),
        ("c", {"action": "delete"}),
    )
    product = {"product_id": "a", "name": "old", "stock": 4}
    input_dir = write_inputs(
        tmp_path / "data", products=[product], topic_records=operations
    )
    product_bulk_apply(spark, input_dir, tmp_path)
    expected = [
        ("a", True, "old", None, 2.5, None, 1, 1),
        ("b", True, "7", None, None, None, 1, 1),
        ("c", False, None, None, None, None, 0, 1),
    ]
    assert_rows(stored(spark, tmp_path, "catalog"), expected)
    assert stored(spark, tmp_path, "statuses").count() == len(operations)


def test_replica_with_missing_row_needs_rebuild(spark, tmp_path):
    products = [{"product_id": key, "price": Decimal(1), "stock": 2} for key in "ab"]
    change = {
        "operation": "INSERT",
        "table": "products",
        "after": {"price": 1, "stock": 2},
    }
    write_input(tmp_path / "data", "products", products)
    for offset, (key, expected_summary) in enumerate(
        [("a", (2, 1, True)), ("b", (2, 2, False))]
    ):
        input_dir = write_input(
            tmp_path / "data",
            "topic_records",
            records("db-changes", (key, change), first_offset=offset),
        )
        replica_reconcile(spark, input_dir, tmp_path)
        assert_rows(stored(spark, tmp_path, "summary"), [expected_summary])


def test_tenant_daily_counts_include_empty_days(spark, tmp_path):
    products = [
        {"product_id": key, "tenant_id": "t", "created_at": NOON} for key in "ab"
    ]
    tenant_usage(spark, write_input(tmp_path / "data", "products", products), tmp_path)
    assert_rows(
        stored(spark, tmp_path, "daily"),
        [("t", date(2024, 4, day), 2 * (day == 30)) for day in range(1, 31)],
    )


def test_login_spike_is_stored_with_source_ips(spark, tmp_path):
    spike = [
        ("x", "login", i, {"source_ip": f"10.0.0.{i % 2}", "country": "KR"})
        for i in range(18)
    ]
    logins = events(*spike, *((f"u{user}", "login", 0) for user in range(16)))
    login_count_anomalies(
        spark, write_input(tmp_path / "data", "user_events", logins), tmp_path
    )
    assert_rows(
        stored(spark, tmp_path, "anomalies"),
        [("x", NOON, f"10.0.0.{i}", "KR", 9, 4.0) for i in (0, 1)],
    )


def test_retention_keeps_latest_records_and_preserves_offsets(spark, tmp_path):
    log = records(
        "t",
        ("k", "too old", -200 * 3600),
        ("k", "aaaa"),
        ("k", "bbbb"),
        ("k", "cccc"),
        first_offset=40,
    )
    topic_retention(
        spark,
        write_input(tmp_path / "data", "topic_records", log),
        tmp_path,
        size_limits=(10, 99),
    )
    retained_df = stored(spark, tmp_path, "records").select("max_bytes", "offset_no")
    assert_rows(retained_df, [(10, 42), (10, 43), (99, 41), (99, 42), (99, 43)])


def test_log_warnings_and_high_disk_usage_trigger_alerts(spark, tmp_path):
    raw_lines = [
        f"[2024-04-30T10:00:00,000][{level}][disk] [n1] {level} seen"
        for level in ("INFO ", "WARN ")
    ]
    disk_samples = samples("host_disk_usage", {"host": "h"}, (0, 85.0), (300, 85.5))
    input_dir = write_inputs(
        tmp_path / "data",
        log_lines=lines("server", "s.log", *raw_lines, "more"),
        metric_samples=disk_samples,
    )
    server_log_ingest(spark, input_dir, tmp_path / "logs")
    assert_rows(
        stored(spark, tmp_path / "logs", "alerts").select("line_no", "message"),
        [(2, "WARN  seen\nmore")],
    )
    host_report(spark, input_dir, tmp_path / "hosts")
    assert_rows(
        stored(spark, tmp_path / "hosts", "alerts").select("host", "window_start"),
        [("h", after(300))],
    )


def test_alert_fires_once_across_batches_and_is_split_by_late_sample(spark, tmp_path):
    batches = [
        ([(0, 0.0), (30, 0.0)], []),
        ([(60, 0.0), (120, 0.0)], [(0, 60, None)]),
        ([(180, 0.0), (240, 1.0)], [(0, 60, 240)]),
        ([(300, 1.0)], [(0, 60, 240)]),
        ([(45, 1.0)], [(60, 120, 240)]),
    ]
    for readings, expected in batches:
        input_dir = write_input(
            tmp_path / "data", "metric_samples", samples("up", {"pod": "a"}, *readings)
        )
        alerts_df = sustained_alerts(spark, input_dir, tmp_path).select(
            "pending_since", "fired_at", "resolved_at"
        )
        assert_rows(
            alerts_df,
            [
                [None if seconds is None else after(seconds) for seconds in alert]
                for alert in expected
            ],
        )


def test_requests_are_geolocated_and_classified_with_large_user_agent_rule_set(
    spark, tmp_path
):
    request = '1.2.3.4 - - [30/Apr/2024:21:00:00 +0900] "GET /a HTTP/1.1" 200 -'
    rules = [(i, "browser", f"Bot/{i};", f"bot {i}") for i in range(25_000)] + [
        (-1, "os", "X", "Unix")
    ]
    input_dir = write_inputs(
        tmp_path / "data",
        log_lines=lines(
            "access",
            "a.log",
            f'{request} "-" "X Bot/24999; Bot/24998;"',
            request,
            "cut off",
        ),
        ip_ranges=[(1, 0, 2**32 - 1, "ZZ"), (2, 0x01020300, 0x010203FF, "KR")],
        text_rules=rules,
    )
    access_log_ingest(spark, input_dir, tmp_path)
    requests_df = stored(spark, tmp_path, "requests")
    expected = [
        ("requests", NOON, "KR", "bot 24998", "Unix", "Other", None),
        ("requests", NOON, "KR", None, None, None, None),
        ("failed-events", None, None, None, None, None, "cut off"),
    ]
    assert_rows(
        requests_df.select(
            "destination", "ts", "country", "browser", "os", "device", "raw"
        ),
        expected,
    )


def test_container_logs_redact_secrets_in_all_fields_and_include_pod_metadata(
    spark, tmp_path
):
    timestamp = "2024-04-30T12:00:00Z"
    raw_lines = [
        f'{timestamp} stdout F {{"trace_id": "token=hunter2"}}',
        json.dumps({"time": timestamp, "stream": "key=hunter2", "log": "fine\n"}),
        r'{"time": "never", "stream": "stdout", "log": "password\u003dhunter2"}',
        json.dumps({"time": timestamp}),
    ]
    input_dir = write_input(
        tmp_path / "data",
        "log_lines",
        lines("container", "web_staging_app-1.log", *raw_lines),
    )
    pods_df = make_df(
        spark, "namespace string, pod string, node string", [("staging", "web", "n1")]
    )
    container_log_ingest(spark, input_dir, tmp_path, pods=pods_df)
    records_df = stored(spark, tmp_path, "records")
    assert "hunter2" not in str(records_df.collect())
    destinations = ["staging-logs", "staging-logs", "failed-events", "failed-events"]
    expected = [
        (line_no, destination, "n1")
        for line_no, destination in enumerate(destinations, 1)
    ]
    assert_rows(records_df.select("line_no", "destination", "node"), expected)
