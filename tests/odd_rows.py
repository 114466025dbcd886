"""Edge-case input rows for the jobs, and a dirty copy of the test data that includes them.

All data here is synthetic, including the secrets and the malformed text.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.catalog import SCHEMAS
from tests.support import data_dir, parse_utc

NOON = parse_utc("2024-04-30T12:00:00")
FIRST_ID = 900_000_000


def after(seconds: float):
    """Return the timestamp ``seconds`` after noon on the last day of the test data."""
    return NOON + timedelta(seconds=seconds)


def lines(log_type: str, file_path: str, *texts: str) -> list[dict]:
    """Build ``log_lines`` rows for one file."""
    return [
        {
            "file_path": file_path,
            "line_no": i + 1,
            "log_type": log_type,
            "line": text,
            "read_at": NOON,
        }
        for i, text in enumerate(texts)
    ]


def records(topic: str, *messages: tuple, first_offset: int = 0) -> list[dict]:
    """Build ``topic_records`` rows from keys and payloads, one second apart unless a time is given."""
    return [
        {
            "topic": topic,
            "partition_no": 7,
            "offset_no": offset,
            "ts": after(seconds[0] if seconds else offset),
            "record_key": key,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for offset, (key, payload, *seconds) in enumerate(messages, first_offset)
    ]


def orders(*rows: tuple, first_id: int = FIRST_ID) -> list[dict]:
    """Build ``order_stream`` rows from (user, product, price, seconds past noon) tuples."""
    return [
        {
            "record_id": record_id,
            "order_id": f"odd-{record_id}",
            "user_id": user,
            "product_id": product,
            "quantity": 1,
            "price": price,
            "order_time": round(after(seconds).timestamp() * 1000),
            "status": "COMPLETED",
            "arrived_at": NOON,
        }
        for record_id, (user, product, price, seconds) in enumerate(rows, first_id)
    ]


def events(*rows: tuple, first_id: int = FIRST_ID) -> list[dict]:
    """Build ``user_events`` rows from (user, event type, seconds past noon, optional extra columns) tuples."""
    return [
        {
            "event_id": event_id,
            "user_id": user,
            "event_type": event_type,
            "ts": after(seconds),
        }
        | {"received_at": after(seconds)}
        | dict(*extra_columns)
        for event_id, (user, event_type, seconds, *extra_columns) in enumerate(
            rows, first_id
        )
    ]


def samples(metric: str, labels: dict, *readings: tuple) -> list[dict]:
    """Build ``metric_samples`` rows for one series from (seconds past noon, value) pairs."""
    return [
        {
            "metric": metric,
            "labels": list(labels.items()),
            "ts": after(seconds),
            "reading": float(value),
        }
        for seconds, value in readings
    ]


def _created(order_id, **fields) -> tuple:
    return (
        order_id,
        {"eventType": "ORDER_CREATED", "orderId": order_id, "customerId": "c"} | fields,
    )


def _account_event(event_type: str, version, **data) -> tuple:
    return "odd", {
        "eventType": event_type,
        "aggregateId": "odd",
        "data": data,
        "metadata": {"version": version},
    }


def _saga_entry(saga_id: str, sequence, event_type, step, seconds: float) -> tuple:
    return (
        saga_id,
        {"sequence": sequence, "event": {"type": event_type, "step": step}},
        seconds,
    )


def _log_lines() -> list[dict]:
    request = '[30/Apr/2024:10:00:00 +0900] "GET / HTTP/1.1"'
    return [
        *lines(
            "application",
            "/odd/app.log",
            "\tat the end of an earlier record",
            "2024-02-30 10:00:00 INFO no such day",
            "",
            "2024-04-30T10:00:00.123456789-0330 ERROR  two spaces ",
            "",
            "  Caused by: $1 \\  ",
            "2024-04-30 10:00:00 info lower case",
            "2024-04-30 10:00:00 WARN ",
        ),
        *lines(
            "access",
            "/odd/access.log",
            f'10.0.3.7 - - {request} 200 - "" ""',
            f'256.1.1.1 - - {request} 404 12 "-" "Quillfox/1 Savanna/2 Mobile"',
            f"host.test - - {request} 20 1",
            f"10.0.3.7 - - {request.replace('30/Apr', '31/Apr')} 200 1",
            f"10.0.3.7 - - {request} 200 1 trailing",
        ),
        *lines(
            "container",
            "/odd/app-frontend.log",
            "2024-04-30T10:00:00Z stderr F myToKeN=abc,def KEY= x DEBUG then ERROR",
            json.dumps(
                {
                    "time": "2024-04-30T10:00:00Z",
                    "stream": "stdout",
                    "log": '{"trace_id":"t"}\n\n',
                }
            ),
            "yesterday stdout F password=made-up",
        ),
        *lines(
            "container",
            "/odd/pod_kube-system_dns-1.log",
            "2024-04-30T10:00:00Z stdout F dropped",
        ),
        *lines(
            "server",
            "/odd/server.log",
            "continued",
            "[2024-04-30T10:00:00,5+09:00][WARN ][c] [ n ] [bracketed] text",
            "[more]",
            "[2024-13-01T10:00:00][ERROR][c] [n] no such month",
        ),
        *lines(
            "gc", "/odd/gc.log", "[2024-04-30T10:00:00Z][1.000s][full] on the limit"
        ),
        *lines(
            "slowlog",
            "/odd/slow.log",
            '{"timestamp":"2024-04-30T10:00:00Z","took_millis":5000}',
            "[]",
        ),
        *lines(
            "application",
            "/odd/returns.log",
            "\ufeffmarked",
            "2024-04-30 10:00:00 INFO 10%\r50%\r",
            "",
            "\r",
        ),
        *lines(
            "json",
            "/odd/json.log",
            '{"timestamp":"2024-04-23 12:00:00"} trailing',
            '{"timestamp":"2024-04-23 12:00:00"}',
            '{"timestamp":"2024-04-23T11:59:59Z","a":{"b":[[1.0,2.5],{"c_id":"x"}],"e":{}},"a.b":true}',
            ' {"due":"2024-02-30","n_count":1e3,"name_ko":["2024-02-29 x",null]} ',
        ),
    ]


def _topic_records() -> list[dict]:
    item = {"productId": "odd-a", "quantity": 2, "price": "500.005"}
    command = {"type": "WITHDRAW_MONEY", "accountId": "odd"}
    notification = {"op": "create", "user_id": "odd", "priority": "high"}
    malformed_records = records(
        "odd-topic",
        (None, '{"a":1}{"a":2}'),
        ("k", " "),
        ("k", "null"),
        ("k", ' {"a":1} '),
    )
    malformed_records[0]["headers"] = [
        {"key": "original-topic", "value": "old"},
        {"key": "message-id", "value": "first"},
        None,
        {"key": None, "value": "x"},
        {"key": "message-id", "value": None},
    ]
    return [
        *malformed_records,
        *records(
            "order-events",
            _created("odd-1", totalAmount=100, items=[]),
            _created("odd-2", totalAmount="1000", items="none", customerId=""),
            _created(
                "odd-3",
                totalAmount=True,
                items=[item, None, {"price": 3}],
                customerTier="VIP",
            ),
            _created("", totalAmount=500.01, expressShipping=True),
            ("odd-3", {"eventType": "ORDER_CANCELLED", "orderId": "odd-3"}, 10),
        ),
        *records(
            "inventory-events",
            (
                "odd-3",
                {
                    "eventType": "INVENTORY_RESERVED",
                    "orderId": "odd-3",
                    "items": [item, item, {}],
                },
                10,
            ),
            ("odd-3", {"eventType": "PAYMENT_SUCCESS", "orderId": "odd-3"}, 10),
        ),
        *records(
            "shipping-events",
            *(
                (
                    None,
                    {"eventType": "SHIPPING_INITIATED", "orderId": f"odd-{FIRST_ID}"},
                    seconds,
                )
                for seconds in (-300, 300, 300.000001)
            ),
        ),
        *records(
            "account-events",
            _account_event("MONEY_DEPOSITED", -1, amount=7),
            _account_event("ACCOUNT_CREATED", 1, owner="first", initialBalance=10),
            *(
                _account_event("MONEY_WITHDRAWN", version, amount=version / 2)
                for version in range(2, 14)
            ),
            _account_event("ACCOUNT_CLOSED", 14),
            _account_event("ACCOUNT_CREATED", 20),
            *(
                _account_event("MONEY_DEPOSITED", version, amount=3)
                for version in range(20, 30)
            ),
            _account_event("RENAMED", 99),
        ),
        *records(
            "account-commands",
            (None, command | {"amount": 1}),
            (None, command | {"type": "CREATE_ACCOUNT", "initialBalance": 100}),
            *((None, command | {"amount": amount}) for amount in (150, 80, 1.5, 20, 1)),
        ),
        *records(
            "saga-logs",
            _saga_entry("odd-1", 5, "START", None, 0),
            _saga_entry("odd-1", 6, "SUCCESS", "CREATE_ORDER", 30),
            _saga_entry("odd-1", 7, "SUCCESS", "PROCESS_PAYMENT", 60.001),
            _saga_entry("odd-1", 8, "TIMEOUT", "unknown", 61),
            _saga_entry("odd-1", 9, "COMPENSATE_SUCCESS", "CREATE_ORDER", 62),
            _saga_entry("odd-1", 10, None, None, 63),
            _saga_entry("odd-2", 1.5, "START", None, 0),
            _saga_entry("odd-2", 2, "start", None, 0),
        ),
        *records(
            "product-ops",
            (
                "odd-a",
                {
                    "action": "update",
                    "doc": {"name": None, "price": "1.005", "category": 7},
                },
            ),
            ("odd-b", {"action": "delete", "version": 1}),
            ("odd-b", {"action": "update", "doc": {"stock": 1}}),
            (
                "odd-b",
                {"action": "update", "doc": {"stock": "2"}, "doc_as_upsert": True},
            ),
            ("odd-b", {"action": "create", "doc": []}),
            (
                "odd-new",
                {
                    "action": "index",
                    "version": 0,
                    "doc": {"created_at": "1714478400000"},
                },
            ),
            (
                "odd-new",
                {"action": "index", "version": 1, "doc": {"created_at": "2023-02-29"}},
            ),
            ("odd-new", {"action": "increment", "count": 50}),
            ("odd-new", {"action": "increment", "count": 2.5}),
        ),
        *records(
            "notification-events",
            ("odd-1", {"op": "read"}, -1),
            ("odd-1", notification | {"expires_at": "2024-05-01T09:00:00+09:00"}, 0),
            ("odd-2", notification | {"expires_at": "soon"}, 0),
            ("odd-2", {"op": "read"}, 0),
            *((f"odd-many-{i}", notification, 5) for i in range(25)),
        ),
        *records(
            "consumer-commits",
            (
                None,
                {
                    "group": "archiver",
                    "topic": "odd-topic",
                    "partition": 7,
                    "offset": 3,
                },
            ),
            (
                None,
                {
                    "group": "archiver",
                    "topic": "odd-topic",
                    "partition": 7,
                    "offset": 2,
                },
            ),
            (None, {"group": "archiver", "topic": "gone", "partition": 0, "offset": 5}),
        ),
    ]


def _products() -> list[dict]:
    long_sentence = "swift " * 30 + "laptop. Next!  the Swift? no"
    markup = (
        "a < b <B>c</b><br/><!-- <i> --><SCRIPT>1<2</script >&amp;lt; 010-1234-56789"
    )
    rows = {
        "odd-a": {
            "name": "Café SWIFT swift",
            "description": long_sentence,
            "parent_id": "odd-a",
        },
        "odd-b": {
            "name": "swift, cafe!",
            "description": "",
            "tags": [None],
            "price": Decimal("-0.01"),
        },
        "odd-c": {
            "name": "?!",
            "category_path": "//N/A/ x/",
            "reviews": [None, {"rating": 2.0}],
        },
        "odd-d": {
            "description": "laptop swift laptop x laptop cell phone cell the phone boxes ies"
        },
        "odd-e": {"description": markup},
        "odd-f": {"name": "한 𐐀", "description": "木雲x 한 으로으로"},
        "odd-g": {"name": "𐐨 한", "tags": ["sale", "sale"], "required_matches": 2},
    }
    return [
        {"product_id": product_id, "doc_version": 1} | row
        for product_id, row in rows.items()
    ]


def _places() -> list[dict]:
    def circle(lat, lon, radius_m) -> dict:
        return {
            "kind": "circle",
            "center": {"lat": lat, "lon": lon},
            "radius_m": radius_m,
        }

    def polygon(*vertices) -> dict:
        return {
            "kind": "polygon",
            "ring": [{"lat": lat, "lon": lon} for lat, lon in vertices],
        }

    rows = [
        ('{"lat":90,"lon":180}', circle(89.9, 0, 20_000)),
        ("[-180,-90]", circle(0, 0, 30_000_000)),
        ('" 10 , 180 "', circle(10, -179.99, 5_000)),
        ('"s"', circle(22.5, 22.5, 0)),
        ("[1,0]", polygon((0, 0), (0, 2), (2, 2), (1, 1), (2, 0))),
        ("[1,1.5]", polygon((0, 0), (None, 2), (2, 2))),
        ("[2,2]", polygon((0, 0), (2, 2))),
        ("[0.5,1]", circle(None, 0, 1e9)),
        ('"zzzzzzzzzzzz"', circle(0, 0, -1)),
        *(
            (text, None)
            for text in ('{"lat":"1","lon":2}', "[1,2,3]", "[1,91]", '"wydA"', "12", "")
        ),
    ]
    return [
        {"place_id": place_id, "geo_point": point, "service_area": area}
        for place_id, (point, area) in enumerate(rows, FIRST_ID)
    ]


def _metric_samples() -> list[dict]:
    histogram = "http_request_duration_seconds_bucket"
    target_labels = {
        "__meta_scrape": "true",
        "__meta_port": "1",
        "__meta_label_app": "new",
        "app": "old",
    }
    return [
        *samples(
            "odd_total",
            {},
            (0, 10),
            (60, 70),
            (60, 20),
            (120, 30),
            (420, 31),
            (480, float("inf")),
        ),
        *samples("odd_total", {"a": None, "b": "1"}, (-30, 5), (30, 5)),
        *samples(
            "http_requests_total", {"service": "idle", "status": "500"}, (0, 4), (60, 4)
        ),
        *samples(histogram, {"service": "odd", "le": "1"}, (0, 0), (60, 9)),
        *samples(
            histogram, {"service": "odd", "le": "+Inf"}, (0, 0), (60, 5), (120, 500)
        ),
        *samples(
            "up",
            target_labels | {"__address__": "a:b:c"},
            (0, 0),
            (300, 0),
            (600.001, 0),
            (661, 0),
            (961, 1),
        ),
        *samples(
            "up",
            target_labels | {"__address__": "host", "__meta_path": ""},
            (0, 0),
            (59.9, 0),
            (70, 1),
        ),
        *samples("host_disk_usage", {"host": "odd"}, (0, 85), (300, 85.1), (301, -3)),
        *samples("alert_firing", {"severity": "warning"}, (0, 1), (60, 1)),
        *samples("alert_firing", {"severity": "critical", "namespace": ""}, (59, 1)),
    ]


def edge_case_rows() -> dict[str, list[dict]]:
    """Return the handwritten edge-case rows, keyed by table name."""
    cart_item = {"product_id": "odd-a"}
    searches = [
        ("search", "laptop swift"),
        ("search", "swift swift swift"),
        ("prefix", "caéf s"),
        ("log", None),
    ]
    return {
        "log_lines": _log_lines(),
        "topic_records": _topic_records(),
        "products": _products(),
        "places": _places(),
        "metric_samples": _metric_samples(),
        "order_stream": orders(
            *(
                ("odd", "odd-a", price, 0)
                for price in (10.0, 10.0, 10.0, 10.0, 10.0, 100.0)
            ),
            ("odd", None, None, 3600),
            ("odd", None, None, 3600.001),
            *(
                ("night", "odd-b", 1.1, seconds)
                for seconds in range(-43_600, -42_800, 50)
            ),
        ),
        "user_events": events(
            ("odd", "add_to_cart", -3600, cart_item),
            ("odd", "add_to_cart", 3600.000001, cart_item),
            ("odd", None, -1800, {"session_id": ""}),
            (
                "odd",
                "search",
                0.000001,
                {"search_text": " ?", "received_at": after(60.000001)},
            ),
            (
                "night",
                "page_view",
                -43_200,
                {"received_at": after(-43_200 + 168 * 3600)},
            ),
            ("night", "page_view", -43_201),
        ),
        "saved_searches": [
            {
                "search_id": search_id,
                "kind": kind,
                "query_text": text,
                "page_no": -1,
                "min_match_pct": 150,
            }
            for search_id, (kind, text) in enumerate(searches, FIRST_ID)
        ],
        "documents": [
            {"doc_id": -1, "text": "A.b@X.test._c@y.test. a@b a.B@x.test"},
            {"doc_id": -2},
        ],
    }


# Per table: the non-nullable columns, and the column to skew so that one hot key gets a third of the rows.
_NON_NULL_COLUMNS = {
    "user_events": {"event_id", "received_at", "ts"},
    "order_stream": {"record_id", "order_time", "arrived_at"},
    "user_profiles": {"change_id", "user_id", "changed_at", "deleted"},
    "products": {"product_id", "doc_version"},
    "service_logs": {"log_id", "ts"},
    "saved_searches": {"search_id", "kind"},
    "text_rules": {"rule_id", "kind", "term"},
}
_SKEWED_COLUMNS = {
    "user_events": "user_id",
    "order_stream": "user_id",
    "user_profiles": "user_id",
    "products": "brand",
    "service_logs": "service",
}


def _inject_nulls_and_skew(table_name: str, row: dict) -> dict:
    # Seed with the row's id so that duplicate rows stay identical.
    rng = random.Random(next(iter(row.values())))
    if table_name in _SKEWED_COLUMNS and rng.random() < 1 / 3:
        row = row | {_SKEWED_COLUMNS[table_name]: "hot"}
    non_null_columns = _NON_NULL_COLUMNS.get(table_name, row)
    return {
        key: value if key in non_null_columns or rng.random() > 0.03 else None
        for key, value in row.items()
    }


def make_dirty_tables(scale: str) -> dict[str, pa.Table]:
    """Return the shared tables with nulls, hot keys and edge-case rows injected, in random row order."""
    edge_cases, tables = edge_case_rows(), {}
    for name in SCHEMAS:
        original = pq.read_table(f"{data_dir(scale)}/{name}.parquet")
        rows = [
            _inject_nulls_and_skew(name, row) for row in original.to_pylist()
        ] + edge_cases.get(name, [])
        random.Random(0).shuffle(rows)
        tables[name] = pa.Table.from_pylist(rows, original.schema)
    return tables
