"""Test data for message topics: delivery, order events, workflows and notifications."""

from tests.odd_rows import after, records


def _event(kind: str, order_id: str, seconds: float = 0, **fields) -> tuple:
    return order_id, {"eventType": kind, "orderId": order_id} | fields, seconds


def _created(*order_fields: dict) -> dict[str, list]:
    created_events = (
        _event("ORDER_CREATED", f"o{i}", **fields)
        for i, fields in enumerate(order_fields)
    )
    return {"topic_records": records("order-events", *created_events) * 2}


def _reserved(order_id: str, seconds: float, *items: tuple) -> tuple:
    return _event(
        "INVENTORY_RESERVED",
        order_id,
        seconds,
        items=[{"productId": p, "quantity": n} for p, n in items],
    )


def _saga_logs(*entries: tuple) -> dict[str, list]:
    messages = (
        (saga_id, {"sequence": seq, "event": {"type": kind, "step": step}}, seq)
        for saga_id, seq, kind, step in entries
    )
    return {"topic_records": records("saga-logs", *messages)}


def _records_with_message_ids(*message_ids: str) -> list[dict]:
    """Build one record per string, with one ``message-id`` header per character."""
    rows = records("t", *(("k", "broken") for _ in message_ids))
    return [
        row | {"headers": [("message-id", char) for char in ids]}
        for row, ids in zip(rows, message_ids)
    ]


def _commit(partition: int, offset: int) -> tuple:
    return None, {
        "group": "archiver",
        "topic": "t",
        "partition": partition,
        "offset": offset,
    }


def _notification(key: str, seconds: float, priority: str, **fields) -> tuple:
    return key, {"op": "create", "user_id": "u", "priority": priority} | fields, seconds


CONSUMER_RECORDS = [
    *records("t", ("k", "a"), ("k", None), ("k", "c", 11 * 3600)),
    *records("consumer-commits", _commit(7, 2), _commit(7, 1), _commit(8, 5)),
]
NOTIFICATIONS = records(
    "notification-events",
    _notification("low", 2, "low"),
    _notification("seen", 0, "high"),
    ("seen", {"op": "read"}, 0),
    _notification("unseen", 1, "high"),
    ("unseen", {"op": "read"}, -1),
    _notification("expired", 3, "high", expires_at="2024-04-30T13:00:00Z"),
)
