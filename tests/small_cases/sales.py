"""Small test cases for the order stream jobs: enrichment, windowed aggregations and reports."""

from datetime import date

from tests.odd_rows import NOON, after, orders
from tests.small_cases import Case

HOUR, DAY = 3600, 86_400
SALES = (
    ("u", "p", 10.0, 0),
    ("u", "p", 20.0, 10),
    ("u", "q", -6.0, 299),
    ("u", None, None, HOUR),
)


def make_order_stream(*rows: tuple) -> dict[str, list]:
    """Build an ``order_stream`` input with IDs starting at 0."""
    return {"order_stream": orders(*rows, first_id=0)}


CASES = {
    "orders_as_of_profile": Case(
        make_order_stream(*(("u", "p", 1.0, seconds) for seconds in (-1, 0, 15, 20)))
        | {
            "user_profiles": [
                {
                    "change_id": 1,
                    "user_id": "u",
                    "changed_at": NOON,
                    "loyalty_level": "GOLD",
                    "region": "north",
                },
                {
                    "change_id": 2,
                    "user_id": "u",
                    "changed_at": after(10),
                    "loyalty_level": "SILVER",
                },
                {
                    "change_id": 3,
                    "user_id": "u",
                    "changed_at": after(20),
                    "deleted": True,
                },
            ]
        },
        [
            (0, None, None, None),
            (1, 1, "GOLD", "north"),
            (2, 2, "SILVER", None),
            (3, None, None, None),
        ],
        "record_id change_id loyalty_level region",
    ),
    "order_history": Case(
        {
            "order_stream": [
                *orders(
                    *(("u", "p", 1.0, seconds) for seconds in [*range(22), 12 * HOUR]),
                    first_id=0,
                ),
                orders(("u", "p", 1.0, 0))[0]
                | {"order_id": "odd-0", "status": "CANCELLED"},
            ]
        },
        [(20, 1, "odd-20", 21), (21, 2, "odd-21", 21)],
        "rank_no page_no order_id total_orders",
        "rank_no >= 20",
    ),
    "orders_formatted": Case(
        {
            "order_stream": [
                orders(("kim", "prod-1", -0.335, 1.999), first_id=0)[0]
                | {"quantity": 3}
            ]
        },
        [
            (
                0,
                "KIM",
                "completed",
                "kim-odd-0",
                "prod",
                5,
                "2024-04-30 12:00:01",
                NOON.date(),
                12,
                30,
                -1.01,
                -1,
                -2,
                7,
            )
        ],
    ),
    "top_products": Case(
        make_order_stream(*SALES),
        [(1, "p", 2, 2, 30.0, 10.0, 20.0), (2, "q", 1, 1, -6.0, -6.0, -6.0)],
    ),
    "customer_month_summary": Case(
        make_order_stream(
            *SALES, ("u", "p", 1.0, -75 * DAY), ("u", "p", 1.0, -100 * DAY)
        ),
        [
            ("u", date(2024, 2, 1), 1, 1.0, 1.0, 1.0, 1, after(-75 * DAY)),
            ("u", date(2024, 4, 1), 4, 24.0, 8.0, 20.0, 2, after(HOUR)),
        ],
    ),
    "hourly_sales": Case(
        make_order_stream(*SALES),
        [
            (NOON, after(HOUR), 3, 24.0, 8.0),
            (after(HOUR), after(2 * HOUR), 1, 0.0, None),
        ],
    ),
    "user_order_hopping": Case(
        make_order_stream(*SALES[:2]),
        [
            (60, after(-50), 1, 10.0),
            *((60, after(start), 2, 30.0) for start in range(-40, 10, 10)),
            (60, after(10), 1, 20.0),
            *((600, after(start), 2, 30.0) for start in (-300, 0)),
        ],
        "window_seconds window_start order_count total_spent",
    ),
    "rapid_purchases": Case(
        make_order_stream(*SALES),
        [("u", NOON, 3, 24.0, 8.0, -6.0, 20.0, ["odd-0", "odd-1", "odd-2"])],
    ),
    "sliding_spend": Case(
        make_order_stream(*SALES),
        [(0, 1, 10.0), (1, 2, 30.0), (2, 3, 24.0), (3, 4, 24.0)],
        "record_id order_count total_amount",
    ),
    "sales_dashboard": Case(
        make_order_stream(*SALES[:3])
        | {"products": [{"product_id": "p", "category": "lamps"}]},
        [
            ("total", "all", 3, 24.0),
            ("category", "lamps", 2, 30.0),
            ("category", "N/A", 1, -6.0),
            ("product", "p", 2, 30.0),
            ("product", "q", 1, -6.0),
        ],
        "section bucket order_count revenue",
        "window_minutes = 5",
    ),
    "sales_report": Case(
        make_order_stream(*SALES, ("u", "p", 16.0, -DAY)),
        [
            ("total", "all", 4, 24.0, 50.0),
            ("hour", "12", 3, 24.0, None),
            ("hour", "13", 1, 0.0, None),
            ("hour", "23", 0, 0.0, None),
            ("product", "p", 2, 30.0, None),
            ("product", "q", 1, -6.0, None),
        ],
        "section bucket order_count revenue growth_pct",
        "day = '2024-04-30' and (order_count > 0 or bucket = '23')",
    ),
    # The second order falls exactly on the month boundary: midnight on February 1, local time.
    "sales_trend": Case(
        make_order_stream(
            ("u", "p", 6.0, -100 * DAY), ("u", "p", 12.0, 3 * HOUR - 90 * DAY)
        ),
        [
            (date(2024, 1, 1), 6.0, None, None, None, False, False, 1.5),
            (date(2024, 2, 1), 18.0, 6.0, 6.0, 6.0, True, False, 1.5),
            (date(2024, 3, 1), 18.0, -12.0, 9.0, 10.0, False, True, 1.5),
            (date(2024, 4, 1), 18.0, 0.0, 6.0, 5.0, False, True, 1.5),
        ],
        "bucket_start running_total change moving_avg weighted_avg is_max is_min grain_avg",
        "grain = 'month' and bucket_start < '2024-05-01'",
    ),
    "unusual_orders": Case(
        make_order_stream(
            *(("u", "p", price, 0) for price in (16.0, 12.0, -4.0, 0.0, 0.0, 0.0, None))
        ),
        [(0, "odd-0", "u", 16.0, 4.0, 4.0, False)],
    ),
    "sales_smoothing": Case(
        make_order_stream(("u", "p", 10.0, -DAY), ("u", "q", 5.0, 0)),
        [("p", 2, 7.0, 6.7, 6.7), ("q", 1, 5.0, 5.0, 5.0)],
    ),
}
