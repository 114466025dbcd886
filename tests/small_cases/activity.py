"""Test cases for user events, logins and profiles. All names are fictional."""

import math

from tests.odd_rows import NOON, after, events
from tests.small_cases import Case
from tests.small_cases.monitoring import LOGS
from tests.small_cases.sales import DAY, HOUR, SALES, make_order_stream

WEEK, JANUARY = 7 * DAY, -100 * DAY
TOMBSTONE = object()


def _duplicated_events(*rows: tuple) -> dict[str, list]:
    return {"user_events": events(*rows, first_id=0) * 2}


def _profile_changes(*changes: tuple) -> dict[str, list]:
    """Build a ``user_profiles`` changelog from (user, seconds past noon, new name or ``TOMBSTONE``) tuples."""
    rows = [
        (
            change_id,
            user,
            after(seconds),
            name is TOMBSTONE,
            None if name is TOMBSTONE else name,
        )
        for change_id, (user, seconds, name) in enumerate(changes)
    ]
    return {"user_profiles": rows}


def _search_event(seconds: float, text: str, hits: int | None = None) -> tuple:
    return "u", "search", seconds, {"search_text": text, "hit_count": hits}


VISITS = _duplicated_events(
    ("u", "page_view", 0, {"page_url": "a", "session_id": "s", "duration": 4.0}),
    ("u", "view_product", 60, {"page_url": "a", "session_id": "s"}),
    ("v", "view_product", 61),
    (None, "page_view", 62),
)
LOGINS = _duplicated_events(
    ("u", "login", 0, {"source_ip": "a"}),
    ("u", "login", 1, {"source_ip": "b"}),
    ("w", "login", 2),
    ("v", "login", HOUR, {"source_ip": "a"}),
    ("u", "authentication_failed", 5),
    ("u", "authentication_failed", HOUR - 1),
    (None, "authentication_failed", 5),
)

CASES = {
    "trending_searches": Case(
        _duplicated_events(
            _search_event(-DAY, "a b"),
            _search_event(0, " A,B", 0),
            _search_event(1, "a b"),
            _search_event(2, "a b", 3),
            _search_event(3, "?"),
        ),
        [
            (after(-DAY).date(), 1, "a b", 1, 0, None, None),
            (NOON.date(), 1, "a b", 3, 1, 2.0, 0.5),
        ],
    ),
    "activity_report": Case(
        VISITS,
        [
            (NOON, "total", NOON, "all", 4, 2),
            (NOON, "minute", NOON, "all", 1, 1),
            (NOON, "minute", after(60), "all", 3, 2),
            (NOON, "minute_type", NOON, "page_view", 1, 1),
            (NOON, "minute_type", after(60), "page_view", 1, 0),
            (NOON, "minute_type", after(60), "view_product", 2, 2),
            (NOON, "page", NOON, "a", 2, 1),
        ],
    ),
    "session_report": Case(
        VISITS,
        [
            (
                "u",
                "s",
                NOON,
                after(60),
                60.0,
                2,
                1,
                [("page_view", 1), ("view_product", 1)],
            )
        ],
    ),
    "conversion_funnel": Case(
        VISITS,
        [(1, 1, 100.0), (2, 2, 200.0), (3, 0, 0.0), (4, 0, None), (5, 0, None)],
        "step_no users conversion_pct",
    ),
    "activity_hopping": Case(
        VISITS,
        [
            *(("u", after(start), 2, 1, 4.0, 2.0) for start in (-300, 0)),
            *(("v", after(start), 1, 0, 0.0, 0.0) for start in (-300, 0)),
        ],
    ),
    "late_events": Case(
        _duplicated_events(
            *(
                ("u", "login", 0, {"received_at": after(delay)})
                for delay in (-5, 60, 61, WEEK, WEEK + 1)
            )
        ),
        [(NOON, 2, 2, 1, WEEK + 1.0)],
    ),
    "live_shop_metrics": Case(
        VISITS | make_order_stream(*SALES[:2]) | {"service_logs": LOGS[:1]},
        [(NOON, 2, 30.0, 1, 1, 3000.0, 100.0), (after(60), 0, 0.0, 2, 1, None, None)],
    ),
    "failed_logins": Case(LOGINS, [(NOON, "u", 2, after(5), after(HOUR - 1))]),
    "rare_login_sources": Case(
        LOGINS, [("a", 2, 2, NOON, 0.0), ("b", 1, 1, after(1), math.log(2))]
    ),
    "odd_hour_logins": Case(
        LOGINS,
        [
            *((event_id, 12, 1 / 7, math.log(7)) for event_id in range(3)),
            (3, 13, 1 / 14, math.log(14)),
        ],
        "event_id hour_of_day hour_share score",
    ),
    "profile_compaction": Case(
        _profile_changes(
            *(("late", 5, None), ("late", 0, "old")),
            *(("gone", 0, "a"), ("gone", 0, TOMBSTONE)),
            *(("back", 0, TOMBSTONE), ("back", 1, "b")),
        ),
        [("late", 0, None), ("back", 5, "b")],
        "user_id change_id username",
    ),
    "profile_change_capture": Case(
        _profile_changes(
            *((user, JANUARY, "a") for user in ("same", "changed", "gone")),
            *(
                ("same", 0, "b"),
                ("same", 1, "a"),
                ("changed", 0, None),
                ("gone", 0, TOMBSTONE),
                ("new", 0, "b"),
            ),
        ),
        [
            ("changed", "UPDATE", "a", None),
            ("gone", "DELETE", "a", None),
            ("new", "INSERT", None, "b"),
        ],
        "user_id operation before_username after_username",
    ),
    "sound_alike_names": Case(
        _profile_changes(
            ("u", 0, "Róbert Ashcraft"),
            ("v", 0, "rupert-ashcroft"),
            ("w", 0, "Rubin Ashcraft"),
        ),
        [("u", "R163 A261", 2, 2), ("v", "R163 A261", 2, 2)],
        "user_id sound_key group_size spellings",
    ),
}
