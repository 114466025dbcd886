"""Test cases for the product catalog and places: writes, statistics and geospatial queries."""

import math
from decimal import Decimal

from tests.odd_rows import NOON, after, records
from tests.small_cases import Case
from tests.support import parse_utc


def products(*rows: dict) -> dict[str, list]:
    """Build a ``products`` table with sequential ids a, b, c and so on."""
    return {
        "products": [
            {"product_id": chr(ord("a") + i)} | row for i, row in enumerate(rows)
        ]
    }


def _places(*points: str | None) -> list[dict]:
    return [
        {"place_id": place_id, "geo_point": point}
        for place_id, point in enumerate(points)
    ]


def _reviews(*ratings: float | None) -> list[dict]:
    return [{"rating": rating} for rating in ratings]


def _cdc_event(key: str, operation: str, seconds: float, **after_image) -> tuple:
    return (
        key,
        {"table": "products", "operation": operation, "after": after_image},
        seconds,
    )


INCOMING_DOCS = {
    None: {},
    "a": 1,
    "b": {"colour": "red", "category": 1},
    "c": {"category": 1},
    "d": {"created_at": "2024-02-30"},
    "e": {
        "category": "Lamps",
        "price": "100001",
        "created_at": "2024-04-30 12:00:00",
        "temp_field": 1,
    },
    "f": {},
}
INCREMENTS = [("a", 5), ("a", "many"), ("new", 7), ("new", 2)]
LAPTOP = {
    "name": "Swift Lap-top XY12",
    "category": "LAPTOPS",
    "tags": ["sale", "sale"],
    "required_matches": 2,
    "price": Decimal(50_000),
    "discount_percentage": 0.0,
    "attributes": [("colour", "blue"), ("trim", "red")],
    "created_at": parse_utc("2024-05-02"),
}
AREAS = [
    {"kind": "circle", "center": (0.0, 0.0), "radius_m": 1000.0},
    {"kind": "polygon", "ring": [(0.0, 0.0), (0.0, 2.0), (2.0, 0.0)]},
    None,
]
KM_PER_DEGREE = 6371.0088 * math.pi / 180

CASES = {
    "product_ingest": Case(
        {
            "topic_records": records(
                "product-ops",
                *((k, {"action": "index", "doc": d}) for k, d in INCOMING_DOCS.items()),
            )
        },
        [
            (None, "no_id", None, None, None),
            ("a", "no_doc", None, None, None),
            ("b", "unknown_field", None, None, None),
            ("c", "bad_category", None, None, None),
            ("d", "bad_date", None, None, None),
            ("e", None, "lamps", "standard", NOON),
            ("f", None, "UNKNOWN", "budget", None),
        ],
        "product_id error category price_category created_at",
    ),
    "view_counter_upsert": Case(
        products({"view_count": 10}, {})
        | {
            "topic_records": records(
                "product-ops",
                *((k, {"action": "increment", "count": n}) for k, n in INCREMENTS),
            )
        },
        [("a", 15, 2, False), ("b", 0, 0, False), ("new", 3, 2, True)],
    ),
    "change_sync": Case(
        {
            "topic_records": records(
                "db-changes",
                _cdc_event("kept", "UPDATE", 5, price="2.5", stock=1),
                _cdc_event("kept", "INSERT", 0, price=9, stock=9),
                _cdc_event("kept", "delete", 9),
                _cdc_event("gone", "DELETE", 5),
                _cdc_event("gone", "INSERT", 1),
            )
        },
        [("products", "kept", 2.5, 1, after(5))],
    ),
    "catalog_segments": Case(
        products(
            LAPTOP,
            {"tags": [None], "attributes": [("colour", "red")], "created_at": NOON},
        ),
        [
            *(
                ("a", name)
                for name in "laptops promoted mid_price discounted featured".split()
            ),
            *(("a", name) for name in "wildcard prefix model_code".split()),
            *(("b", name) for name in "untagged red new_this_week".split()),
        ],
    ),
    "price_statistics": Case(
        products(
            *(
                {"category": "c", "brand": "b", "price": Decimal(n)}
                for n in (100_000, 300_000)
            ),
            LAPTOP,
        ),
        [
            (
                "c",
                "b",
                1,
                2,
                1e5,
                3e5,
                2e5,
                4e5,
                1e11,
                1e5,
                -1e5,
                5e5,
                1e5,
                1e5,
                3e5,
                3e5,
                3e5,
                50.0,
                100.0,
                100.0,
            )
        ],
    ),
    "price_histogram": Case(
        products({"price": Decimal(-1)}, {"price": Decimal(100_000)}, {}),
        [(-100_000, 1), (0, 0), (100_000, 1)],
    ),
    "product_matrix_stats": Case(
        products(
            *(
                {"price": Decimal(n), "rating": 4.0 - n, "view_count": 5}
                for n in (1, 2, 3)
            ),
            LAPTOP,
        ),
        [
            ("price", "price", 3, 2.0, 1.0, 0.0, -1.5, 1.0, 1.0),
            ("price", "rating", 3, 2.0, 1.0, 0.0, -1.5, -1.0, -1.0),
            ("price", "view_count", 3, 2.0, 1.0, 0.0, -1.5, 0.0, None),
        ],
        where="field_a = 'price'",
    ),
    "category_rollup": Case(
        products(
            {
                "category_path": "/x//y",
                "price": Decimal(10),
                "reviews": _reviews(5.0, 5.0, None),
            },
            {
                "category_path": "x",
                "price": Decimal(20),
                "reviews": _reviews(2.0),
                "sales_count": 0,
            },
            {"category_path": "/"},
        ),
        [
            (0, "N/A", 1, None, 0, None, [], ["c"]),
            (1, "x", 2, 15.0, 3, 4.0, [(2.0, 1), (5.0, 2)], ["b", "a"]),
            (2, "x/y", 1, 10.0, 2, 5.0, [(5.0, 2)], ["a"]),
        ],
    ),
    "parents_with_variants": Case(
        products(
            {"rating": 4.0},
            {"parent_id": "a", "is_available": True, "rating": 3.9},
            {"parent_id": "b"},
            {"parent_id": "d", "is_available": True, "rating": 5.0},
        ),
        [("has_child", "a"), ("has_parent", "b")],
        "relation product_id",
    ),
    "place_points": Case(
        {
            "places": _places(
                '{"lat": 1, "lon": 2}', "[2, 1]", '" 1 , 2 "', '"s"', "[0, 91]", None
            )
        },
        [
            (0, "object", 1.0, 2.0),
            (1, "array", 1.0, 2.0),
            (2, "text", 1.0, 2.0),
            (3, "geohash", 22.5, 22.5),
            (4, "invalid", None, None),
            (5, "missing", None, None),
        ],
    ),
    "places_nearby": Case(
        {"places": _places("[126.978, 38.5665]", "[126.978, 37.5665]", "nowhere")},
        [
            (1, 0.0, 1, "0-10", 1, True, True, False, True),
            (0, KM_PER_DEGREE, 2, "50+", 1, False, False, False, False),
        ],
    ),
    "service_area_coverage": Case(
        {
            "places": [
                row | {"service_area": area}
                for row, area in zip(_places("[0, 0]", "[1, 1]", "[2, 2]"), AREAS)
            ]
        },
        [(0, 1, 1, 0), (1, 0, 1, 1), (2, 0, 0, None)],
    ),
    "geo_grids": Case(
        {"places": _places("[0, 0]", "[1, 1]")},
        [
            ("geohash", "s00", 2, 0.5),
            ("tile", "8/128/128", 1, 0.0),
            ("tile", "8/128/127", 1, 1.0),
        ],
        "grid cell place_count center_lat",
    ),
}
