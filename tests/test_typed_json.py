"""Test JSON leaf extraction and loading into typed tables. All documents are synthetic, including malformed ones."""

import json
import random

from millrace.functions.json_leaves import (
    leaves,
    with_json_leaves,
    with_native_json_leaves,
)
from millrace.operators.mappings import DynamicTemplate
from millrace.plans.logs.discovery import typed_event_load
from millrace.sources.catalog import read_table
from tests.odd_rows import after, lines
from tests.support import (
    assert_rows,
    data_dir,
    make_df,
    write_input,
    sorted_rows,
    stored,
    parse_utc,
)

SCALARS = """0 -0 7 -12 1.5 1.50 2.0 -0.25 0.0000001 1e3 1E-2 9223372036854775807 9223372036854775808
    123456789012345678.123456789012345678 true false null "" "x" "a\\"b\\\\" "\\u00e9\\n" "\\ud83d\\ude00" "\\ud800"
    "{[" "한" 01 NaN""".split()


def _generate_json_document(
    rng: random.Random, depth: int, is_object: bool = True
) -> str:
    values = [
        (
            _generate_json_document(rng, depth - 1, rng.random() < 0.5)
            if depth and rng.random() < 0.4
            else rng.choice(SCALARS)
        )
        for _ in range(rng.randint(0, 3))
    ]
    members = (
        f'"{rng.choice(["a", "b", "b", "z", "A", "", "a.b"])}" : {value}'
        for value in values
    )
    return f"{{{','.join(members)}}}" if is_object else f"[{', '.join(values)}]"


def _sort_leaves_by_path(json_leaves) -> list | None:
    return json_leaves and sorted(map(tuple, json_leaves), key=lambda leaf: leaf[0])


def test_native_parser_matches_python_parser_on_supported_documents(spark):
    rng = random.Random(1)
    documents = [_generate_json_document(rng, 6) for _ in range(4000)] + [
        "",
        "[1]",
        "{} x",
        '{"a":1}{}',
        '{"a":"\t"}',
        '{"a":1,}',
    ]
    df = make_df(spark, "line string", [(document,) for document in documents])
    rows = with_json_leaves(
        with_native_json_leaves(df, "line", "ordinary"), "line", "leaves"
    ).collect()
    assert [_sort_leaves_by_path(row.leaves) for row in rows] == [
        _sort_leaves_by_path(leaves(row.line)) for row in rows
    ]
    assert 500 < sum(bool(row.ordinary) for row in rows) < 2500


def test_most_log_events_avoid_python_fallback(spark):
    logs_df = read_table(spark, data_dir("sf0.01"), "log_lines").where(
        "log_type = 'json'"
    )
    assert (
        with_native_json_leaves(logs_df, "line", "leaves")
        .where("leaves IS NOT NULL")
        .count()
        > 0.85 * logs_df.count()
    )


def test_leaves_preserve_document_order_and_keep_last_duplicate_key():
    assert leaves(
        '{"a":{"b":0},"a.b":1.50,"a":[{"b":1e3},{"b":[true,null,"x"]}],"n":-9223372036854775809}'
    ) == [
        ("a.b", "float", "1.50", None),
        ("a.b", "long", "1e3", 1000),
        ("a.b", "boolean", "true", None),
        ("a.b", "string", "x", None),
        ("n", "long", "-9223372036854775809", None),
    ]


EVENTS = lines(
    "json",
    "b.log",
    '{"n":2.0,"x":0.5,"at":"2024-02-29","ok":true,"tags":["a",1.50,false],"user_id":"u","hit_count":3,"t_ko":1}',
    '{"n":1e3,"x":4,"at":"2024-03-01 01:00:00.1234567+0100","user_id":7,"hit_count":"many"}',
    '{"n":1.5,"x":"4","at":"2023-02-29","ok":"true","user_id":"kept"}',
    '{"n":',
    '{"empty":{},"none":null}',
)


def test_column_type_is_inferred_from_first_seen_value(spark, tmp_path):
    late_event = lines("json", "a.log", '{"n":"first by name, but read later"}')[0] | {
        "read_at": after(1)
    }
    values_df = typed_event_load(
        spark,
        write_input(tmp_path / "data", "log_lines", [late_event, *EVENTS, EVENTS[1]]),
        tmp_path,
    )
    actual = [
        (*row[:5], *[value for value in row[5:10] if value is not None], row[10])
        for row in sorted_rows(values_df)
    ]
    first_ts = parse_utc("2024-02-29T00:00")
    second_ts = parse_utc("2024-03-01T00:00:00.123456")
    expected_by_line = {
        1: [
            ("n", 1, "long", 2),
            ("x", 1, "float", 0.5),
            ("at", 1, "date", first_ts),
            ("ok", 1, "boolean", True),
        ]
        + [
            ("tags", 1, "text", "a"),
            ("tags", 2, "text", "1.50"),
            ("tags", 3, "text", "false"),
        ]
        + [
            ("user_id", 1, "keyword", "u"),
            ("hit_count", 1, "keyword", "3"),
            ("t_ko", 1, "korean_text", "1"),
        ],
        2: [
            ("n", 1, "long", 1000),
            ("x", 1, "float", 4.0),
            ("at", 1, "date", second_ts),
        ]
        + [("user_id", 1, "keyword", "7"), ("hit_count", 1, "keyword", "many")],
        3: [
            ("n", 1, "long"),
            ("x", 1, "float"),
            ("at", 1, "date"),
            ("ok", 1, "boolean"),
        ]
        + [("user_id", 1, "keyword", "kept")],
    }
    expected = [
        ("b.log", line_no, *value, line_no == 3)
        for line_no, values in expected_by_line.items()
        for value in values
    ]
    assert_rows(actual, [*expected, ("a.log", 1, "n", 1, "long", True)])

    mapping_df = stored(spark, tmp_path, "mapping").where("path IN ('n', 'hit_count')")
    types_df = mapping_df.select("path", "detected_type", "mapped_type")
    assert_rows(types_df, [("n", "long", "long"), ("hit_count", "long", "keyword")])
    assert_rows(
        stored(spark, tmp_path, "quarantine").select("line", "reason", "misfit_paths"),
        [
            (late_event["line"], "misfit", ["n"]),
            (EVENTS[2]["line"], "misfit", ["at", "n", "ok", "x"]),
            ('{"n":', "not_an_object", None),
        ],
    )
    typed_df = stored(spark, tmp_path, "events").select("line_no", "fields.*")[
        "line_no", "n", "x", "at", "ok", "tags"
    ]
    assert [dtype for _, dtype in typed_df.dtypes[1:]] == [
        "bigint",
        "double",
        "timestamp",
        "boolean",
        "array<string>",
    ]
    expected_events = [
        (1, 2, 0.5, first_ts, True, ["a", "1.50", "false"]),
        (2, 1000, 4.0, second_ts, None, None),
        (5, *[None] * 5),
    ]
    assert_rows(typed_df, expected_events)


def test_paths_without_a_column_keep_their_typed_values(spark, tmp_path):
    documents = [
        {"a.`b": 1, "N": 2, "n": 3},
        {"a.`b": 4, "N": 5, "n": 6, "": 7, "rare": 8},
    ]
    input_dir = write_input(
        tmp_path / "data", "log_lines", lines("json", "f", *map(json.dumps, documents))
    )
    typed_event_load(
        spark,
        input_dir,
        tmp_path,
        templates=[DynamicTemplate("r*", "long", "float")],
        max_columns=3,
    )
    last_event = stored(spark, tmp_path, "events").where("line_no = 2").first()
    assert last_event.fields.asDict() == {"N": 5, "a.`b": 4}
    other_fields = {
        path: (values[0].long_value, values[0].float_value)
        for path, values in last_event.other_fields.items()
    }
    assert other_fields == {"n": (6, None), "": (7, None), "rare": (None, 8.0)}


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert typed_event_load(spark, write_input(tmp_path, "log_lines", [])).isEmpty()
