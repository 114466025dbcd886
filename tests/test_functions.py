"""Check column expressions against Python reference implementations and hand-computed values."""

import itertools
import math
import random
import unicodedata
from datetime import timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, lit

from millrace.functions import geo, logs, predicates, scoring, text, times
from millrace.functions.payloads import is_valid_json, with_parsed_body
from millrace.operators.spelling import fuzzy_match_terms
from tests.support import assert_rows, make_df, sorted_rows, parse_utc


def _evaluate_column(spark, column, values, data_type="string"):
    """Evaluate the column expression for each value of ``x`` and return the results in input order."""
    df = make_df(spark, f"n int, x {data_type}", list(enumerate(values))).select(
        "n", column
    )
    return [result for _, result in sorted(sorted_rows(df))]


def _prefix_edit_distances(a: str, b: str) -> list[int]:
    prev_row, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a):
        next_row = [i + 1]
        for j, y in enumerate(b):
            transposition_cost = (
                prev_row[j - 1] + 1
                if i and j and (x, y) == (b[j - 1], a[i - 1])
                else math.inf
            )
            next_row.append(
                min(
                    row[j + 1] + 1,
                    next_row[j] + 1,
                    row[j] + (x != y),
                    transposition_cost,
                )
            )
        prev_row, row = row, next_row
    return row


def test_edit_distance_matches_reference_for_all_short_words(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in itertools.product("ab𐐨", repeat=size)
    ]
    pairs = list(itertools.product(words, words))
    distances = [_prefix_edit_distances(a, b) for a, b in pairs]
    bounded_distances = [
        [n if n <= 2 else None for n in (row[-1], min(row))] for row in distances
    ]
    expected = [(*pair, *edits) for pair, edits in zip(pairs, bounded_distances)]
    full_distance = text.edit_distance("a", "b")
    prefix_distance = text.edit_distance("a", "b", to_prefix=True)
    actual_df = make_df(spark, "a string, b string", pairs).withColumns(
        {"whole": full_distance, "start": prefix_distance}
    )
    assert_rows(actual_df, expected)


def test_deletion_key_join_finds_all_fuzzy_matches(spark):
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("ab", k=rng.randint(1, 11))) for _ in range(250)}
    )
    distances = ((a, b, _prefix_edit_distances(a, b)[-1]) for a in words for b in words)
    word_rows = [(word,) for word in words]
    matches_df = fuzzy_match_terms(
        make_df(spark, "typed string", word_rows),
        make_df(spark, "term string", word_rows),
        lit(2),
    )
    assert_rows(
        matches_df.select("typed", "term", "edits"),
        [row for row in distances if row[2] <= 2],
    )


def test_strip_accents_matches_unicode_normalisation(spark):
    def strip_combining_marks(word: str) -> str:
        decomposed = unicodedata.normalize("NFD", word)
        return unicodedata.normalize(
            "NFC", "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
        )

    letters = "".join(
        c for c in map(chr, [*range(0x500), *range(0x1E00, 0x2000)]) if c.isalpha()
    )
    words = [
        letters,
        "plain",
        "がぎ 한글 ø ß",
        unicodedata.normalize("NFD", "검색 엔진이 é"),
        "豈",
    ]
    assert _evaluate_column(spark, text.strip_accents("x"), words) == list(
        map(strip_combining_marks, words)
    )


@pytest.mark.parametrize(
    ("tokenizer", "expected"),
    [
        ("standard", ("Ask", "a", "b", "test", "2x", "https", "c", "test", "d")),
        ("letters", ("Ask", "a", "b", "test", "x", "https", "c", "test", "d")),
        ("whitespace", ("Ask", "a@b.test", "2x,", "https://c.test/d.")),
        ("url_email", ("Ask", "a@b.test", "2x", "https://c.test/d")),
        ("keyword", ("Ask a@b.test 2x, https://c.test/d.",)),
        ("[^,]+", ("Ask a@b.test 2x", " https://c.test/d.")),
    ],
)
def test_tokenizers(spark, tokenizer, expected):
    assert _evaluate_column(
        spark, text.tokens("x", tokenizer), ["Ask a@b.test 2x, https://c.test/d."]
    ) == [expected]


def test_phonetic_keys_match_american_soundex(spark):
    names = ["jon SMITH", "John Smyth", "Ashcraft Pfister", "Tymczak", "Éloïse", "123"]
    expected = ["J500 S530", "J500 S530", "A261 P236", "T522", "E420", ""]
    assert _evaluate_column(spark, text.sound_key("x"), names) == expected


def test_is_valid_json_requires_exactly_one_complete_value(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        '{"a":NaN}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":',
    ]
    valid = ["{}", " [1] ", "null", '"x"', '{"a":1,"a":2}']
    assert _evaluate_column(spark, is_valid_json("x"), malformed + valid) == [
        False
    ] * len(malformed) + [True] * len(valid)


def test_unparseable_fields_become_null_without_affecting_other_fields(spark):
    payloads = [
        ('{"n":"3","x":"1e2","on":true,"list":[{"n":2.0},5]}',),
        ('{"n":1.5,"x":"NaN","on":1,"list":{}}',),
        ('{"n":99999999999,"x":true,"N":1}',),
        ("[]",),
    ]
    schema = "n int, x double, on boolean, list array<struct<n int>>"
    parsed_df = with_parsed_body(
        make_df(spark, "payload string", payloads), "payload", schema
    )
    null_fields = (None, None, None, None)
    parsed_fields = (3, 100.0, True, [(2,), (None,)])
    expected = [
        (True, *parsed_fields),
        (True, *null_fields),
        (True, *null_fields),
        (False, *null_fields),
    ]
    assert_rows(parsed_df.select("is_object", "body.*"), expected)


def test_parse_timestamp_uses_first_matching_format(spark):
    expected_by_input = {
        "2024-04-30T21:00:00,1234567+0900": parse_utc("2024-04-30T12:00:00.123456"),
        "2024-04-30T12:00Z": parse_utc("2024-04-30T12:00"),
        "1714478400000": parse_utc("2024-04-30T12:00"),
        "30.04.2024": parse_utc("2024-04-30T00:00"),
        "2024-04-30T24:00:00": None,
        "2024-04-30": None,
    }
    column = times.parse_timestamp("x", ["iso", "epoch_millis", "dd.MM.yyyy"])
    assert _evaluate_column(spark, column, expected_by_input) == list(
        expected_by_input.values()
    )


def test_window_start_rounds_down_for_pre_epoch_timestamps(spark):
    starts = _evaluate_column(
        spark,
        times.window_start("x", 60),
        [parse_utc("1969-12-31T23:59:30")],
        "timestamp",
    )
    assert starts == [parse_utc("1969-12-31T23:59:00")]


def test_redacts_secrets(spark):
    # These are dummy credentials.
    redacted = _evaluate_column(
        spark, logs.redact("x"), ["PASSWORD=a&b apikey=c token= d"]
    )
    assert redacted == [f"PASSWORD={logs.REDACTED} apikey={logs.REDACTED} token= d"]


def test_wildcards_treat_only_star_and_question_mark_specially(spark):
    column = predicates.wildcard("x", "1?%_*")
    assert _evaluate_column(spark, column, ["10%_off", "10%-off", "100_", None]) == [
        True,
        False,
        False,
        None,
    ]


def test_null_fails_predicate_and_passes_its_negation(spark):
    range_predicate = predicates.in_range("x", gt=0, lte=5)
    assert _evaluate_column(
        spark, predicates.bool_query(must_not=[range_predicate]), [None, 0, 5], "int"
    ) == [True, True, False]


def test_day_range_expands_to_full_days_in_given_timezone(spark):
    timestamp = parse_utc("2024-04-30T16:00")
    tz = timezone(timedelta(hours=9))
    boundaries = [
        parse_utc(t)
        for t in (
            "2024-04-30T14:59",
            "2024-04-30T15:00",
            "2024-05-01T14:59",
            "2024-05-01T15:00",
        )
    ]
    column = predicates.in_day_range("x", timestamp, timestamp, tz)
    assert _evaluate_column(spark, column, boundaries, "timestamp") == [
        False,
        True,
        True,
        False,
    ]


def test_boosts_combine_and_are_capped(spark):
    boosts = [
        scoring.gauss_decay("x", origin=10, scale=6),
        scoring.field_value_factor("x", 4, "sqrt", missing=1),
    ]
    combined_boosts = [
        scoring.combine_boosts(boosts, mode, cap=6)
        for mode in ("sum", "multiply", "max", "min")
    ]
    results = _evaluate_column(
        spark, array(*combined_boosts), [4.0, 16.0, None], "double"
    )
    assert results == [(4.5, 2.0, 4.0, 0.5), (6.0, 4.0, 6.0, 0.5), (3.0, 2.0, 2.0, 1.0)]


@pytest.mark.parametrize("precision", [1, 6, 11, 12])
def test_geohash_round_trips_through_cell_centre(spark, precision):
    cells = [
        cell[:precision]
        for cell in ("u4pruydqqvj8", "000000000000", "zzzzzzzzzzzz", "7zzzzzzzzzzz")
    ]
    assert (
        _evaluate_column(
            spark, geo.geohash(geo.decode_geohash(col("x")), precision), cells
        )
        == cells
    )


def test_geohash_tile_and_distance_match_known_values(spark):
    point = (lit(57.64911), lit(10.40744))
    quarter_circumference = geo.haversine_distance_m((0.0, 170.0), (0.0, -100.0))
    actual_df = spark.range(1).select(
        geo.geohash(point, 11), geo.map_tile(point, 1), quarter_circumference
    )
    assert_rows(actual_df, [("u4pruydqqvj", "1/1/0", geo.EARTH_RADIUS_M * math.pi / 2)])
