"""Tests for line deduplication and its edit-distance check, using standard Levenshtein distance as the reference."""

import random
import re

import pytest
from pyspark.sql.functions import col, levenshtein, lit

from millrace.llm import queries, sql, staging
from millrace.llm.edit_distance import (
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
)
from millrace.llm.lines import dedup_lines
from tests.llm.corpus import documents, random_text
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    make_df,
    write_input,
    physical_plan,
)


def corrupt_text(rng: random.Random, text: str, edits: int) -> str:
    """Return a copy of a synthetic text with up to ``edits`` random single-character edits."""
    for _ in range(edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_bit_parallel_check_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("aab😀", k=rng.choice([0, 1, 3, 8, 20, 150])))
        for _ in range(3000)
    ]
    corrupted = [
        corrupt_text(rng, text, rng.randint(0, 2 * edits + 2)) for text in texts
    ]
    pairs = make_df(spark, "a string, b string", zip(texts, corrupted))
    a, b = col("a"), col("b")
    passes_filter = passes_parity_filter(bigram_parity(a), bigram_parity(b), edits)
    outcomes = pairs.select(
        levenshtein(a, b) <= edits, within_edit_distance(a, b, edits), passes_filter
    ).collect()
    assert {(expected, actual) for expected, actual, _ in outcomes} == {
        (True, True),
        (False, False),
    }
    assert all(passed for expected, _, passed in outcomes if expected)


@pytest.mark.parametrize("block_rows", [1000, 4])
def test_large_buckets_match_all_pairs_comparison(spark, tmp_path, block_rows):
    rng = random.Random(11)
    base_lines = [
        random_text(rng, 40)[:length]
        for length in (5, 11, 12, 13, 18, 23, 24, 25, 35, 36, 47, 49, 120)
    ]
    lines = [
        corrupt_text(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(600)
    ] + ["", " "] * 10
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]
    result = dedup_lines(documents(spark, rows), block_rows=block_rows).select(
        "doc_id", "n_lines", "n_removed", "text"
    )
    assert_matches_sql(
        result, sql.LINE_DEDUP_SQL, write_input(tmp_path, "documents", rows)
    )


def test_edge_cases_return_expected_results(spark):
    long_text = random_text(random.Random(12), 20_000)
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        *[(3, "one\n\none\n\ntwo", "one\n\n\ntwo", 5, 1)] * 2,
        (4, long_text, long_text, 1, 0),
        (5, f"x{long_text}y\ntoo", "too", 2, 1),
        (None, "too\nthree", "three", 2, 1),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumn(
        "N_Lines", lit("extra")
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns[:-1], "n_lines", "n_removed"]
    assert_rows(
        result.select("doc_id", "text", "n_lines", "n_removed"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, monkeypatch):
    plans, original_write = [], staging._write
    monkeypatch.setattr(
        staging,
        "_write",
        lambda df, path: plans.append(physical_plan(df)) or original_write(df, path),
    )
    result = queries.line_dedup(spark, data_dir("sf0.001"))
    assert_matches_sql(result, sql.LINE_DEDUP_SQL, data_dir("sf0.001"))
    assert plans and not re.search(
        "Python|Arrow|Pandas", "".join([*plans, physical_plan(result)])
    )
