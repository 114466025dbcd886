"""Tests for the correctness and read cost of key lookups."""

import pytest
from pyspark.sql.functions import col, md5

from millrace.operators.lookups import lookup_by_keys
from millrace.plans.sales.lookups import store_lookup_tables, stored_lookups
from millrace.sources import keyed_files
from millrace.sources import table as table_module
from millrace.sources.keyed_files import PAGE_ROWS
from millrace.sources.table import Table
from millrace.streaming.job import Job
from tests.odd_rows import NOON, events, orders
from tests.support import assert_rows, make_df, write_input, write_inputs, count_io_rows

SIZES = (200_000, 1_000_000)


def _make_hashed_key_df(spark, *range_args: int):
    return spark.range(*range_args).select(
        md5(col("id").cast("string")).alias("key"), col("id").alias("value")
    )


@pytest.fixture(scope="module")
def large_tables(spark, tmp_path_factory):
    tables = [
        Table(spark, tmp_path_factory.mktemp("keys"), ["key"], buckets=4) for _ in SIZES
    ]
    for table, size in zip(tables, SIZES):
        table.overwrite(_make_hashed_key_df(spark, size))
        table.replace(
            _make_hashed_key_df(spark, 0, 4000, 2).withColumn("value", -col("value"))
        )
    return tables


def _count_lookup_rows_read(spark, table: Table, keys_df, expected: list) -> int:
    keys_df = spark.createDataFrame(keys_df.toArrow())
    return count_io_rows(
        spark, lambda: assert_rows(table.lookup(keys_df).select("value"), expected)
    )[0]


def test_lookup_reads_one_page_per_key_regardless_of_table_size(spark, large_tables):
    expected = [(-i if i < 4000 else i,) for i in range(0, 200_000, 1000)]
    read_small, read_large = (
        _count_lookup_rows_read(
            spark, table, _make_hashed_key_df(spark, 0, 200_000, 1000), expected
        )
        for table in large_tables
    )
    assert read_large < 1.25 * read_small and read_large <= 200 * PAGE_ROWS + 2 * 2000


@pytest.mark.parametrize("count", [200, 5000])
def test_bloom_filters_skip_all_rows_for_missing_keys(spark, large_tables, count):
    assert (
        _count_lookup_rows_read(
            spark, large_tables[-1], _make_hashed_key_df(spark, -count, 0), []
        )
        == 0
    )


@pytest.mark.parametrize("listed_keys", [1000, 2], ids=["by value", "by range"])
def test_bucketing_does_not_change_results(spark, tmp_path, monkeypatch, listed_keys):
    monkeypatch.setattr(keyed_files, "MAX_LISTED_KEYS", listed_keys)
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    special_chars_key = "it's \\ `{한}` ${x}"
    schema = "key string, ts timestamp, value int"
    rows = [
        ("a", NOON, 1),
        ("a", None, 2),
        (None, NOON, 3),
        ("", NOON, 4),
        (special_chars_key, NOON, 5),
        ("A", NOON, 6),
    ]
    Table(spark, tmp_path, ["key", "ts"], buckets=20).append(
        make_df(spark, schema, rows)
    )
    table = Table(spark, tmp_path, ["key", "ts"])
    table.replace(
        make_df(spark, schema, [(None, NOON, 7)]),
        make_df(spark, schema, [(None, NOON), ("a", NOON)]),
        batch=0,
    )
    assert_rows(
        table.lookup(make_df(spark, schema, rows[:5])).select("value"),
        [(2,), (7,), (4,), (5,)],
    )
    table.append(make_df(spark, schema, [("a", NOON, 8)]))
    assert_rows(
        table.lookup(make_df(spark, schema, [("a",)]), ["key"]),
        [("a", None, 2), ("a", NOON, 8)],
    )
    assert_rows(table.read(before=0), rows)
    with pytest.raises(ValueError, match="with its key"):
        Table(spark, tmp_path).append(make_df(spark, schema, rows))


def test_lookup_accepts_single_key_or_list_of_keys(spark, tmp_path):
    table = Table(spark, tmp_path, ["key"])
    table.append(make_df(spark, "key string, value int", [("a", 1), ("b", None)]))
    assert_rows(lookup_by_keys(table, "a"), [("a", True, 1)])
    assert_rows(
        lookup_by_keys(table, ["b", "b", "a ", None]),
        [("b", True, None), ("a ", False, None)],
    )


def test_lookups_are_served_from_store_without_modifying_it(spark, tmp_path):
    product_rows = [{"product_id": "p", "stock": 3}, {"product_id": "q"}]
    order_rows = orders(("u", "p", 2.5, 0), ("v", "p", None, 0))
    source_dir = write_inputs(
        tmp_path / "sources", order_stream=order_rows, products=product_rows
    )
    store = store_lookup_tables(Job(spark, source_dir, tmp_path / "store"))
    lookup_keys = [("u", "p"), ("v", "q"), ("U", None), (None, "p"), ("u", "r")]
    input_dir = write_input(
        tmp_path / "data",
        "user_events",
        events(*((u, "add_to_cart", 0, {"product_id": p}) for u, p in lookup_keys)),
    )
    paths_before = sorted((tmp_path / "store").rglob("*"))
    expected_users = [
        ("u", True, 2.5, None),
        ("v", True, 0.0, None),
        ("U", False, None, None),
    ]
    expected_products = [
        ("p", True, None, 3),
        ("q", True, None, None),
        ("r", False, None, None),
    ]
    expected = [("user_totals", *row) for row in expected_users] + [
        ("product_stock", *row) for row in expected_products
    ]
    assert_rows(stored_lookups(spark, input_dir, store=store), expected)
    assert sorted((tmp_path / "store").rglob("*")) == paths_before
