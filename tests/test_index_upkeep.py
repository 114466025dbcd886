"""Tests for incremental search index updates from a stream. All products are synthetic."""

import pytest
from pyspark.errors import PySparkException

from millrace.operators.index import open_index
from millrace.plans.search.ranking import fuzzy_search, search_index_build
from millrace.plans.search.upkeep import search_index_upkeep
from millrace.sources.table import Table
from tests.odd_rows import records
from tests.support import (
    assert_rows,
    write_input,
    write_inputs,
    sorted_rows,
    stopping_at,
)

PRODUCTS = [
    {"product_id": "a", "name": "Red lamp"},
    {"product_id": "b", "name": "red red sofa"},
    {"product_id": "c"},
]


def _read_index_state(spark, path) -> list:
    index = open_index(spark, str(path))
    return [
        sorted_rows(df)
        for df in (index.postings.drop("bucket"), index.terms, index.fields)
    ]


def test_index_updates_are_atomic_and_reindex_only_changed_products(spark, tmp_path):
    searches = [{"search_id": 1, "kind": "search", "query_text": "red"}]
    input_dir = write_inputs(
        tmp_path / "data", products=PRODUCTS, saved_searches=searches
    )
    index_dir = tmp_path / "index"
    search_index_build(
        spark, input_dir, index_dir, fields=["name", "description"], buckets=3
    )

    def update_index():
        return search_index_upkeep(
            spark, input_dir, index_dir, fields=["name", "description"]
        )

    updates = {"a": {"price": 5}, "n": {"name": "red 7"}}
    update_ops = [
        (product_id, {"action": "update", "doc": doc}, 10)
        for product_id, doc in updates.items()
    ]
    write_input(
        input_dir,
        "topic_records",
        records("product-ops", *update_ops, ("b", {"action": "delete"}, 10)),
    )
    assert_rows(
        update_index(),
        [
            ("name", "red", "a", [0], 2, 1, 1, 2.0),
            ("name", "lamp", "a", [1], 2, 1, 1, 2.0),
        ],
    )
    assert Table(spark, f"{index_dir}/postings").written(0).isEmpty()

    # The create arrives late but precedes the update in event time, so the product gets its name from the update.
    create_op = "n", {"action": "create", "doc": {"name": 1}}, 5
    write_input(
        input_dir, "topic_records", records("product-ops", create_op, first_offset=9)
    )
    state_before = _read_index_state(spark, index_dir)
    with stopping_at("fields"), pytest.raises(PySparkException, match="stopped"):
        update_index()
    assert _read_index_state(spark, index_dir) == state_before
    assert_rows(
        update_index().where("term = 'red'").select("product_id", "df", "n_docs"),
        [("a", 2, 2), ("n", 2, 2)],
    )
    assert {
        row.product_id
        for row in Table(spark, f"{index_dir}/postings").written(1).collect()
    } == {"n"}
    assert {
        row.product_id
        for row in fuzzy_search(spark, input_dir, str(index_dir)).collect()
    } == {"a", "n"}

    with pytest.raises(ValueError, match="would go stale"):
        search_index_upkeep(spark, input_dir, index_dir, fields=["brand"])
