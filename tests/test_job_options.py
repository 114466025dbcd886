"""Tests for job options and the side outputs that jobs write in addition to their result."""

import json
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from millrace.__main__ import find_jobs
from millrace.plans import DEFAULT_NOW
from millrace.plans.catalog.writes import product_reindex
from millrace.plans.logs.ingest import (
    app_log_ingest,
    container_log_ingest,
    json_event_intake,
)
from millrace.plans.logs.upkeep import daily_log_summary, log_export, log_lifecycle
from millrace.plans.notifications.inbox import notification_store
from millrace.plans.orders.enrichment import regional_order_view
from millrace.plans.orders.intake import order_validate_enrich
from millrace.plans.search import sql as search_sql
from millrace.plans.search.logs import log_search
from millrace.plans.search.ranking import bm25_search, fuzzy_search, search_index_build
from millrace.plans.search.storefront import product_search
from millrace.plans.search.typing_aids import phrase_search
from millrace.plans.topics.delivery import ORDER_FIELDS, dead_letters, topic_publish
from millrace.sources.catalog import SCHEMAS
from millrace.sources.table import Table
from tests.odd_rows import after, lines, orders, records
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    make_df,
    write_input,
    sorted_rows,
    stored,
)


def _logs(*ages_in_days: int, first_id: int = 0) -> list[dict]:
    return [
        {
            "log_id": log_id,
            "ts": DEFAULT_NOW - timedelta(days=age),
            "level": "INFO",
            "message": "Disk full",
        }
        for log_id, age in enumerate(ages_in_days, first_id)
    ]


def test_daily_summary_rerun_overwrites_only_requested_day(spark, tmp_path):
    input_dir = write_input(tmp_path / "data", "service_logs", _logs(1, 2))
    output_dir = tmp_path / "output"
    daily_log_summary(spark, input_dir, output_dir)
    write_input(input_dir, "service_logs", _logs(1, 2, first_id=2))
    summary_df = daily_log_summary(
        spark, input_dir, output_dir, days=[date(2024, 4, 30)]
    ).where("grain = 'day'")
    assert_rows(
        summary_df.select("day", "log_count"),
        [(date(2024, 4, 30), 2), (date(2024, 4, 29), 1)],
    )


def test_log_lifecycle_rewrites_only_partitions_that_change_tier(spark, tmp_path):
    input_dir = write_input(tmp_path / "data", "service_logs", _logs(0, 6, 6, 89, 90))
    output_dir = tmp_path / "output"
    store = Table(spark, output_dir / "store", ["day"], ["tier", "day"])
    for _ in range(2):
        log_lifecycle(spark, input_dir, output_dir)
    assert store.obsolete_paths() == []
    log_lifecycle(spark, input_dir, output_dir, now=DEFAULT_NOW + timedelta(days=1))
    assert_rows(
        store.read().select("log_id", "tier"), [(0, "hot"), (1, "warm"), (2, "warm")]
    )
    assert sorted(Path(path).name for path in store.obsolete_paths()) == [
        "day=2024-02-02",
        "day=2024-04-25",
    ]


def test_log_store_retains_rows_removed_from_source(spark, tmp_path):
    for name, logs in {
        "first": _logs(1, 1),
        "trimmed": _logs(1, 1, first_id=1),
    }.items():
        log_lifecycle(
            spark, write_input(tmp_path / name, "service_logs", logs), tmp_path
        )
    assert_rows(stored(spark, tmp_path, "store").select("log_id"), [(0,), (1,), (2,)])


def test_log_export_is_sorted_limits_file_size_and_resumes_from_cursor(spark, tmp_path):
    input_dir = write_input(
        tmp_path / "data", "service_logs", _logs(*[log_id % 3 for log_id in range(25)])
    )
    *_, cursor_ts, cursor_id = min(
        sorted_rows(log_export(spark, input_dir, page_size=10))
    )
    log_export(spark, input_dir, tmp_path, cursor=(cursor_ts, cursor_id), file_rows=4)
    ids_per_file = [
        pq.read_table(path)["log_id"].to_pylist()
        for path in sorted(tmp_path.glob("export/*.parquet"))
    ]
    assert max(map(len, ids_per_file)) <= 4
    assert (
        sum(ids_per_file, [])
        == sorted(range(25), key=lambda log_id: (log_id % 3, -log_id))[10:]
    )


def test_container_log_ingest_redacts_secrets(spark, tmp_path):
    # Fake secrets in one valid line and one malformed line.
    raw_lines = (
        "2024-04-30T10:00:00Z stdout F token=hidden",
        "no time password=hidden",
    )
    input_dir = write_input(
        tmp_path / "data",
        "log_lines",
        lines("container", "/pod_staging_web-1.log", *raw_lines),
    )
    container_log_ingest(
        spark, input_dir, tmp_path / "output", origin={"cluster": "test"}
    )
    rows = stored(spark, tmp_path / "output", "records").collect()
    assert (
        len(rows) == 2
        and "hidden" not in str(rows)
        and {row.cluster for row in rows} == {"test"}
    )
    assert list(
        tmp_path.glob(
            "output/records/rows/*/destination=staging-logs/day=2024-04-30/*.parquet"
        )
    )


def test_json_intake_drops_transport_fields_and_quarantines_malformed_text(
    spark, tmp_path
):
    raw_lines = ('{"host":"h","port":1,"@version":"1","extra":[1]}', '{"cut":')
    input_dir = write_input(
        tmp_path / "data", "log_lines", lines("json", "/events.log", *raw_lines)
    )
    json_event_intake(spark, input_dir, tmp_path / "output")
    events_df = stored(spark, tmp_path / "output", "events").select(
        "outcome", "origin", "fields", "raw"
    )
    expected = [
        ("stored", "/events.log", '{"extra":[1]}', None),
        ("failed", "/events.log", None, raw_lines[1]),
    ]
    assert_rows(events_df, expected)


def test_order_validation_accepts_custom_rules_and_enrichment(spark, tmp_path):
    def add_label(valid_df):
        output_schema = valid_df.withColumn("label", lit("")).schema
        return valid_df.mapInPandas(
            lambda batches: (pdf.assign(label=pdf.order_id * 2) for pdf in batches),
            output_schema,
        )

    created_events = [
        ("k", {"eventType": "ORDER_CREATED", "orderId": "o", "totalAmount": amount})
        for amount in (1, 9)
    ]
    input_dir = write_input(
        tmp_path / "data", "topic_records", records("order-events", *created_events)
    )
    rules = {"too_small": col("amount") > 5}
    result_df = order_validate_enrich(
        spark, input_dir, tmp_path, rules=rules, enrich=add_label
    )
    assert_rows(
        result_df.select("amount", "error", "label"),
        [(1.0, "too_small", None), (9.0, None, "oo")],
    )
    assert_rows(stored(spark, tmp_path, "counts"), [(2, 1)])


def test_only_invalid_messages_are_dead_lettered_with_their_error(spark, tmp_path):
    input_dir = write_input(
        tmp_path / "data", "topic_records", records("t", ("good", "{}"), ("bad", "{"))
    )
    dead_letters(spark, input_dir, tmp_path)
    messages_df = stored(spark, tmp_path, "messages").select(
        "record_key", "destination", "error"
    )
    assert_rows(
        messages_df, [("good", "passed", None), ("bad", "dead-letters", "bad_json")]
    )


def test_notifications_persist_after_source_events_are_removed(spark, tmp_path):
    create_events = [
        ("new", {"op": "create", "title": "t"}, 0),
        ("old", {"op": "create"}, -40 * 86_400),
    ]
    first_input_dir = write_input(
        tmp_path / "first",
        "topic_records",
        records("notification-events", *create_events),
    )
    read_events = records("notification-events", ("new", {"op": "read"}, 5))
    second_input_dir = write_input(tmp_path / "later", "topic_records", read_events)
    notification_store(spark, first_input_dir, tmp_path)
    assert_rows(
        notification_store(spark, second_input_dir, tmp_path).select(
            "title", "read_at"
        ),
        [("t", after(5))],
    )
    assert_rows(stored(spark, tmp_path, "cleanups").select("deleted"), [(1,), (0,)])


def test_role_views_do_not_store_denied_fields(spark, tmp_path):
    regional_order_view(spark, data_dir("sf0.001"), tmp_path)
    assert stored(spark, tmp_path, "analyst").columns == [
        "record_id",
        "user_id",
        "region",
        "amount",
    ]


def test_reindexing_binds_parameters_as_values(spark, tmp_path):
    input_dir = write_input(
        tmp_path,
        "products",
        [{"product_id": "a", "name": "it's {x}"}, {"product_id": "b"}],
    )
    options = {
        "where": "name = :name",
        "rewrites": {"label": "'{' || :name"},
        "params": {"name": "it's {x}"},
    }
    assert_rows(
        product_reindex(spark, input_dir, fields=["product_id"], **options),
        [("a", "{it's {x}")],
    )


def test_published_records_round_trip_and_are_partitioned_by_key(
    slicing_spark, tmp_path
):
    extra_orders = orders((None, None, None, 0), ('quote " user', "p", 0.1, 0))
    extra_input_dir = write_input(tmp_path / "other", "order_stream", extra_orders)
    input_orders = (
        pq.read_table(f"{data_dir('sf0.001')}/order_stream.parquet").to_pylist()
        + extra_orders
    )
    published = sorted(
        topic_publish(
            slicing_spark, data_dir("sf0.001"), tmp_path, [extra_input_dir]
        ).collect()
    )

    next_offsets, partition_by_key = [0, 0, 0], {}
    sorted_orders = sorted(input_orders, key=lambda order: order["record_id"])
    for i, (record, order) in enumerate(zip(published, sorted_orders, strict=True)):
        expected_payload = {
            name: order[c]
            for name, c in ORDER_FIELDS.items()
            if order.get(c) is not None
        }
        assert (json.loads(record.payload), record.record_key) == (
            expected_payload,
            order["user_id"],
        )
        assert record.offset_no == next_offsets[record.partition_no]
        next_offsets[record.partition_no] += 1
        assert (
            partition_by_key.setdefault(record.record_key or i, record.partition_no)
            == record.partition_no
        )
        assert record.batch_no == i // 100
        assert record.batch_size == min(100, len(input_orders) - 100 * record.batch_no)
    manifest_df = stored(slicing_spark, tmp_path, "manifest").where("batch_no = 0")
    assert_rows(
        manifest_df,
        [(0, 100, sorted_orders[0]["record_id"], sorted_orders[99]["record_id"])],
    )


def test_publish_supports_round_robin_and_explicit_partitioning(spark, tmp_path):
    input_dir = write_input(
        tmp_path, "order_stream", orders(*[("same", "p", 1.0, 0)] * 4, first_id=10)
    )
    for partitioner, expected_partitions in (
        ("round_robin", [0, 1, 2, 0]),
        (lit(2), [2, 2, 2, 2]),
    ):
        published = sorted(
            topic_publish(spark, input_dir, placement=partitioner).collect()
        )
        assert [record.partition_no for record in published] == expected_partitions


def test_searches_reuse_a_stored_index(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    index_dir = str(tmp_path)
    search_index_build(spark, input_dir, index_dir, fields=["description"])
    assert_matches_sql(
        bm25_search(spark, input_dir, index=index_dir), search_sql.BM25_HITS, input_dir
    )
    assert_matches_sql(
        phrase_search(spark, input_dir, index_dir), search_sql.PHRASE_HITS, input_dir
    )
    with pytest.raises(ValueError, match="name"):
        fuzzy_search(spark, input_dir, index_dir)


def test_product_search_writes_facets_and_highlights(spark, tmp_path):
    products = [
        {"product_id": str(i), "name": "Red Laptop", "brand": "Acme"} for i in range(3)
    ]
    input_dir = write_input(tmp_path / "data", "products", products)
    misspelled_search = {"search_id": 1, "query_text": "lpatop", "page_no": 2}
    searches_df = make_df(spark, SCHEMAS["saved_searches"], [misspelled_search])
    hits_df = product_search(
        spark, input_dir, tmp_path, searches=searches_df, page_size=2
    )
    assert_rows(hits_df.select("rank_no", "product_id", "total_hits"), [(3, "2", 3)])
    brand_facets_df = stored(spark, tmp_path, "facets").where("facet = 'brand'")
    assert_rows(brand_facets_df.select("bucket", "doc_count"), [("Acme", 3)])
    assert_rows(
        stored(spark, tmp_path, "highlights").select("name"),
        [("Red <mark>Laptop</mark>",)],
    )


def test_log_search_filters_by_text_level_and_time(spark, tmp_path):
    input_dir = write_input(tmp_path, "service_logs", _logs(1, 30))
    assert_rows(
        log_search(spark, input_dir, "FULL disk", level="INFO").select("log_id"), [(0,)]
    )
    assert log_search(spark, input_dir, "disk", service="other").isEmpty()


def test_appended_log_file_is_reprocessed_only_from_last_open_record(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    raw_lines = [f"2024-04-30 10:00:00 INFO {i}" for i in range(5)]
    log_lines = lines(
        "application", "/app.log", *raw_lines[:4], "continued", raw_lines[4]
    )
    for batch in (log_lines[:4], log_lines[4:]):
        result_df = app_log_ingest(
            spark, write_input(input_dir, "log_lines", batch), output_dir
        )
    expected = [(1, "0"), (2, "1"), (3, "2"), (4, "3\ncontinued"), (5, "4")]
    assert_rows(result_df.select("record_no", "message"), expected)
    assert_rows(
        Table(spark, output_dir / "records").written(1).select("record_no", "message"),
        expected[3:],
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in find_jobs() if f"| `{name}` |" not in job_docs] == []
