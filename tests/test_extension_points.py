"""Tests for jobs that accept a custom rule, stages or metadata. All rows are synthetic."""

from collections.abc import Iterator

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit

from millrace.operators.custom import flat_map, make_udtf
from millrace.plans.logs.hosts import pod_metadata_enrich
from millrace.plans.logs.traces import error_hotspots
from millrace.plans.topics.traffic import stream_stage_counts
from millrace.streaming.stages import Stage
from tests.odd_rows import NOON, after, records
from tests.support import (
    assert_rows,
    make_df,
    write_input,
    count_io_rows,
    stopping_at,
    stored,
)


def _logs_with_traces(*traces: str) -> list[dict]:
    return [
        {"log_id": i, "ts": after(i), "error": {"stack_trace": trace}}
        for i, trace in enumerate(traces)
    ]


def test_writes_every_stack_frame_with_log_id_and_position(spark, tmp_path):
    non_frame_lines = "at no space(x)\nat (x)\nat g()\nat h(x)y\nCaused by: X"
    trace = (
        f" at a(b) \r\n\tat m.f(F.java: 1) \r\n{non_frame_lines}\n at m.f(F.java: 1)"
    )
    error_hotspots(
        spark,
        write_input(
            tmp_path / "data",
            "service_logs",
            _logs_with_traces(trace, "Bare", "E : x:y\nat k(z)"),
        ),
        tmp_path,
    )
    frames_df = stored(spark, tmp_path, "frames").select(
        "log_id", "position", "exception", "method", "location"
    )
    repeated_frame = "at a(b)", "m.f", "F.java: 1"
    assert_rows(
        frames_df,
        [(0, 1, *repeated_frame), (0, 2, *repeated_frame), (2, 1, "E ", "k", "z")],
    )


def test_custom_rule_can_yield_many_stack_frames(spark, tmp_path):
    def generate_frames(trace: str) -> Iterator[tuple]:
        return (("Overflow", f"f{depth % 2}", "loop.py") for depth in range(int(trace)))

    hotspots_df = error_hotspots(
        spark,
        write_input(tmp_path, "service_logs", _logs_with_traces("300000", "0", "1")),
        rule=generate_frames,
    )
    counts_df = hotspots_df.select("method", "frame_count", "log_count", "top_count")
    assert_rows(counts_df, [("f0", 150_001, 2, 2), ("f1", 150_000, 1, 0)])


def test_flat_map_emits_rows_lazily(spark):
    def fail_if_exhausted(_: int) -> Iterator[tuple]:
        yield from ((i,) for i in range(30_000_000))
        raise AssertionError("the rule was run to its end")

    assert flat_map(
        spark.range(0, 1, numPartitions=1), fail_if_exhausted, "at int", "id"
    ).take(2) == [(0, 0), (0, 1)]


def test_udtf_works_in_lateral_join(spark):
    range_udtf = make_udtf(lambda n: ((i,) for i in range(n)), "at int")
    joined_df = spark.range(3).lateralJoin(range_udtf(col("id").outer()))
    assert_rows(joined_df, [(1, 0), (2, 0), (2, 1)])


def _created(amount, customer_id: str = "c") -> tuple:
    return "k", {
        "eventType": "ORDER_CREATED",
        "orderId": "o",
        "customerId": customer_id,
        "totalAmount": amount,
    }


def test_stage_counts_use_single_scan_and_are_idempotent_on_retry(spark, tmp_path):
    created_events = [_created(0), _created(9, ""), _created(500), _created("501")]
    messages = records(
        "order-events", ("k", "{cut"), ("k", {"eventType": "OTHER"}), *created_events
    )
    input_dir = write_input(tmp_path / "data", "topic_records", messages * 100)
    output_dir = tmp_path / "output"
    # Spark's input metrics also include the single row used to generate the four stage count rows.
    assert count_io_rows(
        spark, lambda: stream_stage_counts(spark, input_dir, output_dir)
    ) == (600 + 1, 100 + 4)

    write_input(
        input_dir,
        "topic_records",
        records("order-events", _created(900), ("k", None), first_offset=10),
    )
    with stopping_at("counts"), pytest.raises(PySparkException, match="stopped"):
        stream_stage_counts(spark, input_dir, output_dir)
    write_input(input_dir, "topic_records", records("another-topic", _created(900)))
    expected = [
        ("parse", 602, 501, 101, 0),
        ("select", 501, 401, 0, 100),
        ("validate", 401, 201, 200, 0),
    ]
    assert_rows(
        stream_stage_counts(spark, input_dir, output_dir).drop("stage_no"),
        [*expected, ("filter", 201, 101, 0, 100)],
    )
    assert stored(spark, output_dir, "records").count() == 101


def test_custom_stages_are_counted_after_a_stage_rejects_all_rows(spark, tmp_path):
    length_stage = Stage(
        "short",
        col("size") < 2,
        prepare=lambda df: df.withColumn("size", length("payload")),
    )
    stages = [
        length_stage,
        Stage("closed", lit(False), rejects=True),
        Stage("unreached", lit(True)),
    ]
    input_dir = write_input(
        tmp_path, "topic_records", records("t", ("k", "a"), ("k", "bb"), ("k", None))
    )
    counts_df = stream_stage_counts(spark, input_dir, topic="t", stages=stages)
    assert_rows(
        counts_df,
        [
            (1, "short", 3, 1, 0, 2),
            (2, "closed", 1, 0, 1, 0),
            (3, "unreached", 0, 0, 0, 0),
        ],
    )


def test_custom_pod_table_adds_columns_without_duplicating_logs(spark, tmp_path):
    logs = [
        {"log_id": 1, "ts": NOON, "host": {"ip": "1"}, "message": "whole"},
        {"log_id": 2, "ts": after(43_200)},
    ]
    pods_df = make_df(
        spark, "address string, node string", [("1", "b"), ("1", "a"), (None, "c")]
    )
    enriched_df = pod_metadata_enrich(
        spark,
        write_input(tmp_path / "data", "service_logs", logs),
        tmp_path,
        pods=pods_df,
    )
    assert_rows(enriched_df.select("log_id", "node"), [(1, "a"), (2, None)])
    assert_rows(
        stored(spark, tmp_path, "logs").select("message"), [("whole",), (None,)]
    )
    assert sorted(path.name for path in tmp_path.glob("logs/rows/*/day=*")) == [
        "day=2024-04-30",
        "day=2024-05-01",
    ]
