"""Tests for stateful streaming operators across query restarts."""

import pytest
from pyspark.sql.functions import count

from millrace.plans.live.watches import closed_sessions
from millrace.plans.shop import with_order_amounts
from millrace.session import configure
from millrace.streaming import watermarked
from millrace.streaming.job import Job
from tests.odd_rows import after, events, orders
from tests.support import assert_rows, write_input

FUTURE_OFFSET_SECONDS = 86_400


@pytest.fixture
def job(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Job(session, tmp_path / "data", tmp_path / "output")


def test_hopping_windows_emit_once_and_drop_duplicate_and_late_events(job):
    def run_query():
        stream = watermarked.apply_watermark(
            job.stream("user_events"), "ts", 60, unique=["event_id"]
        )
        counts = watermarked.aggregate_windows(
            stream, ["user_id"], "ts", [count("*").alias("n")], 600, 300
        )
        return job.append_stream("windows", counts)

    write_input(job.data_dir, "user_events", events(("u", "x", 10), ("u", "x", 310)))
    assert run_query().isEmpty()
    write_input(
        job.data_dir,
        "user_events",
        events(("u", "x", 10), ("u", "x", 310), ("v", "x", FUTURE_OFFSET_SECONDS)),
    )
    expected = [("u", after(-300), 1), ("u", after(0), 2), ("u", after(300), 1)]
    assert_rows(run_query(), expected)
    write_input(job.data_dir, "user_events", events(("u", "x", 20), first_id=0))
    assert_rows(run_query(), expected)


def test_open_session_state_persists_across_restart(job):
    write_input(
        job.data_dir,
        "user_events",
        events(("u", "add_to_cart", 0), ("v", "add_to_cart", 0)),
    )
    assert closed_sessions(job.spark, job.data_dir, job.output).isEmpty()
    write_input(
        job.data_dir,
        "user_events",
        events(("u", "purchase", 1800), ("w", "x", FUTURE_OFFSET_SECONDS), first_id=0),
    )
    expected = [("u", after(0), after(1800), False), ("v", after(0), after(0), True)]
    assert_rows(closed_sessions(job.spark, job.data_dir, job.output), expected)


def test_stream_stream_left_join_emits_matched_and_unmatched_rows(job):
    def run_query():
        carts_df = job.stream("user_events").select("user_id", "ts")
        orders_df = with_order_amounts(job.stream("order_stream")).select(
            "user_id", "ordered_at"
        )
        streams = (
            watermarked.apply_watermark(df, df.columns[1], 600)
            for df in (carts_df, orders_df)
        )
        joined_df = watermarked.join_streams(
            *streams, ["user_id"], ("ts", "ordered_at"), 300, "left"
        )
        return job.append_stream("pairs", joined_df).where("user_id <> 'clock'")

    write_input(job.data_dir, "user_events", events(("u", "x", 0), ("v", "x", 0)))
    write_input(job.data_dir, "order_stream", orders(("v", "p", 1.0, 301)))
    assert run_query().isEmpty()
    write_input(
        job.data_dir, "user_events", events(("clock", "x", FUTURE_OFFSET_SECONDS))
    )
    write_input(
        job.data_dir,
        "order_stream",
        orders(("u", "p", 1.0, -200), ("clock", "p", 1.0, FUTURE_OFFSET_SECONDS)),
    )
    assert_rows(run_query(), [("u", after(0), after(-200)), ("v", after(0), None)])
