"""Test batch and streaming state machines against a sequential reference loop. All requests are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit

from millrace.operators import machines
from millrace.operators.machines import StateMachine, run_state_machine
from millrace.plans.logs.hosts import failing_hosts
from millrace.sources.table import Table
from tests.odd_rows import after
from tests.support import assert_rows, make_df, write_input, stopping_at, stored


def requests(*rows: tuple, first_id: int = 0) -> list[dict]:
    """Build ``service_logs`` rows from (host, seconds past noon, status code) tuples."""
    return [
        {
            "log_id": log_id,
            "ts": after(seconds),
            "host": {"name": host},
            "http": {"status_code": status},
        }
        for log_id, (host, seconds, status) in enumerate(rows, first_id)
    ]


def run_reference_loop(logs: list[dict]) -> tuple[list[tuple], list[tuple]]:
    requests_by_host = defaultdict(list)
    host_states = []
    alerts = []
    for log in sorted(logs, key=lambda log: (log["ts"], log["log_id"])):
        requests_by_host[log["host"]["name"]].append(
            (log["ts"], log["log_id"], 500 <= log["http"]["status_code"] < 600)
        )
    for host, host_requests in requests_by_host.items():
        streak, alert_times = 0, []
        for ts, log_id, failed in host_requests:
            in_cooldown = alert_times and (ts - alert_times[-1]).total_seconds() < 30
            streak = streak + 1 if failed and not in_cooldown else 0
            if streak == 5:
                streak = 0
                alert_times.append(ts)
                alerts.append((host, ts, log_id))
        host_states.append(
            (
                host,
                len(host_requests),
                sum(row[2] for row in host_requests),
                len(alert_times),
                max(alert_times, default=None),
                streak,
            )
        )
    return host_states, alerts


def test_matches_reference_after_out_of_order_batches_and_crash(
    slicing_spark, tmp_path
):
    rng = random.Random(4)
    hosts = ["hot"] * 12 + list("abcdefgh")
    statuses = [200, 499, 600] + [500, 503, 599] * 5
    logs = requests(
        *(
            (rng.choice(hosts), rng.randrange(3000), rng.choice(statuses))
            for _ in range(1800)
        )
    )
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for start, stop in ((0, 1200), (1200, 1790), (1790, 1800)):
        write_input(input_dir, "service_logs", logs[start:stop])
        if start == 1790:
            with stopping_at("snapshots"), pytest.raises(
                PySparkException, match="stopped"
            ):
                failing_hosts(slicing_spark, input_dir, output_dir, snapshot_seconds=20)
        expected_states, expected_alerts = run_reference_loop(logs[:stop])
        assert_rows(
            failing_hosts(slicing_spark, input_dir, output_dir, snapshot_seconds=20),
            expected_states,
        )
        assert_rows(
            stored(slicing_spark, output_dir, "alerts").drop("period"), expected_alerts
        )


def test_late_success_retracts_alert_and_replays_only_nearby_periods(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    later_successes = (("a", 300 * period, 200) for period in range(1, 500))
    write_input(
        input_dir,
        "service_logs",
        requests(*(("a", second, 500) for second in range(8)), *later_successes),
    )
    assert_rows(
        failing_hosts(spark, input_dir, output_dir), [("a", 507, 8, 1, after(4), 0)]
    )
    write_input(input_dir, "service_logs", requests(("a", 3.5, 200), first_id=1000))
    assert_rows(
        failing_hosts(spark, input_dir, output_dir), [("a", 508, 8, 0, None, 0)]
    )
    assert Table(spark, f"{output_dir}/snapshots").written(1).count() < 10


def _order_sensitive_step(state: dict, row: dict) -> tuple[dict, list[dict]]:
    state["code"] = (31 * state["code"] + row["value"]) % 1009
    return state, [{"at": row["at"], "code": state["code"]}] * (state["code"] % 50 == 0)


def test_matches_reference_when_state_depends_on_full_history(slicing_spark):
    rows = [
        ("hot" if seq_no % 3 else f"k{seq_no % 7}", seq_no, seq_no * seq_no % 13)
        for seq_no in range(600)
    ]
    machine = StateMachine(
        "code int", {"code": 1}, _order_sensitive_step, "at int, code int"
    )
    expected_states = {}
    expected_events = []
    for key, seq_no, value in rows:
        expected_states[key], emitted = _order_sensitive_step(
            expected_states.get(key, {"code": 1}), {"at": seq_no, "value": value}
        )
        expected_events += [(key, *event.values()) for event in emitted]
    input_df = make_df(slicing_spark, "key string, at int, value int", rows)
    states_df, events_df = run_state_machine(
        input_df, ["key"], ["at"], floor(col("at") / 10), machine
    )
    assert_rows(
        states_df, [(key, state["code"]) for key, state in expected_states.items()]
    )
    assert_rows(events_df, expected_events)


def test_hot_key_is_split_into_segments_and_only_segment_starts_are_replayed(
    spark, monkeypatch
):
    def count_since_multiple_of_seven(state: dict, row: dict) -> tuple[dict, list]:
        return {"run": state["run"] + 1 if row["id"] % 7 else 0}, []

    pass_stats, original_fold = [], machines._fold

    def fold_spy(input_df, pending_df, *args):
        pass_stats.append(
            tuple(pending_df.agg(count_distinct("stretch"), F.sum("rows")).first())
        )
        return original_fold(input_df, pending_df, *args)

    monkeypatch.setattr(machines, "_fold", fold_spy)
    monkeypatch.setattr(machines, "hot_key_rows", lambda _: 5000)
    input_df = spark.range(50_000).withColumn("key", lit("hot"))
    machine = StateMachine(
        "run int", {"run": 0}, count_since_multiple_of_seven, "x int"
    )
    assert_rows(
        run_state_machine(input_df, ["key"], ["id"], floor(col("id") / 10), machine)[0],
        [("hot", 49_999 % 7)],
    )
    (segment_count, first_pass_rows), (_, replayed_rows) = pass_stats
    assert segment_count >= 10 and first_pass_rows == 50_000 and replayed_rows < 5000
