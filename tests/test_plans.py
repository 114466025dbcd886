"""Test physical plan properties that only matter at scale."""

import inspect
import re

import pytest

from millrace.__main__ import find_jobs
from millrace.operators.logs import with_ip_location
from millrace.operators.ordered import HOT_KEY_ROWS_CONF
from millrace.plans.activity.reports import activity_report
from millrace.plans.logs.reports import service_report
from millrace.plans.orders.lifecycle import refunds_due
from millrace.plans.search.logs import log_search
from millrace.plans.search.ranking import fuzzy_search, search_index_build
from millrace.plans.search.sql import FUZZY_HITS
from millrace.sources.catalog import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    make_df,
    write_input,
    physical_plan,
)

# Jobs that need an index are excluded because building it is slow.
READ_ONLY_JOBS = [
    job
    for job in find_jobs().values()
    if not {"output", "index"} & set(inspect.signature(job).parameters)
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_jobs_avoid_cross_joins_and_row_wise_python_udfs(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.001")))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def test_payloads_are_parsed_once_and_topic_filter_is_pushed_down(spark):
    plan = physical_plan(refunds_due(spark, data_dir("sf0.001")))
    assert plan.count("parseJson") == 1
    assert "PushedFilters: [In(topic" in plan and "headers" not in plan


def test_time_range_filter_is_pushed_down(spark):
    assert "GreaterThanOrEqual(ts,2024-04-23" in physical_plan(
        log_search(spark, data_dir("sf0.001"))
    )


def test_report_prunes_columns_and_limits_groups_before_shuffle(spark):
    plan = physical_plan(service_report(spark, data_dir("sf0.001")))
    assert (
        "struct<ts:timestamp,service:string,http:struct<status_code:smallint,response_time"
        in plan
    )
    assert "row_number(), 20, Partial" in plan


def test_search_prunes_partitions_and_limits_hits_before_shuffle(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    search_index_build(spark, input_dir, tmp_path, fields=["name", "brand"], buckets=16)
    hits_df = fuzzy_search(spark, input_dir, str(tmp_path))
    plan = physical_plan(hits_df)
    assert re.search(r"PartitionFilters: .*field#\d+ = name.*bucket#\d+ IN", plan)
    assert "row_number(), 10, Partial" in plan
    assert_matches_sql(hits_df, FUZZY_HITS, input_dir)


def test_small_table_of_wide_ip_ranges_is_not_broadcast(spark, tmp_path):
    wide_ranges = [(i, i << 24, 2**32 - 1, f"country {i}") for i in range(5)]
    ranges_df = read_table(
        spark, write_input(tmp_path, "ip_ranges", wide_ranges), "ip_ranges"
    )
    located_df = with_ip_location(
        make_df(spark, "ip string", [("2.0.0.1",), ("9.9.9.9",), ("x",)]),
        "ip",
        ranges_df,
    )
    assert "Broadcast" not in physical_plan(located_df)
    assert_rows(
        located_df.select("ip", "country"),
        [("2.0.0.1", "country 2"), ("9.9.9.9", "country 4"), ("x", None)],
    )


def test_activity_report_user_count_partitions_scale_with_input_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, 1)

    def append_and_count_partitions(ids: range) -> int:
        plan = physical_plan(
            activity_report(
                session, write_input(tmp_path, "user_events", [(i,) for i in ids])
            )
        )
        (num_partitions,) = re.findall(
            r"hashpartitioning\(window_start#.*user_id#\d+, (\d+)\)", plan
        )
        return int(num_partitions)

    assert 1.9 * append_and_count_partitions(range(5000)) < append_and_count_partitions(
        range(5000, 10_000)
    )
