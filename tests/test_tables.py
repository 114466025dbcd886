"""Test table storage and maintenance: atomic writes, retries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, md5

from millrace.operators.custom import Fold, fold_by_key
from millrace.session import configure
from millrace.sources import files
from millrace.sources import table as table_module
from millrace.sources.catalog import MAX_BATCH_BYTES
from millrace.sources.scratch import materialize
from millrace.sources.table import Table
from millrace.streaming.job import TRIGGER_INTERVAL, Job
from millrace.streaming.upkeep import append, merge
from tests.odd_rows import orders
from tests.support import assert_rows, make_df, write_input


def _rows(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_replace_upserts_and_deletes_by_key(spark, tmp_path):
    table = Table(spark, tmp_path, ["key"])
    table.append(_rows(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.replace(
        _rows(spark, ("a", 6), ("d", 7)), keys=_rows(spark, ("a",), ("d",), (None,))
    )
    table.append(_rows(spark, ("a", 8)))
    assert table.delete(col("value") == 3) == 1
    assert_rows(Table(spark, tmp_path).read(), [("a", 6), ("a", 8), ("c", 5), ("d", 7)])


def test_lookup_handles_null_keys_and_empty_key_set(spark, tmp_path):
    table = Table(spark, tmp_path, ["key"])
    table.append(_rows(spark, ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    assert_rows(
        table.lookup(_rows(spark, ("a",), ("c",), (None,))),
        [("a", 1), ("c", 3), (None, 4)],
    )
    assert_rows(table.lookup(_rows(spark)), [])


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, tmp_path)
    for batch_id in (0, 0, "by_hand", "by_hand"):
        table.append(_rows(spark, ("a", 1)), batch_id)
    assert table.read().count() == 2


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.overwrite(_rows(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(4).where(assert_true(col("id") < 3).isNull()))
    assert_rows(table.read(), [("a", 1)])


def test_repeated_upserts_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    table = Table(spark, tmp_path, ["key"])
    for value in range(3):
        table.replace(_rows(spark, ("same", value), (f"own {value}", value)))
    assert_rows(table.read(), [("same", 2), ("own 0", 0), ("own 1", 1), ("own 2", 2)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.obsolete_paths()) == 5


def test_only_replaced_partition_becomes_obsolete(spark, tmp_path):
    table = Table(spark, tmp_path, ["key"], ["key"])
    table.replace(_rows(spark, ("kept 1/2%", 1), ("gone 1/2%", 2), (None, 3)))
    table.replace(_rows(spark, ("gone 1/2%", 4)))
    (obsolete_path,) = table.obsolete_paths()
    assert_rows(spark.read.parquet(obsolete_path), [(2,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert written_files and all(
        checkpoint_dir.removeprefix("file:") in file for file in written_files
    )


def _sum_price_by_user(rows):
    return rows.groupBy("user_id").agg(F.sum("price").alias("price"))


def test_partially_failed_micro_batch_is_applied_exactly_once_on_restart(
    spark, tmp_path
):
    input_dir = write_input(
        tmp_path / "data",
        "order_stream",
        orders(("u", "p", 2.0, 0), ("u", "p", 3.0, 1)),
    )
    job = Job(spark, input_dir, tmp_path / "output", tmp_path / "progress")
    totals_table = job.table("totals", ["user_id"])
    copy_table = job.table("copy")
    stream = job.stream("order_stream").select("user_id", "price")

    def fail_batch(batch_df, batch_id):
        raise RuntimeError("stopped")

    with pytest.raises(PySparkException, match="stopped"):
        job.run(
            stream,
            merge(totals_table, _sum_price_by_user),
            fail_batch,
            append(copy_table),
        )
    write_input(input_dir, "order_stream", orders(("u", "p", 10.0, -5), first_id=0))
    job.run(stream, merge(totals_table, _sum_price_by_user), append(copy_table))
    assert_rows(totals_table.read(), [("u", 15.0)])
    assert copy_table.read().count() == 3


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set(MAX_BATCH_BYTES, "1")
    for record_id in range(3):
        write_input(
            tmp_path, "order_stream", orders(("u", "p", 1.0, 0), first_id=record_id)
        )
    job, batch_sizes = Job(session, tmp_path), []
    job.run(
        job.stream("order_stream"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [1, 1, 1]


def test_output_cannot_be_resumed_with_different_checkpoint_location(spark, tmp_path):
    input_dir = write_input(
        tmp_path / "data", "order_stream", orders(("u", "p", 1.0, 0))
    )
    first_job, second_job = (
        Job(spark, input_dir, tmp_path / "output", tmp_path / name)
        for name in ("one", "two")
    )
    first_job.run(first_job.stream("order_stream"), append(first_job.table("copy")))
    with pytest.raises(ValueError, match="another progress folder"):
        second_job.run(
            second_job.stream("order_stream"), append(second_job.table("copy"))
        )


def test_continuous_job_ingests_new_files_and_cleans_up_scratch_files(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set(TRIGGER_INTERVAL, "100 milliseconds")
    job = Job(
        session,
        write_input(tmp_path / "data", "order_stream", orders(("u", "p", 1.0, 0))),
    )
    scratch_files = []

    def add_input_then_fail(batch_df, batch_id):
        scratch_files.extend(materialize(batch_df).inputFiles())
        if batch_id:
            raise RuntimeError("seen enough")
        write_input(job.data_dir, "order_stream", orders(("v", "p", 1.0, 0)))

    with pytest.raises(PySparkException, match="seen enough"):
        job.run(job.stream("order_stream"), add_input_then_fail)
    assert len(scratch_files) == 2 and not any(
        files.is_file(spark, file) for file in scratch_files
    )


def test_custom_fold_state_persists_across_runs(spark, tmp_path):
    product_fold = Fold(
        "record_id bigint, price double",
        dict,
        lambda left, right: right | {"price": left["price"] * right["price"]},
    )
    job = Job(spark, tmp_path / "data", tmp_path / "output")
    state_table = job.table("products", ["user_id"])
    for first_id, prices, expected in ((0, [2.0, 3.0], 6.0), (2, [7.0], 42.0)):
        write_input(
            job.data_dir,
            "order_stream",
            orders(*(("u", "p", price, 0) for price in prices), first_id=first_id),
        )
        stream = job.stream("order_stream").select("user_id", "record_id", "price")
        job.run(
            stream,
            merge(
                state_table,
                lambda rows: fold_by_key(
                    rows, ["user_id"], ["record_id"], product_fold
                ),
            ),
        )
        assert_rows(state_table.read().select("user_id", "price"), [("u", expected)])


def test_compaction_merges_small_commits_without_rewriting_large_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 3)
    monkeypatch.setattr(table_module, "_PAGE_COMMITS", 2)
    table = Table(spark, tmp_path, ["key"])
    large_df = spark.range(20_000).select(
        md5(col("id").cast("string")).alias("key"), lit(0).alias("value")
    )
    table.append(large_df.union(_rows(spark, ("a", -1), ("gone", -1))))
    initial_files = set(table.read().inputFiles())
    table.replace(_rows(spark), keys=_rows(spark, ("gone",)))
    for value in range(1, 5):
        table.replace(_rows(spark, ("a", value)), batch=value)
    assert_rows(table.read().where("value <> 0"), [("a", 4)])
    assert_rows(table.lookup(_rows(spark, ("a",), ("gone",)), before=4), [("a", 3)])
    assert initial_files < set(table.read().inputFiles())
    assert (
        len(
            {
                Path(file).parent
                for file in table.read().inputFiles()
                if "/rows/" in file
            }
        )
        == 2
    )
