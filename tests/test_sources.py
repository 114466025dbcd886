"""Test text file, database and message broker sources."""

from datetime import date

from pyspark.sql.functions import lit

from millrace.plans.logs.ingest import app_log_ingest
from millrace.plans.topics.delivery import land_messages
from millrace.session import configure
from millrace.sources import topics
from millrace.sources.catalog import read_table
from tests.support import assert_rows, data_dir


def test_log_records_are_numbered_across_file_splits_and_ingested_once(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "output"
    log_dir.mkdir()
    messages = [f"request {i} failed\n\tat step {i}\n" for i in range(60)]
    (log_dir / "a.log").write_text(
        "".join(f"2024-04-30 10:00:00 ERROR {text}\n" for text in messages)
    )
    app_log_ingest(session, str(log_dir), output_dir, text_files=True)
    (log_dir / "b.log").write_text("starts inside a record\n")

    result_df = app_log_ingest(session, str(log_dir), output_dir, text_files=True)
    expected = [
        (record_no, 3, text, False) for record_no, text in enumerate(messages, 1)
    ]
    expected.append((1, 1, "starts inside a record", True))
    assert_rows(
        result_df.select("record_no", "line_count", "message", "failed"), expected
    )


def test_records_round_trip_through_broker_schema(spark, tmp_path):
    records_df = read_table(spark, data_dir("sf0.001"), "topic_records")
    broker_columns = {
        "offset": lit(0).cast("long"),
        "timestamp": lit(None).cast("timestamp"),
    }
    messages_df = topics.to_connector(records_df).withColumns(broker_columns)
    messages_df.write.parquet(str(tmp_path / "broker"))
    stream = spark.readStream.schema(messages_df.schema).parquet(
        str(tmp_path / "broker")
    )
    land_messages(stream, tmp_path / "data", tmp_path / "progress")
    landed_df = read_table(spark, tmp_path / "data", "topic_records")
    assert_rows(landed_df.drop("offset_no", "ts"), records_df.drop("offset_no", "ts"))
