"""Spark session fixture with a small Arrow batch size, so even small groups span several batches."""

import pytest

from millrace.operators.ordered import HOT_KEY_ROWS_CONF
from millrace.session import configure


@pytest.fixture(scope="session")
def cramped_spark(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(HOT_KEY_ROWS_CONF, "10")
    return session
