"""Spark session fixtures for the tests."""

import pytest

from millrace.operators.ordered import HOT_KEY_ROWS_CONF
from millrace.session import configure, local_session


@pytest.fixture(scope="session")
def spark():
    # ``count_io_rows`` reads the metrics of completed stages, so Spark must retain them.
    session = local_session(
        settings={"spark.ui.retainedStages": 10**6, "spark.ui.retainedJobs": 10**6}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session with a low hot-key threshold, so a few dozen rows exercise the skew-handling code paths."""
    session = configure(spark.newSession())
    session.conf.set(HOT_KEY_ROWS_CONF, "10")
    return session
