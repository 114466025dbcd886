"""Finished jobs, one package per subject.

A job is a function of a session and a data folder that returns its main result. Jobs that write
also take ``output``, and streaming jobs ``progress`` (see ``millrace.streaming.job.Job``). Each
package's ``sql`` module states the same results in DuckDB SQL, which the tests compare against.
"""

from datetime import UTC, datetime

# Jobs never read the clock. Those that need the present take ``now``, which defaults to this.
DEFAULT_NOW = datetime(2024, 5, 1, tzinfo=UTC)
