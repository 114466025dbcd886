"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_local
from millrace.sources import files

MAX_BROADCAST_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 200_000

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        folder = files.OwnedFolder(spark, shared_folder)
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.location
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else as long as the application.
    """
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created in this block on exit."""
    folder = files.OwnedFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics, so the result is
    broadcast exactly when it is small enough.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small; otherwise the join shuffles.

    Without the hint, the optimizer may broadcast the other side, because it ignores the row growth from
    ``explode``. For a DataFrame that is itself larger than its input files, use ``broadcast_if_few_rows``.
    """
    return df.hint("broadcast") if input_bytes(df) <= MAX_BROADCAST_BYTES else df


def broadcast_if_few_rows(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame with few rows, and a sort-merge join otherwise.

    Pass ``row_count``, exact or an upper bound, to avoid counting the rows.
    """
    row_count = df.count() if row_count is None else row_count
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")
