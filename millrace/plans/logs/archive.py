"""Archival of old raw log files."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from millrace.plans import DEFAULT_NOW
from millrace.sources.log_archive import (
    FILE_VERSION_COLUMNS,
    LogArchive,
    compute_file_stats,
)
from millrace.sources.log_files import (
    reconstruct_lines,
    is_compressed,
    list_text_files,
    read_text_files,
)
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job


def _list_log_files(
    spark: SparkSession, path: str, mtime_overrides: DataFrame | None
) -> DataFrame:
    files = (
        list_text_files(spark, path)
        .where(~is_compressed())
        .withColumn("written_at", col("modified_at"))
    )
    if mtime_overrides is not None:
        overrides = mtime_overrides.select(
            "file_path", col("modified_at").alias("stated_at")
        )
        files = files.join(overrides, "file_path", "left").withColumn(
            "modified_at", coalesce("stated_at", "written_at")
        )
    return files.withColumn("byte_count", col("file_size"))


def raw_log_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    max_age_days: int = 7,
    mtime_overrides: DataFrame | None = None,
) -> DataFrame:
    """Archive log files under ``data_dir`` older than ``max_age_days`` whole days to a ``LogArchive`` at ``output``.

    Returns each file's line count, byte count and checksum; for ``archived`` files, these are computed by reading
    the archive back. Compressed files and files archived by an earlier run are not archived again.
    ``mtime_overrides`` supplies the original ``modified_at`` by ``file_path`` for files whose mtime changed on copy.
    """
    archive = LogArchive(spark, Job(spark, data_dir, output).output)
    files = pending = materialize(_list_log_files(spark, data_dir, mtime_overrides))
    if archive.manifest.exists():
        pending = materialize(
            files.join(
                archive.manifest.lookup(files), FILE_VERSION_COLUMNS, "left_anti"
            )
        )

    # Spark pushes this filter down to the file listing, so older files (all already archived) are never opened.
    min_written_at = timestamp_micros(
        lit(pending.agg(F.min(unix_micros("written_at"))).first()[0]).cast("bigint")
    )
    recent = read_text_files(spark, data_dir).where(col("read_at") >= min_written_at)
    lines = reconstruct_lines(recent.join(pending, "file_path", "left_semi"))
    file_stats = materialize(
        pending.drop("byte_count").join(compute_file_stats(lines), "file_path", "left")
    )

    is_expired = col("modified_at") <= now - timedelta(days=max_age_days + 1)
    if not file_stats.where(is_expired).isEmpty():
        archive.add(file_stats.where(is_expired), lines)
    report = file_stats.where(~is_expired).withColumn("archived", lit(False))
    if archive.manifest.exists():
        entries = (
            archive.manifest.read()
            .join(files, FILE_VERSION_COLUMNS, "left_semi")
            .withColumn("archived", lit(True))
        )
        report = report.unionByName(entries, allowMissingColumns=True)
    return report.select(
        "file_path", "modified_at", "archived", "line_count", "byte_count", "checksum"
    )
