"""Tests for archiving and restoring raw log files. The synthetic files cover encoding and line-ending edge cases."""

import hashlib
import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from millrace.plans import DEFAULT_NOW
from millrace.plans.logs.archive import raw_log_archive
from millrace.plans.logs.ingest import app_log_ingest
from millrace.session import configure
from millrace.sources.log_archive import LogArchive
from tests.support import assert_rows

UTF8_BOM = b"\xef\xbb\xbf"
FILES = {
    "windows.log": UTF8_BOM + b"first\r\n\r\n10%\r50%\r\n\n\n",
    "open end.log": b"a\nb",
    "deep/50%+한.log": UTF8_BOM
    + b"\xff\xfe not UTF-8 \x00\n"
    + UTF8_BOM
    + b"a second mark, and no line feed",
    "blank.log": b"\n",
    "mark.log": UTF8_BOM,
    "large.log": UTF8_BOM
    + b"".join(b"line %d\r\n" % i for i in range(30_000))
    + b"x" * 100_000,
}


def _write(directory: Path, name: str, content: bytes, age_hours: float) -> None:
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(content)
    os.utime(
        directory / name, ((DEFAULT_NOW - timedelta(hours=age_hours)).timestamp(),) * 2
    )


def _expected_file_stats(content: bytes) -> tuple[int, int, int]:
    lines = content.removesuffix(b"\n").split(b"\n")
    line_hashes = (
        hashlib.md5(b"%d:%s" % numbered_line).hexdigest()[:8]
        for numbered_line in enumerate(lines, 1)
    )
    return (
        len(lines),
        len(content),
        sum(int(line_hash, 16) for line_hash in line_hashes),
    )


def test_restored_files_are_byte_identical(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    for name, content in FILES.items():
        _write(tmp_path / "logs", name, content, 500)
    report = raw_log_archive(
        session, str(tmp_path / "logs"), tmp_path / "archive"
    ).collect()
    assert_rows(
        [row[2:] for row in report],
        [(True, *_expected_file_stats(content)) for content in FILES.values()],
    )
    assert (
        sum(
            path.stat().st_size
            for path in (tmp_path / "archive/archives").rglob("*.parquet")
        )
        < 200_000
    )

    restored = LogArchive(session, tmp_path / "archive").restore(
        [row.file_path for row in report], tmp_path / "back"
    )
    assert {
        path.partition("/logs/")[2]: Path(path).read_bytes()
        for path in restored.values()
    } == FILES


def test_rerun_archives_only_newly_eligible_or_modified_files(spark, tmp_path):
    log_dir = tmp_path / "logs"
    archive = LogArchive(spark, tmp_path / "archive")

    def run_archive(hours_later: int) -> list[tuple]:
        report_df = raw_log_archive(
            spark,
            str(log_dir),
            archive.path,
            DEFAULT_NOW + timedelta(hours=hours_later),
        )
        return sorted(
            (Path(row.file_path).name, row.archived, row.line_count)
            for row in report_df.collect()
        )

    _write(log_dir, "old", b"1\n", 192)
    _write(log_dir, "young", b"1\n2\n", 191.99)
    assert run_archive(0) == run_archive(0) == [("old", True, 1), ("young", False, 2)]
    _write(log_dir, "old", b"1\n2\n3\n", 191.5)
    assert run_archive(1) == run_archive(1) == [("old", True, 3), ("young", True, 2)]
    assert (
        len(list((tmp_path / "archive/archives").iterdir())) == 2
        and archive.manifest.read().count() == 3
    )

    (restored_path,) = archive.restore(
        [f"file:{log_dir}/old"], tmp_path / "back"
    ).values()
    assert Path(restored_path).read_bytes() == b"1\n2\n3\n"
    with pytest.raises(FileNotFoundError):
        archive.restore(["file:/unknown"], tmp_path / "back")


def test_archive_that_fails_verification_is_not_added_to_manifest(
    spark, tmp_path, monkeypatch
):
    _write(tmp_path / "logs", "a", b"1\n2\n", 500)
    original_lines = LogArchive._lines
    monkeypatch.setattr(
        LogArchive,
        "_lines",
        lambda *args: original_lines(*args).withColumn("line_no", 3 - col("line_no")),
    )
    with pytest.raises(OSError, match="does not read back"):
        raw_log_archive(spark, str(tmp_path / "logs"), tmp_path / "archive")
    assert not LogArchive(spark, tmp_path / "archive").manifest.exists()


def test_ingestion_preserves_carriage_returns_and_byte_order_mark(spark, tmp_path):
    _write(
        tmp_path,
        "app.log",
        UTF8_BOM + b"stray\n2024-04-30 10:00:00 INFO 10%\r50%\r\n",
        0,
    )
    records_df = app_log_ingest(spark, str(tmp_path), text_files=True)
    assert_rows(
        records_df.select("line_count", "message"),
        [(1, "\ufeffstray"), (1, "10%\r50%\r")],
    )
