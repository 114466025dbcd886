"""Compressed archives of text files that can be restored byte for byte.

An archive is a directory of Zstandard Parquet with one row per line, so executors can write and verify even a
single huge file in parallel. A file is added to the manifest only after its archive is read back and verified.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import dirname
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    conv,
    count,
    left,
    length,
    lit,
    md5,
    xxhash64,
)

from millrace.operators.changes import latest_by_key
from millrace.sources.scratch import materialize
from millrace.sources.table import Table

# A file modified since it was archived counts as a new version and is archived again.
FILE_VERSION_COLUMNS = ["file_path", "modified_at", "byte_count"]
FILE_STATS_COLUMNS = ["line_count", "byte_count", "checksum", "digest"]

_LINES_SCHEMA = "file_path string, line_no bigint, line binary, terminated boolean"
_WRITE_BUFFER_BYTES = 1 << 20


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute ``FILE_STATS_COLUMNS`` for each file from the output of ``reconstruct_lines``.

    ``checksum`` sums the first eight hex digits of the MD5 of ``<line_no>:<line>`` over all lines, so it can
    be reproduced with standard tools. ``digest`` is a second, 64-bit integrity check.
    """
    line = col("line").cast("binary")
    numbered_line = concat(
        concat(col("line_no").cast("string"), lit(":")).cast("binary"), line
    )
    return lines.groupBy("file_path").agg(
        count("*").alias("line_count"),
        F.sum(length(line) + col("terminated").cast("bigint")).alias("byte_count"),
        F.sum(conv(left(md5(numbered_line), lit(8)), 16, 10).cast("bigint")).alias(
            "checksum"
        ),
        bit_xor(xxhash64("line_no", line, "terminated")).alias("digest"),
    )


def _write_files(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(target)
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_path, lines in groupby(rows, itemgetter("file_path")):
        output_path = root.rstrip("/") + unquote(urlsplit(file_path).path)
        fs.create_dir(dirname(output_path))
        with fs.open_output_stream(
            output_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            for row in lines:
                stream.write(row["line"] + b"\n" * row["terminated"])
        yield pa.record_batch({"file_path": [file_path], "restored_to": [output_path]})


class LogArchive:
    """A directory of archives and their ``manifest``. Source files are never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.manifest = Table(spark, f"{self.path}/manifest", ["file_path"])

    def add(self, files: DataFrame, lines: DataFrame) -> None:
        """Archive ``files``, taking their contents from ``lines``, which may also include other files.

        ``files`` must have ``FILE_VERSION_COLUMNS``, ``FILE_STATS_COLUMNS`` and ``file_size``. If any file fails
        read-back verification, this raises ``OSError`` and none of them are added to the manifest.
        """
        archive_path = f"{self.path}/archives/{uuid4().hex}"
        matched_lines = lines.join(files, "file_path", "left_semi")
        binary_lines = matched_lines.select(
            "file_path", "line_no", col("line").cast("binary"), "terminated"
        )
        binary_lines.sortWithinPartitions("file_path", "line_no").write.parquet(
            archive_path, compression="zstd"
        )

        archived_stats = compute_file_stats(self._lines(archive_path)).withColumn(
            "file_size", col("byte_count")
        )
        verified_files = materialize(archived_stats.join(files, archived_stats.columns))
        if corrupt_file := files.join(verified_files, "file_path", "left_anti").first():
            raise OSError(
                f"{corrupt_file.file_path} does not read back from {archive_path} as it is on disk"
            )
        entries = verified_files.select(
            "file_path",
            "modified_at",
            *FILE_STATS_COLUMNS,
            lit(archive_path).alias("archive"),
        )
        self.manifest.append(entries)

    def restore(self, file_paths: Sequence[str], target: str) -> dict[str, str]:
        """Restore the latest archived version of each file to a new directory under ``target``.

        Returns a mapping from original path to restored path. The files are written on the executors, so
        ``target`` must be accessible to PyArrow on all of them.
        """
        entries = self.manifest.read().where(col("file_path").isin(list(file_paths)))
        versions = (
            latest_by_key(entries, ["file_path"], FILE_VERSION_COLUMNS)
            .orderBy("archive")
            .collect()
        )
        if missing := set(file_paths) - {version.file_path for version in versions}:
            raise FileNotFoundError(f"not in the archive: {sorted(missing)}")
        write_partition = partial(_write_files, f"{target}/restored-{uuid4().hex}")
        restored_paths = {}
        for archive_path, archive_versions in groupby(versions, itemgetter("archive")):
            lines = self._lines(archive_path).where(
                col("file_path").isin(
                    [version.file_path for version in archive_versions]
                )
            )
            sorted_lines = lines.repartition("file_path").sortWithinPartitions(
                "file_path", "line_no"
            )
            restored_paths.update(
                sorted_lines.mapInArrow(
                    write_partition, "file_path string, restored_to string"
                ).collect()
            )
        return restored_paths

    def _lines(self, archive_path: str) -> DataFrame:
        return self.spark.read.schema(_LINES_SCHEMA).parquet(archive_path)
