"""Read raw text log files as numbered lines, using the ``log_lines`` table schema.

Each file is ingested in full when it first appears, so point the source at rotated files.
Large files are read in parallel blocks. Only a line feed ends a line; all other bytes are preserved,
including carriage returns, a byte order mark (BOM) and invalid UTF-8. As usual in Spark, empty files
and files whose names start with a dot or an underscore are skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from millrace.operators.ordered import (
    partition_aggregate,
    row_count,
    row_number,
    with_running_aggregates,
)
from millrace.sources.scratch import materialize

_BYTE_ORDER_MARK = "\ufeff"
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("read_at"),
    )


def is_compressed() -> Column:
    """Return whether Spark decompresses ``file_path`` on read, so line lengths do not sum to the file size."""
    return col("file_path").rlike(r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z")


def list_text_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path``, ``file_size`` and ``modified_at`` of the files at a path without opening them."""
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return listing.select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("modificationTime").alias("modified_at"),
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under a directory or matching a glob."""
    lines = _with_file_metadata(spark.read.text(path, **_READ_OPTIONS))
    # Spark returns no rows for a file that contains only a BOM, so add an empty line for it.
    is_bom_sized = col("file_size") == len(_BYTE_ORDER_MARK.encode())
    bom_only_files = (
        list_text_files(spark, path)
        .where(is_bom_sized)
        .join(lines.where(is_bom_sized), "file_path", "left_anti")
    )
    return lines.union(
        bom_only_files.select("file_path", "file_size", lit(0), lit(""), "modified_at")
    )


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of text files, with the same schema as ``read_text_files``."""
    return _with_file_metadata(spark.readStream.text(path, **_READ_OPTIONS))


def reconstruct_lines(batch_df: DataFrame) -> DataFrame:
    """Reconstruct the exact lines of complete files, adding ``line_no`` and a ``terminated`` flag.

    Spark's reader strips the BOM and does not report whether a file ends in a line feed. Both are
    inferred from the file size minus the total line length, counting one line feed per line: a BOM
    adds 3 bytes to the difference, and a missing final line feed subtracts 1.
    """
    # A task reads each block sequentially, so the increasing IDs give the line order within the block.
    indexed_lines = materialize(
        batch_df.withColumn("read_no", monotonically_increasing_id())
    )
    aggregates = {
        "line_no": row_number(),
        "lines": row_count(),
        "bytes": partition_aggregate(F.sum, octet_length("line") + 1),
    }
    lines = with_running_aggregates(
        indexed_lines,
        ["file_path"],
        ["block_start", "read_no"],
        stored=True,
        **aggregates
    )
    size_diff = when(is_compressed(), 0).otherwise(col("file_size") - col("bytes"))
    bom = when(
        (col("line_no") == 1) & size_diff.isin(2, 3), _BYTE_ORDER_MARK
    ).otherwise("")
    terminated = (col("line_no") < col("lines")) | ~size_diff.isin(-1, 2)
    line = concat(bom, "line").alias("line")
    return lines.select(
        "file_path", "line_no", line, terminated.alias("terminated"), "read_at"
    )


def number_lines(batch_df: DataFrame, log_type: str) -> DataFrame:
    """Convert a micro-batch from ``stream_text_files`` to the ``log_lines`` schema."""
    return reconstruct_lines(batch_df).select(
        "file_path", "line_no", lit(log_type).alias("log_type"), "line", "read_at"
    )
