"""Helpers for reading corpus tables and locating the tokenizer used by the built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.session import configure
from millrace.sources.scratch import input_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"

_TASK_BYTES = 128 << 20


def default_tokenizer() -> str:
    """Return the path to ``TOKENIZER_FILE`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table read from a few small files across all cores. Larger tables are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        input_bytes(df) < parallelism * _TASK_BYTES
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``benchmark`` or ``embeddings`` table from Parquet."""
    return configure(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
    )
