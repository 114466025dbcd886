"""Incremental search index maintenance from the catalogue's change stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.index import open_index
from millrace.operators.mappings import FieldMapping
from millrace.plans.catalog.writes import (
    BULK_ACTIONS,
    to_bulk_operations,
    decode_operations,
)
from millrace.plans.search.inputs import tokenize_columns
from millrace.sources.topics import TIME_ORDER
from millrace.streaming.index_upkeep import IndexMaintainer
from millrace.streaming.job import Job


def search_index_upkeep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    fields: Sequence[str] = ("name", "category"),
) -> DataFrame:
    """Apply product inserts, updates and deletes to the text index of ``fields`` stored at ``output``.

    Concurrent searches only see fully committed micro-batches. Returns all postings with their statistics.
    """
    job = Job(spark, data_dir, output, progress)
    products = job.read("products").select("product_id", *fields)
    maintainer = IndexMaintainer(
        spark,
        job.output,
        products,
        {name: tokenize_columns(name) for name in fields},
        TIME_ORDER,
    )
    operations = decode_operations(job.stream("topic_records"), *BULK_ACTIONS)
    job.run(
        to_bulk_operations(operations, dict.fromkeys(fields, FieldMapping())),
        maintainer,
    )

    index = open_index(spark, job.output)
    postings_with_stats = index.postings.join(index.terms, ["field", "term"]).join(
        index.fields, "field"
    )
    return postings_with_stats.select(
        "field", "term", "product_id", "positions", "doc_len", "df", "n_docs", "avg_len"
    )
