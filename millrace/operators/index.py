"""An inverted index, made up of three tables that can be reused across searches."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    from_json,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from millrace.functions.columns import create_single_row_df, with_column_evaluated_once
from millrace.session import MAX_PUSHDOWN_VALUES
from millrace.sources.scratch import broadcast_if_few_rows, input_bytes, materialize
from millrace.sources.table import Table

# Sentinel term that no text can produce. Every document has one such posting per field. It stores
# the field length and lets a query with no terms match all documents through an ordinary join.
MATCH_ALL = ""

# A stored index gets one term bucket per this many bytes of input documents.
_BUCKET_BYTES = 32 << 20
_MAX_BUCKETS = 4096
_PARTITION_COLUMNS = ("field", "bucket")

# Metadata key on a stored index's fields table: the first streaming micro-batch that it does not yet include.
NEXT_BATCH = "next_batch"


def _term_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("term"), lit(num_buckets)).cast("int")


class Index(NamedTuple):
    """An inverted index over documents whose id column is given by ``doc_id``.

    ``postings`` has the id, field, term, tf, doc_len and optionally positions; ``terms`` has field,
    term and df; ``fields`` has field, n_docs and avg_len. Stored postings are partitioned by
    field and ``bucket``, a hash of the term.
    """

    doc_id: str
    postings: DataFrame
    terms: DataFrame
    fields: DataFrame
    buckets: int | None = None

    def only(self, *fields: str) -> "Index":
        """Return the index restricted to the given fields."""
        filtered = (
            df.where(col("field").isin(*fields))
            for df in (self.postings, self.terms, self.fields)
        )
        return Index(self.doc_id, *filtered, self.buckets)

    def postings_for(self, query_terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for the ``term`` values in ``query_terms``.

        A stored index is pruned to the matching buckets. For a small number of terms, the term filter is also pushed down to skip pages.
        """
        if self.buckets is None:
            return self.postings
        terms = query_terms.select(
            "term", _term_bucket(self.buckets).alias("bucket")
        ).distinct()
        if len(term_rows := terms.take(MAX_PUSHDOWN_VALUES + 1)) <= MAX_PUSHDOWN_VALUES:
            in_buckets = col("bucket").isin(sorted({row.bucket for row in term_rows}))
            return self.postings.where(
                in_buckets & col("term").isin([row.term for row in term_rows])
            )
        return self.postings.where(
            col("bucket").isin(terms.agg(collect_set("bucket")).first()[0])
        )


def _postings(
    docs: DataFrame, doc_id: str, fields: Mapping[str, Column], positions: bool
) -> DataFrame:
    """Build postings by sorting and run-length encoding each field's terms, which avoids a shuffle."""
    field_structs = (
        struct(lit(name).alias("field"), coalesce(terms, array()).alias("terms"))
        for name, terms in fields.items()
    )
    doc_fields = docs.select(doc_id, inline(array(*field_structs))).withColumn(
        "doc_len", size("terms")
    )
    terms = array_prepend("terms", MATCH_ALL)
    doc_len = col("doc_len")
    if positions:
        tokens = arrays_zip(
            terms.alias("terms"), sequence(lit(-1), doc_len - 1).alias("places")
        )
        doc_fields = with_column_evaluated_once(
            doc_fields, "tokens", sort_array(tokens)
        )
        doc_fields = doc_fields.withColumns(
            {name: col("tokens")[name] for name in ("terms", "places")}
        )
    else:
        doc_fields = doc_fields.withColumn("terms", sort_array(terms))

    def is_run_start(i: Column) -> Column:
        return ~get("terms", i).eqNullSafe(get("terms", i - 1))

    with_boundaries = with_column_evaluated_once(
        doc_fields, "edges", F.filter(sequence(lit(0), doc_len + 1), is_run_start)
    )
    start = col("start")
    runs = with_boundaries.select("*", posexplode("edges").alias("run", "start")).where(
        start <= doc_len
    )
    tf = get("edges", col("run") + 1) - start
    position_columns = (
        [F.slice("places", start + 1, tf).alias("positions")] if positions else []
    )
    return runs.select(
        doc_id,
        "field",
        get("terms", start).alias("term"),
        doc_len,
        tf.alias("tf"),
        *position_columns,
    )


def _compute_statistics(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_real_term = col("term") != MATCH_ALL
    term_stats = (
        postings.where(is_real_term)
        .groupBy("field", "term")
        .agg(count("*").alias("df"))
    )
    by_field = postings.where(~is_real_term & (col("doc_len") > 0)).groupBy("field")
    return term_stats, by_field.agg(
        count("*").alias("n_docs"), avg("doc_len").alias("avg_len")
    )


def build_index(
    docs: DataFrame,
    doc_id: str,
    fields: Mapping[str, Column],
    positions: bool = False,
    query_terms: DataFrame | None = None,
) -> Index:
    """Build a temporary index for this run. ``fields`` maps each field to its array of terms, from any analyzer.

    If the queries are known in advance, ``query_terms`` limits the postings to the values in its
    ``term`` column. The statistics still cover all documents.
    """
    postings = _postings(docs, doc_id, fields, positions)
    if query_terms is not None:
        required_terms = query_terms.select("term").union(
            create_single_row_df(docs.sparkSession, term=MATCH_ALL)
        )
        postings = postings.join(
            broadcast_if_few_rows(required_terms), "term", "left_semi"
        )
    postings = materialize(postings)
    return Index(doc_id, postings, *_compute_statistics(postings))


def build_stored_postings(
    docs: DataFrame, doc_id: str, fields: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Build postings in the stored index schema, including positions and ``bucket``."""
    postings = _postings(docs, doc_id, fields, positions=True).withColumn(
        "bucket", _term_bucket(num_buckets)
    )
    if num_buckets > 1:
        # Rebalancing writes few files per bucket, while still splitting a skewed bucket across many tasks.
        postings = postings.hint("rebalance", *_PARTITION_COLUMNS)
    return postings.withMetadata("term", {"buckets": num_buckets})


def index_tables(
    spark: SparkSession, path: str, doc_id: str
) -> tuple[Table, Table, Table]:
    """Return the writable postings, terms and fields tables of a stored index, in write order."""
    postings = Table(
        spark, f"{path}/postings", [doc_id], _PARTITION_COLUMNS, sort_by=["term"]
    )
    return (
        postings,
        Table(spark, f"{path}/terms", ["term", "field"]),
        Table(spark, f"{path}/fields"),
    )


def store_index(
    docs: DataFrame,
    doc_id: str,
    fields: Mapping[str, Column],
    path: str,
    num_buckets: int | None = None,
) -> Index:
    """Write a full positional index to ``path``, partitioned by field and bucket, with each file sorted by term."""
    num_buckets = num_buckets or min(
        1 + input_bytes(docs) // _BUCKET_BYTES, _MAX_BUCKETS
    )
    postings_table, terms_table, fields_table = index_tables(
        docs.sparkSession, path, doc_id
    )
    if postings_table.is_streamed():
        raise ValueError(
            f"the index at {path} is kept current by a stream; build a new one elsewhere"
        )

    def field_stats(name: str) -> Column:
        is_non_empty = (
            (col("term") == MATCH_ALL) & (col("field") == name) & (col("doc_len") > 0)
        )
        avg_len = avg(when(is_non_empty, col("doc_len")))
        return struct(
            lit(name).alias("field"),
            count_if(is_non_empty).alias("n_docs"),
            avg_len.alias("avg_len"),
        )

    # Collect field statistics as observed metrics during the write, so the postings are read back only once.
    observation = Observation()
    metrics = to_json(array(*map(field_stats, fields))).alias("fields")
    postings_table.overwrite(
        build_stored_postings(docs, doc_id, fields, num_buckets).observe(
            observation, metrics
        )
    )
    terms_table.overwrite(_compute_statistics(postings_table.read())[0])
    observed = from_json(
        "fields", "array<struct<field string, n_docs bigint, avg_len double>>"
    )
    fields_table.overwrite(
        create_single_row_df(docs.sparkSession, **observation.get)
        .select(inline(observed))
        .where("n_docs > 0")
    )
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> Index:
    """Open an index written by ``store_index``, excluding any partially written streaming micro-batch."""
    fields = Table(spark, f"{path}/fields").read()
    next_batch_id = fields.schema["field"].metadata.get(NEXT_BATCH, 0)
    postings, terms = (
        Table(spark, f"{path}/{name}").read(before=next_batch_id)
        for name in ("postings", "terms")
    )
    return Index(
        postings.columns[0],
        postings,
        terms,
        fields,
        postings.schema["term"].metadata.get("buckets"),
    )
