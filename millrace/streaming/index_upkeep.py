"""Incremental maintenance of a stored search index from a stream of document operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, try_divide

from millrace.functions.columns import holds
from millrace.operators.changes import (
    apply_bulk_operations,
    resolve_bulk_statuses,
    compare_tables,
    latest_by_key,
)
from millrace.operators.index import (
    MATCH_ALL,
    NEXT_BATCH,
    index_tables,
    open_index,
    store_index,
    build_stored_postings,
)
from millrace.sources.scratch import materialize
from millrace.sources.table import Table
from millrace.streaming.upkeep import (
    append_deduplicated,
    with_upstream_input,
    propagate_changes,
    merge,
    signed_changes,
    maintain_sums,
)


class IndexMaintainer:
    """A step that applies operations in the ``apply_bulk_operations`` format to the index under ``path``.

    ``initial_docs`` holds the documents before any operation: an id, then the columns that ``fields`` analyses.
    The index is built from them if it does not exist yet. Operations are deduplicated and applied in ``order_cols``
    order, regardless of arrival order. An in-order operation is applied to the stored document; a late one
    replays all operations for its document. Only documents whose values change are reindexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial_docs: DataFrame,
        fields: Mapping[str, Column],
        order_cols: Sequence[str],
    ):
        self._id, *self._values = initial_docs.columns
        self._fields = fields
        self._order = list(order_cols)
        self._originals, self._documents, self._reached = (
            Table(spark, f"{path}/{name}", [self._id])
            for name in ("originals", "documents", "reached")
        )
        self._operations = Table(spark, f"{path}/operations", [self._id, *order_cols])
        self._postings, self._terms, self._lengths = index_tables(spark, path, self._id)
        if not self._lengths.exists():
            store_index(initial_docs, self._id, fields, path)
        for table in (self._originals, self._documents):
            if not table.exists():
                table.overwrite(initial_docs)
        index = open_index(spark, path)
        if (
            extra_fields := {row.field for row in index.fields.collect()}
            - fields.keys()
        ):
            raise ValueError(
                f"the index at {path} also has the fields {sorted(extra_fields)}, which would go stale"
            )
        self._buckets = index.buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        upsert_latest = merge(
            self._reached, lambda df: latest_by_key(df, [self._id], self._order)
        )
        steps = (
            append_deduplicated(self._operations),
            self._apply,
            with_upstream_input(
                self._operations,
                lambda df: df.select(*self._operations.key),
                upsert_latest,
            ),
            propagate_changes(self._documents, self._postings, self._analysed),
            maintain_sums(self._documents, self._terms, self._held_terms, "df"),
            self._publish,
        )
        for step in steps:
            step(batch, batch_id)

    def _analysed(self, documents: DataFrame) -> DataFrame:
        return build_stored_postings(documents, self._id, self._fields, self._buckets)

    def _held_terms(self, documents: DataFrame) -> DataFrame:
        return (
            self._analysed(documents)
            .where(col("term") != MATCH_ALL)
            .select("field", "term")
        )

    def _apply(self, _: DataFrame, batch_id: int) -> None:
        if self._documents.has(batch_id):
            return
        operations = self._operations.written(batch_id)
        base_docs = current_docs = materialize(self._documents.lookup(operations))
        if self._reached.exists():
            last_applied = self._reached.lookup(operations).select(
                self._id, struct(*self._order).alias("_reached")
            )
            late_operations = operations.join(last_applied, self._id).where(
                holds(struct(*self._order) < col("_reached"))
            )
            late_ids = materialize(late_operations.select(self._id).distinct())
            base_docs = current_docs.join(late_ids, self._id, "left_anti").unionByName(
                self._originals.lookup(late_ids)
            )
            replayed_operations = self._operations.lookup(late_ids, [self._id])
            operations = operations.join(late_ids, self._id, "left_anti").unionByName(
                replayed_operations
            )
        merged_docs = apply_bulk_operations(
            base_docs,
            resolve_bulk_statuses(base_docs, operations, self._id, self._order),
            self._id,
            self._order,
        )
        diff_df = compare_tables(
            current_docs, merged_docs.where("present"), self._id, self._values
        )
        changed_docs = materialize(
            diff_df.where(isnotnull("operation")).select(self._id, "after")
        )
        self._documents.replace(
            changed_docs.where(isnotnull("after")).select(self._id, "after.*"),
            changed_docs,
            batch_id,
        )

    def _publish(self, _: DataFrame, batch_id: int) -> None:
        """Update the field statistics. This final write makes the micro-batch visible to ``open_index``."""
        if self._lengths.has(batch_id):
            return
        total_length = F.round(col("n_docs") * col("avg_len")).alias("terms")
        partial_stats = self._lengths.read().select("field", "n_docs", total_length)
        for documents, sign in signed_changes(self._documents, batch_id):
            non_empty_fields = self._analysed(documents).where(
                (col("term") == MATCH_ALL) & (col("doc_len") > 0)
            )
            partial_stats = partial_stats.union(
                non_empty_fields.select("field", lit(sign), sign * col("doc_len"))
            )
        avg_length = try_divide(F.sum("terms"), F.sum("n_docs")).alias("avg_len")
        field_stats = (
            partial_stats.groupBy("field")
            .agg(F.sum("n_docs").alias("n_docs"), avg_length)
            .where(col("n_docs") > 0)
        )
        self._lengths.overwrite(
            field_stats.withMetadata("field", {NEXT_BATCH: batch_id + 1}), batch_id
        )
