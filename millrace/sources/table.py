"""Parquet-backed result tables that support appends, upserts by key and versioned overwrites.

Plain Parquet has no MERGE and no atomic overwrite. Each write therefore goes to its own
directory and becomes visible only once a commit marker references it::

    rows/commit=<name>/...       the rows added by a commit
    replaced/commit=<name>/...   tombstones: the keys whose earlier rows that commit supersedes
    commits/<page>/<name>        the commit marker, with the schema and the live commits

An interrupted write leaves the previous version readable, and a write that repeats a recent
``batch`` ID is skipped. This module never deletes files: ``obsolete_paths`` lists what external
cleanup can safely remove. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import DateType, StructType

from millrace.functions.columns import all_of
from millrace.sources import files
from millrace.sources.keyed_files import (
    BUCKET_COLUMN,
    get_bucket_count,
    default_buckets,
    build_scan_filters,
    with_bucket,
    write_keyed,
)
from millrace.sources.scratch import input_bytes

BatchId = int | str | None

# Recent commits are compacted into one when the number of live commits exceeds this.
COMPACT_AFTER = 64
# Commit markers per page directory. Paging lets a long-lived table be opened with few listings.
_PAGE_COMMITS = 1000
# Internal partition columns that are hidden from readers.
_LAYOUT_COLUMNS = ("commit", BUCKET_COLUMN)

_PARTITION_FOLDER_PATTERN = r"/(rows/commit=[^/]+/.+)/[^/]+$"


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return "_".join(self)

    @classmethod
    def named(cls, name: str) -> "_Commit":
        return cls(*name.split("_", 3))


class _CommitMarker(NamedTuple):
    schema: StructType
    key: list[str]
    live: list[_Commit]


class Table:
    """A versioned Parquet table. ``key`` lists the columns used for lookups and upserts.

    Files are sorted for lookups by ``sort_by``, which defaults to the key. Without ``partition_by``, a keyed
    table is hash-partitioned into ``buckets``; the bucket count is fixed until it is overwritten or compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by or key)
        self.buckets = buckets
        # Cache of the most recently read commit marker. Markers are immutable.
        self._markers: dict[_Commit, _CommitMarker] = {}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def has(self, batch: BatchId) -> bool:
        """Return whether a recent commit has this batch ID."""
        return batch is not None and any(c.batch == str(batch) for c in self._commits())

    def is_streamed(self) -> bool:
        """Return whether a recent commit has a numeric micro-batch ID."""
        return any(commit.batch.isdigit() for commit in self._commits())

    def append(self, rows: DataFrame, batch: BatchId = None) -> None:
        """Append rows to the table."""
        self._write("append", rows, None, batch)

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, batch: BatchId = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows that match ``keys`` (by default, the keys in ``rows``)."""
        self._write("replace", rows, keys, batch)

    def overwrite(self, rows: DataFrame, batch: BatchId = None) -> None:
        """Overwrite the table with ``rows`` as a new version."""
        self._write("overwrite", rows, None, batch)

    def delete(self, condition: Column) -> int:
        """Delete every key that has a row matching the condition, and return the number of matching rows."""
        if not self.exists():
            return 0
        matched_rows = self.read().where(condition)
        count = matched_rows.count()
        if count:
            self.replace(matched_rows.limit(0), matched_rows)
        return count

    def compact(self) -> None:
        """Rewrite the current rows as a single commit, so reads no longer depend on earlier commits."""
        self.overwrite(self.read())

    def read(self, before: BatchId = None) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before`` if that batch has been committed."""
        return self._rows(*self._version(before)).drop(*_LAYOUT_COLUMNS)

    def lookup(
        self, keys: DataFrame, by: Sequence[str] = (), before: BatchId = None
    ) -> DataFrame:
        """Like ``read``, but return only rows matching ``keys`` on the key columns ``by`` (all by default).

        Only the Parquet pages that may contain those keys are read; see ``keyed_files``.
        """
        by = list(by or self.key)
        keys = keys.select(*by).distinct()
        rows = self._rows(*self._version(before), keys=keys).drop(*_LAYOUT_COLUMNS)
        keys = keys.toDF(*by)
        return rows.join(keys, _key_join_condition(rows, keys, by), "left_semi")

    def written(self, batch: BatchId) -> DataFrame:
        """Return the rows written by a batch."""
        commit = self._labelled(batch)
        return self._load("rows", [commit], self._marker(commit).schema).drop(
            *_LAYOUT_COLUMNS
        )

    def replaced(self, batch: BatchId) -> DataFrame | None:
        """Return the keys whose earlier rows a batch replaced, or None if it was not a replace commit."""
        commit = self._labelled(batch)
        return (
            self._replaced_keys([commit]).drop(*_LAYOUT_COLUMNS)
            if commit.kind == "replace"
            else None
        )

    def obsolete_paths(self) -> list[str]:
        """List directories that are safe to delete: old versions, aborted writes and fully replaced partitions."""
        live = {f"commit={commit.name}" for commit in self._live()}
        in_progress_prefix = f"commit={self._next_number():010d}"
        paths = [
            f"{self.path}/{part}/{name}"
            for part in ("rows", "replaced")
            for name in files.list_names(self.spark, f"{self.path}/{part}")
            if name not in live and name < in_progress_prefix
        ]
        if self.partition_by and live:
            folder = regexp_extract(
                "_metadata.file_path", _PARTITION_FOLDER_PATTERN, 1
            ).alias("folder")
            rows = self._rows(*self._version(), folder)
            matches = (
                re.search(_PARTITION_FOLDER_PATTERN, file) for file in rows.inputFiles()
            )
            live_partitions = {
                row.folder for row in rows.select("folder").distinct().collect()
            }
            obsolete_partitions = {
                match[1] for match in matches if match
            } - live_partitions
            paths += [
                f"{self.path}/{unquote(name)}" for name in sorted(obsolete_partitions)
            ]
        return paths

    def _version(self, before: BatchId = None) -> tuple[_CommitMarker, list[_Commit]]:
        """Return the marker and live commits for the current snapshot, or the one preceding batch ``before``."""
        if not (commits := self._commits()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        batch_commits = [
            commit
            for commit in commits
            if before is not None and commit.batch == str(before)
        ]
        marker = self._marker((batch_commits or commits)[-1])
        return marker, marker.live[:-1] if batch_commits else marker.live

    def _rows(
        self,
        marker: _CommitMarker,
        live: list[_Commit],
        *extra: Column,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given commits, excluding superseded rows. With ``keys``, rows for other keys may be pruned."""
        rows = self._load("rows", live, marker.schema, *extra)
        scan_filters = []
        if keys is not None:
            if marker.key and marker.key[0] in keys.columns:
                keys = with_bucket(
                    keys, marker.schema[marker.key[0]], get_bucket_count(marker.schema)
                )
            scan_filters = build_scan_filters(keys, input_bytes(rows))
        rows = _apply_scan_filters(rows, scan_filters)
        if replace_commits := [
            commit for commit in live[1:] if commit.kind == "replace"
        ]:
            tombstones = _apply_scan_filters(
                self._replaced_keys(replace_commits), scan_filters
            )
            key = tombstones.drop(*_LAYOUT_COLUMNS).columns
            tombstones = tombstones.groupBy(*key).agg(
                F.max("commit").alias("replaced_by")
            )
            is_superseded = _key_join_condition(rows, tombstones, key) & (
                col("commit") < col("replaced_by")
            )
            rows = rows.join(tombstones, is_superseded, "left_anti")
        return rows

    def _commits(self) -> list[_Commit]:
        """List the recent commits, meaning those in the last two page directories."""
        pages = (
            f"{self.path}/commits/{page}"
            for page in files.list_names(self.spark, f"{self.path}/commits")[-2:]
        )
        return [
            _Commit.named(name)
            for page in pages
            for name in files.list_names(self.spark, page)
        ]

    def _next_number(self) -> int:
        return max((int(commit.number) + 1 for commit in self._commits()), default=0)

    def _labelled(self, batch: BatchId) -> _Commit:
        return next(commit for commit in self._commits() if commit.batch == str(batch))

    def _live(self) -> list[_Commit]:
        commits = self._commits()
        return self._marker(commits[-1]).live if commits else []

    def _page(self, commit: _Commit) -> str:
        return f"{self.path}/commits/{int(commit.number) // _PAGE_COMMITS:07d}"

    def _marker(self, commit: _Commit) -> _CommitMarker:
        if commit not in self._markers:
            metadata = json.loads(
                files.read_text(self.spark, f"{self._page(commit)}/{commit.name}")
            )
            live = list(map(_Commit.named, metadata["live"]))
            self._markers = {
                commit: _CommitMarker(
                    StructType.fromJson(metadata["schema"]), metadata["key"], live
                )
            }
        return self._markers[commit]

    def _folder(self, part: str, commit: _Commit) -> str:
        return f"{self.path}/{part}/commit={commit.name}"

    def _load(
        self, part: str, commits: list[_Commit], schema: StructType, *extra: Column
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("commit", "string")
        )
        folders = [self._folder(part, commit) for commit in commits]
        rows = reader.option("basePath", f"{self.path}/{part}").parquet(*folders)
        return rows.select(*schema.names, "commit", *extra)

    def _replaced_keys(self, commits: list[_Commit]) -> DataFrame:
        schema, key, _ = self._marker(commits[-1])
        key_fields = [
            schema[name] for name in (*key, BUCKET_COLUMN) if name in schema.names
        ]
        return self._load("replaced", commits, StructType(key_fields))

    def _write(
        self, kind: str, rows: DataFrame, keys: DataFrame | None, batch: BatchId
    ) -> None:
        if self.has(batch):
            return
        live = self._commit(
            [] if kind == "overwrite" else self._live(), kind, rows, keys, batch
        )
        if len(live) > COMPACT_AFTER:
            self._merge_recent(live)

    def _commit(
        self,
        base_commits: list[_Commit],
        kind: str,
        rows: DataFrame,
        keys: DataFrame | None,
        batch: BatchId,
    ) -> list[_Commit]:
        """Write a commit on top of ``base_commits`` and return the new list of live commits."""
        number = f"{self._next_number():010d}"
        batch_id = "" if batch is None else str(batch)
        commit = _Commit(
            number, kind if base_commits else "overwrite", uuid4().hex[:12], batch_id
        )
        if any(
            isinstance(rows.schema[name].dataType, DateType)
            for name in self.partition_by
        ):
            # Date partitions are numerous: rebalance to write few files each while still splitting skewed dates.
            rows = rows.hint("rebalance", *self.partition_by)
        previous_commits = [] if kind == "overwrite" else base_commits or self._live()
        buckets = (
            get_bucket_count(self._marker(previous_commits[-1]).schema)
            if previous_commits
            else self.buckets
        )
        if self.key and not self.partition_by:
            rows = with_bucket(
                rows, rows.schema[self.key[0]], buckets or default_buckets(self.spark)
            )
        elif previous_commits and buckets > 1:
            raise ValueError(
                f"{self.path} lies in buckets, and must be opened with its key to be written"
            )
        if self.sort_by:
            write_keyed(
                rows, self._folder("rows", commit), self.sort_by, self.partition_by
            )
        else:
            rows.write.partitionBy(*self.partition_by).parquet(
                self._folder("rows", commit)
            )
        if commit.kind == "replace":
            keys = self._load("rows", [commit], rows.schema) if keys is None else keys
            tombstones = with_bucket(
                keys.select(*self.key).distinct(),
                rows.schema[self.key[0]],
                get_bucket_count(rows.schema),
            )
            write_keyed(tombstones, self._folder("replaced", commit), self.key)

        live = [*base_commits, commit]
        marker = {
            "schema": rows.schema.jsonValue(),
            "key": self.key,
            "live": [c.name for c in live],
        }
        files.publish_text(
            self.spark, self._page(commit), commit.name, json.dumps(marker)
        )
        return live

    def _merge_recent(self, live: list[_Commit]) -> None:
        """Compact commits, starting from the first that is at most twice the combined size of all later ones.

        This bounds write amplification: each row is rewritten a logarithmic number of times.
        """
        sizes = [
            files.get_size_bytes(self.spark, self._folder("rows", commit))
            for commit in live
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])), 0
        )
        replace_commits = [
            commit for commit in live[start:] if commit.kind == "replace"
        ]
        kind, keys = (
            ("replace", self._replaced_keys(replace_commits))
            if replace_commits
            else ("append", None)
        )
        rows = self._rows(self._marker(live[-1]), live[start:]).drop(*_LAYOUT_COLUMNS)
        self._commit(live[:start], kind, rows, keys, None)


def _apply_scan_filters(rows: DataFrame, scan_filters: Sequence[Column]) -> DataFrame:
    return (
        reduce(DataFrame.union, map(rows.where, scan_filters)) if scan_filters else rows
    )


def _key_join_condition(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> Column:
    return all_of(left[name].eqNullSafe(right[name]) for name in key)
