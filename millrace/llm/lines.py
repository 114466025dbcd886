"""Fuzzy line deduplication using a segment-partition edit-distance join.

Each line is indexed by ``max_edits + 1`` segments and probes that index with the substrings where a
similar line's segments could occur. Exact duplicates are collapsed, and text is only re-read for lines
that share a bucket with a different line. A semi-join then looks for one earlier line that passes the
bit-parallel distance check, so pairs are never materialized. Lines too short for the full edit budget go
through the same join with fewer segments. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    overlay,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import with_column_evaluated_once
from millrace.llm.documents import (
    KEY_COLUMNS,
    fetch_texts,
    select_keyed_rows,
    select_keyed_texts,
    unpack_rows,
    join_decisions,
)
from millrace.llm.edit_distance import (
    bigram_parity,
    passes_parity_filter,
    with_probes,
    within_edit_distance,
)
from millrace.llm.staging import stage, stage_with_row_ids, stage_and_clean_up
from millrace.llm.words import WORD_PATTERN

# Two 64-bit hashes that together identify the text of a line.
_CONTENT_HASH_COLUMNS = ["hash1", "hash2"]
# Number of times an oversized bucket is subdivided before falling back to block-by-block comparison.
_REFINEMENT_PASSES = 2


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _length_range_for_edits(edits: int, chars_per_edit: int) -> tuple[int, int]:
    """Return the minimum and maximum line length for pairs whose edit budget is exactly ``edits``."""
    return edits * chars_per_edit, (edits + 1) * chars_per_edit - 1 + edits


def _line_occurrences(
    texts: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return one row per non-blank line, with its corpus position (``place``), content hashes and ``buckets``.

    Lines short enough to be in a pair with a reduced edit budget also carry their text in ``short``.
    """
    lines = texts.select(
        *KEY_COLUMNS, posexplode(_split_lines("text")).alias("line_no", "line")
    )
    lines = with_probes(
        lines.where(col("line").rlike(WORD_PATTERN)), "line", lit(0), max_edits
    )
    hashes = (xxhash64(lit(name), "line").alias(name) for name in _CONTENT_HASH_COLUMNS)
    buckets = when(
        col("chars") >= max_edits * chars_per_edit, col("probes.bucket")
    ).alias("buckets")
    short_text = when(
        col("chars").between(
            chars_per_edit, _length_range_for_edits(max_edits - 1, chars_per_edit)[1]
        ),
        col("line"),
    )
    return lines.select(
        struct(*KEY_COLUMNS, "line_no").alias("place"),
        *hashes,
        buckets,
        short_text.alias("short"),
    )


def _colliding_buckets(entries: DataFrame, line_id_col: str) -> DataFrame:
    """Return the buckets where one line probes a different line, with their indexed entry count (``held``)."""
    aggregates = count_if("indexed").alias("held"), (
        F.min(line_id_col) < F.max(line_id_col)
    ).alias("shared")
    buckets = entries.groupBy("bucket").agg(*aggregates)
    return stage(buckets.where(col("shared") & (col("held") > 0)).drop("shared"))


def _candidate_lines(occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct lines that are duplicated, ``short``, or in a bucket collision (``suspect``)."""
    entries = occurrences.select(
        "hash1", posexplode("buckets").alias("probe_no", "bucket")
    )
    collisions = _colliding_buckets(
        entries.withColumn("indexed", col("probe_no") <= max_edits), "hash1"
    )
    colliding_lines = entries.join(collisions.hint("shuffle_hash"), "bucket").select(
        "hash1", lit(True).alias("suspect")
    )
    aggregates = (
        F.min("place").alias("first"),
        count("*").alias("copies"),
        F.max("short").alias("short"),
    )
    lines = occurrences.groupBy(*_CONTENT_HASH_COLUMNS).agg(*aggregates)
    flagged = lines.join(
        colliding_lines.distinct().hint("shuffle_hash"), "hash1", "left"
    )
    return stage_with_row_ids(
        flagged.where(col("suspect") | isnotnull("short") | (col("copies") > 1)), "node"
    )


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``node``, ``first`` and the ``line`` text, looked up from each line's first occurrence."""
    lookups = lines.groupBy("first.id", "first.digest").agg(
        collect_list(struct("node", "first")).alias("wanted")
    )
    docs = fetch_texts(texts, lookups).dropDuplicates(KEY_COLUMNS)
    docs = with_column_evaluated_once(docs, "lines", _split_lines("text"))
    fetched = transform(
        "wanted",
        lambda line: line.withField("line", col("lines")[line["first"]["line_no"]]),
    )
    return docs.select(inline(fetched))


def _refine_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Subdivide each ``bucket`` by the segments of ``rest``, the part of the line not yet in the bucket key.

    If two similar lines share a segment, their remainders are also similar.
    """
    probes = with_probes(entries, "rest", col("bucket"), max_edits)
    probes = probes.select("*", posexplode("probes").alias("no", "probe"))
    return probes.select(
        "node",
        "first",
        "line",
        "parity",
        "probe.bucket",
        (col("indexed") & (col("no") <= max_edits)).alias("indexed"),
        overlay("rest", lit(""), col("probe.start"), col("probe.width")).alias("rest"),
    )


def _match_probes(probes: DataFrame, entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``node`` of each probe that has an earlier, similar line in the same bucket and block."""
    probe_side = probes.alias("probe")
    index_side = entries.where("indexed").alias("other")

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"probe.{name}"), col(f"other.{name}")

    def equal_on(name: str) -> Column:
        return col(f"probe.{name}") == col(f"other.{name}")

    is_candidate = passes_parity_filter(*column_pair("parity"), max_edits) & (
        col("other.first") < col("probe.first")
    )
    is_match = when(is_candidate, within_edit_distance(*column_pair("line"), max_edits))
    return probe_side.join(
        index_side.hint("merge"),
        equal_on("bucket") & equal_on("block") & is_match,
        "left_semi",
    ).select("node")


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, block_rows: int
) -> DataFrame:
    """Return the ``node`` of each line that is within ``max_edits`` of an earlier line.

    Each probe is first compared with a single block of its bucket, which resolves most lines in a large
    cluster of similar lines. Only unmatched probes move on to finer buckets, and finally to all blocks.
    """
    entries = stage(candidates.withColumn("parity", bigram_parity(col("line"))))
    entries = entries.withColumns(
        {"bucket": lit(0), "indexed": lit(True), "rest": col("line")}
    )
    matched = entries.select("node").limit(0)
    num_blocks = ceil(col("held") / block_rows)
    for _ in range(1 + _REFINEMENT_PASSES):
        entries = _refine_buckets(entries, max_edits)
        collisions = _colliding_buckets(entries, "node")
        entries = entries.join(collisions.hint("shuffle_hash"), "bucket")
        entries = entries.withColumn("block", pmod(xxhash64("node"), num_blocks))
        matched = matched.union(
            stage(
                _match_probes(
                    entries.join(matched, "node", "left_anti"), entries, max_edits
                )
            )
        )
        if collisions.where(num_blocks > 1).count() == 0:
            return matched
        entries = stage(entries.where(num_blocks > 1))
    unmatched = entries.join(matched, "node", "left_anti")
    replicated_probes = unmatched.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    return matched.union(_match_probes(replicated_probes, entries, max_edits))


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, chars_per_edit: int, block_rows: int
) -> DataFrame:
    """Return the duplicate line numbers (``repeated``) for each document that has any."""
    occurrences = stage(_line_occurrences(texts, max_edits, chars_per_edit))
    lines = _candidate_lines(occurrences, max_edits)
    near_duplicates = _find_near_duplicates(
        _with_line_text(lines.where("suspect"), texts), max_edits, block_rows
    )
    for edits in range(1, max_edits):
        short_lines = lines.where(
            length("short").between(*_length_range_for_edits(edits, chars_per_edit))
        )
        near_duplicates = near_duplicates.union(
            _find_near_duplicates(
                short_lines.select("node", "first", col("short").alias("line")),
                edits,
                block_rows,
            )
        )
    flagged_lines = lines.drop("short").join(
        near_duplicates.distinct().withColumn("is_near", lit(True)), "node", "left"
    )
    flagged_occurrences = occurrences.join(
        flagged_lines.hint("shuffle_hash"), _CONTENT_HASH_COLUMNS
    )
    duplicates = flagged_occurrences.where(
        col("is_near") | (col("place") != col("first"))
    ).select("place.*")
    return duplicates.groupBy(*KEY_COLUMNS).agg(
        collect_set("line_no").alias("repeated")
    )


def _flag_duplicate_lines(
    docs: DataFrame, max_edits: int, chars_per_edit: int, block_rows: int
) -> DataFrame:
    """Return each ``row`` with its ``lines``, duplicate line numbers (``repeated``) and remaining text (``left``)."""
    texts = select_keyed_texts(docs)
    duplicates = stage_and_clean_up(
        docs.sparkSession,
        lambda: _find_duplicate_lines(texts, max_edits, chars_per_edit, block_rows),
    )
    text, lines = col("row.text"), col("lines")
    rows = join_decisions(select_keyed_rows(docs), duplicates).withColumn(
        "lines", _split_lines(text)
    )
    retained_indices = array_except(sequence(lit(0), array_size(lines) - 1), "repeated")
    return with_column_evaluated_once(
        rows,
        "left",
        coalesce(
            array_join(transform(retained_indices, lambda i: lines[i]), "\n"), text
        ),
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 12,
    block_rows: int = 1000,
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Two lines of any length are near duplicates if they differ by at most one edit per ``chars_per_edit``
    characters of the shorter line, capped at ``max_edits``. Lines are split on line feeds and ordered by
    ``doc_id``, then by position in the text. An earlier line counts as a match even if it is itself removed,
    and blank lines are always kept. Returns all rows and columns with the deduplicated ``text``, plus
    ``n_lines`` and ``n_removed``; existing columns with these names are overwritten.

    Null text stays null and has zero lines. Null ids sort last, and ties on id are broken by text hash.
    Rows with the same id and text are treated as one document and get the same result. Empty input
    produces empty output.

    Buckets with more than ``block_rows`` lines are subdivided, which does not affect the result. Runtime is
    only quadratic in the number of lines that are very similar but not within ``max_edits`` of each other.
    """
    n_lines, n_removed = (
        zeroifnull(array_size(name)).cast("bigint") for name in ("lines", "repeated")
    )
    rows = _flag_duplicate_lines(docs, max_edits, chars_per_edit, block_rows)
    return unpack_rows(rows, text=col("left"), n_lines=n_lines, n_removed=n_removed)


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 12,
    block_rows: int = 1000,
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, but only update ``text`` and omit the count columns."""
    return unpack_rows(
        _flag_duplicate_lines(docs, max_edits, chars_per_edit, block_rows),
        text=col("left"),
    )


def recover_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the original ``doc_id`` and ``text`` for documents that have had lines removed.

    An original matches a document if it has the same id and contains the document's first line.
    Documents without a match are omitted.
    """
    first_lines = docs.select(
        col("doc_id").alias("id"),
        xxhash64(substring_index("text", "\n", 1)).alias("opening"),
    )
    contains_first_line = exists(
        _split_lines("text"), lambda line: xxhash64(line) == col("opening")
    )
    join_condition = (col("doc_id") == col("id")) & contains_first_line
    return stage(
        originals.select("doc_id", "text").join(
            first_lines.hint("shuffle_hash"), join_condition, "left_semi"
        )
    )
