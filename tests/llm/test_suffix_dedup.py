"""Test the distributed suffix sort and substring deduplication against brute-force references."""

import hashlib
import random
from itertools import groupby
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, udf

from millrace.llm import queries, suffix_dedup
from millrace.llm.difference_cover import (
    BLOCKS_SCHEMA,
    TextBounds,
    BlockedText,
    sort_suffixes,
)
from millrace.llm.documents import NULL_ID_SENTINEL, select_keyed_texts
from millrace.llm.parcels import UINT64_LIMIT, RecordLayout
from millrace.llm.sample_sort import composite_sort_keys
from millrace.llm.shared_bytes import WindowShard, find_shared_passages
from millrace.llm.staging import stage
from millrace.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import documents, random_text, load_shared_rows
from tests.support import assert_rows, data_dir, make_df


def brute_force(rows, length: int) -> list[tuple]:
    texts = [
        (NULL_ID_SENTINEL if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(texts, reverse=True):
        min_doc_id_by_window.update(
            (text[i : i + length], doc_id) for i in range(len(text) - length + 1)
        )
    result = []
    for row, (doc_id, text) in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if min_doc_id_by_window[text[i : i + length]] < doc_id:
                removed[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        result.append(
            (
                row[0],
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
                len(text),
                int(removed.sum()),
                spans,
            )
        )
    return result


def edge_case_documents() -> list[tuple]:
    rng = random.Random(5)
    passage = random_text(rng, 30)
    base_text = random_text(rng, 120)
    long_text = random_text(rng, 3000)
    texts = [
        None,
        "",
        "short",
        "x" * 49,
        "x" * 50,
        "x" * 6000,
        "ab" * 400,
        "b" + "ab" * 40,
        "가나다" * 30,
        "각나다" * 30,
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 8))} {passage} {random_text(rng, rng.randint(0, 8))}"
        for _ in range(40)
    ]
    texts += [base_text] * 25 + [
        base_text[:i] + "é" + base_text[i + 1 :] for i in range(5, 700, 45)
    ]
    texts += [
        long_text,
        long_text[9000:9049],
        long_text[5000:5050] + long_text[100:400],
        random_text(rng, 40) * 2,
        "\0" * 70,
        "\0" * 60,
    ]
    rng.shuffle(texts)
    duplicate_text = random_text(rng, 20)
    split_text = random_text(rng, 12)
    rows = [(7 * i - 100, text) for i, text in enumerate(texts)]
    # These three rows contain a duplicate only if matches incorrectly cross document boundaries.
    rows += [(901, split_text[:35]), (902, split_text[35:]), (903, split_text)]
    rows += [
        (None, base_text),
        (None, duplicate_text + "!"),
        (900, duplicate_text),
        (900, duplicate_text),
    ]
    return rows


def test_record_packing_round_trips_at_any_width():
    layout = RecordLayout(2, 256, 257, 2**40, UINT64_LIMIT)
    records = np.array(
        [[0, 1, 1], [255, 0, 7], [256, 0, 3], [2**40 - 1, 0, 9], [-1, 2**63 - 1, 0]]
    )
    destinations, payloads = layout.parcels(np.array([70_000, 3, 70_000]), records)
    assert layout.size == 17 and destinations.tolist() == [3, 70_000]
    assert layout.decode(payloads).tolist() == records[:, [1, 0, 2]].tolist()
    assert layout.decode(pa.array([None], pa.binary())).shape == (5, 0)


def test_composite_sort_keys_preserve_order_beyond_64_bits():
    rng = np.random.default_rng(1)
    records = rng.choice([0, 1, 2**40, 2**62, 2**62 + 1], (4, 200))
    keys = composite_sort_keys(records)
    rows = records.T.tolist()
    assert (keys[:, None] < keys).tolist() == [
        [row < other for other in rows] for row in rows
    ]


@pytest.mark.parametrize(("depth", "alphabet"), [(9, 2), (81, 2), (20, 5000)])
def test_suffixes_are_sorted_into_balanced_buckets(cramped_spark, depth, alphabet):
    rng = random.Random(depth)
    layout = RecordLayout(alphabet)
    strings = [rng.choices([0, alphabet - 1], k=length) for length in range(1, 40)] + [
        [0] * 80,
        [0, 1, 1] * 26,
    ] * 12
    bounds = TextBounds(alphabet, sum(map(len, strings)), 80)
    rows = [
        (block, layout.encode([np.array(string)]).tobytes())
        for block, string in enumerate(strings)
    ]
    suffix_array = sort_suffixes(
        BlockedText(make_df(cramped_spark, BLOCKS_SCHEMA, rows), len(strings), bounds),
        depth,
        128,
    )
    buckets_df = suffix_array.scan(
        lambda bucket, suffixes, _: [([bucket], [suffixes[0]])],
        "no int, places array<bigint>",
    )
    buckets = [positions for _, positions in sorted(buckets_df.collect())]

    positions = [
        divmod(position, bounds.span) for bucket in buckets for position in bucket
    ]
    assert sorted(positions) == [
        (block, offset)
        for block, string in enumerate(strings)
        for offset in range(len(string))
    ]
    prefixes = [strings[block][offset : offset + depth] for block, offset in positions]
    assert prefixes == sorted(prefixes)
    assert len(buckets) > 10 and max(map(len, buckets)) < 3 * 128
    if depth < 80:
        assert max(len(list(run)) for _, run in groupby(prefixes)) > 3 * 128


@pytest.mark.parametrize(("length", "shares"), [(50, 1), (13, 2), (1, 1)])
def test_dedup_matches_brute_force_on_edge_cases(cramped_spark, length, shares):
    rows = edge_case_documents()
    result = remove_repeated_bytes(
        documents(cramped_spark, rows), length, bucket_size=1500, shares=shares
    )
    assert_rows(result, brute_force(rows, length))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "alone " * 20)]], ids=["empty", "nothing shared"]
)
def test_tables_without_duplicates_are_unchanged(cramped_spark, rows):
    assert_rows(
        remove_repeated_bytes(documents(cramped_spark, rows), 20), brute_force(rows, 20)
    )


def test_unique_text_is_filtered_out_before_sorting(spark):
    rng = random.Random(2)
    passage = random_text(rng, 20)
    rows = [
        (doc_id, f"{random_text(rng, 400)} {passage} {random_text(rng, 400)}")
        for doc_id in range(30)
    ]
    shared_passages = find_shared_passages(
        select_keyed_texts(documents(spark, rows)), 200_000, WindowShard(50, 25)
    ).collect()
    assert {row.id for row in shared_passages} == set(range(30))
    assert sum(len(row.passage) for row in shared_passages) < 0.1 * sum(
        len(text) for _, text in rows
    )


def test_dedup_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, deduplicated, n_bytes, n_removed, spans in brute_force(
            load_shared_rows("documents"), 50
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, data_dir("sf0.01")), expected)


def test_wide_rows_use_small_row_groups_and_read_partitions(spark, monkeypatch):
    session = spark.newSession()
    row_group_sizes = []
    partition_sizes = []
    session.conf.set("spark.sql.files.minPartitionNum", 1)

    def stage_wide_rows(texts, *_):
        random_bytes_udf = udf(
            lambda seed: random.Random(seed).randbytes(1 << 20), "binary"
        )
        blocks = stage(
            session.range(48, numPartitions=1).select(
                random_bytes_udf("id").alias("symbols")
            )
        )
        metadata = pq.read_metadata(urlparse(blocks.inputFiles()[0]).path)
        row_group_sizes.extend(
            metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
        )
        partition_sizes.extend(
            row["count"]
            for row in blocks.groupBy(spark_partition_id()).count().collect()
        )
        return texts.limit(0).selectExpr(
            "id", "digest", "named_struct('first', 0L, 'stop', 0L) AS span"
        )

    monkeypatch.setattr(suffix_dedup, "_repeated_spans", stage_wide_rows)
    remove_repeated_bytes(documents(session, [(1, "text")]), 50)
    assert (
        sum(partition_sizes) == 48
        and max(row_group_sizes) <= 4
        and max(partition_sizes) <= 16
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None
