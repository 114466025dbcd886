"""Test running and guarded totals against sequential Python references, with and without hot-key slicing."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc, expr, get, timestamp_micros, when

from millrace.operators import guarded, ordered
from millrace.operators.changes import check_versions
from millrace.operators.custom import BatchFold, Fold, flat_map, fold_by_key
from millrace.operators.guarded import _MAX_GROUP_ROWS
from millrace.operators.ranking import after_cursor, page, top_k_with_total
from tests.support import assert_rows, make_df, parse_utc


@pytest.fixture(params=["spark", "slicing_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def _skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 6 + [f"k{n}" for n in range(14)]
    values = [*range(-9, 10)] + [None] * 40
    return [
        (rng.choice(keys), position, rng.choice(values)) for position in range(count)
    ]


def test_running_aggregates_match_sequential_scan_per_key(session):
    rows = _skewed_rows(900)
    expected = []
    seen = defaultdict(list)
    key_counts = defaultdict(int)
    for key, _, _ in rows:
        key_counts[key] += 1
    for key, position, value in rows:
        preceding = [v for v in seen[key] if v is not None]
        seen[key].append(value)
        non_null = [v for v in seen[key] if v is not None]
        aggs = (
            sum(non_null) if non_null else None,
            max(preceding, default=None),
            preceding[-1] if preceding else None,
        )
        expected.append((key, position, value, len(seen[key]), *aggs, key_counts[key]))

    result_df = ordered.with_running_aggregates(
        make_df(session, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        number=ordered.row_number(),
        total=ordered.total("value"),
        record=ordered.running_max("value", inclusive=False),
        previous=ordered.latest("value", inclusive=False),
        size=ordered.row_count(),
    )
    assert_rows(result_df, expected)


def test_rows_with_identical_timestamps_are_sliced_evenly(slicing_spark):
    timestamp = parse_utc("2024-04-30T12:00:00.000123")
    rows = [("hot" if n % 3 == 0 else f"k{n}", timestamp, n) for n in range(6000)]
    df = make_df(slicing_spark, "key string, ts timestamp, id int", rows)
    sliced_df = ordered.slice_hot_keys(df, ["key"], ["ts", "id"], at_most=30)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    assert slice_sizes.pop(None) == 4000
    assert len(slice_sizes) >= 6 and max(slice_sizes.values()) < 500


def test_uniformly_distributed_keys_are_not_sliced(slicing_spark):
    df = slicing_spark.range(5000).withColumn("key", col("id") % 500)
    assert ordered.slice_hot_keys(df, ["key"], ["id"], at_most=16) is None


def test_guarded_sums_with_linked_rows_match_sequential_processing(session):
    rng = random.Random(2)
    accounts = ["hot"] * 8 + [f"a{n}" for n in range(8)]
    rows, expected, totals = [], [], defaultdict(int)
    for position in range(400):
        payer = rng.choice(accounts)
        payee = rng.choice(accounts)
        amount = rng.randint(1, 20)
        if rng.random() < 0.4:
            legs = [(payer, position, amount, None, None, None)]
            applied = True
        else:
            link = str(position) if rng.random() < 0.3 else None
            legs = [(payer, position, -amount, amount, link, False)]
            applied = totals[payer] >= amount
            legs += [(payee, position, amount, None, link, True)] if link else []
        for leg in legs:
            totals[leg[0]] += leg[2] * applied
            rows.append(leg)
            expected.append((*leg, applied, totals[leg[0]]))

    schema = "account string, place int, change bigint, at_least bigint, link string, follows boolean"
    assert_rows(
        _MAX_GROUP_ROWS(make_df(session, schema, rows), "account", ["place"]), expected
    )
    assert not all(row[-2] for row in expected)


@pytest.fixture
def folded_keys(monkeypatch):
    """Record the set of keys folded row by row in each pass of a guarded sum."""
    keys_per_pass, original_fold = [], guarded._fold

    def fold_spy(df, key, *args):
        keys_per_pass.append({row[0] for row in df.select(key).distinct().collect()})
        return original_fold(df, key, *args)

    monkeypatch.setattr(guarded, "_fold", fold_spy)
    return keys_per_pass


@pytest.mark.parametrize("partitions", [8, 64])
def test_sequential_hot_key_writes_skip_fold_even_with_duplicates(
    spark, folded_keys, partitions
):
    session = spark.newSession()
    session.conf.set(ordered.HOT_KEY_ROWS_CONF, "10")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    writes_df = session.range(20_000).selectExpr(
        "'hot' AS key", "id", "id div 2 AS version"
    )
    current_df = make_df(session, "key string, current_version bigint", [])
    result_df = check_versions(current_df, writes_df, "key", ["id"], "match")
    assert (
        result_df.where(
            "applied = (id % 2 = 0) AND version_after = version + 1"
        ).count()
        == 20_000
    )
    assert folded_keys == []


def test_cascading_rejections_refold_only_affected_accounts(slicing_spark, folded_keys):
    rows = [
        (f"other {position % 50}", position, 5, None, None, None)
        for position in range(10, 500)
    ]
    for position, (payer, payee) in enumerate(["ab", "bc"]):
        rows += [
            (payer, position, -5, 5, str(position), False),
            (payee, position, 5, None, str(position), True),
        ]
    schema = "account string, place int, change bigint, at_least bigint, link string, follows boolean"
    result_df = _MAX_GROUP_ROWS(
        make_df(slicing_spark, schema, rows), "account", ["place"]
    )
    assert_rows(
        result_df.where("NOT applied").select("account", "total"),
        [(account, 0) for account in "abbc"],
    )
    assert folded_keys == [{"a"}, {"b"}, {"c"}]


def test_pass_count_does_not_grow_with_rejection_chain_length(
    slicing_spark, folded_keys
):
    schema = "account int, place int, change bigint, at_least bigint, link string, follows boolean"
    pass_counts = []
    for chain_length in (6, 18):
        rows = [
            (100 + position % 50, position, 5, None, None, None)
            for position in range(20, 500)
        ]
        for payer in range(chain_length):
            rows += [
                (payer, payer, -5, 5, str(payer), False),
                (payer + 1, payer, 5, None, str(payer), True),
            ]
        result_df = _MAX_GROUP_ROWS(
            make_df(slicing_spark, schema, rows), "account", ["place"]
        )
        assert_rows(
            result_df.where("NOT applied").select("total"), [(0,)] * 2 * chain_length
        )
        assert max(map(max, folded_keys)) == chain_length
        pass_counts.append(len(folded_keys))
        folded_keys.clear()
    assert pass_counts == [4, 4]


def test_custom_fold_processes_each_key_in_order(session):
    rows = _skewed_rows(900)
    expected = defaultdict(str)
    for key, position, _ in rows:
        expected[key] += f"{position},"
    concat_fold = Fold(
        "seen string",
        lambda row: {"seen": f"{row['place']},"},
        lambda a, b: {"seen": a["seen"] + b["seen"]},
    )
    df = make_df(session, "key string, place int, value int", rows[::-1])
    assert_rows(
        fold_by_key(df, ["key"], ["place"], concat_fold), list(expected.items())
    )


def _collect_positions_fold() -> BatchFold:
    return BatchFold(
        "seen array<bigint>, stretches int",
        lambda batch: {"seen": batch["place"].to_pylist(), "stretches": 1},
        lambda left, right: {
            name: left[name] + right[name] for name in ("seen", "stretches")
        },
    )


def test_batch_fold_processes_hot_key_in_few_ordered_batches(session):
    df = session.range(45_000).select(
        when(col("id") % 3 == 0, "rare").alias("key"), col("id").alias("place")
    )
    rows_by_key = {
        row.key: row
        for row in fold_by_key(
            df, ["key"], ["place"], _collect_positions_fold()
        ).collect()
    }
    assert rows_by_key["rare"].seen == list(range(0, 45_000, 3))
    assert rows_by_key[None].seen == [i for i in range(45_000) if i % 3]
    assert 1 < rows_by_key[None].stretches < 100
    assert (
        fold_by_key(df.limit(0), ["key"], ["place"], _collect_positions_fold()).count()
        == 0
    )


def test_fold_distinguishes_nearly_equal_keys(spark):
    tags = get(
        expr("array(array('null'), array(null), array(), null)"),
        (col("id") % 4).cast("int"),
    )
    timestamp = timestamp_micros(col("id") % 25)
    df = spark.range(200).select(
        tags.alias("tags"), timestamp.alias("at"), col("id").alias("place")
    )
    results = fold_by_key(
        df, ["tags", "at"], ["place"], _collect_positions_fold()
    ).collect()
    assert sorted(row.seen for row in results) == [[i, i + 100] for i in range(100)]


def test_flat_map_emits_zero_or_more_rows_per_input(spark):
    result_df = flat_map(
        spark.range(3),
        lambda n: ((i, "x" * i) for i in range(n)),
        "at int, text string",
        "id",
    )
    assert_rows(result_df, [(1, 0, ""), (2, 0, ""), (2, 1, "x")])


def test_top_k_total_counts_all_rows_in_group(spark):
    hits_df = spark.range(1000).withColumn("search", col("id") % 10 == 0)
    top_k_df = top_k_with_total(hits_df, ["search"], [desc("id")], 2)
    assert_rows(
        top_k_df,
        [
            (999, False, 1, 900),
            (998, False, 2, 900),
            (990, True, 1, 100),
            (980, True, 2, 100),
        ],
    )


def test_cursor_pagination_resumes_after_previous_page(spark):
    df = spark.range(30).select((col("id") % 4).alias("rank"), "id")
    first_page, second_page = (
        page(df, ["rank", "id"], page_number, 10).collect() for page_number in (1, 2)
    )
    remaining_df = df.where(after_cursor(["rank", "id"], first_page[-1]))
    assert page(remaining_df, ["rank", "id"], 1, 10).collect() == second_page
