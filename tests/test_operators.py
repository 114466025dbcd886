"""Test operators against brute-force references and cover options unused by job defaults."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from millrace.functions.payloads import number, with_parsed_body
from millrace.operators import buckets, statistics
from millrace.operators.changes import apply_changes, compare_tables
from millrace.operators.mappings import FieldMapping, apply_mapping
from millrace.operators.outliers import local_outlier_factors
from millrace.operators.spatial import compute_coverage
from millrace.operators.views import Role, apply_role_filters
from millrace.plans.geo.sql import AREA_COVERAGE
from millrace.sources.catalog import read_table
from tests.support import assert_rows, make_df, write_input, run_sql


def test_percentiles_are_exact_from_ranks_and_band_summaries(slicing_spark):
    rng = random.Random(4)
    groups = {
        "one to twenty": [float(n) for n in range(1, 21)],
        "single": [-1.5],
        "mixed": [
            rng.choice([0.0, 7.0, 5e-324, rng.gauss(0, 100)]) for _ in range(900)
        ],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(slicing_spark, "key string, value double", rows)
    assert expected[0][3] == 19
    assert_rows(statistics.percentiles(df, ["key"], "value", percentiles), expected)
    counts_df = (
        df.dropna().groupBy("key", "value", statistics.band_index("value")).count()
    )
    bands_df = statistics.merge_band_summaries(
        statistics.to_band_summaries(counts_df, ["key"], "value"), ["key"]
    )
    stats_df = statistics.describe_bands(
        bands_df, lambda _: counts_df, ["key"], "value", percentiles
    )
    assert_rows(stats_df.select("key", *percentiles), expected)


def test_terms_buckets_apply_include_min_count_and_missing(spark):
    rows = [(["ab", "ab", "b"],), (["ab", "ac", "b"],), ([],), (None,), ([None],)]
    df = make_df(spark, "tags array<string>", rows)
    buckets_df = buckets.terms_buckets(
        df, "tags", 5, min_count=2, missing="absent", include="a.*"
    )
    assert_rows(buckets_df, [("absent", 3, 1), ("ab", 2, 2)])


def test_composite_buckets_paginate_without_gaps_or_overlap(spark):
    df = spark.range(60).select((col("id") % 3).alias("a"), (col("id") % 2).alias("b"))
    aggs = [F.count("*").alias("n")]
    first_page = buckets.composite_buckets(df, ["a", "b"], aggs, 3).collect()
    second_page = buckets.composite_buckets(
        df, ["a", "b"], aggs, 9, after=first_page[-1][:2]
    ).collect()
    assert first_page + second_page == [(a, b, 10) for a in range(3) for b in range(2)]


def test_range_buckets_keep_empty_ranges(spark):
    df = make_df(spark, "price int", [(-1,), (9,), (20,), (None,)])
    buckets_df = buckets.filter_buckets(
        df, buckets.bands("price", [10, 20]), {"top": (F.max, "price")}
    )
    assert_rows(buckets_df, [("0-10", 2, 9), ("10-20", 0, None), ("20+", 1, 20)])


def test_histogram_fills_empty_buckets_up_to_extreme_outlier(spark):
    histogram_df = buckets.histogram(
        make_df(spark, "x bigint", [(-1,), (500_000,)]), "x", 2
    )
    start = col("bucket_start")
    summary_df = histogram_df.agg(
        F.count("*"), count_distinct(start), F.min(start), F.sum("doc_count")
    )
    assert_rows(summary_df, [(250_002, 250_002, -2, 2)])


@pytest.mark.parametrize(
    ("dynamic", "error", "extra"),
    [
        ("strict", "unknown_field", ()),
        ("ignore", None, ()),
        ("keep", None, ('{"colour":"red"}',)),
    ],
)
def test_mappings_handle_undeclared_fields(spark, dynamic, error, extra):
    payload_df = make_df(
        spark,
        "text string",
        [('{"doc":{"code":"too long","price":"2","colour":"red"}}',)],
    )
    documents_df = with_parsed_body(
        payload_df, "text", "doc map<string, variant>"
    ).select("body.doc")
    fields = {
        "code": FieldMapping(ignore_above=3),
        "price": FieldMapping(number),
        "unit": FieldMapping(null_value="piece"),
    }
    mapped_df = apply_mapping(documents_df, "doc", fields, dynamic).drop("doc")
    assert_rows(mapped_df, [(*extra, None, 2.0, "piece", error)])


def test_applying_cdc_changes_reproduces_new_table(spark):
    old_df = make_df(
        spark, "id int, value string", [(1, "same"), (2, "old"), (3, "gone"), (4, None)]
    )
    new_df = make_df(
        spark, "id int, value string", [(1, "same"), (2, None), (4, None), (5, "new")]
    )
    changes_df = (
        compare_tables(old_df, new_df, "id", ["value"])
        .dropna(subset=["operation"])
        .select("*", "after.*")
    )
    assert_rows(
        changes_df.select("id", "operation"),
        [(2, "UPDATE"), (3, "DELETE"), (5, "INSERT")],
    )
    assert_rows(
        apply_changes(old_df, changes_df, ["id"], ["id"], col("operation") == "DELETE"),
        new_df,
    )


def test_deny_overrides_allow_including_nested_fields(spark):
    schema = "order_id int, order_note string, cost int, customer struct<name string, card string>"
    df = make_df(
        spark,
        schema,
        [(1, "x", 2, {"name": "n", "card": "made up"}), (None, "y", 3, None)],
    )
    role = Role(
        "order_id > 0", allow=["order_*", "customer"], deny=["*_note", "customer.card"]
    )
    assert_rows(apply_role_filters(df, role), [(1, ("n",))])


def test_splitting_dense_cells_preserves_coverage(spark, tmp_path):
    rng = random.Random(5)

    def random_point() -> dict:
        lon = rng.choice([-180, 179]) + rng.randrange(17) / 16
        return {"lat": 60 + rng.randrange(17) / 16, "lon": lon}

    def random_area() -> dict:
        if rng.random() < 0.5:
            return {
                "kind": "circle",
                "center": random_point(),
                "radius_m": rng.uniform(0, 90_000),
            }
        vertices = [random_point() for _ in range(9)]
        return {
            "kind": "polygon",
            "ring": [vertex for vertex in vertices if vertex["lon"] > 0],
        }

    points = [random_point() | {"place_id": place_id} for place_id in range(500)]
    places = [
        {
            "place_id": p["place_id"],
            "geo_point": f"[{p['lon']},{p['lat']}]",
            "service_area": random_area(),
        }
        for p in points
    ]
    input_dir = write_input(tmp_path, "places", places)
    areas_df = read_table(spark, input_dir, "places").select(
        col("place_id").alias("area_id"), "service_area.*"
    )
    points_df = make_df(spark, "lat double, lon double, place_id bigint", points)
    coverage_df = points_df.join(
        compute_coverage(points_df, areas_df, max_pairs=100), ["lat", "lon"]
    ).drop("lat", "lon")
    assert_rows(coverage_df, run_sql(AREA_COVERAGE, input_dir))


def _outlier_factors(values: np.ndarray, k: int) -> np.ndarray:
    std = values.std(axis=0)
    points = (values - values.mean(axis=0)) / np.where(std > 0, std, 1)
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(distances, math.inf)
    neighbors = np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    knn_distances = np.take_along_axis(distances, neighbors, axis=1)
    density = 1 / (
        np.maximum(knn_distances, knn_distances[:, -1][neighbors]).mean(axis=1) + 1e-10
    )
    return density[neighbors].mean(axis=1) / density


@pytest.mark.parametrize(
    ("session", "count"), [("spark", 4), ("spark", 900), ("slicing_spark", 900)]
)
def test_outlier_factors_match_brute_force_with_many_duplicates(
    request, session, count
):
    values = np.random.default_rng(6).lognormal(size=(count, 3))
    values[::3] = values[0]
    values[:, 2] = 7
    rows = [(f"{i:04d}", *row) for i, row in enumerate(values.tolist())]
    df = make_df(
        request.getfixturevalue(session),
        "id string, a double, b double, constant double",
        rows,
    )
    factors = (
        local_outlier_factors(df, "id", ["a", "b", "constant"], 5)
        .orderBy("id")
        .collect()
    )
    assert [row.lof for row in factors] == pytest.approx(
        _outlier_factors(values, 5), rel=1e-6
    )


def test_single_row_is_not_an_outlier(spark):
    df = make_df(spark, "id string, a double", [("only", 1.0)])
    assert_rows(local_outlier_factors(df, "id", ["a"], 5), [("only", 1.0, [0.0])])
