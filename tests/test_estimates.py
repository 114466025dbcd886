"""Check that the sampling, approximation and machine learning jobs stay within their error bounds."""

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from millrace.operators.supervised import LinearModel
from millrace.plans.activity.streams import approx_active_users
from millrace.plans.learning import models
from millrace.plans.logs.reports import approx_latency_trend
from millrace.plans.logs.upkeep import log_sample
from millrace.plans.search.similar import catalog_recommendations
from millrace.plans.search.sql import PRODUCT_PAIR_SCORES
from millrace.sources.catalog import read_table
from tests.odd_rows import after, events
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    write_input,
    sorted_rows,
    stored,
)


def _read_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def test_log_sample_is_uniform_and_depends_only_on_log_id(spark, tmp_path):
    logs = _read_rows("service_logs")
    sampled_ids = {
        row.log_id for row in log_sample(spark, data_dir("sf0.01")).collect()
    }
    groups = defaultdict(list)
    for log in logs:
        for group in ("all", log["service"], log["level"], log["ts"].date()):
            groups[group].append(log["log_id"] in sampled_ids)
    assert all(
        abs(sum(g) - len(g) / 10) <= 1.5 * math.sqrt(len(g)) + 2
        for g in groups.values()
    )

    subset = [{"log_id": log["log_id"], "ts": after(0)} for log in logs[::-2]]
    resampled_ids = {
        row.log_id
        for row in log_sample(
            spark, write_input(tmp_path, "service_logs", subset)
        ).collect()
    }
    assert resampled_ids == sampled_ids & {log["log_id"] for log in subset}


def test_active_user_estimates_merge_across_days_and_batches(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for day, users in enumerate([range(30_000), range(20_000, 50_000)]):
        logins = [
            (f"u{user}", "login", -86_400 * day, {"country": "KR"}) for user in users
        ]
        write_input(
            input_dir,
            "user_events",
            events(*logins, ("", "login", 0), (None, "login", 0)),
        )
        estimates = {
            row[:3]: row[3]
            for row in sorted_rows(approx_active_users(spark, input_dir, output_dir))
        }
    assert estimates.pop(("all", "*", "N/A")) == 1
    assert estimates["day", "2024-04-29", "*"] == pytest.approx(30_000, rel=0.05)
    assert estimates["month", "2024-04", "KR"] == pytest.approx(50_000, rel=0.05)
    assert len(estimates) == 10


def test_latency_percentiles_are_within_one_percent_rank_error(spark):
    groups = defaultdict(list)
    for log in _read_rows("service_logs", "sf0.1"):
        if log["http"] and log["http"]["response_time"] is not None:
            for grain, width in {"5m": 300, "1d": 86_400, "all": 2**40}.items():
                groups[grain, log["ts"].timestamp() // width * width].append(
                    log["http"]["response_time"]
                )
    result = sorted_rows(approx_latency_trend(spark, data_dir("sf0.1")))
    assert len(result) == len(groups)
    for grain, start, count, mean, *estimates in result:
        latencies = sorted(groups[grain, start.timestamp()])
        assert (count, mean) == (
            len(latencies),
            pytest.approx(statistics.fmean(latencies)),
        )
        for percentile, estimate in zip((50, 95, 99), estimates):
            low = max(count * (percentile - 1) // 100, 1)
            high = min(-(-count * (percentile + 1) // 100), count)
            assert latencies[low - 1] <= estimate <= latencies[high - 1]


@pytest.mark.parametrize(
    ("partitions", "batch_rows", "block_rows"), [(8, 10_000, 1000), (3, 50, 60)]
)
def test_recommendations_are_exact_regardless_of_partitioning(
    spark, partitions, batch_rows, block_rows
):
    session = spark.newSession()
    input_dir = data_dir("sf0.01")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    expected_sql = f"""
        SELECT product_id, row_number() OVER best_first AS rank_no, similar_id, score FROM ({PRODUCT_PAIR_SCORES})
        WINDOW best_first AS (PARTITION BY product_id ORDER BY round(score, 9) DESC, similar_id)
        QUALIFY rank_no <= 10"""
    recommendations_df = catalog_recommendations(
        session, input_dir, block_rows=block_rows
    )
    assert_matches_sql(recommendations_df, expected_sql, input_dir)


def test_price_regression_handles_high_cardinality_categories(spark, tmp_path):
    products = [
        {
            "product_id": f"p{i}",
            "category": f"c{i % 5000}",
            "price": Decimal(100 + i % 5000 * 37 % 5000),
        }
        for i in range(50_000)
    ]
    pdf = models.price_regression(
        spark, write_input(tmp_path, "products", products)
    ).toPandas()
    prices = pdf.price.astype(float)
    is_holdout = ~pdf.is_training
    mae, baseline_mae = (
        (pred - prices)[is_holdout].abs().mean()
        for pred in (pdf.predicted_price, prices.median())
    )
    assert mae < 0.1 * baseline_mae


def test_price_regression_fits_on_training_rows_only(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    output_dir = tmp_path / "output"
    predictions_df = models.price_regression(spark, input_dir, output_dir)
    rows = predictions_df.collect()
    training_prices = {
        row.product_id: float(row.price) for row in rows if row.is_training
    }
    holdout_rows = [row for row in rows if row.price and not row.is_training]
    median = statistics.median(training_prices.values())
    mae = statistics.fmean(
        abs(row.predicted_price - float(row.price)) for row in holdout_rows
    )
    assert mae < 0.4 * statistics.fmean(
        abs(median - float(row.price)) for row in holdout_rows
    )
    assert rows[0].top_features[0] == "category" and len(rows[0].top_features) == 5

    metrics = stored(spark, output_dir, "quality").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    expected_df = predictions_df.select("product_id", "predicted_price")
    saved_model = LinearModel.load(spark, metrics.model_path)
    scored_df = models.predict_prices(
        saved_model, read_table(spark, input_dir, "products")
    )
    assert_rows(scored_df.select(*expected_df.columns), expected_df)

    repriced = [
        (
            row | {"price": Decimal(1)}
            if row["price"] and row["product_id"] not in training_prices
            else row
        )
        for row in _read_rows("products")
    ]
    blank_row = {"product_id": "blank", "doc_version": 1, "attributes": [None]}
    rerun_df = models.price_regression(
        spark, write_input(tmp_path / "data", "products", [*repriced, blank_row])
    )
    assert_rows(
        rerun_df.where("product_id <> 'blank'").select(*expected_df.columns),
        expected_df,
    )
    assert math.isfinite(rerun_df.where("product_id = 'blank'").first().predicted_price)


def test_predicts_churn_for_holdout_users(spark, tmp_path):
    rows = models.churn_classification(spark, data_dir("sf0.1"), tmp_path).collect()
    churned_scores, retained_scores = (
        [
            row.churn_probability
            for row in rows
            if row.churned is label and not row.is_training
        ]
        for label in (True, False)
    )
    auc = statistics.fmean(
        (a > b) + (a == b) / 2 for a in churned_scores for b in retained_scores
    )
    assert auc > 0.78
    assert stored(spark, tmp_path, "quality").first().area_under_roc == pytest.approx(
        auc
    )
    assert not any(row.is_training for row in rows if row.churned is None)
    assert all(
        math.isclose(row.churn_probability + row.stay_probability, 1) for row in rows
    )


def test_detects_injected_outlier_and_reports_main_feature(spark, tmp_path):
    profiles = _read_rows("user_profiles")
    outlier = {
        "change_id": -1,
        "user_id": "planted",
        "changed_at": after(0),
        "deleted": False,
    }
    outlier |= {"monthly_spend": 70.0, "visits": 9, "tickets": 60, "days_inactive": 15}
    rows = models.customer_outliers(
        spark, write_input(tmp_path, "user_profiles", [*profiles, outlier])
    ).collect()
    rows.sort(key=lambda row: -row.lof)
    outlier_count = math.ceil(len(rows) / 20)
    assert (rows[0].user_id, rows[0].main_feature) == ("planted", "tickets")
    assert [row.is_outlier for row in rows] == [True] * outlier_count + [False] * (
        len(rows) - outlier_count
    )
