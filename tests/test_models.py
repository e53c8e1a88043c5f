"""Evaluate models on held-out data or against a NumPy reference implementation."""

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.datasets import JANUARY, MARCH, table, visit
from tidelog.analytics.forecast import forecast_hourly_visits
from tidelog.analytics.fraud import score_visits
from tidelog.analytics.segments import RFM_FEATURES, compute_rfm_features, with_segments
from tidelog.functions.times import HOUR_MS, utc_millis
from tidelog.operators.delta import update_where
from tidelog.plans import models
from tidelog.sources.dataset import read_table

FORECAST_BOUNDS_MS = (models.YEAR_START_MS, models.DECEMBER_MS, models.YEAR_END_MS)


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def reference_kmeans_labels(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@pytest.mark.parametrize("scale", ["0.001", "0.01", "0.1"])
def test_segment_inertia_is_close_to_best_reference_kmeans_run(
    spark, sample_dirs, scale
):
    customers_pdf = (
        models.customer_segments(spark, sample_dirs[scale]).toArrow().to_pandas()
    )
    log_features = np.log1p(customers_pdf[list(RFM_FEATURES)].to_numpy(dtype=float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    best_inertia = min(
        compute_inertia(scaled_features, reference_kmeans_labels(scaled_features, seed))
        for seed in range(20)
    )
    assert set(customers_pdf.segment) == {0, 1, 2, 3}
    assert (
        compute_inertia(scaled_features, customers_pdf.segment.to_numpy())
        <= 1.1 * best_inertia
    )


def test_every_customer_has_rfm_features_and_segment(spark, data_dir):
    expected_sql = f"""
        SELECT customer_id, count(*) AS visits,
               coalesce(avg(receipt) FILTER (receipt > 0), 0) AS mean_receipt,
               greatest(({models.YEAR_END_MS} - max(created_at)) // 86400000, 0) AS idle_days
        FROM visits WHERE is_deleted = 0 AND created_at IS NOT NULL GROUP BY customer_id"""
    customers_df = models.customer_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 3"
    )
    assert_matches_sql(customers_df.drop("segment"), expected_sql, data_dir)


def test_customers_with_identical_features_share_segment(spark):
    rows = [
        visit(customer_id, JANUARY, 1, customer_id=customer_id, receipt=math.nan)
        for customer_id in "abc"
    ]
    customers_df = with_segments(
        compute_rfm_features(table(spark, "visits", rows), MARCH)
    )
    assert len({customer.segment for customer in customers_df.collect()}) == 1


def test_fraud_scores_meet_auc_threshold_on_holdout(spark, sample_dirs):
    scored_pdf = models.fraud_scores(spark, sample_dirs["0.1"]).toArrow().to_pandas()
    is_fraud = scored_pdf.is_fraud != 0
    mean_rank = scored_pdf.score.rank()[is_fraud].mean()
    roc_auc = (mean_rank - (is_fraud.sum() + 1) / 2) / (~is_fraud).sum()
    assert roc_auc >= 0.75


def test_every_holdout_visit_is_scored(spark, data_dir):
    scored_df = models.fraud_scores(spark, data_dir).where("score BETWEEN 0 AND 1")
    expected_sql = (
        f"SELECT id, is_fraud FROM visits WHERE created_at >= {models.OCTOBER_MS}"
    )
    assert_matches_sql(scored_df.drop("score"), expected_sql, data_dir)


def test_fraud_scores_have_no_target_leakage(spark, sample_dir):
    visits_df = read_table(spark, sample_dir, "visits")
    post_event_values = dict.fromkeys(
        (
            "is_fraud",
            "updated_at",
            "seen",
            "state",
            "remaining",
            "expired",
            "is_deleted",
        ),
        1,
    )
    altered_df = update_where(
        visits_df, visits_df.created_at >= models.OCTOBER_MS, post_event_values
    )
    original_scores, altered_scores = (
        dict(score_visits(df, models.OCTOBER_MS).select("id", "score").collect())
        for df in (visits_df, altered_df)
    )
    assert original_scores == pytest.approx(altered_scores, abs=1e-6)


def test_scores_are_constant_without_fraud_in_training_data(spark):
    rows = [
        visit("a", JANUARY, 1),
        visit("b", MARCH, 1, is_fraud=1),
        visit("c", MARCH, 1, receipt=9.0),
    ]
    assert collect_sorted_rows(score_visits(table(spark, "visits", rows), MARCH)) == [
        ("b", 0, 1),
        ("c", 0, 0),
    ]


@pytest.mark.parametrize("burst", [False, True])
def test_forecast_outperforms_constant_baseline(spark, sample_dirs, burst):
    visits_df = read_table(spark, sample_dirs["0.1"], "visits").select("created_at")
    november_df = visits_df.where(
        visits_df.created_at.between(
            utc_millis("2025-11-01"), FORECAST_BOUNDS_MS[1] - 1
        )
    )
    baseline = november_df.count() / (30 * 24)
    if burst:
        bulk_import_df = spark.range(20_000).selectExpr(
            f"{utc_millis('2025-11-20T03:00')}"
        )
        visits_df = visits_df.union(bulk_import_df)
    hourly_rows = forecast_hourly_visits(visits_df, *FORECAST_BOUNDS_MS).collect()
    total_abs_error = sum(abs(row.forecast - row.actual) for row in hourly_rows)
    assert total_abs_error <= 0.6 * sum(
        abs(baseline - row.actual) for row in hourly_rows
    )


def test_every_hour_has_actual_count_and_forecast(spark, data_dir):
    counts = dict(
        fetch_sql_rows(
            f"SELECT created_at // {HOUR_MS}, count(*) FROM visits GROUP BY 1", data_dir
        )
    )
    hourly_rows = collect_sorted_rows(models.visit_volume_forecast(spark, data_dir))
    expected = [
        (hour_ms, counts.get(hour_ms // HOUR_MS, 0))
        for hour_ms in range(*FORECAST_BOUNDS_MS[1:], HOUR_MS)
    ]
    assert [row[:2] for row in hourly_rows] == expected
    assert all(0 <= forecast < math.inf for _, _, forecast in hourly_rows)


def test_forecast_has_no_lookahead_bias(spark, sample_dir):
    visits_df = read_table(spark, sample_dir, "visits")
    full_data_forecast, train_only_forecast = (
        dict(forecast_hourly_visits(df, *FORECAST_BOUNDS_MS).drop("actual").collect())
        for df in (
            visits_df,
            visits_df.where(visits_df.created_at < FORECAST_BOUNDS_MS[1]),
        )
    )
    assert full_data_forecast == pytest.approx(train_only_forecast)
