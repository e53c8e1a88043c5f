"""Models over source visits: identity resolution, segmentation, fraud scoring and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tidelog.analytics.forecast import forecast_hourly_visits
from tidelog.analytics.fraud import score_visits
from tidelog.analytics.identities import resolve_identities
from tidelog.analytics.segments import compute_rfm_features, with_segments
from tidelog.functions.times import utc_millis
from tidelog.sources.dataset import read_table

YEAR_START_MS = utc_millis("2025-01-01")
OCTOBER_MS = utc_millis("2025-10-01")
DECEMBER_MS = utc_millis("2025-12-01")
YEAR_END_MS = utc_millis("2026-01-01")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared phone numbers and total each group's points."""
    app_users = read_table(spark, data_dir, "app_users")
    return resolve_identities(read_table(spark, data_dir, "visits"), app_users)


def customer_segments(
    spark: SparkSession, data_dir: str, now_ms: int = YEAR_END_MS
) -> DataFrame:
    """Assign customers to four segments by recency, frequency and monetary value (RFM)."""
    return with_segments(
        compute_rfm_features(read_table(spark, data_dir, "visits"), now_ms)
    )


def fraud_scores(
    spark: SparkSession, data_dir: str, cutoff_ms: int = OCTOBER_MS
) -> DataFrame:
    """Score visits since `cutoff_ms` for review, training on staff fraud flags of older visits."""
    return score_visits(read_table(spark, data_dir, "visits"), cutoff_ms)


def visit_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare December's hourly new visits with a forecast from the previous eleven months."""
    visits = read_table(spark, data_dir, "visits")
    return forecast_hourly_visits(visits, YEAR_START_MS, DECEMBER_MS, YEAR_END_MS)
