"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from tidelog.folders import materialize
from tidelog.functions.numbers import is_finite
from tidelog.functions.times import DAY_MS, floor_div
from tidelog.session import run_concurrently

RFM_FEATURES = ("visits", "mean_receipt", "idle_days")

_CELL_WIDTH = 0.1
_KMEANS_RESTARTS = 4


def compute_rfm_features(visits: DataFrame, now_ms: int) -> DataFrame:
    """Compute each customer's visit count, mean amount paid and days since the last visit.

    Soft-deleted visits and visits without a creation time are excluded.
    """
    receipt = col("receipt")
    idle_days = floor_div(now_ms - F.max("created_at"), DAY_MS)
    return (
        visits.where("is_deleted = 0 AND created_at IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("visits"),
            coalesce(avg(when(receipt > 0, receipt)), lit(0.0)).alias("mean_receipt"),
            greatest(idle_days, lit(0)).alias("idle_days"),
        )
    )


def with_segments(rfm: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each customer's `segment` using k-means on log-transformed, standardized RFM features.

    Customers are first binned into a fine grid, and k-means runs on the weighted cells. This
    makes the cost of each iteration independent of the customer count, so it is cheap to train
    with several seeds and keep the best model.
    """
    rfm = materialize(rfm, "habits")
    features = _standardize_features(rfm)
    cells = (
        rfm.groupBy(*(floor(feature / _CELL_WIDTH) for feature in features))
        .agg(array(*map(avg, features)).alias("centre"), count("*").alias("customers"))
        .select(array_to_vector(col("centre")).alias("features"), "customers")
    )
    cells = materialize(cells, "cells")
    if cells.count() < 2:
        return rfm.withColumn("segment", lit(0))

    estimators = (
        KMeans(
            k=num_segments,
            weightCol="customers",
            seed=seed,
            maxIter=50,
            tol=_CELL_WIDTH / 10,
        )
        for seed in range(_KMEANS_RESTARTS)
    )
    models = run_concurrently(
        rfm.sparkSession, [partial(kmeans.fit, cells) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(
        rfm.withColumn("features", array_to_vector(array(*features)))
    )
    return predictions.select(*rfm.columns, col("prediction").alias("segment"))


def _standardize_features(rfm: DataFrame) -> list[Column]:
    """Return z-scores of the log features. Non-finite values and constant features map to 0."""
    log_features = [when(is_finite(log1p(name)), log1p(name)) for name in RFM_FEATURES]
    stats = rfm.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    return [
        coalesce(try_divide(value - mean, lit(stddev)), lit(0.0))
        for value, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
