"""Forecast the number of visits created per hour."""

from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    try_divide,
    when,
)

from tidelog.folders import materialize
from tidelog.functions.times import DAY_MS, HOUR_MS, window_start

WEEK_MS = 7 * DAY_MS


def forecast_hourly_visits(
    visits: DataFrame, train_start_ms: int, start_ms: int, end_ms: int
) -> DataFrame:
    """Return the `actual` and `forecast` visit counts for each hour in [`start_ms`, `end_ms`).

    The model is trained only on [`train_start_ms`, `start_ms`). All three bounds must be aligned
    to the hour. The forecast is a linear trend multiplied by an hour-of-week seasonal factor. Both
    are estimated with medians, so they are robust to outliers such as a bulk import that puts a
    year of visits into one hour. The input is scanned once to compute hourly counts, and all
    later steps use those counts.
    """
    created_at = col("created_at")
    hour = col("hour_start")
    counts = (
        visits.where((created_at >= train_start_ms) & (created_at < end_ms))
        .groupBy(window_start(created_at, HOUR_MS).alias("hour_start"))
        .count()
    )
    calendar = visits.sparkSession.range(train_start_ms, end_ms, HOUR_MS, 1).toDF(
        "hour_start"
    )
    actual = coalesce("count", lit(0)).alias("actual")
    hourly = materialize(
        calendar.join(counts, "hour_start", "left").select(hour, actual), "hours"
    )

    week_offset = (hour - start_ms) / WEEK_MS
    weekly = (
        hourly.where(hour < start_ms)
        .groupBy(floor(week_offset))
        .agg(avg(week_offset), avg("actual"))
    )
    intercept, slope, median_rate = _fit_theil_sen(
        [row[1:] for row in weekly.collect()]
    )
    trend = greatest(intercept + slope * week_offset, lit(median_rate / 10))
    detrended = when(hour < start_ms, try_divide("actual", trend))
    seasonality = percentile(detrended, 0.5).over(
        Window.partitionBy(pmod(hour, lit(WEEK_MS)))
    )
    forecasts = hourly.withColumn("forecast", coalesce(trend * seasonality, lit(0.0)))
    return forecasts.where(hour >= start_ms)


def _fit_theil_sen(points: list[tuple[float, float]]) -> tuple[float, float, float]:
    """Fit a Theil-Sen regression and return the intercept, slope and median y value."""
    slopes = [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)]
    slope, points = median(slopes or [0.0]), points or [(0.0, 0.0)]
    return median(y - slope * x for x, y in points), slope, median(y for _, y in points)
