"""Bounded-size sketches for approximate distinct counts and quantiles."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from tidelog.session import create_local_dataframe

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 4000


def build_hll_sketches(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Build a HyperLogLog `sketch` of `column` for each group. Duplicates do not affect it."""
    # Hash the values first because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)
    return df.groupBy(*by).agg(sketch.alias("sketch"))


def roll_up_sketches(
    sketches_df: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Merge sketches to estimate distinct counts at every rollup level of `by`."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_df.rollup(*by).agg(estimate.alias(output_col))


def estimate_split_points(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Estimate boundaries that split a bigint column's non-null rows into similarly sized ranges.

    Returns a 1-based `split_no`, the `boundary` and the exact number of `rows_below` it. Uses two
    scans and no sort: one estimates the quantiles and the other counts the rows between them.
    """
    schema = "split_no int, boundary bigint, rows_below bigint"
    values_df = df.select(col(column).alias("value")).dropna()
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    double_value = col("value").cast("double")
    quantiles = values_df.agg(
        percentile_approx(double_value, probabilities, PERCENTILE_ACCURACY)
    ).first()[0]
    if quantiles is None:
        return create_local_dataframe(df.sparkSession, [], schema)

    # The estimates are doubles, so use the smallest stored value at or above each as the boundary.
    thresholds = sorted(set(quantiles))
    range_id = sum((double_value >= threshold).cast("int") for threshold in thresholds)
    range_stats = values_df.groupBy(range_id).agg(F.min("value"), count("*")).collect()
    min_values = {i: value for i, value, _ in range_stats}
    sizes = {i: size for i, _, size in range_stats}
    rows_below = list(accumulate(sizes.get(i, 0) for i in range(len(thresholds))))
    split_points = [
        (
            split_no,
            min_values[thresholds.index(quantile) + 1],
            rows_below[thresholds.index(quantile)],
        )
        for split_no, quantile in enumerate(quantiles, start=1)
    ]
    return create_local_dataframe(df.sparkSession, split_points, schema)
