"""Approximate metrics from compact summaries, avoiding full-table sorts and shuffles."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidelog.analytics.monitoring import compute_daily_lag
from tidelog.folders import materialize, create_scratch_folder
from tidelog.operators.sketches import (
    build_hll_sketches,
    roll_up_sketches,
    estimate_split_points,
)
from tidelog.operators.skew import find_frequent_values
from tidelog.schemas import VISITS
from tidelog.sources.dataset import read_table
from tidelog.sources.key_filter import KeyBloomFilter
from tidelog.spec import MONTH

logger = logging.getLogger(__name__)

GROUPING_COLUMNS = (
    "id",
    "phone_number",
    "customer_id",
    "branch_id",
    "store_id",
    "cashier_id",
)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, per store and overall from HLL sketches."""
    log = read_table(spark, data_dir, "visit_log").withColumn(MONTH, VISITS.month())
    sketches = materialize(
        build_hll_sketches(log, ["store_id", MONTH], "customer_id"), "sketches"
    )
    return roll_up_sketches(sketches, ["store_id", MONTH], "customers")


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a change and the sync that replicated it."""
    runs = read_table(spark, data_dir, "sync_runs")
    log = read_table(spark, data_dir, "visit_log")
    return compute_daily_lag(runs, log, VISITS)


def approx_split_points(
    spark: SparkSession, data_dir: str, num_ranges: int = 20
) -> DataFrame:
    """Estimate `created_at` boundaries that split the source evenly for a parallel load."""
    return estimate_split_points(
        read_table(spark, data_dir, "visits"), "created_at", num_ranges
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find grouping-column values that account for at least `min_share` of the log's rows."""
    hot_keys = find_frequent_values(
        read_table(spark, data_dir, "visit_log"), GROUPING_COLUMNS, min_share
    )
    return hot_keys.toDF("column_name", "hot_value", "estimated_rows")


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hard-deleted visits using a Bloom filter of under two bytes per source id.

    May miss a few, but never reports a visit that is still in the source.
    """
    source_id_filter = KeyBloomFilter.build(
        read_table(spark, data_dir, "visits"),
        VISITS.key,
        create_scratch_folder(spark, "source_ids"),
    )
    logger.info(
        "The summary of the source's ids takes %d bytes", source_id_filter.size_bytes()
    )
    return source_id_filter.summarize_absent(
        read_table(spark, data_dir, "visit_log"),
        F.max("updated_at").alias("newest_version"),
        count("*").alias("stored_rows"),
    )
