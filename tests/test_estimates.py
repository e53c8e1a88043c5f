"""Check that estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import count

from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from tests.support import column
from tidelog.operators.sketches import estimate_split_points
from tidelog.plans import estimates
from tidelog.plans import sql_parts as sql
from tidelog.sources.key_filter import KeyBloomFilter


def assert_near_rank(
    sorted_values: list[int], value: int, quantile: float, error: float
) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = error * len(sorted_values) + 1
    assert min_rank <= max_rank, "not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_distinct_customers_at_every_rollup_level(spark, data_dir):
    exact_sql = f"""
        SELECT store_id, created_month, count(DISTINCT customer_id)
        FROM (SELECT *, {sql.CREATED_MONTH} AS created_month FROM visit_log)
        GROUP BY ROLLUP (store_id, created_month) HAVING count(*) > 0"""
    expected = {row[:2]: row[2] for row in fetch_sql_rows(exact_sql, data_dir)}
    actual = collect_sorted_rows(estimates.approx_distinct_customers(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=0.03, abs=1
    )


def test_lag_percentiles(spark, data_dir):
    started_ms = sql.millis_of("started_at")
    exact_sql = f"""
        SELECT {sql.day_of(started_ms)} AS run_day, list_sort(list({started_ms} - updated_at))
        FROM (SELECT updated_at, min(batch_id) AS run_id FROM visit_log
              WHERE updated_at > 0 GROUP BY id, updated_at)
        JOIN sync_runs USING (run_id) GROUP BY run_day"""
    expected = dict(fetch_sql_rows(exact_sql, data_dir))
    daily_stats = estimates.approx_replication_lag(spark, data_dir).collect()
    assert sorted(row.run_day for row in daily_stats) == sorted(expected)
    for row in daily_stats:
        lags = expected[row.run_day]
        assert (row.versions, row.max_lag_ms) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            assert_near_rank(
                lags, row[f"p{percentile}_ms"], percentile / 100, error=0.001
            )


def test_split_points(spark, data_dir):
    exact_sql = (
        "SELECT created_at FROM visits WHERE created_at IS NOT NULL ORDER BY created_at"
    )
    timestamps = [timestamp for (timestamp,) in fetch_sql_rows(exact_sql, data_dir)]
    split_points = collect_sorted_rows(estimates.approx_split_points(spark, data_dir))
    assert [point[0] for point in split_points] == (
        list(range(1, 20)) if timestamps else []
    )
    for split_no, boundary, rows_below in split_points:
        assert_near_rank(timestamps, boundary, split_no / 20, error=0.001)
        assert rows_below == bisect_left(timestamps, boundary)


def test_split_points_are_exact_input_values_beyond_double_precision(spark):
    df = spark.range(2**60 + 1, 2**60 + 100_001, 1000)
    for _, boundary, rows_below in estimate_split_points(df, "id", 4).collect():
        assert boundary == 2**60 + 1 + 1000 * rows_below


def test_hot_keys_are_exact(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{col_name}', {col_name}, count(*) FROM visit_log
            GROUP BY {col_name} HAVING 100 * count(*) >= (SELECT count(*) FROM visit_log)"""
        for col_name in estimates.GROUPING_COLUMNS
    )
    assert_rows_equal(
        collect_sorted_rows(estimates.approx_hot_keys(spark, data_dir)),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_orphan_detection_matches_anti_join(spark, data_dir):
    exact_sql = """SELECT id, max(updated_at), count(*)
               FROM visit_log ANTI JOIN visits USING (id) GROUP BY id"""
    assert_rows_equal(
        collect_sorted_rows(estimates.approx_orphan_screen(spark, data_dir)),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_large_bloom_filter_is_compact_with_no_false_negatives(spark, given):
    num_present, num_absent = 3_000_000, 20_000
    KeyBloomFilter.build(spark.range(num_present), ["id"], given)
    bloom_filter = KeyBloomFilter.load(given)
    assert bloom_filter.size_bytes() <= 1.85 * num_present + 2**20

    probes_df = spark.range(num_present - 100_000, num_present + num_absent)
    absent_via_broadcast = column(
        bloom_filter.summarize_absent(probes_df, count("*")), "id"
    )
    absent_via_join = column(
        bloom_filter.summarize_absent(probes_df, count("*"), broadcast_bytes=0), "id"
    )
    assert absent_via_broadcast == absent_via_join
    assert (
        absent_via_broadcast[0] >= num_present
        and len(absent_via_broadcast) >= 0.99 * num_absent
    )
