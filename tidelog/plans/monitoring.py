"""Replication monitoring: data freshness, scheduled sync runs and the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidelog.analytics import monitoring
from tidelog.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, utc_millis
from tidelog.operators import health
from tidelog.plans import sql_parts as sql
from tidelog.schemas import SOURCE_VISITS, VISITS
from tidelog.sources.dataset import read_table

FRESHNESS_CHECK_MS = utc_millis("2025-12-01T00:30")
LOOKBACKS_MS = (0, MINUTE_MS, 30 * MINUTE_MS, 6 * HOUR_MS, DAY_MS, 7 * DAY_MS)


def freshness_check(
    spark: SparkSession, data_dir: str, now_ms: int = FRESHNESS_CHECK_MS
) -> DataFrame:
    """Check whether the replica has a version from the last hour, overall and per store."""
    return health.check_freshness(
        read_table(spark, data_dir, "visit_log"), VISITS, "store_id", now_ms
    )


FRESHNESS_CHECK_SQL = f"""
    SELECT store_id, coalesce(max(updated_at), 0) AS newest_version,
           {FRESHNESS_CHECK_MS} - newest_version AS lag_ms, lag_ms > {HOUR_MS} AS stale
    FROM visit_log GROUP BY ROLLUP (store_id)"""


def sync_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for scheduled syncs: runs, error rate, rows written and duration."""
    runs = read_table(spark, data_dir, "sync_runs")
    log = read_table(spark, data_dir, "visit_log")
    return monitoring.summarize_daily_runs(runs, log)


SYNC_RUN_METRICS_SQL = f"""
    SELECT {sql.day_of(sql.millis_of("started_at"))} AS run_day, count(*) AS runs,
           count(*) FILTER (outcome <> 'ok') AS failed_runs, failed_runs / runs AS error_rate,
           CAST(coalesce(sum(written), 0) AS BIGINT) AS rows_written,
           coalesce(max(written), 0) AS largest_run,
           avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000) FILTER (outcome = 'ok')
               AS mean_duration_ms
    FROM sync_runs
    LEFT JOIN (SELECT batch_id AS run_id, count(*) AS written FROM visit_log GROUP BY batch_id)
        USING (run_id)
    GROUP BY run_day"""


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage (consecutive failed syncs) with its duration and resulting backlog."""
    runs = read_table(spark, data_dir, "sync_runs")
    log = read_table(spark, data_dir, "visit_log")
    return monitoring.find_outages(runs, log)


SYNC_OUTAGES_SQL = f"""
    WITH timed AS (
        SELECT run_id, {sql.millis_of("started_at")} AS started, outcome = 'ok' AS is_ok,
               (SELECT count(*) FROM visit_log WHERE batch_id = run_id) AS written
        FROM sync_runs)
    SELECT first(run_id ORDER BY started, run_id) AS first_run_id, min(started) AS failing_from,
           count(*) FILTER (NOT is_ok) AS failed_runs,
           CAST(sum(written) FILTER (NOT is_ok) AS BIGINT) AS partial_rows,
           max(run_id) FILTER (is_ok) AS recovery_run_id,
           max(started) FILTER (is_ok) - min(started) AS outage_ms,
           max(written) FILTER (is_ok) AS backlog_rows
    FROM (SELECT *, count(*) FILTER (is_ok) OVER (ORDER BY started DESC, run_id DESC) AS stretch
          FROM timed)
    GROUP BY stretch HAVING failed_runs > 0"""


def lookback_sizing(
    spark: SparkSession, data_dir: str, lookbacks_ms: Sequence[int] = LOOKBACKS_MS
) -> DataFrame:
    """Count the feed changes whose commit delay exceeds each candidate lookback window."""
    messages = read_table(spark, data_dir, "visit_changes")
    return monitoring.evaluate_lookback_windows(messages, SOURCE_VISITS, lookbacks_ms)


LOOKBACK_SIZING_SQL = f"""
    WITH delays AS (
        SELECT DISTINCT id, ts_ms, ts_ms - {sql.CHANGE_TIME} AS delay
        FROM {sql.CHANGES} WHERE op <> 'd' AND delay IS NOT NULL)
    SELECT lookback_ms, (SELECT count(*) FROM delays) AS changes,
           (SELECT count(*) FROM delays WHERE delay > lookback_ms) AS at_risk
    FROM (SELECT CAST(unnest({list(LOOKBACKS_MS)}) AS BIGINT) AS lookback_ms)"""


def feed_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed events inconsistent with the visit's previous event, indicating a lost message."""
    return monitoring.find_feed_gaps(
        read_table(spark, data_dir, "visit_changes"), SOURCE_VISITS
    )


FEED_GAP_AUDIT_SQL = f"""
    WITH events AS (
        SELECT *, {sql.extract_json_integer("document", "$.before.updated_at")} AS version_before
        FROM {sql.CHANGES}
        QUALIFY row_number() OVER (PARTITION BY payload ORDER BY feed_offset) = 1)
    SELECT feed_offset, id, ts_ms, lag(feed_offset) OVER visit AS previous_offset,
           CASE WHEN op = 'c' AND lag(op) OVER visit <> 'd' THEN 'insert_of_live_row'
                WHEN op <> 'c' AND lag(op) OVER visit = 'd' THEN 'change_after_delete'
                WHEN op = 'u' AND lag(op) OVER visit <> 'd'
                     AND version_before IS DISTINCT FROM lag(updated_at) OVER visit
                    THEN 'version_gap' END AS problem
    FROM events WINDOW visit AS (PARTITION BY id ORDER BY ts_ms, feed_offset)
    QUALIFY problem IS NOT NULL"""


def polling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily source changes that polling captured, skipped for a newer version or missed."""
    messages = read_table(spark, data_dir, "visit_changes")
    log = read_table(spark, data_dir, "visit_log")
    return monitoring.compute_capture_coverage(messages, log, SOURCE_VISITS)


POLLING_COVERAGE_SQL = f"""
    WITH fates AS (
        SELECT {sql.day_of("ts_ms")} AS commit_day,
               EXISTS (FROM visit_log WHERE id = change.id AND updated_at = version) AS is_stored,
               EXISTS (FROM visit_log WHERE id = change.id AND updated_at > version) AS has_newer
        FROM (SELECT id, coalesce(updated_at, 0) AS version, min(ts_ms) AS ts_ms
              FROM {sql.CHANGES} WHERE op <> 'd' GROUP BY id, version) change)
    SELECT commit_day, count(*) AS changes, count(*) FILTER (is_stored) AS captured,
           count(*) FILTER (NOT is_stored AND has_newer) AS passed_over,
           count(*) FILTER (NOT is_stored AND NOT has_newer) AS absent
    FROM fates GROUP BY commit_day"""
