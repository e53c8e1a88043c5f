"""Historical and point-in-time queries over the row versions in `visit_log`."""

from pyspark.sql import DataFrame, SparkSession

from tidelog.analytics import history
from tidelog.functions.times import MINUTE_MS, utc_millis
from tidelog.operators.versions import get_rows_as_of
from tidelog.plans.sql_parts import (
    COLUMNS,
    DISTINCT_VERSIONS,
    day_of,
    month_of,
    window_start_of,
)
from tidelog.schemas import VISITS
from tidelog.sources.dataset import read_table

HALF_HOUR_MS = 30 * MINUTE_MS
LAST_QUARTER_MS = utc_millis("2025-10-01")

_EFFECTIVE_TIME = "CASE WHEN updated_at = 0 THEN created_at ELSE updated_at END"


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest values of each visit."""
    return history.get_first_and_last_values(read_table(spark, data_dir, "visit_log"))


LATEST_VALUES_SQL = f"""
    SELECT id, count(*) AS versions,
           min(updated_at) AS first_version, max(updated_at) AS last_version,
           first(points ORDER BY updated_at) AS first_points,
           last(points ORDER BY updated_at) AS points,
           last(remaining ORDER BY updated_at) AS remaining,
           last(state ORDER BY updated_at) AS state
    FROM {DISTINCT_VERSIONS} GROUP BY id"""


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail: each visit version with its validity period and changes."""
    return history.build_audit_trail(read_table(spark, data_dir, "visit_log"))


CHANGE_HISTORY_SQL = f"""
    SELECT id, updated_at, CAST(row_number() OVER visit AS INTEGER) AS version_no,
           lead(updated_at) OVER visit AS valid_to,
           points, lag(points) OVER visit AS previous_points,
           points - lag(points) OVER visit AS points_change,
           state, lag(state) OVER visit AS previous_state
    FROM {DISTINCT_VERSIONS} WINDOW visit AS (PARTITION BY id ORDER BY updated_at)"""


def changes_per_window(
    spark: SparkSession, data_dir: str, width_ms: int = HALF_HOUR_MS
) -> DataFrame:
    """Compute change volume per tumbling window. Bulk updates appear as bursts."""
    return history.compute_change_volume(
        read_table(spark, data_dir, "visit_log"), width_ms
    )


CHANGES_PER_WINDOW_SQL = f"""
    SELECT {window_start_of("updated_at", HALF_HOUR_MS)} AS window_start, count(*) AS changes,
           count(DISTINCT id) AS visits, count(*) FILTER (updated_at > first_version) AS updates,
           max(burst) AS largest_burst
    FROM (SELECT id, updated_at, min(updated_at) OVER (PARTITION BY id) AS first_version,
                 count(*) OVER (PARTITION BY updated_at) AS burst
          FROM {DISTINCT_VERSIONS})
    WHERE updated_at > 0 GROUP BY window_start"""


def visits_as_of(
    spark: SparkSession, data_dir: str, as_of_ms: int = LAST_QUARTER_MS
) -> DataFrame:
    """Return a point-in-time snapshot of the visits at `as_of_ms`."""
    return get_rows_as_of(read_table(spark, data_dir, "visit_log"), VISITS, as_of_ms)


VISITS_AS_OF_SQL = f"""
    SELECT {COLUMNS} FROM {DISTINCT_VERSIONS} WHERE {_EFFECTIVE_TIME} <= {LAST_QUARTER_MS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"""


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visit state transitions, with the mean time since the previous version."""
    return history.summarize_state_transitions(read_table(spark, data_dir, "visit_log"))


STATE_TRANSITIONS_SQL = f"""
    SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id) AS visits,
           avg(updated_at - earlier) FILTER (earlier <> 0) AS mean_gap_ms
    FROM (SELECT id, updated_at, lag(updated_at) OVER visit AS earlier,
                 lag(state) OVER visit AS from_state, state AS to_state
          FROM {DISTINCT_VERSIONS} WINDOW visit AS (PARTITION BY id ORDER BY updated_at))
    WHERE earlier IS NOT NULL AND from_state IS DISTINCT FROM to_state
    GROUP BY from_state, to_state"""


def customer_points_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily net change and running total of each customer's points."""
    return history.build_points_timeline(read_table(spark, data_dir, "visit_log"))


CUSTOMER_POINTS_TIMELINE_SQL = f"""
    WITH valued AS (
        SELECT id, updated_at, customer_id, {day_of(_EFFECTIVE_TIME)} AS change_day,
               CASE WHEN is_deleted = 0 THEN coalesce(points, 0) ELSE 0 END AS worth
        FROM {DISTINCT_VERSIONS}),
    bookings AS (
        SELECT customer_id, change_day, worth, 1 AS sign FROM valued
        UNION ALL
        SELECT lag(customer_id) OVER visit, change_day, lag(worth) OVER visit, -1
        FROM valued WINDOW visit AS (PARTITION BY id ORDER BY updated_at)),
    held AS (
        SELECT day.customer_id, day.change_day, worth, sum(sign) AS times,
               sum(sign) FILTER (booked.change_day = day.change_day) AS times_that_day
        FROM (SELECT DISTINCT customer_id, change_day FROM bookings) day
        JOIN bookings booked
            ON booked.customer_id = day.customer_id AND booked.change_day <= day.change_day
        GROUP BY ALL)
    SELECT customer_id, change_day,
           sum(if(times_that_day <> 0, times_that_day * worth, 0)) AS net_change,
           sum(if(times <> 0, times * worth, 0)) AS total_points
    FROM held GROUP BY customer_id, change_day"""


def month_end_open_points(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compute unspent points and their monetary value per store at each month end of `year`."""
    log = read_table(spark, data_dir, "visit_log")
    stores = read_table(spark, data_dir, "stores")
    return history.compute_month_end_balances(log, stores, year)


MONTH_END_OPEN_POINTS_SQL = f"""
    WITH standing AS (
        SELECT * FROM (SELECT *, CAST(unnest(range(202501, 202513)) AS INTEGER) AS report_month
                       FROM {DISTINCT_VERSIONS})
        WHERE {_EFFECTIVE_TIME} IS NOT NULL AND {month_of(_EFFECTIVE_TIME)} <= report_month
        QUALIFY row_number() OVER (PARTITION BY id, report_month ORDER BY updated_at DESC) = 1)
    SELECT report_month, store_id, count(*) AS open_visits, sum(remaining) AS open_points,
           sum(remaining) * CAST(any_value(point_value) AS DOUBLE) AS open_value
    FROM standing LEFT JOIN stores USING (store_id)
    WHERE is_deleted = 0 AND expired IS DISTINCT FROM 1 AND remaining > 0
    GROUP BY report_month, store_id"""
