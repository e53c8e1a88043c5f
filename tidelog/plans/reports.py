"""Reports on the current state of `visit_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from tidelog.analytics import reports
from tidelog.operators import versions
from tidelog.operators.delta import created_in
from tidelog.operators.ranking import add_global_row_number
from tidelog.plans.sql_parts import (
    COLUMNS,
    CREATED_MONTH,
    CURRENT_ROWS,
    select_top_phones,
)
from tidelog.schemas import VISITS, WALK_IN_PHONE
from tidelog.sources.dataset import read_table


def current_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest row of each visit, including soft-deleted and fraudulent visits."""
    return versions.current_rows(read_table(spark, data_dir, "visit_log"), VISITS)


CURRENT_VISITS_SQL = f"SELECT {COLUMNS} FROM {CURRENT_ROWS}"


def current_visits_of_month(
    spark: SparkSession, data_dir: str, month: int = 202511
) -> DataFrame:
    """Return current visits created in `month` (YYYYMM), excluding any moved to another month."""
    log = read_table(spark, data_dir, "visit_log")
    return versions.get_current_rows_where(log, VISITS, created_in(VISITS, [month]))


CURRENT_VISITS_OF_MONTH_SQL = (
    f"SELECT {COLUMNS} FROM {CURRENT_ROWS} WHERE {CREATED_MONTH} = 202511"
)


def live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current visits that are not soft-deleted."""
    return versions.get_active_rows(read_table(spark, data_dir, "visit_log"), VISITS)


LIVE_VISITS_SQL = f"SELECT {COLUMNS} FROM {CURRENT_ROWS} WHERE is_deleted = 0"


def apply_delete_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current visits, excluding those that were hard-deleted and not reinserted."""
    deletes = read_table(spark, data_dir, "visit_deletes")
    return versions.exclude_deleted_rows(
        current_visits(spark, data_dir), deletes, VISITS
    )


APPLY_DELETE_LOG_SQL = f"""
    SELECT {COLUMNS} FROM {CURRENT_ROWS} visit
    WHERE NOT EXISTS (SELECT 1 FROM visit_deletes gone
                      WHERE gone.id = visit.id AND gone.deleted_at >= visit.updated_at)"""


def points_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and total points per phone number."""
    return reports.aggregate_by_phone(current_visits(spark, data_dir))


POINTS_BY_PHONE_SQL = f"""
    SELECT phone_number, count(*) AS visits, sum(points) AS total_points
    FROM {CURRENT_ROWS} GROUP BY phone_number"""


def top_phones(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top `limit` phone numbers by total points."""
    return reports.get_top_phones(current_visits(spark, data_dir), limit)


TOP_PHONES_SQL = select_top_phones(CURRENT_ROWS)


def earliest_visits(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first `limit` visits by creation time."""
    return reports.get_oldest_visits(current_visits(spark, data_dir), limit)


EARLIEST_VISITS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY created_at NULLS LAST, id) AS INTEGER) AS position,
           id, phone_number, points, receipt, remaining, state, created_at, updated_at
    FROM {CURRENT_ROWS} QUALIFY position <= 10"""


def phone_lookup(
    spark: SparkSession,
    data_dir: str,
    phone: str = WALK_IN_PHONE,
    visit_id: str | None = None,
) -> DataFrame:
    """Look up visits by their current phone number, optionally filtered by `visit_id`."""
    filters = {"phone_number": phone}
    if visit_id is not None:
        filters["id"] = visit_id
    matches = versions.look_up_current_rows(
        read_table(spark, data_dir, "visit_log"), VISITS, filters
    )
    return matches.select("id", "phone_number", "points", "updated_at")


PHONE_LOOKUP_SQL = f"""
    SELECT id, phone_number, points, updated_at
    FROM {CURRENT_ROWS} WHERE phone_number = '{WALK_IN_PHONE}'"""


def recent_visits_per_phone(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the `limit` most recently updated visits per phone number."""
    return reports.get_latest_visits_per_phone(current_visits(spark, data_dir), limit)


RECENT_VISITS_PER_PHONE_SQL = f"""
    SELECT phone_number,
           CAST(row_number() OVER (PARTITION BY phone_number ORDER BY updated_at DESC, id)
                AS INTEGER) AS position,
           id, points, updated_at
    FROM {CURRENT_ROWS} WHERE phone_number IS NOT NULL QUALIFY position <= 3"""


def duplicate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ids that appear more than once in the raw log, ranked by row count."""
    duplicates = versions.find_duplicate_keys(
        read_table(spark, data_dir, "visit_log"), VISITS
    )
    return add_global_row_number(duplicates, [desc("versions"), asc("id")])


DUPLICATE_VERSIONS_SQL = """
    SELECT id, count(*) AS versions, row_number() OVER (ORDER BY count(*) DESC, id) AS position
    FROM visit_log GROUP BY id HAVING count(*) > 1"""


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earned, remaining and expired points per customer and store."""
    return reports.compute_balances(live_visits(spark, data_dir))


CUSTOMER_BALANCES_SQL = f"""
    SELECT customer_id, store_id, count(*) AS visits, coalesce(sum(points), 0) AS earned,
           coalesce(sum(remaining) FILTER (expired IS DISTINCT FROM 1), 0) AS balance,
           coalesce(sum(remaining) FILTER (expired = 1), 0) AS lapsed,
           max(created_at) AS last_visit_at
    FROM {CURRENT_ROWS} WHERE is_deleted = 0 GROUP BY customer_id, store_id"""


def store_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active visits by store and month, with store subtotals and a grand total."""
    stores = read_table(spark, data_dir, "stores")
    return reports.build_store_dashboard(live_visits(spark, data_dir), stores)


STORE_MONTH_ROLLUP_SQL = f"""
    SELECT store_id, created_month, store_name, visits, customers, fraud_visits,
           total_points, total_receipts
    FROM (SELECT store_id, created_month, count(*) AS visits,
                 count(DISTINCT customer_id) AS customers,
                 count(*) FILTER (is_fraud <> 0) AS fraud_visits,
                 sum(points) AS total_points, sum(receipt) AS total_receipts
          FROM (SELECT *, {CREATED_MONTH} AS created_month FROM {CURRENT_ROWS} WHERE is_deleted = 0)
          GROUP BY ROLLUP (store_id, created_month) HAVING count(*) > 0)
    LEFT JOIN stores USING (store_id)"""
