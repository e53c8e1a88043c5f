"""Maintenance and data layout plans for a target table seeded from `visit_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from tidelog.folders import create_scratch_folder
from tidelog.functions.times import utc_millis
from tidelog.jobs import maintenance
from tidelog.jobs.copies import recluster
from tidelog.operators.versions import current_rows, get_current_rows_with_counts
from tidelog.plans import sql_parts as sql
from tidelog.plans.targets import create_target_from_log, read_stored_visits
from tidelog.schemas import VISITS
from tidelog.session import create_local_dataframe
from tidelog.sources.dataset import read_table
from tidelog.spec import MONTH

FIRST_RETAINED_MONTH = 202507
SCAN_FROM_MS = utc_millis("2025-09-15")
SCAN_UNTIL_MS = utc_millis("2025-11-10")


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's rows after compaction removes superseded versions and duplicates."""
    target = create_target_from_log(spark, data_dir)
    maintenance.compact(target)
    return read_stored_visits(target)


COMPACT_LOG_SQL = f"SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month FROM {sql.CURRENT_ROWS}"


def apply_retention(
    spark: SparkSession, data_dir: str, from_month: int = FIRST_RETAINED_MONTH
) -> DataFrame:
    """Drop partitions older than `from_month` and return monthly row counts before and after."""
    target = create_target_from_log(spark, data_dir)
    counts_before = dict(target.read().groupBy(MONTH).count().collect())
    dropped_months = maintenance.retain(target, from_month)
    counts_after = dict(target.read().groupBy(MONTH).count().collect())
    return create_local_dataframe(
        spark,
        [
            (month, count, counts_after.get(month, 0), month in dropped_months)
            for month, count in counts_before.items()
        ],
        "created_month int, rows_before bigint, rows_after bigint, dropped boolean",
    )


APPLY_RETENTION_SQL = f"""
    SELECT created_month, count(*) AS rows_before,
           count(*) FILTER (created_month >= {FIRST_RETAINED_MONTH}) AS rows_after,
           created_month < {FIRST_RETAINED_MONTH} AS dropped
    FROM (SELECT {sql.CREATED_MONTH} AS created_month FROM visit_log) GROUP BY created_month"""


def purge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the target's visits that no longer exist in the source."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    return maintenance.purge(source, target, show=["store_id", "updated_at"])


PURGE_ORPHANS_SQL = f"""
    SELECT id, store_id, updated_at, rows_removed FROM {sql.CURRENT_ROWS}
    JOIN (SELECT id, count(*) AS rows_removed FROM visit_log GROUP BY id) USING (id)
    WHERE id NOT IN (SELECT id FROM visits)"""


def repair_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target with the source and return current rows with their `repair` action."""
    target = create_target_from_log(spark, data_dir)
    repairs = maintenance.repair(read_table(spark, data_dir, "visits"), target)
    current = get_current_rows_with_counts(target.read(), VISITS, VISITS.columns).join(
        repairs, "id", "left"
    )
    repair_action = coalesce("repair", lit("kept")).alias("repair")
    return current.select(*VISITS.columns, repair_action, "stored_rows")


REPAIR_DRIFT_SQL = f"""
    SELECT source.* EXCLUDE (batch_id),
           CASE WHEN target.id IS NULL THEN 'added'
                WHEN {sql.visits_equal("source", "target")} THEN 'kept' ELSE 'replaced' END AS repair,
           CASE WHEN repair = 'kept' THEN stored.versions ELSE 1 END AS stored_rows
    FROM {sql.SOURCE} source LEFT JOIN {sql.CURRENT_ROWS} target ON source.id = target.id
    LEFT JOIN (SELECT id, count(*) AS versions FROM visit_log GROUP BY id) stored
        ON source.id = stored.id"""


def nightly_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target statistics before the nightly job and after each of sync, purge and compaction."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    stats_by_stage = maintenance.run_nightly_stages(source, target)
    return create_local_dataframe(
        spark,
        [(stage, *stats) for stage, stats in stats_by_stage.items()],
        "stage string, stored_rows bigint, current_rows bigint, mark bigint, orphaned_ids bigint,"
        " missing_ids bigint",
    )


NIGHTLY_MAINTENANCE_SQL = f"""
    WITH after_start AS (FROM visit_log), after_sync AS {sql.SYNCED_LOG},
    after_purge AS (FROM after_sync WHERE id IN (SELECT id FROM visits)),
    after_compact AS {sql.select_current_rows("after_purge")}
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS stored_rows, count(DISTINCT id) AS current_rows,
               coalesce(max(updated_at), 0) AS mark,
               count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM visits)) AS orphaned_ids,
               (SELECT count(*) FROM visits ANTI JOIN after_{stage} USING (id)) AS missing_ids
        FROM after_{stage}"""
    for stage in ("start", "sync", "purge", "compact")
)


def month_range_scan(
    spark: SparkSession,
    data_dir: str,
    from_ms: int = SCAN_FROM_MS,
    until_ms: int = SCAN_UNTIL_MS,
) -> DataFrame:
    """Return rows created in a time range, scanning only the overlapping month partitions."""
    rows = create_target_from_log(spark, data_dir).read_created(from_ms, until_ms)
    return rows.select(*VISITS.columns, MONTH)


MONTH_RANGE_SCAN_SQL = f"""
    SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month FROM visit_log
    WHERE created_at >= {SCAN_FROM_MS} AND created_at < {SCAN_UNTIL_MS}"""


def recluster_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy clustered by store and return each current visit's file and row index."""
    current = current_rows(read_table(spark, data_dir, "visit_log"), VISITS)
    clustered = recluster(
        current,
        VISITS,
        ["store_id", "created_at"],
        create_scratch_folder(spark, "copy") / "visits",
    )
    return clustered.select(
        "id",
        "store_id",
        "created_at",
        "updated_at",
        MONTH,
        substring_index("_metadata.file_path", "/", -2).alias("file_name"),
        col("_metadata.row_index").alias("file_row"),
    )
