"""Replica audits: reconciliation against the source and data quality checks."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad
from pyspark.sql.types import StringType

from tidelog.analytics.reports import find_duplicate_scans
from tidelog.folders import create_scratch_folder
from tidelog.functions.times import MINUTE_MS, utc_millis
from tidelog.jobs.verify import verify
from tidelog.operators import health, reconcile
from tidelog.operators.delta import marks
from tidelog.operators.versions import current_rows
from tidelog.plans import sql_parts as sql
from tidelog.schemas import VISITS
from tidelog.session import create_local_dataframe
from tidelog.sources.dataset import read_table

NOW_MS = utc_millis("2026-01-01")
RESCAN_MS = 2 * MINUTE_MS


def _read_source_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "visits"), read_table(
        spark, data_dir, "visit_log"
    )


def verify_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard count, sample, ranking and duplicate checks and return a summary row."""
    result = verify(
        read_table(spark, data_dir, "visit_log"),
        create_scratch_folder(spark, "reports"),
    )
    return create_local_dataframe(
        spark,
        [astuple(result)],
        "stored_rows bigint, total_rows bigint, distinct_ids bigint, repeated_ids bigint,"
        " earliest_id string, top_phone string, top_points double",
    )


VERIFY_REPLICA_SQL = f"""
    WITH leader AS (SELECT * FROM ({sql.select_top_phones(sql.CURRENT_ROWS)}) WHERE position = 1)
    SELECT (SELECT count(*) FROM visit_log) AS stored_rows,
           count(*) AS total_rows, count(DISTINCT id) AS distinct_ids,
           (SELECT count(*) FROM (SELECT id FROM visit_log GROUP BY id HAVING count(*) > 1))
               AS repeated_ids,
           first(id ORDER BY created_at NULLS LAST, id) AS earliest_id,
           (SELECT phone_number FROM leader) AS top_phone,
           (SELECT total_points FROM leader) AS top_points
    FROM {sql.CURRENT_ROWS}"""


def count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica row counts per store and overall, flagging gaps over 10%."""
    return reconcile.compare_counts(
        *_read_source_and_log(spark, data_dir), VISITS, "store_id"
    )


COUNT_RECONCILE_SQL = f"""
    SELECT store_id, count(*) FILTER (is_source) AS source_rows,
           count(*) FILTER (NOT is_source) AS target_rows,
           source_rows - target_rows AS gap, 10 * abs(gap) > source_rows AS alert
    FROM (SELECT store_id, true AS is_source FROM visits
          UNION ALL SELECT store_id, false FROM {sql.CURRENT_ROWS})
    GROUP BY ROLLUP (store_id)"""


def checksum_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica checksums by month."""
    monthly_df = reconcile.compare_months(
        *_read_source_and_log(spark, data_dir), VISITS
    )
    checksum_cols = ("source_checksum", "target_checksum")
    return monthly_df.withColumns(
        {name: lpad(F.hex(name), 16, "0") for name in checksum_cols}
    )


def checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down into checksum mismatches by month, day and hour."""
    return reconcile.drill_down_checksums(
        *_read_source_and_log(spark, data_dir), VISITS
    )


CHECKSUM_DRILLDOWN_SQL = f"""
    WITH contents AS (
        SELECT epoch_ms(coalesce(created_at, 0)) AS created,
               count(*) FILTER (is_source) AS in_source,
               count(*) FILTER (NOT is_source) AS in_target
        FROM (SELECT {sql.COLUMNS}, true AS is_source FROM {sql.SOURCE}
              UNION ALL SELECT {sql.COLUMNS}, false FROM {sql.CURRENT_ROWS})
        GROUP BY {sql.COLUMNS}),
    unmatched AS (SELECT created FROM contents WHERE in_source <> in_target),
    examined AS (
        SELECT 'month' AS grain, date_trunc('month', created) AS bucket, * FROM contents
        UNION ALL
        SELECT 'day', date_trunc('day', created), * FROM contents
        WHERE date_trunc('month', created) IN (SELECT date_trunc('month', created) FROM unmatched)
        UNION ALL
        SELECT 'hour', date_trunc('hour', created), * FROM contents
        WHERE date_trunc('day', created) IN (SELECT date_trunc('day', created) FROM unmatched))
    SELECT grain, epoch_ms(bucket) AS bucket_start, CAST(sum(in_source) AS BIGINT) AS source_rows,
           CAST(sum(in_target) AS BIGINT) AS target_rows, bool_or(in_source <> in_target) AS differs
    FROM examined GROUP BY grain, bucket"""


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica visits row by row, listing the columns that differ."""
    return reconcile.compare_rows(*_read_source_and_log(spark, data_dir), VISITS)


_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN source.{name} IS DISTINCT FROM target.{name} THEN '{name}' END"
    for name in sorted(VISITS.columns)
)
ROW_DIFF_SQL = f"""
    SELECT coalesce(source.id, target.id) AS id,
           CASE WHEN target.id IS NULL THEN 'missing' WHEN source.id IS NULL THEN 'orphaned'
                WHEN {sql.visits_equal("source", "target")} THEN 'equal' ELSE 'changed' END AS status,
           CASE WHEN status = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END
               AS changed_columns,
           source.updated_at AS source_version, target.updated_at AS target_version
    FROM {sql.SOURCE} source FULL JOIN {sql.CURRENT_ROWS} target ON source.id = target.id"""


def lost_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that differ from the replica but are below its watermark and won't sync."""
    source_df, log_df = _read_source_and_log(spark, data_dir)
    watermark = marks(log_df, VISITS).first().mark
    return reconcile.find_lost_changes(
        source_df, log_df, VISITS, watermark, show=["store_id"]
    )


LOST_CHANGES_AUDIT_SQL = f"""
    SELECT source.id, source.store_id, change_time,
           CASE WHEN change_time IS NULL THEN 'undated' WHEN target.id IS NULL THEN 'never_copied'
                WHEN source.updated_at > target.updated_at THEN 'target_behind'
                WHEN source.updated_at = target.updated_at THEN 'same_version'
                ELSE 'target_ahead' END AS reason
    FROM (SELECT {sql.CHANGE_TIME} AS change_time, {sql.STORED_COLUMNS} FROM visits) source
    LEFT JOIN {sql.CURRENT_ROWS} target ON source.id = target.id
    WHERE (change_time IS NULL OR change_time < {sql.WATERMARK})
      AND NOT {sql.visits_equal("source", "target")}"""


def sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next sync, reporting the watermark and rows to append by month and outcome."""
    source_df, log_df = _read_source_and_log(spark, data_dir)
    return reconcile.preview_delta(
        source_df, log_df, VISITS, marks(log_df, VISITS).first().mark
    )


SYNC_PREVIEW_SQL = f"""
    SELECT {sql.month_of("delta.created_at")} AS created_month, {sql.WATERMARK} AS mark,
           count(*) AS delta_rows, count(*) - count(target.id) AS new_keys,
           count(*) FILTER (delta.updated_at >= target.updated_at
                            AND NOT {sql.visits_equal("delta", "target")}) AS updates,
           count(*) FILTER ({sql.visits_equal("delta", "target")}) AS rereads,
           count(*) FILTER (delta.updated_at < target.updated_at) AS outranked
    FROM {sql.DELTA} delta LEFT JOIN {sql.CURRENT_ROWS} target ON delta.id = target.id
    GROUP BY created_month"""


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions stored with conflicting values by updates that did not change `updated_at`."""
    return reconcile.find_conflicting_versions(
        read_table(spark, data_dir, "visit_log"), VISITS
    )


VERSION_CONFLICTS_SQL = f"""
    SELECT id, updated_at, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
           count(*) AS stored_rows
    FROM visit_log GROUP BY id, updated_at HAVING count(DISTINCT ({sql.COLUMNS})) > 1"""


def double_scans(
    spark: SparkSession, data_dir: str, within_ms: int = RESCAN_MS
) -> DataFrame:
    """Find active source visits that duplicate a purchase within `within_ms` under another id."""
    return find_duplicate_scans(
        read_table(spark, data_dir, "visits").where("is_deleted = 0"), within_ms
    )


DOUBLE_SCANS_SQL = f"""
    SELECT id, lag(id) OVER purchase AS earlier_id, customer_id, cashier_id, receipt, points,
           created_at - lag(created_at) OVER purchase AS gap_ms
    FROM visits WHERE is_deleted = 0 AND receipt IS NOT NULL AND created_at IS NOT NULL
    WINDOW purchase AS (PARTITION BY customer_id, cashier_id, receipt ORDER BY created_at, id)
    QUALIFY gap_ms <= {RESCAN_MS}"""


def clock_anomalies(
    spark: SparkSession, data_dir: str, now_ms: int = NOW_MS
) -> DataFrame:
    """Find source rows with anomalous timestamps.

    Such rows can advance the watermark too far, be missed by a sync or be assigned to the wrong
    month partition.
    """
    anomalies_df = health.find_time_anomalies(
        read_table(spark, data_dir, "visits"), VISITS, now_ms
    )
    return anomalies_df.select("id", "anomaly", "store_id", "created_at", "updated_at")


CLOCK_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT id, '{anomaly}' AS anomaly, store_id, created_at, updated_at FROM visits WHERE {condition}"
    for anomaly, condition in {
        "future_version": f"updated_at > {NOW_MS}",
        "version_before_creation": "updated_at < created_at",
        "undated": "updated_at IS NULL AND created_at IS NULL",
        "no_creation_time": "updated_at IS NOT NULL AND created_at IS NULL",
        "seconds_not_ms": "created_at > 0 AND created_at < 100000000000",
    }.items()
)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current visits with an unknown or inconsistent customer, store, branch or cashier."""
    foreign_keys = [
        health.ForeignKey("customer", read_table(spark, data_dir, "app_users")),
        health.ForeignKey("store", read_table(spark, data_dir, "stores")),
        health.ForeignKey(
            "branch", read_table(spark, data_dir, "branches"), owner="store"
        ),
        health.ForeignKey(
            "cashier", read_table(spark, data_dir, "cashiers"), owner="branch"
        ),
    ]
    current_df = current_rows(read_table(spark, data_dir, "visit_log"), VISITS)
    return health.find_foreign_key_violations(current_df, VISITS.key, foreign_keys)


FOREIGN_KEY_AUDIT_SQL = f"""
    WITH visit AS {sql.CURRENT_ROWS}
    SELECT id, 'unknown_customer' AS problem, customer_id AS bad_key
    FROM visit ANTI JOIN app_users USING (customer_id)
    UNION ALL SELECT id, 'unknown_store', store_id FROM visit ANTI JOIN stores USING (store_id)
    UNION ALL SELECT id, 'unknown_branch', branch_id FROM visit ANTI JOIN branches USING (branch_id)
    UNION ALL SELECT id, 'unknown_cashier', cashier_id
    FROM visit ANTI JOIN cashiers USING (cashier_id)
    UNION ALL SELECT id, 'branch_of_other_store', branch_id
    FROM visit JOIN branches USING (branch_id) WHERE branches.store_id <> visit.store_id
    UNION ALL SELECT id, 'cashier_of_other_branch', cashier_id
    FROM visit JOIN cashiers USING (cashier_id) WHERE cashiers.branch_id <> visit.branch_id"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, default and distinct values for each column in the source and the replica."""
    source_df, log_df = _read_source_and_log(spark, data_dir)
    dfs_by_side = {"source": source_df, "target": current_rows(log_df, VISITS)}
    return health.profile_columns(dfs_by_side, VISITS.schema)


COLUMN_PROFILE_SQL = f"WITH source AS (FROM visits), target AS {sql.CURRENT_ROWS} " + " UNION ALL ".join(
    f"""SELECT '{side}' AS side, '{column.name}' AS column_name, count(*) AS total_rows,
               count(*) - count({column.name}) AS null_rows,
               count(*) FILTER ({column.name} = {"''" if column.dataType == StringType() else 0})
                   AS default_rows,
               count(DISTINCT {column.name}) AS distinct_values
        FROM {side}""" for side in ("source", "target") for column in VISITS.schema
)


def month_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current and superseded rows in each month partition of the log."""
    return health.profile_months(read_table(spark, data_dir, "visit_log"), VISITS)


MONTH_PARTITION_PROFILE_SQL = f"""
    SELECT created_month, count(*) AS stored_rows, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT id) FILTER (home = created_month) AS current_rows,
           count(DISTINCT id) FILTER (home <> created_month) AS moved_ids,
           stored_rows - current_rows AS surplus_rows, max(updated_at) AS newest_version
    FROM (SELECT id, updated_at, {sql.CREATED_MONTH} AS created_month FROM visit_log)
    JOIN (SELECT id, {sql.CREATED_MONTH} AS home FROM {sql.CURRENT_ROWS}) USING (id)
    GROUP BY created_month"""
