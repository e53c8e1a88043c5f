"""Resets, backfills and migrations of a persisted target initialized from `visit_log`."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tidelog.folders import create_scratch_folder
from tidelog.functions.times import DAY_MS, UNDATED_MONTH
from tidelog.jobs import reload
from tidelog.operators.versions import get_current_rows_with_counts
from tidelog.plans import sql_parts as sql
from tidelog.plans.targets import (
    create_target_from_log,
    count_rows_after_batches,
    read_stored_visits,
)
from tidelog.schemas import VISITS
from tidelog.session import create_local_dataframe, run_concurrently
from tidelog.sources.dataset import read_table
from tidelog.sources.state import JsonStateStore
from tidelog.sources.version_log import VersionLog
from tidelog.spec import BATCH_ID, MONTH

REBUILT_MONTHS = (UNDATED_MONTH, 202509, 202510, 202511)
WEEK_MS = 7 * DAY_MS


def reset_and_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current visits after a reload from watermark 0, with and without truncating first."""
    source = read_table(spark, data_dir, "visits")

    def run_resync(mode: str) -> DataFrame:
        target = create_target_from_log(spark, data_dir)
        reload.resync(source, target, mode)
        visits = get_current_rows_with_counts(
            target.read(), VISITS, ["points", "remaining", "updated_at"]
        )
        return visits.select(lit(mode).alias("reset_mode"), "*")

    results = run_concurrently(
        spark, [partial(run_resync, mode) for mode in reload.RESET_MODES]
    )
    return reduce(DataFrame.unionByName, results)


RESET_AND_RESYNC_SQL = " UNION ALL ".join(
    f"""SELECT '{mode}' AS reset_mode, id, points, remaining, updated_at, stored_rows
        FROM {sql.select_current_rows(log)}
        JOIN (SELECT id, count(*) AS stored_rows FROM {log} GROUP BY id) USING (id)"""
    for mode, log in (
        ("truncate", sql.FULL_LOAD),
        ("keep", sql.union_log_with(sql.FULL_LOAD)),
    )
)


def replace_months(
    spark: SparkSession, data_dir: str, months: Collection[int] = REBUILT_MONTHS
) -> DataFrame:
    """Rebuild `months` from the source twice to exercise idempotency and return all target rows."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    for _ in ("attempt", "retry"):
        reload.rebuild_months(source, target, months)
    return read_stored_visits(target)


REPLACE_MONTHS_SQL = f"""
    SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month FROM visit_log
    WHERE created_month NOT IN {REBUILT_MONTHS}
    UNION ALL
    SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month FROM {sql.SOURCE}
    WHERE created_month IN {REBUILT_MONTHS}"""


def backfill_months(
    spark: SparkSession, data_dir: str, pause_after: int = 3
) -> DataFrame:
    """Pause and resume a backfill, then return loaded, stored and current row counts per month."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    progress_store = JsonStateStore(create_scratch_folder(spark, "backfill"))
    reload.backfill(source, target, progress_store, max_months=pause_after)
    batch_ids = reload.backfill(source, target, progress_store).batch_ids

    by_month = target.read().groupBy(MONTH)
    stored_counts = by_month.agg(
        count_if(col(BATCH_ID).isin(batch_ids)).alias("rows_loaded"),
        count("*").alias("stored_rows"),
    )
    current_counts = (
        target.current().groupBy(MONTH).agg(count("*").alias("current_rows"))
    )
    return stored_counts.join(current_counts, MONTH, "left").fillna(0)


BACKFILL_MONTHS_SQL = f"""
    SELECT {sql.CREATED_MONTH} AS created_month,
           count(*) FILTER (batch_id = {sql.NEXT_BATCH_ID}) AS rows_loaded, count(*) AS stored_rows,
           count(*) FILTER (place = 1) AS current_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, batch_id DESC)
                     AS place
          FROM {sql.union_log_with(sql.SOURCE)})
    GROUP BY created_month"""


def catch_up_sync(
    spark: SparkSession, data_dir: str, span_ms: int = WEEK_MS
) -> DataFrame:
    """Sync the backlog in windows of `span_ms` and return write statistics for each step."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    steps = reload.catch_up(
        source,
        target,
        JsonStateStore(create_scratch_folder(spark, "catch_up")),
        span_ms,
    )
    row_counts = count_rows_after_batches(target, [step.batch_id for step in steps])
    return create_local_dataframe(
        spark,
        [
            (step.number, step.from_ms, step.last_ms, step.rows_written, row_count)
            for step, row_count in zip(steps, row_counts, strict=True)
        ],
        "round_no int, from_ms bigint, last_ms bigint, rows_written bigint, stored_rows bigint",
    )


CATCH_UP_SYNC_SQL = f"""
    WITH RECURSIVE changes AS (SELECT {sql.CHANGE_TIME} AS changed FROM visits),
    steps (round_no, from_ms) AS (
        SELECT 1, (SELECT min(changed) FROM changes WHERE changed >= {sql.WATERMARK})
        UNION ALL
        SELECT round_no + 1, (SELECT min(changed) FROM changes WHERE changed >= from_ms + {WEEK_MS})
        FROM steps WHERE from_ms IS NOT NULL)
    SELECT round_no, from_ms, max(changed) AS last_ms, count(*) AS rows_written,
           CAST((SELECT count(*) FROM visit_log) + sum(count(*)) OVER (ORDER BY round_no) AS BIGINT)
               AS stored_rows
    FROM steps JOIN changes ON changed >= from_ms AND changed < from_ms + {WEEK_MS}
    GROUP BY round_no, from_ms"""


def dual_write_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the old and new targets by month after a backfill and one dual-write sync."""
    source = read_table(spark, data_dir, "visits")
    old_target = create_target_from_log(spark, data_dir)
    new_target = VersionLog.open(
        create_scratch_folder(spark, "new_target") / old_target.spec.name,
        old_target.spec,
    )
    reload.prepare_migration(source, old_target, new_target)
    reload.dual_write(source, old_target, new_target)
    return reload.compare_targets(old_target, new_target)


DUAL_WRITE_MIGRATION_SQL = f"""
    SELECT {sql.CREATED_MONTH} AS created_month, CAST(sum(in_old) AS BIGINT) AS old_rows,
           CAST(sum(in_new) AS BIGINT) AS new_rows, bool_and(in_old = in_new) AS matches
    FROM (SELECT created_at, count(*) FILTER (is_old) AS in_old,
                 count(*) FILTER (NOT is_old) AS in_new
          FROM (SELECT {sql.COLUMNS}, true AS is_old FROM {sql.select_current_rows(sql.SYNCED_LOG)}
                UNION ALL
                SELECT {sql.COLUMNS}, false
                FROM {sql.select_source_batch(f"{sql.CHANGE_TIME} IS NOT NULL")})
          GROUP BY {sql.COLUMNS})
    GROUP BY created_month"""
