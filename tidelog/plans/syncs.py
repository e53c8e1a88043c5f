"""Batch syncs from `visits` into a target table, seeded from `visit_log` unless noted."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tidelog.analytics.reports import get_top_phones
from tidelog.folders import create_scratch_folder
from tidelog.functions.times import MINUTE_MS
from tidelog.jobs.merge import merge_sync
from tidelog.jobs.refresh import refresh_totals
from tidelog.jobs.sync import (
    TableSettings,
    evolve_schema,
    set_scope,
    sync,
    sync_per_group,
    sync_tables,
)
from tidelog.operators.delta import changed_between
from tidelog.operators.versions import current_rows
from tidelog.plans import sql_parts as sql
from tidelog.plans.targets import (
    create_target_from_log,
    create_empty_target,
    build_store_filter,
    read_stored_visits,
)
from tidelog.schemas import VISITS
from tidelog.session import create_local_dataframe
from tidelog.sources.dataset import discover_table, read_table
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.state import Ledger
from tidelog.sources.totals import RunningTotals
from tidelog.spec import BATCH_ID

SYNCED_TABLES = (
    TableSettings("coupons", ("coupon_id",)),
    TableSettings("visits", ("id",)),
    TableSettings("app_users", ("customer_id",)),
    TableSettings("stores", ("store_id",)),
    TableSettings("branches", ("branch_id",)),
    TableSettings("cashiers", ("cashier_id",), version="modified_at", created=None),
)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the half-hourly sync, appending new and changed visits, and return the full target."""
    target = create_target_from_log(spark, data_dir)
    sync(read_table(spark, data_dir, "visits"), target)
    return read_stored_visits(target)


INCREMENTAL_SYNC_SQL = f"""
    SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month FROM {sql.SYNCED_LOG}"""


def first_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load into a new target and return its rows."""
    target = create_empty_target(spark)
    sync(read_table(spark, data_dir, "visits"), target)
    return read_stored_visits(target)


FIRST_FULL_LOAD_SQL = f"""
    SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month FROM {sql.FULL_LOAD}"""


def sync_then_top_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target and return the top ten phone numbers by total points."""
    target = create_target_from_log(spark, data_dir)
    sync(read_table(spark, data_dir, "visits"), target)
    return get_top_phones(target.current())


SYNC_THEN_TOP_PHONES_SQL = sql.select_top_phones(
    sql.select_current_rows(sql.SYNCED_LOG)
)


def sync_replay(spark: SparkSession, data_dir: str, num_runs: int = 3) -> DataFrame:
    """Report repeated syncs of an unchanged source: the log grows, but its current state is stable."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    results = dict(enumerate((sync(source, target) for _ in range(num_runs)), start=1))

    # The log is append-only, so one scan at the end can reconstruct its state after each run.
    visit_aggs, run_aggs = [], []
    for run_no, result in results.items():
        was_stored = col(BATCH_ID) <= result.batch_id
        sort_key = when(was_stored, struct("updated_at", BATCH_ID))
        rows_col = f"rows_{run_no}"
        points_col = f"points_{run_no}"
        visit_aggs += [
            count_if(was_stored).alias(rows_col),
            max_by("points", sort_key).alias(points_col),
        ]
        run_aggs.append(
            struct(
                lit(run_no).alias("run_no"),
                lit(result.mark).cast("long").alias("mark"),
                lit(result.rows_written).cast("long").alias("rows_written"),
                coalesce(F.sum(rows_col), lit(0)).alias("stored_rows"),
                count_if(col(rows_col) > 0).alias("current_rows"),
                F.sum(points_col).alias("total_points"),
            )
        )
    run_stats = (
        target.read().groupBy("id").agg(*visit_aggs).agg(array(*run_aggs).alias("runs"))
    )
    return run_stats.select(inline("runs"))


_POST_SYNC_WATERMARK = f"(SELECT coalesce(max(updated_at), 0) FROM {sql.SYNCED_LOG})"
SYNC_REPLAY_SQL = f"""
    WITH runs AS (
        SELECT run_no, mark,
               (SELECT count(*) FROM visits WHERE {sql.CHANGE_TIME} >= mark) AS rows_written
        FROM (VALUES (1, {sql.WATERMARK}), (2, {_POST_SYNC_WATERMARK}), (3, {_POST_SYNC_WATERMARK})) run (run_no, mark)),
    synced AS {sql.select_current_rows(sql.SYNCED_LOG)}
    SELECT *, CAST((SELECT count(*) FROM visit_log) + sum(rows_written) OVER (ORDER BY run_no)
                   AS BIGINT) AS stored_rows,
           (SELECT count(*) FROM synced) AS current_rows,
           (SELECT sum(points) FROM synced) AS total_points
    FROM runs"""


def strict_bound_sync(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Report syncs with an exclusive watermark bound, which allows idle runs but can miss rows."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    report = []
    for run_no in range(1, num_runs + 1):
        result = sync(source, target, strict=True)
        rows_at_watermark = source.where(
            changed_between(VISITS, result.mark, result.mark + 1)
        ).count()
        rows_written = result.rows_written
        stored_rows = target.read().count()
        report.append(
            (
                run_no,
                result.mark,
                rows_written,
                rows_at_watermark,
                stored_rows,
                rows_written == 0,
            )
        )
    return create_local_dataframe(
        spark,
        report,
        "run_no int, mark bigint, rows_written bigint, rows_on_mark bigint, stored_rows bigint,"
        " idle boolean",
    )


STRICT_BOUND_SYNC_SQL = f"""
    WITH after_first AS {sql.union_log_with(sql.select_source_batch(f"{sql.CHANGE_TIME} > {sql.WATERMARK}"))},
    runs AS (
        SELECT run_no, mark,
               (SELECT count(*) FROM visits WHERE {sql.CHANGE_TIME} > mark) AS rows_written,
               (SELECT count(*) FROM visits WHERE {sql.CHANGE_TIME} = mark) AS rows_on_mark
        FROM (VALUES (1, {sql.WATERMARK}), (2, (SELECT coalesce(max(updated_at), 0) FROM after_first)))
            run (run_no, mark))
    SELECT *, CAST((SELECT count(*) FROM visit_log) + sum(rows_written) OVER (ORDER BY run_no)
                   AS BIGINT) AS stored_rows, rows_written = 0 AS idle
    FROM runs"""


def lookback_sync(
    spark: SparkSession, data_dir: str, lookback_ms: int = MINUTE_MS
) -> DataFrame:
    """Sync with a lookback window to catch late commits and return the appended rows.

    `in_buffer` flags rows below the watermark; `already_stored` flags versions already in the target.
    """
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    result = sync(source, target, lookback_ms=lookback_ms)
    appended = target.read_batch(result.batch_id)

    lookback_rows = source.where(
        changed_between(VISITS, result.mark - lookback_ms, result.mark)
    )
    # Appended versions are either 0 or recent, so the scan can filter out most of the log.
    may_be_duplicate = (col("updated_at") == 0) | (
        col("updated_at") >= result.mark - lookback_ms
    )
    prior_rows = target.read().where(
        (col(BATCH_ID) < result.batch_id) & may_be_duplicate
    )
    stored_versions = prior_rows.selectExpr(
        "id", "updated_at", "true AS already_stored"
    ).distinct()
    flagged = appended.join(
        lookback_rows.selectExpr("id", "true AS in_buffer"), "id", "left"
    ).join(stored_versions, ["id", "updated_at"], "left")
    return flagged.select(*VISITS.columns, "in_buffer", "already_stored").fillna(False)


LOOKBACK_SYNC_SQL = f"""
    SELECT {sql.STORED_COLUMNS}, change_time < {sql.WATERMARK} AS in_buffer,
           EXISTS (FROM visit_log stored WHERE stored.id = visit.id
                   AND stored.updated_at = coalesce(visit.updated_at, 0)) AS already_stored
    FROM (SELECT *, {sql.CHANGE_TIME} AS change_time FROM visits) visit
    WHERE change_time >= {sql.WATERMARK} - {MINUTE_MS}"""


def store_filtered_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only allowlisted stores and return the appended rows."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    set_scope(target, build_store_filter(spark, data_dir))
    return target.read_batch(sync(source, target).batch_id).select(*VISITS.columns)


STORE_FILTERED_SYNC_SQL = f"""
    SELECT {sql.COLUMNS} FROM {sql.DELTA}
    WHERE store_id IN (SELECT store_id FROM stores WHERE sync_listed = 1)"""


def per_store_mark_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with per-store watermarks and return the appended rows with their `store_mark`."""
    target = create_target_from_log(spark, data_dir)
    result, watermarks = sync_per_group(
        read_table(spark, data_dir, "visits"), target, "store_id"
    )
    appended = target.read_batch(result.batch_id).join(watermarks, "store_id", "left")
    return appended.select(
        *VISITS.columns, coalesce("mark", lit(0)).alias("store_mark")
    )


PER_STORE_MARK_SYNC_SQL = f"""
    SELECT {sql.STORED_COLUMNS}, store_mark
    FROM (SELECT *, {sql.CHANGE_TIME} AS change_time,
                 (SELECT coalesce(max(stored.updated_at), 0) FROM visit_log stored
                  WHERE stored.store_id = visits.store_id) AS store_mark
          FROM visits)
    WHERE change_time >= store_mark"""


def schema_evolution_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with schema evolution and return the full target; new columns are null in older rows."""
    source = discover_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    evolve_schema(source.schema, target)
    sync(source, target)
    return target.read().select(*target.spec.columns)


SCHEMA_EVOLUTION_SYNC_SQL = f"""
    SELECT {sql.COLUMNS}, NULL::VARCHAR AS channel FROM visit_log
    UNION ALL
    SELECT {sql.STORED_COLUMNS}, channel FROM (FROM visits WHERE {sql.CHANGE_TIME} >= {sql.WATERMARK})"""


def multi_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all tables from their watermarks in `sync_watermarks` and return each table's outcome.

    Each table loads into its own empty target. A missing table fails without affecting the others.
    """
    work_dir = create_scratch_folder(spark, "tables")
    watermark_store = Ledger.starting_from(
        work_dir / "ledger", read_table(spark, data_dir, "sync_watermarks")
    )
    read_source = partial(discover_table, spark, data_dir)
    return create_local_dataframe(
        spark,
        map(
            astuple,
            sync_tables(
                SYNCED_TABLES, read_source, work_dir / "targets", watermark_store
            ),
        ),
        "table_name string, outcome string, mark_before bigint, rows_written bigint,"
        " mark_after bigint, error_text string, duration_ms bigint",
    )


def exactly_once_merge_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the same delta twice to simulate a retry and return the table, one row per visit."""
    work_dir = create_scratch_folder(spark, "merge")
    table = MonthlyTable.open(work_dir / "visits", VISITS)
    watermark_store = Ledger(work_dir / "ledger")
    initial_load = table.append(
        current_rows(read_table(spark, data_dir, "visit_log"), VISITS)
    )
    for _ in ("attempt", "retry"):
        watermark_store.override(VISITS.name, initial_load.newest_version or 0)
        merge_sync(read_table(spark, data_dir, "visits"), table, watermark_store)
    return table.read()


EXACTLY_ONCE_MERGE_SYNC_SQL = f"""
    SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month
    FROM {sql.select_current_rows(sql.SYNCED_LOG)}"""


def refresh_phone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh per-phone totals after a sync and return them with their changes."""
    target = create_target_from_log(spark, data_dir)
    totals = RunningTotals(
        create_scratch_folder(spark, "totals"), VISITS.schema["phone_number"], "points"
    )
    first_batch_id = refresh_totals(target, totals)
    sync(read_table(spark, data_dir, "visits"), target)
    refresh_totals(target, totals)

    old_totals = totals.read(before=first_batch_id + 1).toDF(
        "old_phone", "old_rows", "old_total"
    )
    joined = totals.read().join(
        old_totals, col("phone_number").eqNullSafe(col("old_phone")), "left"
    )
    return joined.selectExpr(
        "phone_number",
        "rows AS visits",
        "total AS total_points",
        "rows - coalesce(old_rows, 0) AS visits_change",
        "total - coalesce(old_total, 0) AS points_change",
    )


_PHONE_TOTALS = (
    "SELECT phone_number, count(*) AS visits, sum(coalesce(points, 0)) AS total_points"
)
REFRESH_PHONE_TOTALS_SQL = f"""
    SELECT fresh.*, fresh.visits - coalesce(stale.visits, 0) AS visits_change,
           fresh.total_points - coalesce(stale.total_points, 0) AS points_change
    FROM ({_PHONE_TOTALS} FROM {sql.select_current_rows(sql.SYNCED_LOG)} GROUP BY phone_number) fresh
    LEFT JOIN ({_PHONE_TOTALS} FROM {sql.CURRENT_ROWS} GROUP BY phone_number) stale
        ON fresh.phone_number IS NOT DISTINCT FROM stale.phone_number"""
