"""Sequences of jobs run against a persisted target initialized from `visit_log`.

Each job reopens the target, so it sees only the state that earlier jobs persisted.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tidelog.folders import materialize, create_scratch_folder
from tidelog.jobs import maintenance, reload
from tidelog.jobs.refresh import refresh_totals
from tidelog.jobs.sync import SyncResult, set_scope, sync
from tidelog.operators.versions import get_current_rows_with_counts
from tidelog.plans import sql_parts as sql
from tidelog.plans.reloads import REBUILT_MONTHS
from tidelog.plans.targets import create_target_from_log, build_store_filter
from tidelog.plans.upkeep import FIRST_RETAINED_MONTH
from tidelog.schemas import VISITS
from tidelog.session import run_concurrently
from tidelog.sources.dataset import read_table
from tidelog.sources.state import JsonStateStore
from tidelog.sources.totals import RunningTotals
from tidelog.sources.version_log import VersionLog
from tidelog.spec import BATCH_ID


def rebuild_then_sync(
    spark: SparkSession, data_dir: str, pause_after: int = 3
) -> DataFrame:
    """Sync after a partition rebuild or a paused backfill and return current visits for each."""
    source = read_table(spark, data_dir, "visits")
    progress_store = JsonStateStore(create_scratch_folder(spark, "backfill"))
    rebuilds = {
        "replace": partial(reload.rebuild_months, months=REBUILT_MONTHS),
        "backfill": partial(
            reload.backfill, progress=progress_store, max_months=pause_after
        ),
    }

    def run_scenario(name: str, rebuild: Callable) -> DataFrame:
        target = create_target_from_log(spark, data_dir)
        rebuild(source, target)
        sync(source, VersionLog.open(target.folder))
        visits = get_current_rows_with_counts(target.read(), VISITS, VISITS.columns)
        return visits.select(lit(name).alias("rebuild"), "*")

    results = run_concurrently(
        spark, [partial(run_scenario, *scenario) for scenario in rebuilds.items()]
    )
    return reduce(DataFrame.unionByName, results)


def _sync_after_rebuild_sql(name: str, log_filter: str, source_filter: str) -> str:
    watermark = (
        f"least({sql.WATERMARK}, (SELECT coalesce(max(updated_at), 0) FROM rebuilt))"
    )
    return f"""(
        WITH rebuilt AS (
            SELECT {sql.COLUMNS}, batch_id FROM visit_log WHERE {log_filter}
            UNION ALL FROM {sql.select_source_batch(source_filter)}),
        synced AS (
            FROM rebuilt UNION ALL SELECT * REPLACE (batch_id + 1 AS batch_id)
            FROM {sql.select_source_batch(f"{sql.CHANGE_TIME} >= {watermark}")})
        SELECT '{name}' AS rebuild, {sql.COLUMNS}, stored_rows FROM {sql.select_current_rows("synced")}
        JOIN (SELECT id, count(*) AS stored_rows FROM synced GROUP BY id) USING (id))"""


_IS_REBUILT = f"{sql.CREATED_MONTH} IN {REBUILT_MONTHS}"
_OLDEST_MONTHS = f"(SELECT DISTINCT {sql.CREATED_MONTH} FROM visits ORDER BY 1 LIMIT 3)"
REBUILD_THEN_SYNC_SQL = f"""
    {_sync_after_rebuild_sql("replace", f"NOT {_IS_REBUILT}", _IS_REBUILT)}
    UNION ALL {_sync_after_rebuild_sql("backfill", "true", f"{sql.CREATED_MONTH} IN {_OLDEST_MONTHS}")}"""


def totals_through_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored totals per phone at the start, after the nightly job and after retention."""
    source = read_table(spark, data_dir, "visits")
    folder = create_target_from_log(spark, data_dir).folder
    totals = RunningTotals(
        create_scratch_folder(spark, "totals"), VISITS.schema["phone_number"], "points"
    )
    stages = {
        "start": lambda log: None,
        "nightly": partial(maintenance.nightly, source),
        "retention": partial(maintenance.retain, from_month=FIRST_RETAINED_MONTH),
    }
    snapshots = []
    for name, run_stage in stages.items():
        run_stage(VersionLog.open(folder))
        refresh_totals(VersionLog(folder), totals)
        snapshots.append(
            materialize(totals.read().select(lit(name).alias("stage"), "*"), name)
        )
    combined = reduce(DataFrame.union, snapshots)
    return combined.toDF("stage", "phone_number", "visits", "total_points")


TOTALS_THROUGH_MAINTENANCE_SQL = f"""
    WITH nightly AS (FROM {sql.select_current_rows(sql.SYNCED_LOG)} SEMI JOIN visits USING (id))
    SELECT stage, phone_number, count(*) AS visits, sum(coalesce(points, 0)) AS total_points
    FROM (SELECT 'start' AS stage, * FROM {sql.CURRENT_ROWS}
          UNION ALL SELECT 'nightly', * FROM nightly
          UNION ALL SELECT 'retention', * FROM nightly
                    WHERE {sql.CREATED_MONTH} >= {FIRST_RETAINED_MONTH})
    GROUP BY stage, phone_number"""


def widen_store_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-store stats after a store-filtered sync and nightly run, then an unfiltered sync."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    reopen_target = partial(VersionLog.open, target.folder)

    def compute_store_stats(stage: str, result: SyncResult) -> DataFrame:
        by_store = target.read().groupBy("store_id")
        log_stats = by_store.agg(
            count_if(col(BATCH_ID) == result.batch_id).alias("rows_written"),
            count("*").alias("stored_rows"),
            F.max("updated_at").alias("mark"),
        )
        current_counts = (
            target.current().groupBy("store_id").agg(count("*").alias("current_rows"))
        )
        stats = log_stats.join(current_counts, "store_id", "left").withColumn(
            "stage", lit(stage)
        )
        return materialize(stats.fillna(0), stage)

    set_scope(target, build_store_filter(spark, data_dir), marks_by="store_id")
    filtered = compute_store_stats("filtered", sync(source, reopen_target()))

    # Nightly compaction may drop rows that the sync just wrote, so count them before compacting.
    result = sync(source, reopen_target())
    written_counts = compute_store_stats("nightly", result).select(
        "store_id", "rows_written"
    )
    maintenance.compact(reopen_target(), keys_of=source)
    nightly = (
        compute_store_stats("nightly", result)
        .drop("rows_written")
        .join(written_counts, "store_id")
    )

    set_scope(target, marks_by="store_id")
    widened = compute_store_stats("widened", sync(source, reopen_target()))
    combined = reduce(DataFrame.unionByName, [filtered, nightly, widened])
    return combined.select(
        "stage", "store_id", "rows_written", "stored_rows", "current_rows", "mark"
    )


def _per_store_sync_sql(log: str, batch_offset: int, store_filter: str) -> str:
    watermark = f"""(SELECT coalesce(max(own.updated_at), 0) FROM {log} own
        WHERE own.store_id = visits.store_id)"""
    return f"""(SELECT {sql.COLUMNS}, batch_id FROM {log}
        UNION ALL SELECT * REPLACE (batch_id + {batch_offset} AS batch_id)
        FROM {sql.select_source_batch(f"{store_filter} AND {sql.CHANGE_TIME} >= {watermark}")})"""


_IS_LISTED = "store_id IN (SELECT store_id FROM stores WHERE sync_listed = 1)"
WIDEN_STORE_FILTER_SQL = f"""
    WITH filtered AS {_per_store_sync_sql("visit_log", 0, _IS_LISTED)},
    resynced AS {_per_store_sync_sql("filtered", 1, _IS_LISTED)},
    nightly AS (FROM {sql.select_current_rows("resynced")} SEMI JOIN visits USING (id)),
    widened AS {_per_store_sync_sql("nightly", 2, "true")}
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, store_id,
               (SELECT count(*) FROM {synced_cte} new WHERE new.store_id = stored.store_id
                AND new.batch_id = {sql.NEXT_BATCH_ID} + {batch_offset}) AS rows_written,
               count(*) AS stored_rows,
               (SELECT count(*) FROM {sql.select_current_rows(stage)} now
                WHERE now.store_id = stored.store_id) AS current_rows,
               max(updated_at) AS mark
        FROM {stage} stored GROUP BY store_id"""
    for batch_offset, (stage, synced_cte) in enumerate(
        [("filtered", "filtered"), ("nightly", "resynced"), ("widened", "widened")]
    )
)
