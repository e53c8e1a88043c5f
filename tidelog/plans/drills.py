"""Recovery drills: inject a failure into a job on a scratch target, then restart the job.

They verify, on your own tables and storage, that a worst-case failure causes no data loss.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, percentile_approx

from tidelog.folders import create_scratch_folder
from tidelog.functions.times import utc_millis
from tidelog.jobs.sync import sync, sync_with_ledger
from tidelog.operators.delta import fill_null_version
from tidelog.plans import sql_parts as sql
from tidelog.plans.streams import replay_visit_feed
from tidelog.plans.targets import create_target_from_log
from tidelog.schemas import VISITS
from tidelog.session import create_local_dataframe
from tidelog.sources.batches import BatchTable
from tidelog.sources.dataset import read_table
from tidelog.sources.monthly import Written
from tidelog.sources.state import Ledger
from tidelog.sources.version_log import Position, VersionLog
from tidelog.streaming.landing import land_changes, build_landing_schema

logger = logging.getLogger(__name__)

MANUAL_WATERMARK = utc_millis("2025-10-01")


class DrillFailure(Exception):
    """Raised deliberately to simulate a job failure."""


class _FailingLog(VersionLog):
    """A target that fails on every append."""

    def append_batch(
        self, rows: DataFrame, start: Position, chunk_rows: int | None = None
    ) -> Written:
        raise DrillFailure("the target refused the write")


class _FailingLedger(Ledger):
    """A watermark store that fails on advance, so a run with no rows to write also fails."""

    def advance(self, table: str, mark: int) -> None:
        raise DrillFailure("the run ended before its mark was recorded")


class _DyingLog(VersionLog):
    """A target that writes the newer half of a batch, including its max version, then fails."""

    def append_batch(
        self, rows: DataFrame, start: Position, chunk_rows: int | None = None
    ) -> Written:
        median_df = rows.agg(
            least(percentile_approx("updated_at", 0.5), F.max("updated_at"))
        )
        newer_half = rows.where(col("updated_at") >= median_df.first()[0])
        super().append_batch(newer_half, start, chunk_rows)
        raise DrillFailure("the connection broke in the middle of a write")


@contextmanager
def _suppress_injected_failure() -> Iterator[None]:
    """Log and suppress an injected failure. All other errors propagate."""
    try:
        yield
    except (DrillFailure, StreamingQueryException) as error:
        if not isinstance(error, DrillFailure) and DrillFailure.__name__ not in str(
            error
        ):
            raise
        logger.warning("The run failed, as the drill intends")


def sync_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a sync mid-write, restart it and return the current visits."""
    source = read_table(spark, data_dir, "visits")
    folder = create_target_from_log(spark, data_dir).folder
    with _suppress_injected_failure():
        sync(source, _DyingLog.open(folder))
    target = VersionLog.open(folder)
    sync(source, target)
    return target.current().select(*VISITS.columns)


SYNC_RESTART_AFTER_FAILURE_SQL = (
    f"SELECT {sql.COLUMNS} FROM {sql.select_current_rows(sql.SYNCED_LOG)}"
)


def ledger_sync(
    spark: SparkSession, data_dir: str, override: int = MANUAL_WATERMARK
) -> DataFrame:
    """Report on three ledger syncs: a failure, a success and a run after a watermark override."""
    source = read_table(spark, data_dir, "visits")
    target = create_target_from_log(spark, data_dir)
    watermarks = read_table(spark, data_dir, "sync_watermarks")
    ledger = Ledger.starting_from(create_scratch_folder(spark, "ledger"), watermarks)

    def run_sync(
        run_no: int, run_target: VersionLog, run_ledger: Ledger = ledger
    ) -> tuple:
        watermark_before = ledger.mark("visits")
        outcome = "failed"
        rows_written = 0
        with _suppress_injected_failure():
            rows_written, outcome = (
                sync_with_ledger(source, run_target, run_ledger).rows_written,
                "ok",
            )
        return (
            run_no,
            outcome,
            watermark_before,
            rows_written,
            ledger.mark("visits"),
            target.read().count(),
        )

    report = [
        run_sync(1, _FailingLog(target.folder), _FailingLedger(ledger.folder)),
        run_sync(2, target),
    ]
    ledger.override("visits", override)
    return create_local_dataframe(
        spark,
        [*report, run_sync(3, target)],
        "run_no int, outcome string, mark_before bigint, rows_written bigint, mark_after bigint,"
        " stored_rows bigint",
    )


LEDGER_SYNC_SQL = f"""
    WITH ledger AS (
        SELECT coalesce(max(watermark), 0) AS mark
        FROM sync_watermarks WHERE table_name = 'visits'),
    runs AS (
        SELECT run_no, outcome, mark_before, count(id) AS rows_written,
               greatest(mark_before, max(coalesce(updated_at, 0)) FILTER (id IS NOT NULL))
                   AS mark_after
        FROM (VALUES (1, 'failed', (FROM ledger)), (2, 'ok', (FROM ledger)),
                     (3, 'ok', {MANUAL_WATERMARK})) run (run_no, outcome, mark_before)
        LEFT JOIN visits ON outcome = 'ok' AND {sql.CHANGE_TIME} >= mark_before
        GROUP BY run_no, outcome, mark_before)
    SELECT *, CAST((SELECT count(*) FROM visit_log) + sum(rows_written) OVER (ORDER BY run_no)
                   AS BIGINT) AS stored_rows
    FROM runs"""


def stream_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a stream after it writes its second batch, restart it and return all landed changes."""
    work_dir = create_scratch_folder(spark, "landing")
    feed = replay_visit_feed(spark, data_dir)
    landing_table = BatchTable(work_dir / "changes", build_landing_schema(feed.spec))

    def write_then_fail(batch: DataFrame, batch_id: int) -> None:
        landing_table.write(batch, batch_id)
        if batch_id == 1:
            raise DrillFailure("stopped before the batch's progress was recorded")

    with _suppress_injected_failure():
        land_changes(feed, write_then_fail, work_dir / "progress").awaitTermination()
    land_changes(feed, landing_table.write, work_dir / "progress").awaitTermination()
    changes = fill_null_version(landing_table.read(), VISITS)
    return changes.select("feed_offset", "op", "ts_ms", "id", "points", "updated_at")


STREAM_EXACTLY_ONCE_SQL = f"""
    SELECT feed_offset, op, ts_ms, id, points, coalesce(updated_at, 0) AS updated_at
    FROM {sql.CHANGES}"""
