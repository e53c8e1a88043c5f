"""Watermark-based incremental sync of new and changed rows from a source to a target."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit
from pyspark.sql.types import StructType

from tidelog.folders import Folder, materialize, workspace
from tidelog.operators.conform import find_new_columns
from tidelog.operators.delta import (
    as_stored,
    change_time,
    changed_between,
    marks,
    select_delta,
)
from tidelog.session import run_concurrently
from tidelog.sources.database_tables import DatabaseSource
from tidelog.sources.monthly import Written
from tidelog.sources.state import MATCH_ALL_PREDICATE, Ledger
from tidelog.sources.version_log import Position, SyncTarget, VersionLog
from tidelog.spec import TableSpec

logger = logging.getLogger(__name__)

Source = DataFrame | DatabaseSource

# Maximum number of groups in the predicate pushed down to the source.
_MAX_PUSHDOWN_GROUPS = 1000


@dataclass(frozen=True)
class SyncResult:
    """The start and end watermarks, written row count and batch ID of a sync."""

    mark: int
    rows_written: int
    mark_after: int
    batch_id: int


def sync(
    source: Source,
    target: SyncTarget,
    *,
    mark: int | None = None,
    strict: bool = False,
    lookback_ms: int = 0,
    chunk_rows: int | None = None,
    now_ms: int | None = None,
) -> SyncResult:
    """Append source rows changed at or after the target's watermark (its highest version).

    Delivery is at-least-once: a rerun appends the rows at the watermark again without changing the
    current state. A partial failure loses no data, because the next run starts from the same
    watermark. Errors propagate and never trigger a full reload.

    Args:
        source: The current source table. Only rows in the target's scope are copied.
        target: The table to append to. Left untouched if nothing changed.
        mark: Starting watermark. Overrides the target's table-level or per-group watermarks.
        strict: Exclude rows exactly at the watermark. This avoids a write when the source is
            unchanged, but loses any row committed later within that millisecond.
        lookback_ms: Start this much earlier to allow for late commits and clock skew.
        chunk_rows: Maximum rows per file or database insert.
        now_ms: The time the source was read. Future-dated rows are still copied, but the next
            run's watermark is capped at this value so that it does not skip real changes.
    """
    scope = target.scope
    offset_ms = lookback_ms - (1 if strict else 0)
    if mark is None and scope.marks_by:
        return sync_per_group(
            source, target, scope.marks_by, offset_ms, chunk_rows, now_ms
        )[0]
    position = (
        get_start_position(target)
        if mark is None
        else Position(mark, target.next_batch())
    )
    delta = read_delta(
        source.where(scope.condition), target.spec, position.mark - offset_ms
    )
    return append_delta(delta, target, position, chunk_rows, now_ms)


def set_scope(
    target: SyncTarget,
    condition: str = MATCH_ALL_PREDICATE,
    marks_by: str | None = None,
) -> bool:
    """Restrict subsequent jobs to the source rows that match a SQL condition.

    Existing rows are retained, and rows newly in scope must be backfilled. If the condition selects
    values of the `marks_by` column, such as stores, each group catches up from its own watermark.
    Otherwise the next sync is a full reload. Returns whether a full reload is required, for callers
    that use a `Ledger`.
    """
    scope = target.scope
    if (condition, marks_by) == (scope.condition, scope.marks_by):
        return False
    may_lag = scope.condition != MATCH_ALL_PREDICATE or scope.marks_by is not None
    must_reload = may_lag and marks_by is None
    if must_reload:
        target.holds.hold(0)
    scope.record(condition, marks_by)
    return must_reload


def all_rows(source: Source, spec: TableSpec) -> DataFrame:
    return source.read(spec) if isinstance(source, DatabaseSource) else source


def get_start_position(target: SyncTarget) -> Position:
    """Return the target's position, rewound if a hold indicates gaps below its watermark."""
    position = target.position()
    min_hold = target.holds.lowest()
    if min_hold is None or min_hold >= position.mark:
        return position
    logger.info("%s: starting from the held mark %d", target.spec.name, min_hold)
    return Position(min_hold, position.next_batch)


def read_delta(source: Source, spec: TableSpec, from_ms: int) -> DataFrame:
    if isinstance(source, DatabaseSource):
        return source.read_delta(spec, from_ms)
    return select_delta(source, spec, from_ms)


def append_delta(
    delta: DataFrame,
    target: SyncTarget,
    position: Position,
    chunk_rows: int | None = None,
    now_ms: int | None = None,
) -> SyncResult:
    """Append a delta, holding the watermark at `position.mark` so a failed write can be retried."""
    stats, is_empty = Written(), delta.isEmpty()
    if not is_empty or now_ms is not None:
        with target.holds.appending_from(position.mark):
            if not is_empty:
                stats = target.append_batch(delta, position, chunk_rows)
            if now_ms is not None:
                target.holds.hold(now_ms)
    new_watermark = (
        max(position.mark, stats.newest_version or 0) if stats.rows else position.mark
    )
    if now_ms is not None:
        new_watermark = min(new_watermark, now_ms)
    logger.info(
        "%s: wrote %d rows from mark %d", target.spec.name, stats.rows, position.mark
    )
    return SyncResult(position.mark, stats.rows, new_watermark, position.next_batch)


def sync_per_group(
    source: Source,
    target: SyncTarget,
    by: str,
    lookback_ms: int = 0,
    chunk_rows: int | None = None,
    now_ms: int | None = None,
) -> tuple[SyncResult, DataFrame]:
    """Sync with a separate watermark for each value of a non-nullable column, such as the store.

    A new or paused group catches up from its own watermark. Returns the sync result and the
    starting `mark` of each group already in the target; all other groups start from 0.
    """
    spec = target.spec
    min_hold = lit(target.holds.lowest())
    watermarks = marks(target.read(), spec, by).withColumn(
        "mark", least("mark", min_hold)
    )
    watermarks = materialize(watermarks, "marks")
    scoped = all_rows(source.where(target.scope.condition), spec)
    with workspace(scoped.sparkSession, "sync") as work_dir:
        delta = read_changes_per_group(scoped, watermarks, spec, by, lookback_ms)
        delta = materialize(delta, "delta", within=work_dir)
        # If this append fails, every group rewinds to the earliest change in the delta.
        position = target.position()
        earliest = delta.agg(
            least(F.min(change_time(spec)), min_hold, lit(position.mark))
        )
        start = Position(earliest.first()[0], position.next_batch)
        return (
            append_delta(as_stored(delta, spec), target, start, chunk_rows, now_ms),
            watermarks,
        )


def read_changes_per_group(
    source: DataFrame,
    watermarks: DataFrame,
    spec: TableSpec,
    by: str,
    lookback_ms: int = 0,
) -> DataFrame:
    """Return the source rows changed at or after their group's `mark`, which defaults to 0.

    A predicate is pushed down to the source to skip older rows in the highest-watermark groups.
    """
    top_groups = watermarks.orderBy(desc("mark")).limit(_MAX_PUSHDOWN_GROUPS).collect()
    if top_groups:
        is_recent = changed_between(spec, top_groups[-1].mark - lookback_ms)
        source = source.where(
            is_recent | ~col(by).isin([row[by] for row in top_groups])
        )
    joined = source.join(watermarks.withColumnRenamed("mark", "_mark"), by, "left")
    return joined.where(change_time(spec) >= coalesce("_mark", lit(0)) - lookback_ms)


def sync_with_ledger(
    source: Source, target: SyncTarget, ledger: Ledger, **options
) -> SyncResult:
    """Run `sync` from the stored watermark, advancing it only after the write succeeds."""
    table_name = target.spec.name
    result = sync(source, target, mark=ledger.mark(table_name), **options)
    ledger.advance(table_name, result.mark_after)
    return result


def evolve_schema(source_schema: StructType, target: SyncTarget) -> list[str]:
    """Add new source columns to the target so later syncs include them, and return their names."""
    new_columns = find_new_columns(source_schema, target.spec.schema)
    names = [column.name for column in new_columns]
    if new_columns:
        target.add_columns(new_columns)
        logger.info("%s: added the columns %s", target.spec.name, ", ".join(names))
    return names


@dataclass(frozen=True)
class TableSettings:
    """Per-table configuration for `sync_tables`. The schema comes from the source."""

    name: str
    key: tuple[str, ...]
    version: str = "updated_at"
    created: str | None = "created_at"

    def spec(self, schema: StructType) -> TableSpec:
        return TableSpec(self.name, schema, self.key, self.version, self.created)


@dataclass(frozen=True)
class TableSyncResult:
    table_name: str
    outcome: str
    mark_before: int
    rows_written: int
    mark_after: int
    error_text: str | None
    duration_ms: int


def sync_tables(
    tables: Sequence[TableSettings],
    read_source: Callable[[str], Source],
    target_root: Folder,
    ledger: Ledger,
) -> list[TableSyncResult]:
    """Sync tables concurrently, each into a subdirectory named after the table.

    A table that fails keeps its watermark and is reported as `failed`; the others continue.
    """

    def sync_table(table: TableSettings) -> TableSyncResult:
        start_time = time.monotonic()
        watermark = ledger.mark(table.name)
        try:
            source = read_source(table.name)
            target = VersionLog.open(
                target_root / table.name, table.spec(source.schema)
            )
            evolve_schema(source.schema, target)
            result = sync_with_ledger(source, target, ledger)
            fields = ("ok", watermark, result.rows_written, result.mark_after, None)
        except Exception as error:
            logger.error("%s: sync failed: %s", table.name, error)
            fields = (
                "failed",
                watermark,
                0,
                watermark,
                f"{type(error).__name__}: {error}",
            )
        return TableSyncResult(
            table.name, *fields, int((time.monotonic() - start_time) * 1000)
        )

    return run_concurrently(
        target_root.spark, [partial(sync_table, table) for table in tables]
    )
