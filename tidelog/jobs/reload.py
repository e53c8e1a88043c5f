"""Full reloads, backfills, backlog catch-up and target migrations."""

import logging
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidelog.folders import Folder, materialize, workspace
from tidelog.functions.times import floor_div
from tidelog.jobs.sync import (
    Source,
    SyncResult,
    all_rows,
    append_delta,
    read_delta,
    get_start_position,
    sync,
)
from tidelog.operators.delta import (
    as_stored,
    change_time,
    changed_between,
    created_in,
    marks,
    select_delta,
)
from tidelog.operators.reconcile import compare_checksums, current_fingerprints
from tidelog.sources.monthly import Written
from tidelog.sources.state import JsonStateStore
from tidelog.sources.version_log import Position, SyncTarget, VersionLog, with_batch_id
from tidelog.spec import MONTH, TableSpec

logger = logging.getLogger(__name__)

RESET_MODES = ("truncate", "keep")


def resync(source: Source, target: VersionLog, mode: str) -> SyncResult:
    """Fully reload from watermark 0: `truncate` empties the target first, `keep` appends to it."""
    if mode not in RESET_MODES:
        raise ValueError(
            f"the mode must be one of {', '.join(RESET_MODES)}, not {mode!r}"
        )
    if mode == "truncate":
        target.drop_months(target.months())
    return sync(source, target, mark=0)


def rebuild_months(
    source: DataFrame, target: VersionLog, months: Collection[int]
) -> Written:
    """Idempotently overwrite the given month partitions with the source rows.

    The next sync still starts from the previous watermark, as the other months were not refreshed.
    """
    position = target.position()
    target.holds.hold(position.mark)
    rows = source.where(target.scope.condition).where(created_in(target.spec, months))
    batch = with_batch_id(as_stored(rows, target.spec), position.next_batch)
    return target.replace_months(months, batch)


@dataclass(frozen=True)
class Backfill:
    """Backfill progress: the batch IDs used so far and the months still to load."""

    batch_ids: list[int]
    pending_months: list[int]


def backfill(
    source: Source,
    target: VersionLog,
    progress: JsonStateStore,
    max_months: int | None = None,
) -> Backfill:
    """Append the entire source, one creation month per write, oldest first.

    Call again with the same `progress` to resume after a failure or after `max_months`. Each row
    is loaded exactly once, and syncs may run between calls. Database sources are queried by
    creation time range; file sources are read once and staged by month.
    """
    spec, state = target.spec, progress.last()
    rows = all_rows(source.where(target.scope.condition), spec)
    # Backfilled rows raise the target's highest version. Hold the watermark so syncs miss nothing.
    watermark = get_start_position(target).mark
    hold_name = (
        None
        if target.holds.lowest() == watermark
        else target.holds.hold(watermark).name
    )
    if state is None:
        month_watermarks = dict(
            marks(rows.withColumn(MONTH, spec.month()), spec, MONTH).collect()
        )
        state = {
            "batch_ids": [],
            "finished": [],
            "pending": sorted(month_watermarks),
            "begun": False,
            "source_mark": max(month_watermarks.values(), default=0),
            "hold_while_empty": None if target.months() else hold_name,
        }
        progress.append(**state)

    months = state["pending"][:max_months]
    with workspace(target.spark, "backfill") as work_dir:
        staging_dir = work_dir if isinstance(source, DataFrame) else None
        read_month = _make_month_reader(rows, spec, months, staging_dir)
        for month in months:
            missing = as_stored(read_month(month), spec)
            if state["begun"]:
                loaded = target.read_batch(*state["batch_ids"]).where(
                    col(MONTH) == month
                )
                missing = missing.join(loaded, list(spec.key), "left_anti")
            # A new batch ID gives each write precedence over earlier syncs when versions tie.
            batch_id = target.reserve_batch()
            state |= {"batch_ids": [*state["batch_ids"], batch_id], "begun": True}
            progress.append(**state)
            stats = target.append(with_batch_id(missing, batch_id))
            finished, pending = [*state["finished"], month], state["pending"][1:]
            state |= {"finished": finished, "pending": pending, "begun": False}
            progress.append(**state)
            logger.info("%s: backfilled %d with %d rows", spec.name, month, stats.rows)

    initial_hold = state["hold_while_empty"]
    if not state["pending"] and initial_hold and target.holds.is_active(initial_hold):
        # A target that started empty is now complete up to the source's initial watermark.
        target.holds.hold(state["source_mark"])
        target.holds.release(initial_hold)
    return Backfill(state["batch_ids"], state["pending"])


def _make_month_reader(
    rows: DataFrame, spec: TableSpec, months: list[int], staging_dir: Folder | None
) -> Callable[[int], DataFrame]:
    if staging_dir is None or not months:
        return lambda month: rows.where(created_in(spec, [month]))
    selected = rows.withColumn(MONTH, spec.month()).where(col(MONTH).isin(months))
    staged = materialize(
        selected.hint("rebalance", MONTH), "months", MONTH, staging_dir
    )
    return lambda month: staged.where(col(MONTH) == month)


@dataclass(frozen=True)
class CatchUpStep:
    """One catch-up batch, with its 1-based step number and earliest and latest change times."""

    number: int
    from_ms: int
    last_ms: int
    rows_written: int
    batch_id: int


def catch_up(
    source: DataFrame,
    target: VersionLog,
    progress: JsonStateStore,
    span_ms: int,
    max_steps: int | None = None,
) -> list[CatchUpStep]:
    """Process a backlog in batches that each cover `span_ms` of change time, oldest first.

    Periods without changes are skipped. Call again with the same `progress` to resume after a
    failure or after `max_steps`. Retrying an interrupted step appends only its missing rows.
    """
    if span_ms <= 0:
        raise ValueError("a step must cover some time")
    spec = target.spec
    scoped = source.where(target.scope.condition)
    state = progress.last() or {"steps": 0, "position": get_start_position(target).mark}
    position, attempts = state["position"], state.get("attempts", [])

    steps = []
    with workspace(target.spark, "catch_up") as work_dir:
        windows = islice(
            _iter_change_windows(scoped, spec, position, span_ms, work_dir), max_steps
        )
        for step_number, (from_ms, last_ms, delta) in enumerate(
            windows, start=state["steps"] + 1
        ):
            if attempts:
                loaded = target.read_batch(*(batch_id for batch_id, _ in attempts))
                delta = delta.join(loaded, [*spec.key, spec.version], "left_anti")
            batch_id, hold = target.reserve_batch(), target.holds.hold(position)
            all_attempts = [*attempts, (batch_id, hold.name)]
            progress.append(
                steps=step_number - 1, position=position, attempts=all_attempts
            )
            stats = target.append_batch(delta, Position(position, batch_id))
            hold.remove()
            for _, prev_hold in attempts:
                target.holds.release(prev_hold)
            position, attempts = from_ms + span_ms, []
            progress.append(steps=step_number, position=position)
            steps.append(
                CatchUpStep(step_number, from_ms, last_ms, stats.rows, batch_id)
            )
    return steps


def _iter_change_windows(
    source: DataFrame, spec: TableSpec, watermark: int, span_ms: int, work_dir: Folder
) -> Iterator[tuple[int, int, DataFrame]]:
    """Yield the first change time, last change time and rows of each successive window.

    The source is read once and partitioned into time buckets of width `span_ms`. Each window
    overlaps at most two buckets, so the data scanned does not grow with the number of windows.
    """
    change_ms = change_time(spec)
    bucketed = source.withColumn("_slot", floor_div(change_ms, span_ms))
    backlog = materialize(
        bucketed.where(changed_between(spec, watermark)), "backlog", "_slot", work_dir
    )
    starts = sorted(
        start for _, start in backlog.groupBy("_slot").agg(F.min(change_ms)).collect()
    )

    from_ms = min(starts, default=None)
    while from_ms is not None:
        end_ms = from_ms + span_ms
        candidates = backlog.where(
            col("_slot").between(from_ms // span_ms, end_ms // span_ms)
        )
        last_ms, next_ms = candidates.agg(
            F.max(when(change_ms < end_ms, change_ms)),
            F.min(when(change_ms >= end_ms, change_ms)),
        ).first()
        yield from_ms, last_ms, select_delta(candidates, spec, from_ms, end_ms)
        later_starts = (start for start in starts if start >= end_ms)
        from_ms = next(later_starts, None) if next_ms is None else next_ms


def prepare_migration(
    source: DataFrame, old: SyncTarget, new: SyncTarget
) -> SyncResult:
    """Copy the old target's scope to the new one and load source rows below the old watermark."""
    new.scope.record(old.scope.condition, old.scope.marks_by)
    scoped = source.where(old.scope.condition)
    history = select_delta(scoped, new.spec, None, get_start_position(old).mark)
    return append_delta(history, new, Position(0, new.next_batch()))


def dual_write(source: Source, old: SyncTarget, new: SyncTarget) -> SyncResult:
    """Append the same delta to both targets, starting from the old target's watermark."""
    position = get_start_position(old)
    scoped = source.where(old.scope.condition)
    delta = materialize(read_delta(scoped, old.spec, position.mark), "delta")
    # Write the old target last so its watermark advances only once both targets have the delta.
    append_delta(delta, new, Position(position.mark, new.next_batch()))
    return append_delta(delta, old, position)


def compare_targets(old: VersionLog, new: VersionLog) -> DataFrame:
    """Compare the current row counts and checksums of two targets by creation month."""
    row_hashes = (
        current_fingerprints(log.read(), old.spec, MONTH) for log in (old, new)
    )
    return compare_checksums(*row_hashes, MONTH).selectExpr(
        MONTH, "source_rows AS old_rows", "target_rows AS new_rows", "matches"
    )
