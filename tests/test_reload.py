import pytest

from tests.compare import collect_sorted_rows
from tests.datasets import FEBRUARY, JANUARY, MARCH, table, visit, write_table
from tests.support import (
    SimulatedCrash,
    column,
    get_file_mtimes,
    inject_crash,
    create_version_log,
)
from tidelog.jobs import reload
from tidelog.jobs.sync import sync
from tidelog.schemas import VISITS
from tidelog.sources.state import JsonStateStore
from tidelog.sources.version_log import VersionLog

ROWS = [
    visit("undated", None, None),
    visit("january", JANUARY, 100),
    visit("february", FEBRUARY, 20),
    visit("march", MARCH, 25),
]


@pytest.fixture
def source(spark):
    return table(spark, "visits", ROWS)


def test_resync_rejects_unknown_mode(source, given):
    with pytest.raises(ValueError):
        reload.resync(source, VersionLog.open(given, VISITS), "wipe")


def test_rebuild_preserves_other_partitions_and_drops_empty_ones(source, given):
    log = create_version_log(
        given, [visit("old", JANUARY, 1), visit("kept", MARCH, 2), visit("gone", -1, 3)]
    )
    march_mtimes = get_file_mtimes(given, "created_month=202503/*")
    reload.rebuild_months(source, log, [196912, 202501])
    assert column(log.read(), "id") == ["january", "kept"]
    assert log.months() == [202501, 202503]
    assert get_file_mtimes(given, "created_month=202503/*") == march_mtimes


def test_rebuild_does_not_advance_watermark_past_unsynced_changes(source, given):
    log = create_version_log(given, [visit("january", JANUARY, 10)])
    reload.rebuild_months(source, log, [202501])
    assert sync(source, log).mark == 10
    assert column(log.current(), "id") == ["february", "january", "march"]


def test_backfill_loads_oldest_months_first_and_resumes(source, given):
    log = VersionLog.open(given / "log", VISITS)
    checkpoint = JsonStateStore(given / "progress")
    assert reload.backfill(source, log, checkpoint, max_months=2).pending_months == [
        202502,
        202503,
    ]
    assert log.months() == [197001, 202501]
    for _ in ("resume", "nothing left"):
        assert reload.backfill(source, log, checkpoint).pending_months == []
    assert column(log.read(), "id") == column(source, "id")


@pytest.mark.parametrize("after_the_write", [False, True])
def test_backfill_retry_after_crash_writes_each_row_once(
    source, given, monkeypatch, after_the_write
):
    log = VersionLog.open(given / "log", VISITS)
    checkpoint = JsonStateStore(given / "progress")
    inject_crash(monkeypatch, VersionLog, "append", call=2, after=after_the_write)
    with pytest.raises(SimulatedCrash):
        reload.backfill(source, log, checkpoint)
    reload.backfill(source, log, checkpoint)
    assert column(log.read(), "id") == column(source, "id")


def test_update_to_loaded_month_during_backfill_is_not_lost(spark, source, given):
    log = VersionLog.open(given / "log", VISITS)
    checkpoint = JsonStateStore(given / "progress")
    reload.backfill(source, log, checkpoint, max_months=2)
    updated_source_df = table(
        spark, "visits", [visit("january", JANUARY, 200), visit("march", MARCH, 300)]
    )
    reload.backfill(updated_source_df, log, checkpoint)
    sync(updated_source_df, log)
    assert log.current().where("id = 'january'").first().updated_at == 200


def test_catch_up_skips_empty_windows_and_resumes(source, given):
    log = create_version_log(given / "log", [visit("old", JANUARY, 10)])
    checkpoint = JsonStateStore(given / "progress")
    initial_steps = reload.catch_up(source, log, checkpoint, span_ms=6, max_steps=1)
    resumed_steps = reload.catch_up(source, log, checkpoint, span_ms=6)
    steps = [
        (step.number, step.from_ms, step.last_ms, step.rows_written)
        for step in initial_steps + resumed_steps
    ]
    assert steps == [(1, 20, 25, 2), (2, 100, 100, 1)]
    assert reload.catch_up(source, log, checkpoint, span_ms=6) == []


def test_each_catch_up_step_starts_at_oldest_pending_change(spark, given):
    timestamps_by_step = [[9, 10, 18], [19, 28], [30, 39], [40], [75, 84], [99]]
    rows = [
        visit(str(updated_at), JANUARY, updated_at)
        for timestamps in timestamps_by_step
        for updated_at in timestamps
    ]
    log = VersionLog.open(given / "log", VISITS)
    checkpoint = JsonStateStore(given / "progress")
    steps = reload.catch_up(table(spark, "visits", rows), log, checkpoint, span_ms=10)
    assert [
        column(log.read_batch(step.batch_id), "updated_at") for step in steps
    ] == timestamps_by_step


@pytest.mark.parametrize("failing_write", [1, 2])
def test_dual_write_retry_after_crash_leaves_targets_in_sync(
    source, given, monkeypatch, failing_write
):
    old_target = create_version_log(given / "old", ROWS[2:])
    new_target = VersionLog.open(given / "new", VISITS)
    reload.prepare_migration(source, old_target, new_target)
    inject_crash(monkeypatch, VersionLog, "append", call=failing_write)
    with pytest.raises(SimulatedCrash):
        reload.dual_write(source, old_target, new_target)
    reload.dual_write(source, old_target, new_target)
    expected = [(month, 1, 1, True) for month in (202501, 202502, 202503)]
    assert (
        collect_sorted_rows(reload.compare_targets(old_target, new_target)) == expected
    )


def test_sync_during_paused_backfill_copies_normal_delta(source, given):
    log = create_version_log(given / "log", [visit("old", JANUARY, 10)])
    checkpoint = JsonStateStore(given / "progress")
    reload.backfill(source, log, checkpoint, max_months=2)
    result = sync(source, log)
    assert (result.mark, result.rows_written) == (10, 3)


def test_completed_initial_backfill_advances_sync_watermark(source, given):
    log = VersionLog.open(given / "log", VISITS)
    checkpoint = JsonStateStore(given / "progress")
    for max_months in (2, None):
        reload.backfill(source, log, checkpoint, max_months)
    assert sync(source, log).mark == 100


def test_resumed_backfill_wins_version_ties_over_intervening_sync(spark, given):
    log = VersionLog.open(given / "log", VISITS)
    checkpoint = JsonStateStore(given / "progress")
    stale_df, fresh_df = (
        table(spark, "visits", [ROWS[1], {**ROWS[3], "points": points}])
        for points in (1.0, 2.0)
    )
    reload.backfill(stale_df, log, checkpoint, max_months=1)
    sync(stale_df, log)
    reload.backfill(fresh_df, log, checkpoint)
    assert log.current().where("id = 'march'").first().points == 2.0


def test_backfill_finishes_reading_file_source_before_first_write(
    spark, given, tmp_path, monkeypatch
):
    write_table(tmp_path / "source", "visits", ROWS)
    log = VersionLog.open(given / "log", VISITS)
    original_append = VersionLog.append

    def corrupt_source_and_append(*args):
        (tmp_path / "source").write_bytes(b"made unreadable for this test")
        return original_append(*args)

    monkeypatch.setattr(VersionLog, "append", corrupt_source_and_append)
    reload.backfill(
        spark.read.parquet(f"{tmp_path}/source"),
        log,
        JsonStateStore(given / "progress"),
    )
    assert log.read().count() == len(ROWS)


@pytest.mark.parametrize("after_the_write", [False, True])
def test_catch_up_retry_after_crash_writes_each_row_once(
    source, given, monkeypatch, after_the_write
):
    log = VersionLog.open(given / "log", VISITS)
    checkpoint = JsonStateStore(given / "progress")
    inject_crash(monkeypatch, VersionLog, "append", after=after_the_write)
    with pytest.raises(SimulatedCrash):
        reload.catch_up(source, log, checkpoint, span_ms=6)
    reload.catch_up(source, log, checkpoint, span_ms=6)
    assert column(log.read(), "id") == ["february", "january", "march"]
    assert log.holds.lowest() is None
