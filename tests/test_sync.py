from functools import partial

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, desc, unix_micros

from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.datasets import FEBRUARY, JANUARY, MARCH, moment, table, visit
from tests.support import (
    SimulatedCrash,
    column,
    get_file_mtimes,
    inject_crash,
    local_path,
    create_version_log,
)
from tidelog.analytics.reports import get_top_phones
from tidelog.jobs.merge import merge_sync
from tidelog.jobs.refresh import refresh_totals
from tidelog.jobs.sync import (
    TableSettings,
    sync,
    sync_with_ledger,
    sync_per_group,
    sync_tables,
)
from tidelog.operators.delta import update_where
from tidelog.operators.reconcile import compare_rows
from tidelog.operators.versions import get_active_rows, find_duplicate_keys
from tidelog.plans.sql_parts import millis_of
from tidelog.plans.syncs import multi_table_sync
from tidelog.schemas import VISITS
from tidelog.session import create_local_dataframe
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.state import Ledger
from tidelog.sources.totals import RunningTotals
from tidelog.sources.version_log import VersionLog
from tidelog.spec import TableSpec

SOURCE_BEFORE = {
    "updated": visit("updated", 1000, 1000, phone_number="p1", points=10.0),
    "on_mark": visit("on_mark", 2000, 5000, phone_number="p1", points=20.0),
    "unset": visit("unset", 3000, None, phone_number="p2", points=5.0),
    "unset_new": visit("unset_new", 9000, None, phone_number="p2", points=7.0),
    "undated": visit("undated", None, None, phone_number="p3", points=1.0),
    "blank": visit("blank", None, 4000),
    "removed": visit("removed", 1500, 1500, phone_number="p3", points=3.0),
    "hidden": visit("hidden", 1600, 1600, phone_number="p3", points=4.0),
}
SOURCE_AFTER = {
    **{
        visit_id: row
        for visit_id, row in SOURCE_BEFORE.items()
        if visit_id != "removed"
    },
    "updated": {**SOURCE_BEFORE["updated"], "points": 999.0, "updated_at": 8000},
    "hidden": {**SOURCE_BEFORE["hidden"], "is_deleted": 1, "updated_at": 7000},
    "same_ms": visit("same_ms", 5000, 5000, phone_number="p4", points=2.0),
    "late": visit("late", 4500, 4500, phone_number="p4", points=6.0),
}
SECOND_DELTA_IDS = {"updated", "on_mark", "unset_new", "hidden", "same_ms"}


@pytest.fixture
def loaded(spark, given):
    log = VersionLog.open(given / "visits", VISITS)
    sync(table(spark, "visits", list(SOURCE_BEFORE.values())), log)
    return log


@pytest.fixture
def changed(spark):
    return table(spark, "visits", list(SOURCE_AFTER.values()))


def crash_after_latest_row(monkeypatch):
    def append_latest_and_crash(log, df, *args, **kwargs):
        monkeypatch.undo()
        log.append(df.orderBy(desc("updated_at")).limit(1), *args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(VersionLog, "append", append_latest_and_crash)


def test_initial_sync_copies_all_rows_with_a_timestamp(loaded):
    versions = dict(loaded.read().select("id", "updated_at").collect())
    assert set(versions) == set(SOURCE_BEFORE) - {"undated"}
    assert versions["unset_new"] == 0


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, SECOND_DELTA_IDS),
        ({"strict": True}, SECOND_DELTA_IDS - {"on_mark", "same_ms"}),
        ({"lookback_ms": 1000}, SECOND_DELTA_IDS | {"blank", "late"}),
    ],
)
def test_incremental_sync_respects_lower_bound_options(
    loaded, changed, options, expected
):
    result = sync(changed, loaded, **options)
    assert (result.mark, result.rows_written, result.mark_after) == (
        5000,
        len(expected),
        8000,
    )
    assert column(loaded.read_batch(result.batch_id), "id") == sorted(expected)


def test_reports_and_audits_after_two_runs(loaded, changed):
    sync(changed, loaded)
    log = loaded.read()
    assert (
        log.count(),
        loaded.current().count(),
        get_active_rows(log, VISITS).count(),
    ) == (12, 8, 7)
    assert column(find_duplicate_keys(log, VISITS), "id") == [
        "hidden",
        "on_mark",
        "unset_new",
        "updated",
    ]
    assert collect_sorted_rows(get_top_phones(loaded.current())) == [
        (1, "p1", 2, 1019.0),
        (2, "p2", 2, 12.0),
        (3, "p3", 2, 7.0),
        (4, "p4", 1, 2.0),
        (5, None, 1, None),
    ]
    differences = compare_rows(changed, log, VISITS).where("status <> 'equal'")
    assert collect_sorted_rows(differences.select("id", "status")) == [
        ("late", "missing"),
        ("removed", "orphaned"),
        ("undated", "missing"),
    ]


def test_latest_batch_breaks_version_ties(spark, loaded):
    source = table(spark, "visits", list(SOURCE_BEFORE.values()))
    sync(update_where(source, col("id") == "on_mark", {"points": None}), loaded)
    assert loaded.current().where("id = 'on_mark'").first().points is None


def test_empty_delta_does_not_modify_files(spark, loaded):
    mtimes_before = get_file_mtimes(loaded.folder)
    result = sync(
        table(spark, "visits", [SOURCE_BEFORE["on_mark"]]), loaded, strict=True
    )
    assert (result.rows_written, result.mark_after) == (0, 5000)
    assert get_file_mtimes(loaded.folder) == mtimes_before


@pytest.mark.parametrize("damaged", ["*/*.parquet", "_standing/*.json"])
def test_corrupt_target_fails_instead_of_reloading(loaded, changed, damaged):
    # After a rewrite, the watermark depends on both the log's metadata and its data files.
    loaded.drop_months([190001])
    for path in local_path(loaded.folder).glob(damaged):
        path.write_bytes(b"made unreadable for this test")
    with pytest.raises(Py4JJavaError):
        sync(changed, loaded)


@pytest.mark.parametrize("job", [sync, partial(sync_per_group, by="store_id")])
def test_retry_after_partial_write_loses_no_changes(loaded, changed, monkeypatch, job):
    for _ in range(2):
        crash_after_latest_row(monkeypatch)
        with pytest.raises(SimulatedCrash):
            job(changed, VersionLog.open(loaded.folder))
    assert loaded.position().mark == 8000

    job(changed, VersionLog.open(loaded.folder))
    assert set(column(loaded.read().where("batch_id > 1"), "id")) == SECOND_DELTA_IDS
    assert sync(changed, loaded).mark == 8000


@pytest.mark.parametrize(
    ("now_ms", "expected"), [(None, ["future"]), (MARCH, ["future", "real"])]
)
def test_future_timestamp_skips_changes_unless_watermark_is_capped(
    spark, given, now_ms, expected
):
    log = VersionLog.open(given, VISITS)
    future_row = visit("future", JANUARY, 2 * MARCH)
    sync(table(spark, "visits", [future_row]), log, now_ms=now_ms)
    sync(table(spark, "visits", [future_row, visit("real", MARCH, MARCH + 1)]), log)
    assert column(log.current(), "id") == expected


def test_chunk_size_is_bounded_when_rows_share_a_version(spark, given):
    source = table(spark, "visits", [visit(str(i), JANUARY, MARCH) for i in range(25)])
    sync(source, VersionLog.open(given, VISITS), chunk_rows=10)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in local_path(given).glob("*/*.parquet")
    ]
    assert sum(row_counts) == 25 and max(row_counts) <= 10


def test_watermark_advances_only_after_successful_write(
    given, loaded, changed, monkeypatch
):
    watermarks = Ledger(given / "ledger")
    watermarks.override("visits", 7000)
    crash_after_latest_row(monkeypatch)
    with pytest.raises(SimulatedCrash):
        sync_with_ledger(changed, loaded, watermarks)
    assert watermarks.mark("visits") == 7000
    assert sync_with_ledger(changed, loaded, watermarks).rows_written == 3
    assert watermarks.mark("visits") == 8000


def test_sync_supports_composite_key_and_nested_columns(spark, given):
    schema = "detail struct<a: long, b: long>, shop string, line int, `net.amount` int, at bigint"
    rows = [({"a": 99, "b": 99}, "x", 1, 10, 5), (None, "x", 2, 20, 6)]
    source = create_local_dataframe(spark, rows, schema)
    log = VersionLog.open(
        given, TableSpec("lines", source.schema, ("shop", "line"), "at", None)
    )
    assert [sync(source, log).mark for _ in range(2)] == [0, 6]
    assert collect_sorted_rows(log.current().select("line", "`net.amount`")) == [
        (1, 10),
        (2, 20),
    ]


def test_sync_preserves_timestamp_version_type(spark, given):
    rows = [{"cashier_id": "a", "modified_at": moment(7000.9)}, {"cashier_id": "b"}]
    cashiers = table(spark, "cashiers", rows)
    settings = [TableSettings("cashiers", ("cashier_id",), "modified_at", None)]
    for watermark in (0, 7000):
        (result,) = sync_tables(
            settings, lambda _: cashiers, given, Ledger(given / "ledger")
        )
        assert (result.mark_before, result.rows_written, result.mark_after) == (
            watermark,
            1,
            7000,
        )
    current_df = VersionLog(given / "cashiers").current()
    assert current_df.select(unix_micros("modified_at")).collect() == [(7_000_900,)]


def test_missing_table_does_not_block_other_tables(spark, data_dir):
    results = {
        row.table_name: row for row in multi_table_sync(spark, data_dir).collect()
    }
    failure = results.pop("coupons")
    assert (failure.outcome, failure.rows_written) == (
        "failed",
        0,
    ) and failure.error_text
    assert failure.mark_after == failure.mark_before
    assert len(results) == 5
    for name, result in results.items():
        version = millis_of("modified_at") if name == "cashiers" else "updated_at"
        change_time = (
            version if name == "cashiers" else "coalesce(updated_at, created_at)"
        )
        watermark = f"coalesce((SELECT watermark FROM sync_watermarks WHERE table_name = '{name}'), 0)"
        expected_sql = f"""SELECT 'ok', {watermark}, count(*), greatest({watermark}, max({version})), NULL
                       FROM {name} WHERE {change_time} >= {watermark}"""
        assert [result[1:6]] == fetch_sql_rows(expected_sql, data_dir)


def test_merge_rewrites_only_affected_partitions(spark, given, monkeypatch):
    target = MonthlyTable.open(given / "visits", VISITS)
    watermarks = Ledger(given / "ledger")
    march_row = visit("stays", MARCH, 5)
    merge_sync(
        table(spark, "visits", [visit("moves", JANUARY, 4), march_row]),
        target,
        watermarks,
    )
    mtimes_before = get_file_mtimes(target.folder, "created_month=202503/*")

    source = table(
        spark,
        "visits",
        [visit("moves", FEBRUARY, 6), {**march_row, "updated_at": None}],
    )
    inject_crash(monkeypatch, Ledger, "advance")
    with pytest.raises(SimulatedCrash):
        merge_sync(source, target, watermarks)
    assert merge_sync(source, target, watermarks) == []
    assert watermarks.mark("visits") == 6
    merged_df = target.read().select("id", "updated_at", "created_month")
    assert collect_sorted_rows(merged_df) == [
        ("moves", 6, 202502),
        ("stays", 5, 202503),
    ]
    assert get_file_mtimes(target.folder, "created_month=202503/*") == mtimes_before


@pytest.mark.parametrize(
    "wrong", [float("nan"), float("inf"), float("-inf"), 1e300, 0.1]
)
def test_totals_are_exact_after_value_is_retracted(spark, given, wrong):
    rows = [
        visit("a", 1, 1, points=3.0),
        visit("b", 1, 1, points=wrong),
        visit("c", 1, 1, phone_number="p"),
    ]
    log = create_version_log(given / "log", rows)
    totals = RunningTotals(given / "totals", VISITS.schema["phone_number"], "points")
    refresh_totals(log, totals)
    sync(table(spark, "visits", [visit("b", 1, 2, points=4.0)]), log)
    sync(table(spark, "visits", [visit("c", 1, 3, points=1.0)]), log)
    for _ in ("attempt", "retry"):
        refresh_totals(log, totals)
    assert collect_sorted_rows(totals.read()) == [(None, 3, 8.0)]
