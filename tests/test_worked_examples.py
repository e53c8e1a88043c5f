"""Test plans against hand-calculated results on small synthetic datasets."""

from datetime import date
from decimal import Decimal
from functools import partial
from math import inf, nan

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.datasets import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_cdc_event,
    message,
    moment,
    visit,
    write_tables,
)
from tidelog.functions.times import DAY_MS, HOUR_MS
from tidelog.plans import audits, history, monitoring, reports, streams

EPOCH = date(1970, 1, 1)

# Visit a has a version tie and a duplicate row. Visit b moves to another store and month.
LOG_ROWS = [
    visit("a", JANUARY, 0, batch_id=1, points=1.0),
    visit("a", JANUARY, 10, batch_id=2, points=2.0, state=1),
    *[visit("a", JANUARY, 10, batch_id=3, points=3.0, state=2)] * 2,
    visit("b", JANUARY, 10, batch_id=2, points=5.0, state=2),
    visit("b", MARCH, 40, batch_id=4, store_id="t"),
    visit("c", JANUARY, 20, batch_id=4),
    visit("d", JANUARY, 30, batch_id=4),
]
SOURCE_ROWS = [
    visit("a", JANUARY, 10, points=9.0, state=2),
    visit("b", MARCH, 40, store_id="t"),
    visit("c", JANUARY, 25),
    visit("d", JANUARY, None),
    visit("undated", None, None),
    visit("missed", JANUARY, 39, receipt=7.0),
    visit("rescan", JANUARY + 120_000, 41, receipt=7.0),
    visit("later", JANUARY + 240_001, 42, receipt=7.0),
]
INSERT_EVENT = make_cdc_event("c", 12, id="a", updated_at=10, points=1)
EVENTS = [
    INSERT_EVENT,
    {
        **make_cdc_event("u", 14, id="a", updated_at=10, points=2),
        "before": {"updated_at": 10},
    },
    {
        **make_cdc_event("u", 14, id="a", updated_at=10, points=4),
        "before": {"updated_at": 9},
    },
    INSERT_EVENT,
    make_cdc_event("u", 5, id="b", points=6),
    make_cdc_event("d", 40, id="b"),
    make_cdc_event("u", DAY_MS, id="e", updated_at=50),
    make_cdc_event("d", 7, id="e"),
    make_cdc_event("d", 19, id="c"),
    None,
]
RUNS = [(1, "ok"), (2, "failed"), (3, "failed"), (4, "ok"), (5, "failed")]

EXAMPLES = [
    (
        streams.stream_upsert,
        "id updated_at points",
        [("a", 10, 4.0), ("b", 0, 6.0), ("e", 50, None)],
    ),
    (
        streams.stream_deletes,
        "id deleted_at deletes hides_row",
        [
            ("b", 40, 1, True),
            ("c", 19, 2, False),
            ("d", 30, 1, True),
            ("e", 7, 1, False),
        ],
    ),
    (
        streams.stream_batch_parity,
        "id finding batch_version stream_version",
        [
            ("a", "different", 10, 10),
            ("b", "batch_only", 40, None),
            ("c", "batch_only", 20, None),
            ("e", "stream_only", None, 50),
        ],
    ),
    (reports.apply_delete_log, "id points", [("a", 3.0), ("b", None), ("c", None)]),
    (
        partial(reports.current_visits_of_month, month=202501),
        "id",
        [("a",), ("c",), ("d",)],
    ),
    (
        history.latest_values,
        "id versions first_version last_version first_points points",
        [
            ("a", 2, 0, 10, 1.0, 3.0),
            ("b", 2, 10, 40, 5.0, None),
            ("c", 1, 20, 20, None, None),
            ("d", 1, 30, 30, None, None),
        ],
    ),
    (
        history.changes_per_window,
        "window_start changes visits updates largest_burst",
        [(0, 5, 4, 2, 2)],
    ),
    (
        history.state_transitions,
        "from_state to_state transitions mean_gap_ms",
        [(None, 2, 1, None), (2, None, 1, 30.0)],
    ),
    (
        audits.count_reconcile,
        "store_id source_rows target_rows gap alert",
        [(None, 8, 4, 4, True), ("s", 7, 3, 4, True), ("t", 1, 1, 0, False)],
    ),
    (
        audits.lost_changes_audit,
        "id change_time reason",
        [
            ("a", 10, "same_version"),
            ("c", 25, "target_behind"),
            ("missed", 39, "never_copied"),
            ("undated", None, "undated"),
        ],
    ),
    (
        audits.sync_preview,
        "created_month mark delta_rows new_keys updates rereads outranked",
        [(202501, 40, 3, 2, 0, 0, 1), (202503, 40, 1, 0, 0, 1, 0)],
    ),
    (
        audits.version_conflicts,
        "id updated_at first_batch last_batch stored_rows",
        [("a", 10, 2, 3, 3)],
    ),
    (audits.double_scans, "id earlier_id gap_ms", [("rescan", "missed", 120_000)]),
    (
        partial(monitoring.freshness_check, now_ms=40 + HOUR_MS),
        "store_id newest_version lag_ms stale",
        [
            (None, 40, HOUR_MS, False),
            ("s", 30, HOUR_MS + 10, True),
            ("t", 40, HOUR_MS, False),
        ],
    ),
    (
        monitoring.feed_gap_audit,
        "feed_offset previous_offset problem",
        [(2, 1, "version_gap"), (6, 7, "change_after_delete")],
    ),
    (
        monitoring.polling_coverage,
        "commit_day changes captured passed_over absent",
        [(EPOCH, 2, 1, 1, 0), (date(1970, 1, 2), 1, 0, 0, 1)],
    ),
    (
        partial(monitoring.lookback_sizing, lookbacks_ms=(0, 2, 4)),
        "lookback_ms changes at_risk",
        [(0, 3, 3), (2, 3, 2), (4, 3, 1)],
    ),
    (
        monitoring.sync_outages,
        "first_run_id failed_runs partial_rows backlog_rows",
        [(2, 2, 4, 3), (5, 1, 0, None)],
    ),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    deletes = [("c", 19), ("c", 19), ("c", 3), ("d", 30)]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        visits=SOURCE_ROWS,
        visit_log=LOG_ROWS,
        visit_changes=[
            message(offset, payload) for offset, payload in enumerate(EVENTS)
        ],
        visit_deletes=[
            {"id": key, "deleted_at": deleted_at} for key, deleted_at in deletes
        ],
        sync_runs=[
            {"run_id": run_id, "started_at": moment(run_id), "outcome": outcome}
            for run_id, outcome in RUNS
        ],
    )


@pytest.mark.parametrize(
    ("plan", "columns", "expected"),
    EXAMPLES,
    ids=[getattr(plan, "func", plan).__name__ for plan, _, _ in EXAMPLES],
)
def test_plan_returns_expected_rows(spark, worked_dir, plan, columns, expected):
    assert_rows_equal(
        collect_sorted_rows(plan(spark, worked_dir).select(*columns.split())), expected
    )


def test_timeline_balance_recovers_after_points_are_corrected(spark, tmp_path):
    log_rows = [visit("steady", 0, 1, points=3.0), visit("moves", 0, 1, points=0.5)]
    for key, bad_points in [("huge", 1e17), ("endless", inf), ("unreadable", nan)]:
        log_rows += [
            visit(key, 0, DAY_MS, points=bad_points),
            visit(key, 0, 2 * DAY_MS, points=4.0),
        ]
    log_rows.append(visit("moves", 0, 3 * DAY_MS, points=0.5, customer_id="heir"))
    folder = write_tables(
        tmp_path, visit_log=[{**row, "batch_id": 1} for row in log_rows]
    )
    timeline = history.customer_points_timeline(spark, folder)
    assert_rows_equal(
        collect_sorted_rows(
            timeline.selectExpr("customer_id", "day(change_day)", *timeline.columns[2:])
        ),
        [
            ("c", 1, 3.5, 3.5),
            ("c", 2, nan, nan),
            ("c", 3, nan, 15.5),
            ("c", 4, -0.5, 15.0),
            ("heir", 4, 0.5, 0.5),
        ],
    )


def test_points_remain_open_until_closed_by_later_version(spark, tmp_path):
    log_rows = [
        visit("a", JANUARY, 0, remaining=10.0),
        visit("a", JANUARY, FEBRUARY, remaining=6.0),
        visit("a", JANUARY, MARCH, remaining=6.0, expired=1),
        visit("b", None, 0, remaining=99.0),
        visit("c", JANUARY, FEBRUARY, remaining=1.0, store_id="unknown"),
        visit("c", JANUARY, MARCH, remaining=None, store_id="unknown"),
    ]
    folder = write_tables(
        tmp_path,
        visit_log=[{**row, "batch_id": 1} for row in log_rows],
        stores=[{"store_id": "s", "point_value": Decimal("0.5")}],
    )
    assert collect_sorted_rows(history.month_end_open_points(spark, folder)) == [
        (202501, "s", 1, 10.0, 5.0),
        (202502, "s", 1, 6.0, 3.0),
        (202502, "unknown", 1, 1.0, None),
    ]
