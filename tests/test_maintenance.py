from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.datasets import FEBRUARY, JANUARY, MARCH, table, visit
from tests.support import (
    SimulatedCrash,
    column,
    get_file_mtimes,
    inject_crash,
    create_version_log,
    capture_rewrite_plans,
)
from tidelog.folders import Folder
from tidelog.functions.rows import build_in_predicate
from tidelog.jobs import maintenance
from tidelog.jobs.bulk_load import LoadResult, bulk_load
from tidelog.jobs.merge import merge_sync
from tidelog.jobs.refresh import refresh_totals
from tidelog.jobs.sync import set_scope, sync
from tidelog.jobs.verify import verify
from tidelog.plans import sql_parts as sql
from tidelog.plans.upkeep import recluster_by_store
from tidelog.schemas import VISITS
from tidelog.session import fork_session
from tidelog.sources import places
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.state import Ledger
from tidelog.sources.totals import RunningTotals
from tidelog.sources.version_log import VersionLog

MOVED = visit("moved", MARCH, 9)
EDITED = visit("edited", FEBRUARY, 5, points=2.0)
LOG_ROWS = [
    visit("moved", JANUARY, 1),
    MOVED,
    visit("edited", FEBRUARY, 5, points=1.0),
    {**EDITED, "batch_id": 2},
    {**EDITED, "batch_id": 2},
]
MARCH_PARTITION_GLOB = "created_month=202503/*"


def test_compaction_rewrites_only_partitions_with_redundant_rows(given):
    log = create_version_log(given, LOG_ROWS)
    latest_rows = collect_sorted_rows(log.current())
    position = log.position()
    march_mtimes = get_file_mtimes(given, MARCH_PARTITION_GLOB)
    assert maintenance.compact(log) == [202501, 202502]
    assert collect_sorted_rows(log.read()) == latest_rows
    assert (log.months(), log.position()) == ([202502, 202503], position)
    assert get_file_mtimes(given, MARCH_PARTITION_GLOB) == march_mtimes
    assert maintenance.compact(log) == []


def test_retention_leaves_retained_partitions_untouched(given):
    log = create_version_log(given, LOG_ROWS)
    march_mtimes = get_file_mtimes(given, MARCH_PARTITION_GLOB)
    assert maintenance.retain(log, 202503) == [202501, 202502]
    assert maintenance.retain(log, 202503) == []
    assert get_file_mtimes(given, "created_month=*/*") == march_mtimes


def test_purge_removes_all_versions_of_orphaned_keys_only(spark, given):
    log = create_version_log(given, LOG_ROWS)
    source_df = table(spark, "visits", [{**EDITED, "is_deleted": 1}])
    assert collect_sorted_rows(maintenance.purge(source_df, log)) == [("moved", 2)]
    assert column(log.read(), "id") == ["edited"] * 3
    assert maintenance.purge(source_df, log).isEmpty()


def test_repair_preserves_history_of_unchanged_keys(spark, given):
    log = create_version_log(given, [*LOG_ROWS, visit("orphan", MARCH, 3)])
    source_df = table(
        spark,
        "visits",
        [EDITED, {**MOVED, "updated_at": None}, visit("new", None, None)],
    )
    repairs = collect_sorted_rows(maintenance.repair(source_df, log))
    assert repairs == [("moved", "replaced"), ("new", "added"), ("orphan", "removed")]
    assert column(log.read(), "id") == ["edited"] * 3 + ["moved", "new"]
    assert maintenance.repair(source_df, log).isEmpty()


def test_nightly_job_stops_at_failed_stage(spark, given, monkeypatch):
    log = create_version_log(given, LOG_ROWS)
    inject_crash(monkeypatch, VersionLog, "append")
    with pytest.raises(SimulatedCrash):
        maintenance.nightly(table(spark, "visits", [MOVED]), log)
    assert log.read().count() == len(LOG_ROWS)


def test_verification_writes_reports(spark, given):
    result = verify(
        create_version_log(given / "log", LOG_ROWS).read(), given / "reports"
    )

    def read_report(name: str, *columns: str) -> list:
        return (
            spark.read.parquet((given / "reports" / name).path)
            .select(*columns)
            .collect()
        )

    assert (result.stored_rows, result.total_rows, result.repeated_ids) == (5, 2, 2)
    assert read_report("earliest_visits", "position", "id") == [
        (1, "edited"),
        (2, "moved"),
    ]
    assert read_report("top_phones", "visits", "total_points") == [(2, 2.0)]
    assert read_report("repeated_ids", "id", "versions") == [
        ("edited", 3),
        ("moved", 2),
    ]


def test_bulk_load_loads_or_rejects_every_row(spark, given):
    valid_row = {name: "1" for name in VISITS.required}
    overrides = [
        {"points": "n/a"},
        {},
        {},
        {"id": None},
        {"id": "taken"},
        {"id": "2", "is_deleted": " "},
    ]
    rows = [
        {**valid_row, **override, "row_no": row_no}
        for row_no, override in enumerate(overrides)
    ]
    staged_df = table(spark, "visit_imports", rows)
    existing_df = table(spark, "visits", [visit("taken", 1, 1)])
    target = MonthlyTable.open(given / "visits", VISITS)

    assert bulk_load(staged_df, target, given / "rejected", existing_df) == LoadResult(
        loaded=1, rejected=5
    )
    rejected_df = spark.read.parquet((given / "rejected").path)
    assert collect_sorted_rows(rejected_df.select("row_no", "reason", "id")) == [
        (0, "unreadable:points", "1"),
        (2, "repeated_key", "1"),
        (3, "null_id", None),
        (4, "existing_key", "taken"),
        (5, "null_is_deleted", "2"),
    ]
    assert bulk_load(staged_df, target, given / "again", existing_df) == LoadResult(
        loaded=0, rejected=6
    )


def test_reclustered_copy_is_sorted_within_and_across_files(spark, data_dir):
    no_coalesce_session = fork_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    reclustered_df = recluster_by_store(no_coalesce_session, data_dir)
    expected_sql = f"""SELECT id, store_id, created_at, updated_at, {sql.CREATED_MONTH} AS created_month
                   FROM {sql.CURRENT_ROWS}"""
    assert_matches_sql(
        reclustered_df.drop("file_name", "file_row"), expected_sql, data_dir
    )

    key_ranges = []
    for _, file_rows in groupby(
        reclustered_df.orderBy("file_name", "file_row").collect(), lambda r: r.file_name
    ):
        rows = list(file_rows)
        sort_keys = [
            (r.created_month, r.store_id.encode(), r.created_at is None, r.created_at)
            for r in rows
        ]
        assert [row.file_row for row in rows] == list(range(len(rows)))
        assert sort_keys == sorted(sort_keys) and sort_keys[0][0] == sort_keys[-1][0]
        key_ranges.append((sort_keys[0], sort_keys[-1]))
    assert all(
        prev_range[1] <= next_range[0]
        for prev_range, next_range in pairwise(sorted(key_ranges))
    )


def test_verification_fails_if_current_rows_contain_duplicate_ids(given, monkeypatch):
    monkeypatch.setattr(
        "tidelog.jobs.verify.current_rows", lambda log, spec: log.distinct()
    )
    with pytest.raises(RuntimeError):
        verify(create_version_log(given / "log", LOG_ROWS).read(), given / "reports")


def test_nightly_job_rewrites_once_and_refreshed_totals_match(spark, given):
    log = create_version_log(
        given / "log",
        [*LOG_ROWS, visit("gone", MARCH, 1, phone_number="1", points=1e300)],
    )
    totals = RunningTotals(given / "totals", VISITS.schema["phone_number"], "points")
    refresh_totals(log, totals)
    changed_rows = [
        {**EDITED, "updated_at": 20, "points": 4e-11},
        {**MOVED, "phone_number": "2", "points": 1 / 3},
    ]
    maintenance.nightly(table(spark, "visits", changed_rows), log)
    refresh_totals(log, totals)
    assert collect_sorted_rows(totals.read()) == [(None, 1, 4e-11), ("2", 1, 1 / 3)]
    assert (log.read().count(), log.rewrites()) == (2, 1)


def test_jobs_respect_target_scope(spark, given):
    in_scope_row = visit("own", MARCH, 5, store_id="it's \\")
    out_of_scope_row = visit("other", MARCH, 4)
    log = create_version_log(given, [{**out_of_scope_row, "updated_at": 1}])
    source_df = table(spark, "visits", [in_scope_row, out_of_scope_row])
    set_scope(log, build_in_predicate("store_id", [in_scope_row["store_id"]]))
    for job in (sync, maintenance.nightly, maintenance.repair):
        job(source_df, VersionLog.open(given))
        assert collect_sorted_rows(log.current().select("id", "updated_at")) == [
            ("other", 1),
            ("own", 5),
        ]
    set_scope(log)
    sync(source_df, log)
    assert collect_sorted_rows(log.current().select("id", "updated_at")) == [
        ("other", 4),
        ("own", 5),
    ]


@pytest.mark.parametrize("job", ["purge", "repair", "merge"])
def test_rewrite_produces_one_file_per_small_partition(spark, given, job):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    conf["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    session = fork_session(spark, conf)
    rows = [visit(str(i), (JANUARY, MARCH)[i % 2], 1, batch_id=1) for i in range(80)]
    source_df = table(
        session, "visits", [{**row, "updated_at": 2} for row in rows[20:]]
    )
    target_cls = MonthlyTable if job == "merge" else VersionLog
    target = target_cls.open(Folder(session, given.path), VISITS)
    target.append(table(session, "visit_log", rows))
    if job == "merge":
        merge_sync(source_df, target, Ledger(given / "_ledger"))
    else:
        getattr(maintenance, job)(source_df, target)
    assert len(get_file_mtimes(given, "created_month=*/*.parquet")) == 2


def test_nightly_job_selects_retained_rows_without_shuffling_them(
    spark, given, monkeypatch
):
    no_broadcast_session = fork_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    log = create_version_log(
        Folder(no_broadcast_session, given.path), [*LOG_ROWS, visit("gone", MARCH, 1)]
    )
    plans = capture_rewrite_plans(monkeypatch, log)
    maintenance.run_nightly_stages(
        table(no_broadcast_session, "visits", [MOVED, EDITED]), log
    )
    assert column(log.read(), "id") == ["edited", "moved"]
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [False, False]


@pytest.mark.parametrize(
    ("room", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_purge_and_compaction_retain_correct_rows_in_large_files(
    spark, given, monkeypatch, room, join
):
    monkeypatch.setattr(places, "BROADCAST_BYTES", room)
    template_df = table(spark, "visit_log", [visit("", JANUARY, 1)]).drop("id")
    visits_df = (
        spark.range(9000)
        .selectExpr("id AS no", "string(id) AS id")
        .crossJoin(template_df)
    )
    log = VersionLog.open(given, VISITS)
    for batch_id, predicate in enumerate(["true", "no % 3 = 0"]):
        log.append(
            visits_df.where(predicate).withColumn(
                "batch_id", lit(batch_id).cast("long")
            )
        )
    plans = capture_rewrite_plans(monkeypatch, log)
    maintenance.purge(visits_df.where("no % 101 > 0"), log)
    maintenance.compact(log)
    expected = [(str(i), int(i % 3 == 0)) for i in range(9000) if i % 101]
    assert sorted(log.read().select("id", "batch_id").collect()) == sorted(expected)
    assert [join in plan for plan in plans] == [True, True]
