"""Test physical plan properties that affect scalability, such as pushdown, pruning and shuffles."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, input_file_name, sort_array

from tests.datasets import FEBRUARY, JANUARY, MARCH, table, visit
from tests.support import (
    column,
    create_version_log,
    get_physical_plan,
    capture_rewrite_plans,
)
from tidelog.folders import Folder
from tidelog.jobs.maintenance import compact, purge
from tidelog.jobs.sync import read_changes_per_group
from tidelog.operators.delta import created_in, select_delta
from tidelog.plans import audits, history, reports
from tidelog.plans.targets import create_target_from_log
from tidelog.schemas import VISITS
from tidelog.session import fork_session, create_local_dataframe
from tidelog.sources.dataset import read_table, table_path
from tidelog.sources.monthly import MonthlyTable, Written
from tidelog.sources.version_log import Position, VersionLog
from tidelog.streaming.handover import HybridVersionLog


@pytest.fixture
def large(spark):
    """Return a session that disables automatic broadcast joins and prints untruncated plans."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    return fork_session(spark, conf)


def test_delta_and_month_filters_are_pushed_down(large, sample_dir):
    visits_df = read_table(large, sample_dir, "visits")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(updated_at,5\).*GreaterThanOrEqual\(created_at,5\)",
        get_physical_plan(select_delta(visits_df, VISITS, 5)),
    )
    assert "LessThan(created_at," in get_physical_plan(
        visits_df.where(created_in(VISITS, [202501]))
    )


def test_time_range_filter_prunes_month_partitions(given):
    log = create_version_log(given, [visit("a", JANUARY, 1)])
    assert re.search(
        r"PartitionFilters: \[.*>= 202502",
        get_physical_plan(log.read_created(FEBRUARY, MARCH)),
    )


def test_old_versions_are_dropped_before_single_shuffle(large, sample_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        reports.current_visits(large, sample_dir)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .*Final", post_shuffle)
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle)


def test_top_phones_prunes_columns_and_avoids_global_sort(large, sample_dir):
    plan = get_physical_plan(reports.top_phones(large, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert (
        "<id:string,phone_number:string,points:double,updated_at:bigint,batch_id:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (history.change_history, 1),
        (audits.version_conflicts, 1),
        (audits.clock_anomalies, 0),
        (audits.row_diff, 2),
        (audits.lost_changes_audit, 2),
        (reports.apply_delete_log, 2),
        (reports.points_by_phone, 2),
    ],
)
def test_each_table_is_shuffled_once_per_grouping(large, sample_dir, plan, shuffles):
    assert get_physical_plan(plan(large, sample_dir)).count("Exchange ") == shuffles


def test_per_store_watermark_filters_are_pushed_down(large, sample_dir):
    watermarks_df = create_local_dataframe(
        large, [("a", 7), ("b", 9)], "store_id string, mark long"
    )
    source_df = read_table(large, sample_dir, "visits")
    changes_df = read_changes_per_group(source_df, watermarks_df, VISITS, "store_id")
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(updated_at,7\).*Not\(In\(store_id"
    )
    assert re.search(pushdown_pattern, get_physical_plan(changes_df))


def test_sync_preview_shuffles_only_delta_keys(large, sample_dir):
    plan = get_physical_plan(audits.sync_preview(large, sample_dir))
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


def test_compaction_does_not_recompute_window_on_write(given, monkeypatch):
    log = create_version_log(given, [visit("a", JANUARY, 1), visit("a", JANUARY, 2)])
    written_dfs = []
    monkeypatch.setattr(
        log, "replace_months", lambda _, df: written_dfs.append(df) or Written()
    )
    assert compact(log) == [202501] and "Window" not in get_physical_plan(*written_dfs)


def test_hybrid_log_compaction_drops_obsolete_rows_without_shuffle(
    large, given, monkeypatch
):
    polled_rows = [
        visit("a", JANUARY, 1),
        visit("a", JANUARY, 2),
        visit("gone", JANUARY, 3),
    ]
    log = HybridVersionLog.take_over(
        create_version_log(Folder(large, given.path), polled_rows).folder
    )
    log.log_deletes(table(large, "visit_deletes", [{"id": "gone", "deleted_at": 3}]))
    plans = capture_rewrite_plans(monkeypatch, log)
    compact(log)
    assert column(log.read(), "updated_at") == [2]
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [False]


def test_hybrid_log_read_does_not_shuffle_full_rows(large, given):
    polled_rows = [
        visit("a", JANUARY, 1),
        visit("a", MARCH, 2),
        visit("gone", JANUARY, 3),
    ]
    log = HybridVersionLog.take_over(
        create_version_log(Folder(large, given.path), polled_rows).folder
    )
    assert column(log.current(), "updated_at") == [2, 3]
    log.log_deletes(table(large, "visit_deletes", [{"id": "gone", "deleted_at": 3}]))
    current_df = log.current()
    assert "Exchange hashpartitioning" not in get_physical_plan(current_df)
    assert (current_df.schema, column(current_df, "updated_at")) == (
        log.read().schema,
        [2],
    )


@pytest.mark.parametrize(("own", "used"), [("1g", 16 * 2**20), ("2m", 2 * 2**20)])
def test_row_location_ranking_caps_partition_size_without_changing_caller_session(
    spark, given, own, used
):
    conf_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    caller_session = fork_session(spark, dict.fromkeys(conf_keys, own))
    log = create_version_log(
        Folder(caller_session, given.path),
        [visit("a", JANUARY, 1), visit("a", MARCH, 2)],
    )
    locations_df = log.current_places()
    assert column(locations_df, "created_month") == [202503]
    assert [locations_df.sparkSession.conf.get(key) for key in conf_keys] == [
        str(used)
    ] * 2
    assert [caller_session.conf.get(key) for key in conf_keys] == [own] * 2


def make_skewed_batches(spark) -> list[DataFrame]:
    """Build January visit batches: IDs 0 to 11,999 in batch 1, and three rows each in 2 and 3."""
    template_df = table(spark, "visit_log", [visit("", JANUARY, 1)]).drop(
        "id", "batch_id"
    )
    id_ranges = {1: (0, 12_000), 2: (12_000, 12_003), 3: (12_003, 12_006)}
    return [
        spark.range(*id_range, numPartitions=1)
        .selectExpr("string(id) AS id", f"{batch_id}L AS batch_id")
        .crossJoin(template_df)
        for batch_id, id_range in id_ranges.items()
    ]


def get_batch_ids_per_file(log: MonthlyTable) -> list[list[int]]:
    grouped_by_file = log.read().groupBy(input_file_name())
    return column(
        grouped_by_file.agg(sort_array(collect_set("batch_id")).alias("batches")),
        "batches",
    )


def test_log_copy_shuffles_only_rows_from_small_files(spark, given):
    for batch_df in make_skewed_batches(spark):
        batch_df.write.parquet(table_path(given.path, "visit_log"), mode="append")
    log = create_target_from_log(spark, given.path)
    assert get_batch_ids_per_file(log) == [[1], [2, 3]]
    assert column(log.read(), "id") == sorted(map(str, range(12_006)))
    assert log.position() == Position(mark=1, next_batch=4)


@pytest.mark.parametrize("job", ["compact", "purge"])
def test_rewrite_shuffles_only_rows_from_small_files(spark, given, job):
    log = VersionLog.open(given, VISITS)
    for batch_df in make_skewed_batches(spark):
        log.append(batch_df)
    source_df = spark.range(1, 12_005).selectExpr("string(id) AS id")
    if job == "compact":
        compact(log, keys_of=source_df)
    else:
        purge(source_df, log)
    assert get_batch_ids_per_file(log) == [[1], [2, 3]]
    assert column(log.read(), "id") == sorted(map(str, range(1, 12_005)))
