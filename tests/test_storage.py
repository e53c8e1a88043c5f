from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from tests.compare import collect_sorted_rows
from tests.datasets import FEBRUARY, JANUARY, MARCH, visit, write_table
from tests.support import (
    SimulatedCrash,
    column,
    get_file_mtimes,
    inject_crash,
    local_path,
    create_version_log,
)
from tidelog import folders
from tidelog.folders import Folder, materialize, create_scratch_folder, workspace
from tidelog.jobs.maintenance import compact, retain
from tidelog.schemas import VISITS
from tidelog.session import fork_session, create_local_dataframe
from tidelog.sources.batches import BatchTable, KeyedTable
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.state import JsonStateStore, Ledger
from tidelog.sources.version_log import Position, VersionLog

ROWS = [
    visit("b", JANUARY, 5),
    visit("a", JANUARY, 9),
    visit("c", FEBRUARY, 7),
    visit("d", MARCH, 1),
]


def test_user_provided_folder_cannot_be_removed(given):
    given.write_text("precious", "text")
    for folder in (given, given / "precious"):
        with pytest.raises(PermissionError):
            folder.remove()
    assert given.read_text("precious") == "text"


def test_moving_existing_files_into_owned_folder_prevents_removal(given):
    given.write_text("precious", "text")
    owned_folder = given.new_child("own")
    (given / "precious").move_to(owned_folder / "inner" / "precious")
    with pytest.raises(PermissionError):
        owned_folder.remove()


def test_owned_folder_rejects_parent_traversal(work):
    with pytest.raises(ValueError):
        work / ".."


def test_scratch_folder_is_created_in_shared_directory(spark, given, monkeypatch):
    monkeypatch.setattr(folders, "SHARED_DIR_SETTING", "test.shared.dir")
    cluster_session = fork_session(spark, {"test.shared.dir": given.path})
    assert create_scratch_folder(cluster_session, "test").path.startswith(given.path)


def test_workspace_is_removed_and_preserves_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with workspace(spark, "test") as work_dir:
        assert materialize(spark.range(3), "rows", within=work_dir).count() == 3
    assert (
        not work_dir.exists()
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )


def test_sync_position_does_not_read_data_files(given):
    create_version_log(given, ROWS)
    for path in local_path(given).glob("*/*.parquet"):
        path.write_bytes(b"made unreadable for this test")
    assert VersionLog(given).position() == Position(mark=9, next_batch=2)


def test_sync_position_is_correct_after_failures_and_maintenance(given, monkeypatch):
    log = create_version_log(given, ROWS)
    inject_crash(monkeypatch, MonthlyTable, "append", after=True)
    with pytest.raises(SimulatedCrash):
        create_version_log(given, [visit("a", JANUARY, 50, batch_id=4)])
    assert log.position() == Position(mark=50, next_batch=5)
    assert log.reserve_batch() == 5
    compact(log)
    assert log.position() == Position(mark=50, next_batch=6)
    retain(log, 202502)
    assert log.position() == Position(mark=7, next_batch=6)


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(folders, "SHARED_DIR_SETTING", "not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError):
        create_scratch_folder(spark, "test")


def test_forked_session_inherits_config_without_modifying_original(spark):
    parent = fork_session(spark, {"spark.sql.shuffle.partitions": "3"})
    child = fork_session(parent, {"spark.sql.ansi.enabled": "false"})
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_state_store_returns_latest_record(given):
    state_store = JsonStateStore(given / "journal")
    assert state_store.last() is None
    for number in range(10):
        state_store.append(number=number)
        assert JsonStateStore(given / "journal").last()["number"] == number


def test_watermark_decreases_only_on_override(given):
    watermarks = Ledger(given)
    watermarks.advance("visits", 7)
    watermarks.advance("visits", 5)
    watermarks.advance("../odd: name", 9)
    assert (watermarks.mark("visits"), watermarks.mark("Visits")) == (7, 0)
    watermarks.override("visits", 2)
    assert (watermarks.mark("visits"), watermarks.mark("../odd: name")) == (2, 9)


def test_rows_are_partitioned_by_month_and_sorted_by_key(given):
    log = create_version_log(given, [*ROWS, visit("e", None, 3)])
    assert log.months() == [197001, 202501, 202502, 202503]
    (january_file,) = local_path(given).glob("created_month=202501/*.parquet")
    assert pq.read_table(january_file)["id"].to_pylist() == ["a", "b"]
    assert VersionLog(given).spec == VISITS
    assert log.position() == Position(mark=9, next_batch=2)


def test_append_does_not_commit_temp_files_from_aborted_write(given):
    temp_dir = local_path(given) / "_temporary/0/task_0/created_month=202501"
    temp_dir.mkdir(parents=True)
    write_table(
        temp_dir / "part-0.parquet", "visit_log", [visit("left over", JANUARY, 1)]
    )
    assert column(create_version_log(given, ROWS).read(), "id") == ["a", "b", "c", "d"]


def test_time_range_read_prunes_partitions(given):
    log = create_version_log(given, ROWS)
    for path in local_path(given).glob("created_month=20250[13]/*.parquet"):
        path.write_bytes(b"made unreadable for this test")
    assert column(log.read_created(FEBRUARY, FEBRUARY + 1), "id") == ["c"]


def test_open_rejects_missing_or_mismatched_table(given):
    create_version_log(given / "log", ROWS)
    (given / "other").write_text("part-0.parquet", "")
    with pytest.raises(FileExistsError):
        VersionLog.open(given / "other", VISITS)
    with pytest.raises(FileNotFoundError):
        VersionLog.open(given / "missing")
    with pytest.raises(ValueError):
        VersionLog.open(given / "log", replace(VISITS, version="expires_at"))
    with pytest.raises(ValueError):
        MonthlyTable(given / "log")


def test_failed_partition_replacement_leaves_table_unchanged(given):
    log = create_version_log(given, ROWS)
    mtimes_before = get_file_mtimes(given)
    with pytest.raises(SparkRuntimeException):
        log.replace_months([202501], log.read().where(raise_error("no rows").isNull()))
    with pytest.raises(ValueError):
        log.replace_months([202501], log.read())
    assert get_file_mtimes(given) == mtimes_before


@pytest.mark.parametrize("move", [2, 3, 4, 5])
def test_next_writer_completes_interrupted_partition_swap(given, monkeypatch, move):
    log = create_version_log(given, ROWS)
    inject_crash(monkeypatch, Folder, "move_to", call=move)
    with pytest.raises(SimulatedCrash):
        log.replace_months([202501, 202502], log.read().where("id = 'a'"))
    with pytest.raises(RuntimeError):
        VersionLog(given).read()
    assert column(VersionLog.open(given).read(), "id") == ["a", "d"]


def test_dropped_partitions_are_deleted_only_from_owned_folders(given, work):
    for folder in (given, work):
        log = create_version_log(folder, ROWS)
        log.drop_months([202501, 202502])
        assert column(log.read(), "id") == ["d"]
    assert len(get_file_mtimes(work, "**/*.parquet")) == 1
    assert len(get_file_mtimes(given, "_replaced/**/*.parquet")) == 2


def test_batch_write_is_idempotent(spark, given):
    batch_table = BatchTable(given, StructType.fromDDL("id bigint"))
    assert batch_table.read().count() == 0
    for batch_id in (0, 1, 1):
        batch_table.write(spark.range(2), batch_id)
    assert collect_sorted_rows(batch_table.read()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_keyed_table_limits_retained_batches(spark, given):
    schema = StructType.fromDDL("name string, value int")
    keyed_table = KeyedTable(given, schema, ["name"], max_batches=2)
    expected = {}
    for batch_id, name in enumerate([None, "a", "b", "a", "c", "b", "a"]):
        for _ in ("attempt", "retry"):
            keyed_table.upsert(
                create_local_dataframe(spark, [(name, batch_id)], schema), batch_id
            )
            assert dict(keyed_table.read(before=batch_id).collect()) == expected
        expected[name] = batch_id
    assert dict(KeyedTable(given, schema, ["name"]).read().collect()) == expected
    assert BatchTable(given, schema).batches() == [4, 5, 6]
