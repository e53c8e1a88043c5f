import json
import shlex

import pytest

from tests.datasets import (
    FEBRUARY,
    JANUARY,
    make_cdc_event,
    message,
    table,
    visit,
    write_table,
)
from tidelog.cli import main

ROWS = [visit("a", JANUARY, 5, points=1.0), visit("b", FEBRUARY, 6, store_id="other")]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `~` to `tmp_path` and parses the command's JSON result."""
    write_table(tmp_path / "source", "visits", ROWS)

    def run_command(command: str) -> dict:
        assert main(shlex.split(command.replace("~", str(tmp_path)))) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_replica_lifecycle(run, tmp_path):
    path_args = "--source ~/source --target ~/target"
    assert run(f"sync {path_args} --where 'points = 1'")["rows_written"] == 1
    assert run(f"sync {path_args}")["mark"] == 5
    assert run(f"reconcile {path_args}") == {"differing_months": []}
    assert run(f"sync {path_args} --where true")["rows_written"] == 2
    assert run("verify --target ~/target --reports ~/reports")["repeated_ids"] == 1
    assert run("compact --target ~/target")["rewritten_months"] == [202501]
    assert run("retain --target ~/target --from-month 202502")["dropped_months"] == [
        202501
    ]
    assert run(f"reconcile {path_args}") == {"differing_months": [202501]}
    assert run(f"repair {path_args}") == {"added": 1}

    write_table(tmp_path / "source", "visits", ROWS[:1])
    assert run(f"purge {path_args}") == {"purged_keys": 1}
    nightly_result = run(f"nightly {path_args}")
    assert (
        nightly_result["census"]["stored_rows"] == 1
        and nightly_result["set_aside"]["bytes"] > 0
    )
    assert run(f"reconcile {path_args}") == {"differing_months": []}


def test_sql_exposes_current_state_and_version_history(spark, run, tmp_path):
    for _ in range(2):
        run("sync --source ~/source --target ~/target")
    query = "SELECT count(*) AS ids, (SELECT count(*) FROM visits_versions) AS stored FROM visits"
    run(f"sql --target ~/target --output ~/result '{query}'")
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [(2, 3)]


def test_runs_plan_by_name(run, awkward_dir):
    result = run(f"plan reports.points_by_phone --data {awkward_dir} --preview 2")
    assert result["columns"] == ["phone_number", "visits", "total_points"]
    assert len(result["rows"]) == 2 and result["rows_left_out"]


def test_widening_store_filter_does_not_require_reload(run):
    sync_command = "sync --source ~/source --target ~/target --strict"
    assert (
        run(f"""{sync_command} --marks-by store_id --where 'store_id = "other"'""")[
            "rows_written"
        ]
        == 1
    )
    assert run(sync_command)["rows_written"] == 0
    assert run(f"{sync_command} --where true")["rows_written"] == 1


def test_reload_commands(run):
    path_args = "--source ~/source --target ~/target"
    assert run(f"backfill {path_args} --progress ~/months --max-months 1")[
        "pending_months"
    ] == [202502]
    assert len(run(f"catch-up {path_args} --progress ~/steps")["steps"]) == 1
    assert run(f"rebuild {path_args} --months 202501")["rows"] == 1
    assert run(f"resync {path_args} --mode truncate")["rows_written"] == 2


def test_ledger_watermark_can_be_rewound(run):
    merge_command = "merge --source ~/source --target ~/merged --ledger ~/ledger"
    run("set-mark --ledger ~/ledger --table visits --mark 6")
    assert run(merge_command) == {"rewritten_months": [202502]}
    run("set-mark --ledger ~/ledger --table visits --mark 0")
    assert run(merge_command) == {"rewritten_months": [202501]}
    assert run("sync --source ~/source --target ~/log --ledger ~/ledger")["mark"] == 6


def test_table_failure_fails_job_after_remaining_tables_sync(
    run, tmp_path, awkward_dir
):
    command = f"sync-tables --source {awkward_dir} --target {tmp_path}/all --ledger {tmp_path}/ledger"
    tables = [{"name": "coupons", "key": ["id"]}, {"name": "visits", "key": ["id"]}]
    assert main([*command.split(), "--tables", json.dumps(tables)]) == 1
    assert (
        run(f"{command} --tables '{json.dumps(tables[1:])}'")["visits"]["mark_before"]
        > 0
    )


def test_follow_consumes_cdc_feed(run, tmp_path):
    (tmp_path / "feed").mkdir()
    insert_message = message(1, make_cdc_event("c", 1, id="a", created_at=JANUARY))
    write_table(tmp_path / "feed" / "first.parquet", "visit_changes", [insert_message])
    mirror_command = "follow --format parquet --option path=~/feed --target ~/mirror --progress ~/progress"
    assert run(mirror_command) == {"months": [202501]}

    cards_command = "follow --format parquet --option path=~/feed --target ~/cards"
    cards_command += " --table cards --columns 'id string, updated_at long'"
    (new_field,) = run(f"{cards_command} --mode widen --progress ~/widening")[
        "new_fields"
    ]
    assert new_field == {
        "name": "created_at",
        "column": "created_at",
        "first_offset": 1,
    }
    assert run(f"{cards_command} --mode take-over --progress ~/handover") == {
        "months": [197001]
    }


def test_failure_returns_exit_code_1(spark, tmp_path):
    assert (
        main(
            [
                "sync",
                "--source",
                f"{tmp_path}/missing",
                "--target",
                f"{tmp_path}/target",
            ]
        )
        == 1
    )
