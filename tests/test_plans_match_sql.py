"""Check that each plan with reference SQL matches it on sample, edge-case and empty tables."""

import importlib
import pkgutil
from functools import partial

import pytest

from tests.compare import assert_matches_sql
from tidelog import plans
from tidelog.plans import drills
from tidelog.session import run_concurrently


def discover_plans_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, statement in vars(module).items():
            if name.endswith("_SQL"):
                plan = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(plan, statement, id=plan.__name__)


@pytest.mark.parametrize(("plan", "statement"), list(discover_plans_with_sql()))
def test_plan_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, plan, statement
):
    def check_plan(data_dir: str) -> None:
        assert_matches_sql(plan(spark, data_dir), statement, data_dir)

    run_concurrently(
        spark,
        [
            partial(check_plan, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize(
    "drill",
    [drills.ledger_sync, drills.stream_exactly_once, drills.sync_restart_after_failure],
)
def test_recovery_drill_triggers_exactly_one_failure(spark, awkward_dir, caplog, drill):
    drill(spark, awkward_dir)
    assert [record.name for record in caplog.records].count(drills.__name__) == 1
