"""Test helpers for inspecting stored files and query plans, and for injecting job failures."""

from pathlib import Path

from pyspark.sql import DataFrame

from tests.datasets import table
from tidelog.folders import Folder
from tidelog.schemas import VISITS
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.version_log import VersionLog


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_version_log(folder: Folder, rows: list[dict]) -> VersionLog:
    """Write the rows to a version log and return it. `batch_id` defaults to 1."""
    log = VersionLog.open(folder, VISITS)
    log.append(
        table(folder.spark, "visit_log", [{"batch_id": 1, **row} for row in rows])
    )
    return log


def local_path(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def get_file_mtimes(folder: Folder, pattern: str = "**/*") -> dict[str, int]:
    """Return modification times of matching files under `folder`, keyed by relative path."""
    root = local_path(folder)
    files = (path for path in root.glob(pattern) if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def column(df: DataFrame, name: str) -> list:
    return sorted(value for (value,) in df.select(name).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_rewrite_plans(monkeypatch, monthly_table: MonthlyTable) -> list[str]:
    """Return a list that records the physical plan of each DataFrame passed to `replace_months`."""
    original, plans = monthly_table.replace_months, []

    def replace_months_spy(months, df):
        plans.append(get_physical_plan(df))
        return original(months, df)

    monkeypatch.setattr(monthly_table, "replace_months", replace_months_spy)
    return plans


def inject_crash(
    monkeypatch,
    target_class: type,
    method_name: str,
    call: int = 1,
    after: bool = False,
) -> None:
    """Patch a method to raise `SimulatedCrash` on call number `call`, before or after it runs."""
    original = getattr(target_class, method_name)
    calls = []

    def crashing_wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target_class, method_name, crashing_wrapper)
