"""Version log maintenance. Each job rewrites only the affected month partitions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidelog.folders import materialize, workspace
from tidelog.jobs.sync import SyncResult, sync
from tidelog.operators import reconcile
from tidelog.operators.delta import as_stored
from tidelog.operators.skew import salted_join
from tidelog.operators.versions import newest
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.places import (
    ROW_LOCATION_COLUMNS,
    select_rows_at,
    exclude_rows_at,
    with_row_locations,
)
from tidelog.sources.version_log import VersionLog, with_batch_id
from tidelog.spec import BATCH_ID, MONTH

logger = logging.getLogger(__name__)

_REPAIR_ACTIONS = {"missing": "added", "changed": "replaced", "orphaned": "removed"}


def compact(log: MonthlyTable, keys_of: DataFrame | None = None) -> list[int]:
    """Remove superseded row versions and return the rewritten months.

    The current state and watermark are preserved, but the history is discarded. A mirror retains
    its tombstones so that late events cannot restore deleted rows. If `keys_of` is given, the same
    rewrite also purges keys that are missing from it.
    """
    spec, key = log.spec, list(log.spec.key)
    stored = log.read()
    with workspace(log.spark, "compact") as work_dir:
        # A key can move between months, so rank across all partitions using only a few columns.
        latest = log.current_places()
        if keys_of is not None:
            latest = latest.join(keys_of, key, "left_semi")
        latest = materialize(
            latest.select(*ROW_LOCATION_COLUMNS), "winners", within=work_dir
        )
        signed_counts = stored.selectExpr(MONTH, "1 AS rows").union(
            latest.selectExpr(MONTH, "-1")
        )
        obsolete_counts = signed_counts.groupBy(MONTH).agg(F.sum("rows"))
        months = sorted(month for month, count in obsolete_counts.collect() if count)
        retained = select_rows_at(log.read_to_rewrite(months), latest, work_dir)
        stats = log.replace_months(months, retained)
    logger.info(
        "%s: compacted %d months to %d rows", spec.name, len(months), stats.rows
    )
    return months


def retain(table: MonthlyTable, from_month: int) -> list[int]:
    """Drop the partitions before `from_month` (YYYYMM) and return the dropped months.

    This lowers the table's watermark if they contained its highest version. A watermark kept in a
    `Ledger` is unaffected.
    """
    expired = [month for month in table.months() if month < from_month]
    table.drop_months(expired)
    logger.info("%s: dropped the months %s", table.spec.name, expired)
    return expired


def purge(source: DataFrame, log: VersionLog, show: Sequence[str] = ()) -> DataFrame:
    """Remove all versions of keys that were hard-deleted from the source.

    Returns the purged keys with the `show` columns of their latest row and a `rows_removed` count.
    """
    spec, key = log.spec, list(log.spec.key)
    orphans = materialize(reconcile.orphans(source, log.read(), spec), "orphans")
    columns = dict.fromkeys(
        [*key, *show, spec.version, BATCH_ID, *ROW_LOCATION_COLUMNS]
    )
    stored = with_row_locations(log.read())
    removed = salted_join(stored, orphans, key, log.precedence, "left_semi")
    removed = materialize(removed.select(*columns), "removed")

    months = _collect_months(removed)
    with workspace(log.spark, "purge") as work_dir:
        retained = exclude_rows_at(log.read_to_rewrite(months), removed, work_dir)
        log.replace_months(months, retained)
    logger.info("%s: purged hard deletes from %d months", spec.name, len(months))
    latest_values = (newest(name, spec).alias(name) for name in show)
    return removed.groupBy(*key).agg(*latest_values, F.count("*").alias("rows_removed"))


def repair(source: DataFrame, log: VersionLog) -> DataFrame:
    """Reconcile the current state with the source, preserving the history of rows that match.

    Returns the repaired keys with their `repair` action: `added`, `replaced` or `removed`. Keys
    whose source row is outside the log's scope are left unchanged.
    """
    spec, key = log.spec, list(log.spec.key)
    in_scope = expr(log.scope.condition).eqNullSafe(True)
    scoped = as_stored(source.where(in_scope), spec)
    comparison = reconcile.compare_fingerprints(
        reconcile.fingerprints(scoped, spec),
        reconcile.current_fingerprints(log.read(), spec),
        spec,
    )
    mismatches = comparison.where("status <> 'equal'").select(
        *key, col("status").alias("repair")
    )
    mismatches = mismatches.join(source.where(~in_scope), key, "left_anti")
    drift = materialize(mismatches.replace(_REPAIR_ACTIONS, subset="repair"), "drift")
    upserts = scoped.join(drift, key, "left_semi").withColumn(MONTH, spec.month())
    upserts = materialize(upserts, "fresh")

    stale = salted_join(log.read(), drift, key, log.precedence, "left_semi")
    months = _collect_months(upserts) | _collect_months(stale)
    retained = salted_join(
        log.read_months(months), drift, key, log.precedence, "left_anti"
    )
    position = log.position()
    if months:
        # Hold the watermark: a live source can change between the comparison and the upsert read.
        log.holds.hold(position.mark)
    log.replace_months(
        months, retained.unionByName(with_batch_id(upserts, position.next_batch))
    )
    logger.info(
        "%s: repaired keys %s",
        spec.name,
        dict(drift.groupBy("repair").count().collect()),
    )
    return drift


def nightly(source: DataFrame, log: VersionLog) -> tuple[SyncResult, list[int]]:
    """Sync, then purge and compact in one rewrite. Return the sync result and rewritten months.

    If the sync fails, nothing is rewritten.
    """
    return sync(source, log), compact(log, keys_of=source)


def run_nightly_stages(source: DataFrame, log: VersionLog) -> dict[str, Row]:
    """Run `nightly` as three stages, returning `census` metrics from the start and after each.

    If a stage fails, its error propagates and the remaining stages are skipped.
    """
    stages = {
        "start": lambda: None,
        "sync": lambda: sync(source, log),
        "purge": lambda: purge(source, log),
        "compact": lambda: compact(log),
    }
    metrics = {}
    for name, run_stage in stages.items():
        run_stage()
        metrics[name] = reconcile.census(source, log.read(), log.spec).first()
        logger.info("%s after %s: %s", log.spec.name, name, metrics[name].asDict())
    return metrics


def _collect_months(rows: DataFrame) -> set[int]:
    return {month for (month,) in rows.select(MONTH).distinct().collect()}
