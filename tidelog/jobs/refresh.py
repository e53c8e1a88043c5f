"""Incremental refresh of running totals from a version log."""

from pyspark.sql.functions import col, isnull, lit, struct

from tidelog.folders import materialize, workspace
from tidelog.operators.joins import prefilter_by_keys
from tidelog.operators.versions import current_rows, build_signed_deltas
from tidelog.sources.state import JsonStateStore
from tidelog.sources.totals import RunningTotals
from tidelog.sources.version_log import VersionLog
from tidelog.spec import BATCH_ID


def refresh_totals(log: VersionLog, totals: RunningTotals) -> int:
    """Update the totals to match the log's current state and return their batch ID.

    If the log has only been appended to, add each changed key's new row and retract its previous
    row, shuffling only those keys. On the first run, or after any job has removed rows from the
    log, recompute the totals from the full current state.
    """
    last_batch = log.next_batch() - 1
    rewrites = log.rewrites()
    revision = last_batch + rewrites
    state_store = JsonStateStore(totals.folder / "refreshes")
    if totals.last_batch() == revision:
        return revision
    prev_state = state_store.last() or {}
    state_store.append(revision=revision, last_batch=last_batch, rewrites=rewrites)
    if (
        prev_state.get("rewrites") == rewrites
        and prev_state["revision"] == totals.last_batch()
    ):
        _apply_appended_batches(log, totals, prev_state["last_batch"], revision)
    else:
        totals.book(log.current().withColumn("sign", lit(1)), revision, anew=True)
    return revision


def _apply_appended_batches(
    log: VersionLog, totals: RunningTotals, last_applied: int, revision: int
) -> None:
    spec, key = log.spec, list(log.spec.key)
    entry = struct(totals.group, totals.amount)
    stored = log.read().select(*key, spec.version, BATCH_ID, entry.alias("entry"))
    with workspace(log.spark, "refresh") as work_dir:
        new_rows = current_rows(stored.where(col(BATCH_ID) > last_applied), spec)
        new_rows = materialize(new_rows, "appended", within=work_dir)
        history = prefilter_by_keys(
            stored.where(col(BATCH_ID) <= last_applied), new_rows, key
        )
        old_rows = current_rows(history, spec).toDF(*key, "old_version", "old_entry")
        is_latest = isnull("old_version") | (col(spec.version) >= col("old_version"))
        changes = new_rows.join(old_rows, key, "left").where(is_latest)
        totals.book(
            build_signed_deltas(changes, col("entry"), col("old_entry")), revision
        )
