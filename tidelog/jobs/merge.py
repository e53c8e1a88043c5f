"""Incremental upserts into a table with one row per key, so readers need not deduplicate."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tidelog.folders import materialize
from tidelog.jobs.sync import Source, read_delta
from tidelog.operators.delta import marks
from tidelog.operators.joins import prefilter_by_keys
from tidelog.operators.reconcile import compare_fingerprints, fingerprints
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.state import Ledger
from tidelog.spec import MONTH

logger = logging.getLogger(__name__)


def merge_sync(
    source: Source, table: MonthlyTable, watermark_store: Ledger
) -> list[int]:
    """Upsert the changes since the stored watermark and return the rewritten months.

    The watermark is committed after the partition swap. A run that fails in between is safe to
    retry because the upsert is idempotent.
    """
    spec = table.spec
    scoped = source.where(table.scope.condition)
    delta = materialize(
        read_delta(scoped, spec, watermark_store.mark(spec.name)), "delta"
    )
    months = _upsert(delta, table)
    watermark_store.advance(spec.name, marks(delta, spec).first().mark)
    logger.info("%s: merged changes into %d months", spec.name, len(months))
    return months


def _upsert(delta: DataFrame, table: MonthlyTable) -> list[int]:
    """Insert new keys and update existing rows in any partition, unless their version is higher.

    Returns the rewritten months. Partitions with no changed rows are not rewritten.
    """
    spec, key = table.spec, list(table.spec.key)
    comparison = compare_fingerprints(
        fingerprints(delta, spec, spec.month().alias("_new_month")),
        fingerprints(prefilter_by_keys(table.read(), delta, key), spec, MONTH),
        spec,
        "left",
    )
    predicate = "status = 'missing' OR (status = 'changed' AND source_version >= target_version)"
    upsert_keys = materialize(
        comparison.where(predicate).select(*key, "_new_month", MONTH), "winners"
    )
    affected = (
        upsert_keys.select(explode(array("_new_month", MONTH))).dropna().distinct()
    )
    months = sorted(month for (month,) in affected.collect())

    retained = table.read_months(months).drop(MONTH).join(upsert_keys, key, "left_anti")
    upserts = delta.join(upsert_keys, key, "left_semi")
    table.replace_months(months, retained.unionByName(upserts))
    return months
