"""Bulk loading of staged string data into a typed table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from tidelog.folders import Folder, materialize
from tidelog.operators.conform import (
    find_conflicting_keys,
    build_not_null_rules,
    cast_text_columns,
)
from tidelog.operators.skew import salted_join
from tidelog.sources.monthly import MonthlyTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    loaded: int
    rejected: int


def bulk_load(
    staged: DataFrame,
    table: MonthlyTable,
    rejects_dir: Folder,
    taken: DataFrame | None = None,
) -> LoadResult:
    """Load rows that pass the type, not-null and unique key checks, and quarantine the rest.

    Args:
        staged: String columns, matched by name, and a unique `row_no`. Valid rows are
            deduplicated by key, keeping the lowest `row_no`.
        table: Target for the accepted rows. Keys that already exist in it are rejected.
        rejects_dir: Parquet output for the `row_no`, `reason` and key of each rejected row.
        taken: Additional keys to reject, such as those in the live table.
    """
    spec, key = table.spec, list(table.spec.key)
    typed = cast_text_columns(staged, spec)
    validation_error = coalesce(
        when(col("unreadable") != "", concat(lit("unreadable:"), "unreadable")),
        *(
            when(violated, rule)
            for rule, violated in build_not_null_rules(typed, spec).items()
        ),
    )
    # Parsing numbers is the expensive step, so materialize it once for the three passes below.
    validated = typed.select("row_no", *spec.columns, validation_error.alias("_flaw"))
    validated = materialize(validated, "checked")

    existing_keys = table.read().select(*key)
    if taken is not None:
        existing_keys = existing_keys.union(taken.select(*key))
    conflicts = find_conflicting_keys(
        validated.where(isnull("_flaw")), existing_keys, spec
    )
    reason = coalesce(
        "_flaw",
        when(col("_is_existing"), "existing_key"),
        when(col("row_no") > col("_first_row"), "repeated_key"),
    )
    flagged = salted_join(validated, conflicts, key, ["row_no"], "left").withColumn(
        "reason", reason
    )

    metrics = Observation()
    rejected = flagged.where(isnotnull("reason")).select("row_no", "reason", *key)
    rejected.observe(metrics, count("*").alias("rows")).write.mode("append").parquet(
        rejects_dir.path
    )
    result = LoadResult(
        table.append(flagged.where(isnull("reason"))).rows, metrics.get["rows"]
    )
    logger.info(
        "%s: loaded %d rows and rejected %d", spec.name, result.loaded, result.rejected
    )
    return result
