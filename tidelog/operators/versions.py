"""Current-state, point-in-time and history queries over a version log.

A log can contain multiple rows per key. The row with the highest version supersedes the others in
full, and ties are resolved in favour of the latest batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tidelog.folders import materialize
from tidelog.functions.rows import quoted
from tidelog.operators.joins import prefilter_by_keys
from tidelog.operators.neighbours import with_neighbours
from tidelog.operators.ranking import max_row_per_group, max_row_per_group_where
from tidelog.spec import BATCH_ID, TableSpec


def current_rows(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row for each key, without its `batch_id`.

    Apply filters on non-key columns to the result. Filtering the input can return stale versions.
    """
    return max_row_per_group(log_df, spec.key, [spec.version, BATCH_ID]).drop(BATCH_ID)


def get_current_rows_where(
    log_df: DataFrame, spec: TableSpec, condition: Column
) -> DataFrame:
    """Return the current rows that satisfy `condition`. Cheaper than filtering `current_rows`."""
    return max_row_per_group_where(
        log_df, spec.key, [spec.version, BATCH_ID], condition
    ).drop(BATCH_ID)


def newest(value: Column | str, spec: TableSpec) -> Column:
    """Build an aggregate that returns `value` from a key's latest row, even if it is null."""
    return max_by(value, struct(spec.version, BATCH_ID))


def get_current_rows_with_counts(
    log_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return each key with the current values of `columns` and its row count as `stored_rows`."""
    value_struct = struct(*(quoted(name) for name in columns if name not in spec.key))
    per_key_df = log_df.groupBy(*spec.key).agg(
        newest(value_struct, spec).alias("_current"), count("*").alias("stored_rows")
    )
    return per_key_df.select(*spec.key, "_current.*", "stored_rows")


def get_active_rows(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the current rows that are not soft-deleted."""
    current_df = current_rows(log_df, spec)
    return (
        current_df.where(col(spec.soft_delete) == 0) if spec.soft_delete else current_df
    )


def exclude_deleted_rows(
    current_df: DataFrame, deletes_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Filter out current rows that appear in a delete log of keys and `deleted_at` times.

    A row whose version is later than all deletes for its key was reinserted and is kept.
    """
    latest_deletes_df = deletes_df.groupBy(*spec.key).agg(
        F.max("deleted_at").alias("_deleted_at")
    )
    is_retained = col("_deleted_at").isNull() | (
        col("_deleted_at") < spec.millis(spec.version)
    )
    return (
        current_df.join(latest_deletes_df, list(spec.key), "left")
        .where(is_retained)
        .select(*current_df.columns)
    )


def look_up_current_rows(
    log_df: DataFrame, spec: TableSpec, filters: Mapping[str, object]
) -> DataFrame:
    """Return the current rows whose columns equal the values in `filters`.

    Only keys with at least one matching version are resolved, so a selective lookup scans the log
    but does not shuffle it.
    """
    condition = lit(True)
    for name, value in filters.items():
        condition &= col(name) == value
    if not set(spec.key) <= set(filters):
        candidate_keys_df = materialize(
            log_df.where(condition).select(*spec.key).distinct(), "candidates"
        )
        log_df = prefilter_by_keys(log_df, candidate_keys_df, spec.key)
    return current_rows(log_df, spec).where(condition)


def deduplicate_versions(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate by key and version, keeping the row from the latest batch."""
    return max_row_per_group(log_df, [*spec.key, spec.version], [BATCH_ID]).drop(
        BATCH_ID
    )


def get_version_history(
    log_df: DataFrame, spec: TableSpec, columns: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Return `columns` for each version, with `previous` and `next` from `with_neighbours`."""
    return with_neighbours(
        log_df.select(*spec.key, spec.version, BATCH_ID, *columns),
        spec.key,
        order=[spec.version],
        carry=[spec.version, *columns],
        deduplicate=lambda df: deduplicate_versions(df, spec),
        numbered=numbered,
    )


def effective_time(spec: TableSpec) -> Column:
    """Return the time a stored version took effect. Version 0 (unset) uses the creation time."""
    version = spec.millis(spec.version)
    return when(version != 0, version).otherwise(spec.millis(spec.created))


def get_rows_as_of(log_df: DataFrame, spec: TableSpec, as_of_ms: int) -> DataFrame:
    """Return the row that was current for each key at `as_of_ms`."""
    # Version 0's creation time can differ between batches, so deduplicate before filtering on it.
    is_unset = col(spec.version) == spec.moment(spec.version, 0)
    unversioned_df = max_row_per_group(log_df.where(is_unset), spec.key, [BATCH_ID])
    versioned_df = log_df.where(
        ~is_unset & (col(spec.version) < spec.moment(spec.version, as_of_ms + 1))
    )
    return current_rows(
        versioned_df.unionByName(
            unversioned_df.where(effective_time(spec) <= as_of_ms)
        ),
        spec,
    )


def find_duplicate_keys(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys that are stored more than once, with their row count as `versions`."""
    return (
        log_df.groupBy(*spec.key)
        .agg(count("*").alias("versions"))
        .where("versions > 1")
    )


def build_signed_deltas(changes_df: DataFrame, new: Column, old: Column) -> DataFrame:
    """Expand the `new` and `old` structs into rows with `sign` 1 and -1, skipping null structs."""
    signed_rows = array(
        struct(new.alias("row"), lit(1).alias("sign")),
        struct(old.alias("row"), lit(-1).alias("sign")),
    )
    return (
        changes_df.select(inline(signed_rows))
        .where(isnotnull("row"))
        .select("row.*", "sign")
    )
