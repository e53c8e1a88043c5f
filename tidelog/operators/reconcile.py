"""Reconciliation of a source against the current state of its version log.

Unless a column-level diff is needed, rows are hashed to a fingerprint during the scan, so that
only keys and a few numeric columns are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tidelog.functions.rows import fingerprint, concat_matching_labels, quoted
from tidelog.functions.times import DAY_MS, HOUR_MS, month_start, window_start
from tidelog.operators.conform import conform
from tidelog.operators.delta import (
    as_stored,
    change_time,
    fill_null_version,
    select_delta,
)
from tidelog.operators.joins import prefilter_by_keys
from tidelog.operators.versions import current_rows
from tidelog.spec import BATCH_ID, MONTH, TableSpec

FINGERPRINT = "fingerprint"


def fingerprints(
    df: DataFrame, spec: TableSpec, *extra_cols: Column | str
) -> DataFrame:
    """Select the key, version, `fingerprint` and any extra columns from rows in stored form."""
    return df.select(
        *spec.key,
        spec.version,
        fingerprint(spec.columns).alias(FINGERPRINT),
        *extra_cols,
    )


def current_fingerprints(
    log_df: DataFrame, spec: TableSpec, *extra_cols: Column | str
) -> DataFrame:
    """Return the `fingerprints` of the log's current rows."""
    return current_rows(fingerprints(log_df, spec, BATCH_ID, *extra_cols), spec)


def compare_counts(
    source_df: DataFrame,
    log_df: DataFrame,
    spec: TableSpec,
    by: str,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Compare row counts grouped by the non-nullable column `by`, which is null in the total row.

    `alert` flags a difference of more than `tolerance_percent` of the source row count.
    """
    target_df = current_rows(log_df, spec).select(by)
    counts_df = (
        _union_with_source_flag(source_df.select(by), target_df)
        .groupBy(by)
        .agg(*_row_counts_by_side())
    )
    totals_df = counts_df.agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("source_rows", "target_rows")
        )
    )
    gap = col("source_rows") - col("target_rows")
    return counts_df.unionByName(totals_df, allowMissingColumns=True).withColumns(
        {"gap": gap, "alert": F.abs(gap) * 100 > col("source_rows") * tolerance_percent}
    )


def compare_checksums(source_df: DataFrame, target_df: DataFrame, by: str) -> DataFrame:
    """Compare source and target row counts and checksums for each bucket.

    Both inputs must contain `fingerprints`, one per key. Since these are unique, their XOR is an
    order-independent checksum that cannot overflow. The checksum is null for a side with no rows.
    """
    is_source = col("_is_source")
    checksums_df = (
        _union_with_source_flag(
            source_df.select(by, FINGERPRINT), target_df.select(by, FINGERPRINT)
        )
        .groupBy(by)
        .agg(
            *_row_counts_by_side(),
            bit_xor(when(is_source, col(FINGERPRINT))).alias("source_checksum"),
            bit_xor(when(~is_source, col(FINGERPRINT))).alias("target_checksum"),
        )
    )
    return checksums_df.withColumn("matches", _checksums_match())


def compare_months(
    source_df: DataFrame, log_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Run `compare_checksums` on the source and the log's current state, by creation month."""
    return _compare_buckets(source_df, log_df, spec, spec.month(), MONTH)


def drill_down_checksums(
    source_df: DataFrame, log_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compare all months, the days of mismatched months and the hours of mismatched days.

    Hourly checksums roll up to days and months, so each side is read once, not once per level.
    """
    hour = window_start(coalesce(spec.millis(spec.created), lit(0)), HOUR_MS)
    hourly_df = _compare_buckets(source_df, log_df, spec, hour, "hour").withColumns(
        {"month": month_start(col("hour")), "day": window_start(col("hour"), DAY_MS)}
    )
    grouping_sets = [["month"], ["month", "day"], ["month", "day", "hour"]]
    buckets_df = hourly_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *(F.sum(name).alias(name) for name in ("source_rows", "target_rows")),
        *(bit_xor(name).alias(name) for name in ("source_checksum", "target_checksum")),
    )
    grain = when(isnull("day"), "month").when(isnull("hour"), "day").otherwise("hour")
    is_mismatch = ~_checksums_match()
    month_has_mismatch = bool_or(is_mismatch).over(Window.partitionBy("month"))
    day_has_mismatch = bool_or(is_mismatch).over(Window.partitionBy("month", "day"))
    should_report = (
        (grain == "month") | ((grain == "day") & month_has_mismatch) | day_has_mismatch
    )
    return (
        buckets_df.withColumn("_examined", should_report)
        .where("_examined")
        .select(
            grain.alias("grain"),
            coalesce("hour", "day", "month").alias("bucket_start"),
            "source_rows",
            "target_rows",
            is_mismatch.alias("differs"),
        )
    )


def compare_rows(source_df: DataFrame, log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare every column and return `status`, `changed_columns` and both versions per key."""
    value_cols = [name for name in spec.columns if name not in spec.key]
    value_struct = struct(*map(quoted, value_cols))
    left_df = as_stored(source_df, spec).select(*spec.key, value_struct.alias("source"))
    right_df = current_rows(log_df, spec).select(
        *spec.key, value_struct.alias("target")
    )
    source_row = col("source")
    target_row = col("target")
    changed_cols = concat_matching_labels(
        {name: ~source_row[name].eqNullSafe(target_row[name]) for name in value_cols}
    )
    joined_df = left_df.join(right_df, list(spec.key), "full").select(
        *spec.key,
        changed_cols.alias("changed_columns"),
        source_row[spec.version].alias("source_version"),
        target_row[spec.version].alias("target_version"),
    )
    status = _diff_status(col("changed_columns") != "")
    return joined_df.select(
        *spec.key,
        status.alias("status"),
        when(status == "changed", col("changed_columns")).alias("changed_columns"),
        "source_version",
        "target_version",
    )


def compare_fingerprints(
    source_df: DataFrame, target_df: DataFrame, spec: TableSpec, how: str = "full"
) -> DataFrame:
    """Join two sets of `fingerprints` by key; return `status`, both versions and extra columns."""

    def rename_for_join(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {spec.version: f"{side}_version", FINGERPRINT: f"_{side}"}
        )

    joined_df = rename_for_join(source_df, "source").join(
        rename_for_join(target_df, "target"), list(spec.key), how
    )
    status = _diff_status(col("_source") != col("_target"))
    return joined_df.withColumn("status", status).drop("_source", "_target")


def find_lost_changes(
    source_df: DataFrame,
    log_df: DataFrame,
    spec: TableSpec,
    watermark: int,
    show: Sequence[str] = (),
) -> DataFrame:
    """Find source rows that differ from the log but that syncs from `watermark` onward will miss.

    Returns the key, the columns in `show`, the `change_time` and a `reason`.
    """
    conformed_df = conform(source_df, spec).withColumn("change_time", change_time(spec))
    skipped_df = conformed_df.where(
        isnull("change_time") | (col("change_time") < watermark)
    )
    diff_df = compare_fingerprints(
        fingerprints(fill_null_version(skipped_df, spec), spec, *show, "change_time"),
        current_fingerprints(log_df, spec),
        spec,
        "left",
    )
    reason = (
        when(isnull("change_time"), "undated")
        .when(isnull("target_version"), "never_copied")
        .when(col("source_version") > col("target_version"), "target_behind")
        .when(col("source_version") == col("target_version"), "same_version")
        .otherwise("target_ahead")
    )
    lost_df = diff_df.where("status <> 'equal'")
    return lost_df.select(*spec.key, *show, "change_time", reason.alias("reason"))


def preview_delta(
    source_df: DataFrame, log_df: DataFrame, spec: TableSpec, watermark: int
) -> DataFrame:
    """Count the rows that a sync from `watermark` would append, by creation month and outcome.

    `delta_rows` is broken down into `new_keys`, `updates`, `rereads` (identical to the current
    row) and `outranked` (superseded by a higher stored version).
    """
    delta_df = fingerprints(
        select_delta(source_df, spec, watermark), spec, spec.month().alias(MONTH)
    )
    target_df = current_fingerprints(
        prefilter_by_keys(log_df, delta_df, spec.key), spec
    )
    diff_df = compare_fingerprints(delta_df, target_df, spec, "left")
    outcome_conditions = {
        "new_keys": "status = 'missing'",
        "updates": "status = 'changed' AND source_version >= target_version",
        "rereads": "status = 'equal'",
        "outranked": "source_version < target_version",
    }
    return diff_df.groupBy(MONTH).agg(
        lit(watermark).cast("long").alias("mark"),
        count("*").alias("delta_rows"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in outcome_conditions.items()
        ),
    )


def find_conflicting_versions(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find versions that were stored with different values by different batches.

    These indicate updates that did not change the version column, which a sync captures only
    by chance.
    """
    fingerprints_df = fingerprints(log_df, spec, BATCH_ID)
    versions_df = fingerprints_df.groupBy(*spec.key, spec.version).agg(
        F.min(BATCH_ID).alias("first_batch"),
        F.max(BATCH_ID).alias("last_batch"),
        count("*").alias("stored_rows"),
        (F.min(FINGERPRINT) != F.max(FINGERPRINT)).alias("_conflicts"),
    )
    return versions_df.where("_conflicts").drop("_conflicts")


def orphans(source_df: DataFrame, log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return keys in the log but not in the source: hard deletes, which polling cannot detect."""
    return (
        log_df.select(*spec.key).distinct().join(source_df, list(spec.key), "left_anti")
    )


def census(source_df: DataFrame, log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarize the log in one row: row counts, watermark, and orphaned and missing key counts."""
    combined_df = _union_with_source_flag(
        source_df.select(*spec.key),
        log_df.select(*spec.key, spec.millis(spec.version).alias("_version")),
    )
    per_key_df = combined_df.groupBy(*spec.key).agg(
        *_row_counts_by_side(), F.max("_version").alias("_version")
    )
    return per_key_df.agg(
        coalesce(F.sum("target_rows"), lit(0)).alias("stored_rows"),
        count_if(col("target_rows") > 0).alias("current_rows"),
        coalesce(F.max("_version"), lit(0)).alias("mark"),
        count_if(col("source_rows") == 0).alias("orphaned_ids"),
        count_if(col("target_rows") == 0).alias("missing_ids"),
    )


def _compare_buckets(
    source_df: DataFrame,
    log_df: DataFrame,
    spec: TableSpec,
    bucket: Column,
    bucket_name: str,
) -> DataFrame:
    return compare_checksums(
        fingerprints(as_stored(source_df, spec), spec, bucket.alias(bucket_name)),
        current_fingerprints(log_df, spec, bucket.alias(bucket_name)),
        bucket_name,
    )


def _union_with_source_flag(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    return source_df.withColumn("_is_source", lit(True)).unionByName(
        target_df.withColumn("_is_source", lit(False)), allowMissingColumns=True
    )


def _row_counts_by_side() -> list[Column]:
    is_source = col("_is_source")
    return [
        count_if(is_source).alias("source_rows"),
        count_if(~is_source).alias("target_rows"),
    ]


def _checksums_match() -> Column:
    return expr("source_rows = target_rows AND source_checksum <=> target_checksum")


def _diff_status(is_changed: Column) -> Column:
    return (
        when(isnull("target_version"), "missing")
        .when(isnull("source_version"), "orphaned")
        .when(is_changed, "changed")
        .otherwise("equal")
    )
