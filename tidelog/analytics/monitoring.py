"""Health metrics for sync runs and the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tidelog.folders import materialize
from tidelog.functions.times import utc_date
from tidelog.operators.delta import change_time, fill_null_version, marks
from tidelog.operators.joins import prefilter_by_keys
from tidelog.operators.neighbours import with_neighbours
from tidelog.operators.ranking import POSITION, add_global_row_number
from tidelog.operators.skew import salted_join
from tidelog.operators.sketches import PERCENTILE_ACCURACY
from tidelog.spec import BATCH_ID, TableSpec
from tidelog.streaming.envelope import (
    DELETE,
    EVENT_ORDER,
    INSERT,
    UPDATE,
    payload_digest,
    decode_valid_changes,
)


def summarize_daily_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize runs, failures, rows written and mean successful run duration per UTC day."""
    row_counts = log.groupBy(col(BATCH_ID).alias("run_id")).count()
    rows_written = coalesce("count", lit(0))
    is_failed = col("outcome") != "ok"
    duration_ms = (unix_micros("finished_at") - unix_micros("started_at")) / 1000
    return (
        runs.join(row_counts, "run_id", "left")
        .groupBy(utc_date(unix_millis("started_at")).alias("run_day"))
        .agg(
            count("*").alias("runs"),
            count_if(is_failed).alias("failed_runs"),
            (count_if(is_failed) / count("*")).alias("error_rate"),
            F.sum(rows_written).alias("rows_written"),
            F.max(rows_written).alias("largest_run"),
            avg(when(~is_failed, duration_ms)).alias("mean_duration_ms"),
        )
    )


def compute_daily_lag(runs: DataFrame, log: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute replication lag percentiles per UTC day.

    Lag is the time from a version's timestamp to the start of the first run that copied it.
    """
    version_ms = spec.millis(spec.version)
    first_synced = (
        log.where(version_ms > 0)
        .groupBy(*spec.key, spec.version)
        .agg(F.min(BATCH_ID).alias("run_id"))
    )
    started_ms = unix_millis("started_at")
    lag_ms = started_ms - version_ms
    percentiles = (50, 95, 99)
    quantiles = [p / 100 for p in percentiles]
    run_ids = log.select(col(BATCH_ID).alias("run_id"))
    daily_stats = (
        salted_join(first_synced, runs, ["run_id"], spec.key, measured_on=run_ids)
        .groupBy(utc_date(started_ms).alias("run_day"))
        .agg(
            count("*").alias("versions"),
            F.max(lag_ms).alias("max_lag_ms"),
            percentile_approx(lag_ms, quantiles, PERCENTILE_ACCURACY).alias("lags"),
        )
    )
    percentile_cols = {f"p{p}_ms": col("lags")[i] for i, p in enumerate(percentiles)}
    return daily_stats.withColumns(percentile_cols).drop("lags")


def find_outages(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each sequence of consecutive failed runs with its recovery run, if any.

    `partial_rows` counts rows written by the failed runs, and `backlog_rows` counts rows written
    by the recovery run.
    """
    row_counts = log.groupBy(col(BATCH_ID).alias("run_id")).count()
    started_ms = unix_millis("started_at")
    run_stats = runs.join(row_counts, "run_id", "left").select(
        "run_id",
        started_ms.alias("started_ms"),
        (col("outcome") == "ok").alias("is_ok"),
        coalesce("count", lit(0)).alias("rows"),
    )
    ordered = add_global_row_number(run_stats, [asc("started_ms"), asc("run_id")])
    ordered = ordered.withColumnRenamed(POSITION, "turn")
    # Gaps and islands: within an outage, the difference between a run's overall row number and
    # its row number among failed runs is constant.
    outages = (
        add_global_row_number(ordered.where("NOT is_ok"), [asc("turn")])
        .groupBy((col("turn") - col(POSITION)).alias("stretch"))
        .agg(
            min_by("run_id", "turn").alias("first_run_id"),
            F.min("started_ms").alias("failing_from"),
            count("*").alias("failed_runs"),
            F.sum("rows").alias("partial_rows"),
            (F.max("turn") + 1).alias("turn"),
        )
    )
    return outages.join(ordered, "turn", "left").selectExpr(
        "first_run_id",
        "failing_from",
        "failed_runs",
        "partial_rows",
        "run_id AS recovery_run_id",
        "started_ms - failing_from AS outage_ms",
        "rows AS backlog_rows",
    )


def evaluate_lookback_windows(
    messages: DataFrame, spec: TableSpec, lookbacks_ms: Sequence[int]
) -> DataFrame:
    """Count the changes whose commit delay exceeds each lookback window.

    A sync that runs between a change's timestamp and its commit can advance the watermark past
    it. Only changes delayed by more than the lookback are `at_risk` of being missed this way.
    """
    upserts = decode_valid_changes(messages, spec).where(col("op") != DELETE)
    change_times = upserts.select(
        *spec.key, "ts_ms", change_time(spec).alias("changed")
    )
    changes = change_times.dropna().distinct()
    commit_delay = col("ts_ms") - col("changed")
    lookback_stats = (
        struct(
            lit(lookback).cast("long").alias("lookback_ms"),
            count("*").alias("changes"),
            count_if(commit_delay > lookback).alias("at_risk"),
        )
        for lookback in lookbacks_ms
    )
    return changes.agg(array(*lookback_stats).alias("options")).select(
        inline("options")
    )


def find_feed_gaps(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Find events inconsistent with the previous event for their key, indicating a lost message."""
    before_version_col = f"before_{spec.version}"
    dedup_cols = [*spec.key, "ts_ms", "op", spec.version, before_version_col, "digest"]
    changes = decode_valid_changes(messages, spec, before=spec.version)
    with_digest = changes.withColumn("digest", payload_digest())
    first_offset = F.min("feed_offset").alias("feed_offset")
    events = with_neighbours(
        materialize(with_digest.select(*dedup_cols, "feed_offset"), "events"),
        spec.key,
        EVENT_ORDER,
        carry=["feed_offset", "op", spec.version],
        deduplicate=lambda df: df.groupBy(*dedup_cols).agg(first_offset),
    )
    op, previous = col("op"), col("previous")
    skips_version = ~col(before_version_col).eqNullSafe(previous[spec.version])
    gap_type = (
        when((op == INSERT) & (previous["op"] != DELETE), "insert_of_live_row")
        .when((op != INSERT) & (previous["op"] == DELETE), "change_after_delete")
        .when((op == UPDATE) & previous.isNotNull() & skips_version, "version_gap")
    )
    return events.select(
        "feed_offset",
        *spec.key,
        "ts_ms",
        previous["feed_offset"].alias("previous_offset"),
        gap_type.alias("problem"),
    ).where(isnotnull("problem"))


def compute_capture_coverage(
    messages: DataFrame, log: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count the feed versions a polled log captured, skipped or has yet to sync, per commit day."""
    key_cols = list(spec.key)
    version_col = spec.version
    upserts = fill_null_version(
        decode_valid_changes(messages, spec).where(col("op") != DELETE), spec
    )
    changes = materialize(
        upserts.groupBy(*key_cols, version_col).agg(F.min("ts_ms").alias("ts_ms")),
        "changes",
    )
    stored = prefilter_by_keys(log.select(*key_cols, version_col), changes, key_cols)
    # Deduplicate versions across both inputs. Feed rows have a commit time; log rows do not.
    versions = materialize(
        changes.unionByName(stored, allowMissingColumns=True)
        .groupBy(*key_cols, version_col)
        .agg(
            F.min("ts_ms").alias("ts_ms"), bool_or(isnull("ts_ms")).alias("is_stored")
        ),
        "versions",
    )
    watermarks = materialize(
        marks(versions.where("is_stored"), spec, *key_cols), "newest"
    )
    status = (
        when(col("is_stored"), "captured")
        .when(col("mark") > spec.millis(version_col), "passed_over")
        .otherwise("absent")
    )
    status_counts = (
        count_if(status == name).alias(name)
        for name in ("captured", "passed_over", "absent")
    )
    return (
        versions.where(isnotnull("ts_ms"))
        .join(watermarks, key_cols, "left")
        .groupBy(utc_date(col("ts_ms")).alias("commit_day"))
        .agg(count("*").alias("changes"), *status_counts)
    )
