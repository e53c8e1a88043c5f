"""Historical analytics over visit versions. Each function takes the raw version log.

A polled log contains only the versions captured by a sync, and a compacted log contains only the
latest version of each visit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from tidelog.functions.sums import decompose_amount, worth
from tidelog.functions.times import month_key, utc_date, window_start
from tidelog.operators.ranking import max_row_per_group
from tidelog.operators.versions import (
    effective_time,
    build_signed_deltas,
    get_version_history,
)
from tidelog.schemas import VISITS
from tidelog.spec import BATCH_ID


def get_first_and_last_values(log: DataFrame) -> DataFrame:
    """Return the version count, initial points and latest values for each visit."""
    value_cols = ("points", "remaining", "state")
    versions = log.groupBy("id", "updated_at").agg(
        *(max_by(name, BATCH_ID).alias(name) for name in value_cols)
    )
    return versions.groupBy("id").agg(
        count("*").alias("versions"),
        F.min("updated_at").alias("first_version"),
        F.max("updated_at").alias("last_version"),
        min_by("points", "updated_at").alias("first_points"),
        *(max_by(name, "updated_at").alias(name) for name in value_cols),
    )


def build_audit_trail(log: DataFrame) -> DataFrame:
    """Return every visit version with its validity interval and changes in points and state."""
    return get_version_history(log, VISITS, ["points", "state"], numbered=True).select(
        "id",
        "updated_at",
        col("sequence_no").cast("int").alias("version_no"),
        col("next.updated_at").alias("valid_to"),
        "points",
        col("previous.points").alias("previous_points"),
        (col("points") - col("previous.points")).alias("points_change"),
        "state",
        col("previous.state").alias("previous_state"),
    )


def summarize_state_transitions(log: DataFrame) -> DataFrame:
    """Return counts and the mean time since the previous version for each state transition."""
    previous = col("previous")
    transitions = get_version_history(log, VISITS, ["state"]).where(
        previous.isNotNull() & ~previous["state"].eqNullSafe(col("state"))
    )
    gap_ms = when(
        previous["updated_at"] != 0, col("updated_at") - previous["updated_at"]
    )
    return transitions.groupBy(
        previous["state"].alias("from_state"), col("state").alias("to_state")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("id").alias("visits"),
        avg(gap_ms).alias("mean_gap_ms"),
    )


def compute_change_volume(log: DataFrame, width_ms: int) -> DataFrame:
    """Count versions, distinct visits and updates (non-initial versions) per tumbling window.

    `largest_burst` is the maximum number of versions sharing a timestamp. A high value indicates
    a bulk update.
    """
    version = col("updated_at")
    window = window_start(version, width_ms)
    previous_version = col("previous.updated_at")
    seen_in_window = (previous_version > 0) & (previous_version >= window)
    counts_by_timestamp = (
        get_version_history(log, VISITS, [])
        .where(version > 0)
        .groupBy(version)
        .agg(
            count("*").alias("changes"),
            count_if(seen_in_window).alias("repeat_visits"),
            count("previous").alias("updates"),
        )
    )
    return counts_by_timestamp.groupBy(window.alias("window_start")).agg(
        F.sum("changes").alias("changes"),
        F.sum(col("changes") - col("repeat_visits")).alias("visits"),
        F.sum("updates").alias("updates"),
        F.max("changes").alias("largest_burst"),
    )


def build_points_timeline(log: DataFrame) -> DataFrame:
    """Return the `net_change` in points and the running `total_points` per customer and day.

    Each version credits its points to its customer and retracts the previous version's credit,
    which accounts for corrections, soft deletes and reassigned visits. Retractions cancel exactly,
    with no residual rounding error regardless of magnitude.
    """
    points = when(col("is_deleted") == 0, col("points"))
    enriched_log = log.withColumns(
        {"worth": points, "change_day": utc_date(effective_time(VISITS))}
    )
    versions = get_version_history(
        enriched_log, VISITS, ["customer_id", "worth", "change_day"]
    )
    previous = struct("previous.customer_id", "previous.worth", "change_day")
    deltas = build_signed_deltas(
        versions,
        new=struct("customer_id", "worth", "change_day"),
        old=when(isnotnull("previous"), previous),
    )
    group_cols = ["customer_id", "change_day"]
    mantissas = deltas.select(*group_cols, *decompose_amount(col("worth"), col("sign")))
    mantissas = mantissas.groupBy(*group_cols, "scale").agg(
        F.sum("mantissa").alias("mantissa")
    )

    # After aggregation, even the most active customer has only a few rows per day. Expand each day
    # to one row per scale in the customer's history to carry that scale's running sum forward.
    daily = mantissas.repartition("customer_id").groupBy(*group_cols)
    daily = daily.agg(
        map_from_entries(collect_list(struct("scale", "mantissa"))).alias("sums")
    )
    customer_scales = collect_set(map_keys("sums")).over(
        Window.partitionBy("customer_id")
    )
    with_scales = daily.withColumn("used", array_distinct(flatten(customer_scales)))
    scale = col("scale")
    change = try_element_at("sums", "scale")
    running_sum = F.sum(change).over(
        Window.partitionBy("customer_id", "scale").orderBy("change_day")
    )
    cumulative = with_scales.withColumn("scale", explode("used")).withColumn(
        "so_far", running_sum
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum(worth(scale, change)).alias("net_change"),
        F.sum(worth(scale, col("so_far"))).alias("total_points"),
    )


def compute_month_end_balances(
    log: DataFrame, stores: DataFrame, year: int
) -> DataFrame:
    """Return each store's unspent points and their monetary value at every month end in `year`.

    Only the last version in a month affects its closing balance, leaving at most 13 per visit.
    Each is valid for a range of months. Ranges are aggregated per store before being exploded
    into months, which avoids a twelvefold fan-out of the log.
    """

    def to_month_number(time_ms: Column) -> Column:
        month = least(greatest(month_key(time_ms) - year * 100, lit(1)), lit(13))
        return when(time_ms.isNotNull(), month).otherwise(13)

    version = col("updated_at")
    is_open = expr("is_deleted = 0 AND NOT expired <=> 1 AND remaining > 0")
    # Version 0 gets its own bucket because its effective time may differ between batches.
    bucketed = log.select(
        "id",
        "updated_at",
        BATCH_ID,
        "store_id",
        when(is_open, col("remaining")).alias("open_points"),
        to_month_number(effective_time(VISITS)).alias("first_month"),
        when(version != 0, to_month_number(version)).otherwise(0).alias("slot"),
    ).where("slot <= 12")
    closing_versions = max_row_per_group(
        bucketed, ["id", "slot"], ["updated_at", BATCH_ID]
    )

    newest_first = Window.partitionBy("id").orderBy(version.desc())
    superseded_month = F.min("first_month").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    month_ranges = (
        closing_versions.withColumn(
            "last_month", coalesce(superseded_month - 1, lit(12))
        )
        .where("open_points IS NOT NULL AND first_month <= last_month")
        .groupBy("store_id", "first_month", "last_month")
        .agg(count("*").alias("open_visits"), F.sum("open_points").alias("open_points"))
    )
    month_ends = (
        month_ranges.withColumn(
            "month_no", explode(sequence("first_month", "last_month"))
        )
        .groupBy((year * 100 + col("month_no")).alias("report_month"), "store_id")
        .agg(*(F.sum(name).alias(name) for name in ("open_visits", "open_points")))
    )
    return month_ends.join(stores, "store_id", "left").select(
        *month_ends.columns,
        (col("open_points") * col("point_value")).alias("open_value"),
    )
