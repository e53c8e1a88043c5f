"""Visit reports. Each expects one row per visit, such as a log's current or live rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from tidelog.operators.neighbours import with_neighbours
from tidelog.operators.ranking import POSITION, top_n, top_per_group
from tidelog.schemas import VISITS
from tidelog.spec import MONTH

SAMPLE_COLUMNS = (
    "id",
    "phone_number",
    "points",
    "receipt",
    "remaining",
    "state",
    "created_at",
    "updated_at",
)


def aggregate_by_phone(visits: DataFrame) -> DataFrame:
    """Count visits and sum points per phone number. Null phone numbers form their own group."""
    return visits.groupBy("phone_number").agg(
        count("*").alias("visits"), F.sum("points").alias("total_points")
    )


def get_top_phones(visits: DataFrame, limit: int = 10) -> DataFrame:
    """Return the phone numbers with the most points, breaking ties by ascending phone number."""
    sort_order = [desc_nulls_last("total_points"), asc_nulls_last("phone_number")]
    return top_n(aggregate_by_phone(visits), sort_order, limit)


def get_oldest_visits(visits: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest visits by creation time, with nulls last."""
    return top_n(
        visits.select(*SAMPLE_COLUMNS), [asc_nulls_last("created_at"), asc("id")], limit
    )


def get_latest_visits_per_phone(visits: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most recently updated visits for each phone number."""
    with_phone = visits.where(isnotnull("phone_number"))
    recent = top_per_group(
        with_phone, ["phone_number"], [desc("updated_at"), asc("id")], limit
    )
    return recent.select("phone_number", POSITION, "id", "points", "updated_at")


def find_duplicate_scans(visits: DataFrame, within_ms: int) -> DataFrame:
    """Find visits within `within_ms` of the previous one with the same customer, cashier and amount.

    These purchases were most likely scanned twice and earned points twice. The two scans have
    different IDs, so version deduplication doesn't merge them.
    """
    purchase_key = ["customer_id", "cashier_id", "receipt"]
    scans = visits.select("id", *purchase_key, "points", "created_at").dropna(
        subset=["receipt", "created_at"]
    )
    with_previous = with_neighbours(
        scans, purchase_key, ["created_at", "id"], carry=["id", "created_at"]
    )
    gap_ms = col("created_at") - col("previous.created_at")
    return with_previous.where(gap_ms <= within_ms).select(
        "id",
        col("previous.id").alias("earlier_id"),
        *purchase_key,
        "points",
        gap_ms.alias("gap_ms")
    )


def compute_balances(visits: DataFrame) -> DataFrame:
    """Compute earned, available and expired points per customer and store."""

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0.0))

    is_expired = col("expired").eqNullSafe(1)
    return visits.groupBy("customer_id", "store_id").agg(
        count("*").alias("visits"),
        sum_or_zero(col("points")).alias("earned"),
        sum_or_zero(when(~is_expired, col("remaining"))).alias("balance"),
        sum_or_zero(when(is_expired, col("remaining"))).alias("lapsed"),
        F.max("created_at").alias("last_visit_at"),
    )


def build_store_dashboard(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up visit metrics by store and creation month.

    Store subtotals have a null month, and the grand total has a null store and month.
    """
    metrics = {
        "visits": count("*"),
        "customers": count_distinct("customer_id"),
        "fraud_visits": count_if(col("is_fraud") != 0),
        "total_points": F.sum("points"),
        "total_receipts": F.sum("receipt"),
    }
    totals = (
        visits.withColumn(MONTH, VISITS.month())
        .rollup("store_id", MONTH)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    with_store_name = totals.join(
        stores.select("store_id", "store_name"), "store_id", "left"
    )
    return with_store_name.select("store_id", MONTH, "store_name", *metrics)
