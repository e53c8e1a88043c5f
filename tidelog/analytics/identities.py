"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from tidelog.folders import materialize
from tidelog.operators.components import connected_components
from tidelog.schemas import WALK_IN_PHONE


def resolve_identities(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Group customers that are transitively linked by shared phone numbers.

    Returns each customer with a `group_id` (the group's lowest customer ID) and the group's
    customer count, phone count and total points. Null, empty and walk-in numbers create no links.
    """
    phone = when(~col("phone_number").isin("", WALK_IN_PHONE), col("phone_number"))
    records = visits.select("customer_id", phone.alias("phone"), "points").unionByName(
        members.select("customer_id", phone.alias("phone")), allowMissingColumns=True
    )
    customer_phones = materialize(
        records.groupBy("customer_id", "phone").agg(F.sum("points").alias("points")),
        "ties",
    )
    # Link customers sharing a phone to their lowest customer ID (the hub) to avoid pairwise edges.
    by_phone = customer_phones.where(isnotnull("phone")).groupBy("phone")
    hubs = materialize(
        by_phone.agg(F.min("customer_id").alias("hub"), count("*").alias("users")),
        "hubs",
    )
    edges = customer_phones.join(hubs.where("users > 1"), "phone").selectExpr(
        "customer_id AS a", "hub AS b"
    )
    components = connected_components(edges).toDF("customer_id", "component")

    # Attribute each phone only to its hub so that group totals don't double-count it.
    customers = (
        customer_phones.select("customer_id", "points")
        .unionByName(
            hubs.selectExpr("hub AS customer_id", "phone"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(count("phone").alias("phones"), expr("coalesce(sum(points), 0) AS points"))
    )
    customers = materialize(
        customers.join(components, "customer_id", "left"), "customers"
    )
    singletons = customers.where(isnull("component")).selectExpr(
        "customer_id",
        "customer_id AS group_id",
        "1L AS group_customers",
        "phones AS group_phones",
        "points AS group_points",
    )
    linked = customers.where(isnotnull("component"))
    groups = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_customers"),
        F.sum("phones").alias("group_phones"),
        F.sum("points").alias("group_points"),
    )
    grouped = linked.join(materialize(groups, "groups"), "component")
    return grouped.select(*singletons.columns).unionByName(singletons)
