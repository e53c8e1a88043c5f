"""Table schemas for the loyalty program. Bigint timestamps are epoch milliseconds."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidelog.spec import BATCH_ID, TableSpec

VISITS = TableSpec(
    name="visits",
    schema=StructType(
        [
            StructField("id", StringType(), nullable=False),
            StructField("phone_number", StringType()),
            StructField("seen", IntegerType()),
            StructField("state", IntegerType()),
            StructField("points", DoubleType()),
            StructField("receipt", DoubleType()),
            StructField("country_code", StringType()),
            StructField("remaining", DoubleType()),
            StructField("customer_id", StringType(), nullable=False),
            StructField("branch_id", StringType(), nullable=False),
            StructField("store_id", StringType(), nullable=False),
            StructField("cashier_id", StringType(), nullable=False),
            StructField("created_at", LongType()),
            StructField("updated_at", LongType()),
            StructField("expired", IntegerType()),
            StructField("expires_at", LongType()),
            StructField("order_id", StringType()),
            StructField("is_deleted", ShortType(), nullable=False),
            StructField("is_fraud", ShortType(), nullable=False),
            StructField("sync_mechanism", StringType()),
            StructField("is_bulk_points", StringType()),
        ]
    ),
    key=("id",),
    soft_delete="is_deleted",
    defaults={"is_deleted": 0, "is_fraud": 0},
)

# The source table and its change feed have one more column than the target.
SOURCE_VISITS = VISITS.widened([StructField("channel", StringType())])

VISIT_LOG = StructType([*VISITS.schema, StructField(BATCH_ID, LongType())])

VISIT_DELETES = StructType(
    [StructField("id", StringType()), StructField("deleted_at", LongType())]
)

FEED_MESSAGES = StructType(
    [
        StructField("feed_offset", LongType()),
        StructField("received_at", TimestampType()),
        StructField("message_key", StringType()),
        StructField("payload", StringType()),
    ]
)

APP_USERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("phone_number", StringType()),
        StructField("country_code", StringType()),
        StructField("display_name", StringType()),
        StructField("profile", StringType()),
        StructField("created_at", LongType()),
        StructField("updated_at", LongType()),
        StructField("is_deleted", ShortType()),
    ]
)

STORES = StructType(
    [
        StructField("store_id", StringType()),
        StructField("store_name", StringType()),
        StructField("category", StringType()),
        StructField("point_value", DecimalType(8, 4)),
        StructField("sync_listed", ShortType()),
        StructField("created_at", LongType()),
        StructField("updated_at", LongType()),
    ]
)

BRANCHES = StructType(
    [
        StructField("branch_id", StringType()),
        StructField("store_id", StringType()),
        StructField("branch_name", StringType()),
        StructField("city", StringType()),
        StructField("created_at", LongType()),
        StructField("updated_at", LongType()),
    ]
)

CASHIERS = StructType(
    [
        StructField("cashier_id", StringType()),
        StructField("branch_id", StringType()),
        StructField("cashier_name", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)

SYNC_WATERMARKS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("watermark", LongType()),
        StructField("updated_at", TimestampType()),
    ]
)

SYNC_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("outcome", StringType()),
        StructField("error_text", StringType()),
    ]
)

# Placeholder entered at the point of sale when a customer provides no phone number.
WALK_IN_PHONE = "0000000000"
