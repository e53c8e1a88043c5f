"""Streaming plans covering cutover from polling, table maintenance and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, percentile_approx, when

from tidelog.folders import create_scratch_folder
from tidelog.functions.rows import quoted
from tidelog.jobs import maintenance
from tidelog.operators.versions import current_rows
from tidelog.plans import sql_parts as sql
from tidelog.plans import streams
from tidelog.plans.targets import create_target_from_log
from tidelog.plans.upkeep import FIRST_RETAINED_MONTH
from tidelog.schemas import SOURCE_VISITS, VISITS
from tidelog.session import create_local_dataframe
from tidelog.sources.dataset import read_table
from tidelog.spec import MONTH
from tidelog.streaming.feed import ChangeFeed
from tidelog.streaming.handover import HybridVersionLog
from tidelog.streaming.landing import MirrorTable
from tidelog.streaming.widening import SchemaEvolvingLog

BATCH_BYTES = 8 * 2**30


def polling_to_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch a log from polling to the change feed, compact it and return the current visits."""
    log = HybridVersionLog.take_over(create_target_from_log(spark, data_dir).folder)
    log.log_deletes(read_table(spark, data_dir, "visit_deletes"))
    feed = streams.replay_visit_feed(spark, data_dir)
    log.follow(feed, create_scratch_folder(spark, "progress")).awaitTermination()
    maintenance.compact(log)
    origin = when(isnull("feed_offset"), "poll").otherwise("stream")
    return log.current().select(*VISITS.columns, origin.alias("origin"))


POLLING_TO_STREAM_HANDOVER_SQL = f"""
    WITH changes AS {sql.CHANGES},
    deletes AS (
        SELECT id, deleted_at FROM visit_deletes
        UNION ALL SELECT id, ts_ms FROM changes WHERE op = 'd'),
    stored AS (
        SELECT *, 'poll' AS origin FROM visit_log
        UNION ALL BY NAME
        SELECT {sql.STORED_COLUMNS}, ts_ms, feed_offset, 'stream' AS origin
        FROM changes WHERE op <> 'd')
    SELECT {sql.COLUMNS}, origin FROM stored
    ANTI JOIN deletes ON deletes.id = stored.id AND coalesce(ts_ms, updated_at) <= deleted_at
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY updated_at DESC, origin DESC, ts_ms DESC, feed_offset DESC, batch_id DESC) = 1"""


def mirror_maintenance(
    spark: SparkSession, data_dir: str, from_month: int = FIRST_RETAINED_MONTH
) -> DataFrame:
    """Stream into a mirror table, compacting halfway through and applying retention at the end."""
    work_dir = create_scratch_folder(spark, "mirror")
    mirror = MirrorTable.open(work_dir / "visits", VISITS)
    mirror.load_snapshot(current_rows(read_table(spark, data_dir, "visit_log"), VISITS))
    input_path = (work_dir / "inbox").path
    messages = read_table(spark, data_dir, "visit_changes")
    feed = ChangeFeed(
        SOURCE_VISITS,
        "parquet",
        {"path": input_path, "maxBytesPerTrigger": str(BATCH_BYTES)},
    )

    def ingest_messages(new_messages: DataFrame) -> None:
        new_messages.write.parquet(input_path, mode="append")
        mirror.follow(feed, work_dir / "progress").awaitTermination()

    median_offset = messages.agg(percentile_approx("feed_offset", 0.5)).first()[0]
    ingest_messages(messages.where(col("feed_offset") <= median_offset))
    maintenance.compact(mirror)
    ingest_messages(messages.where(col("feed_offset") > median_offset))
    maintenance.retain(mirror, from_month)
    return mirror.current().select(*VISITS.columns, MONTH)


MIRROR_MAINTENANCE_SQL = f"""
    SELECT *, {sql.CREATED_MONTH} AS created_month FROM ({streams.SNAPSHOT_THEN_STREAM_SQL})
    WHERE created_month >= {FIRST_RETAINED_MONTH}"""


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream with schema evolution and return non-null and null counts for each target column."""
    target = SchemaEvolvingLog(create_target_from_log(spark, data_dir))
    feed = streams.replay_visit_feed(spark, data_dir, VISITS)
    target.follow(feed, create_scratch_folder(spark, "progress")).awaitTermination()

    column_info = {name: (name, False, None) for name in VISITS.columns}
    column_info |= {
        field.column: (field.name, True, field.first_offset)
        for field in target.new_fields()
    }
    count_exprs = (F.count(col(quoted(name))) for name in column_info)
    total, *non_null_counts = target.log.read().agg(F.count("*"), *count_exprs).first()
    return create_local_dataframe(
        spark,
        [
            (*info, count, total - count)
            for info, count in zip(column_info.values(), non_null_counts)
        ],
        "column_name string, added boolean, first_offset bigint, filled_rows bigint,"
        " null_rows bigint",
    )


_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', false, NULL, count({name}) FROM stored"
    for name in VISITS.columns
)
STREAM_SCHEMA_EVOLUTION_SQL = f"""
    WITH images AS (FROM {sql.select_parsed_messages(VISITS)} WHERE status = 'ok' AND op <> 'd'),
    stored AS (
        SELECT {sql.COLUMNS} FROM visit_log UNION ALL SELECT {sql.STORED_COLUMNS} FROM images),
    fields AS (SELECT feed_offset, image, unnest(json_keys(image)) AS name FROM images)
    SELECT *, (SELECT count(*) FROM stored) - filled_rows AS null_rows FROM (
        SELECT name AS column_name, true AS added, min(feed_offset) AS first_offset,
               count(DISTINCT feed_offset) AS filled_rows
        FROM fields
        WHERE name NOT IN {tuple(VISITS.columns)} AND json_type(image, '/' || name) <> 'NULL'
        GROUP BY name
        UNION ALL {_NON_NULL_COUNTS_SQL})"""
