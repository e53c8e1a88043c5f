"""Streaming jobs that run to completion on a micro-batch replay of `visit_changes`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from tidelog.folders import create_scratch_folder
from tidelog.functions.times import HOUR_MS, MINUTE_MS
from tidelog.jobs.sync import sync
from tidelog.operators.delta import marks
from tidelog.operators.joins import prefilter_by_keys
from tidelog.operators.versions import current_rows
from tidelog.plans import sql_parts as sql
from tidelog.plans.targets import create_target_from_log
from tidelog.schemas import SOURCE_VISITS, VISIT_DELETES, VISITS
from tidelog.session import run_concurrently
from tidelog.sources.dataset import read_table, table_path
from tidelog.spec import MONTH, TableSpec
from tidelog.streaming.feed import ChangeFeed, create_replay_feed
from tidelog.streaming.landing import (
    DecodedFeed,
    FeedVersionLog,
    MirrorTable,
    follow_deletes,
)
from tidelog.streaming.summaries import (
    WindowedChangeTotals,
    StreamingTotals,
    InactivityGaps,
)

WINDOW_MS = 30 * MINUTE_MS


def replay_visit_feed(
    spark: SparkSession, data_dir: str, spec: TableSpec = SOURCE_VISITS
) -> ChangeFeed:
    path = table_path(data_dir, "visit_changes")
    parallelism = spark.sparkContext.defaultParallelism
    return create_replay_feed(spark, spec, path, state_partitions=parallelism)


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CDC message with its parse `status` and, if valid, its typed change."""
    decoded = DecodedFeed(
        create_scratch_folder(spark, "decoded"), replay_visit_feed(spark, data_dir)
    )
    decoded.follow().awaitTermination()
    return decoded.read().select(
        "feed_offset", "status", "op", "ts_ms", *SOURCE_VISITS.columns
    )


_DECODED_COLUMNS = ", ".join(
    f"CASE WHEN status = 'ok' THEN {name} END AS {name}"
    for name in ("op", "ts_ms", *SOURCE_VISITS.columns)
)
FEED_PARSE_SQL = f"SELECT feed_offset, status, {_DECODED_COLUMNS} FROM {sql.MESSAGES}"


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inserts and updates into a version log and return its current state."""
    work_dir = create_scratch_folder(spark, "feed_log")
    log = FeedVersionLog.open(work_dir / "visits", VISITS)
    log.follow(
        replay_visit_feed(spark, data_dir), work_dir / "progress"
    ).awaitTermination()
    return log.current().select(*VISITS.columns, MONTH)


STREAM_UPSERT_SQL = f"""
    SELECT {sql.COLUMNS}, {sql.CREATED_MONTH} AS created_month
    FROM (SELECT {sql.STORED_COLUMNS}, ts_ms, feed_offset FROM {sql.CHANGES} WHERE op <> 'd')
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, ts_ms DESC, feed_offset DESC) = 1"""


def stream_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deletes into the delete log and summarize it per id, flagging hidden rows."""
    work_dir = create_scratch_folder(spark, "deletes")
    delete_log = work_dir / "visit_deletes"
    read_table(spark, data_dir, "visit_deletes").write.parquet(delete_log.path)
    follow_deletes(
        replay_visit_feed(spark, data_dir), delete_log, work_dir / "progress"
    ).awaitTermination()

    delete_events = spark.read.schema(VISIT_DELETES).parquet(delete_log.path)
    deletes = delete_events.groupBy("id").agg(
        F.max("deleted_at").alias("deleted_at"),
        count_distinct("deleted_at").alias("deletes"),
    )
    versions = prefilter_by_keys(
        read_table(spark, data_dir, "visit_log"), delete_events, VISITS.key
    )
    latest_versions = marks(versions, VISITS, "id")
    hides_row = coalesce(col("mark") <= col("deleted_at"), lit(False))
    return deletes.join(latest_versions, "id", "left").select(
        *deletes.columns, hides_row.alias("hides_row")
    )


STREAM_DELETES_SQL = f"""
    SELECT id, max(deleted_at) AS deleted_at, count(DISTINCT deleted_at) AS deletes,
           coalesce(max(newest) <= max(deleted_at), false) AS hides_row
    FROM (SELECT id, deleted_at FROM visit_deletes
          UNION ALL SELECT id, ts_ms FROM {sql.CHANGES} WHERE op = 'd')
    LEFT JOIN (SELECT id, max(updated_at) AS newest FROM visit_log GROUP BY id) USING (id)
    GROUP BY id"""


def snapshot_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a mirror table from a snapshot, then apply the change feed, including deletes."""
    work_dir = create_scratch_folder(spark, "mirror")
    mirror = MirrorTable.open(work_dir / "visits", VISITS)
    snapshot = current_rows(read_table(spark, data_dir, "visit_log"), VISITS)
    _, feed = run_concurrently(
        spark,
        [
            lambda: mirror.load_snapshot(snapshot),
            lambda: replay_visit_feed(spark, data_dir),
        ],
    )
    mirror.follow(feed, work_dir / "progress").awaitTermination()
    return mirror.current().select(*VISITS.columns)


SNAPSHOT_THEN_STREAM_SQL = f"""
    WITH last_events AS {sql.LATEST_EVENTS}
    SELECT {sql.STORED_COLUMNS} FROM last_events WHERE op <> 'd'
    UNION ALL SELECT {sql.COLUMNS} FROM {sql.CURRENT_ROWS} ANTI JOIN last_events USING (id)"""


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated inserts, updates and deletes in 30-minute commit-time windows."""
    feed = replay_visit_feed(spark, data_dir)
    windows = WindowedChangeTotals(
        create_scratch_folder(spark, "windows"), feed, "points", WINDOW_MS
    )
    windows.follow().awaitTermination()
    return windows.read().withColumnRenamed("total", "total_points")


STREAM_CHANGE_WINDOWS_SQL = f"""
    SELECT {sql.window_start_of("ts_ms", WINDOW_MS)} AS window_start, op, count(*) AS changes,
           sum(points) AS total_points
    FROM (SELECT DISTINCT payload, ts_ms, op, points FROM {sql.CHANGES})
    GROUP BY window_start, op"""


def stream_phone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain visit and point totals per phone, retracting the old values of changed visits."""
    feed = replay_visit_feed(spark, data_dir)
    totals = StreamingTotals(
        create_scratch_folder(spark, "totals"), feed, "phone_number", "points"
    )
    totals.follow().awaitTermination()
    return totals.read().toDF("phone_number", "visits", "total_points")


STREAM_PHONE_TOTALS_SQL = f"""
    SELECT phone_number, count(*) AS visits, sum(coalesce(points, 0)) AS total_points
    FROM {sql.LATEST_EVENTS} WHERE op <> 'd' GROUP BY phone_number"""


def stream_store_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's inactivity gaps longer than one hour."""
    feed = replay_visit_feed(spark, data_dir)
    gaps = InactivityGaps(
        create_scratch_folder(spark, "silences"), feed, "store_id", HOUR_MS
    )
    gaps.follow().awaitTermination()
    return gaps.read()


STREAM_STORE_SILENCES_SQL = f"""
    SELECT store_id, lag(arrival) OVER (PARTITION BY store_id ORDER BY arrival) AS silent_from,
           arrival AS silent_until, arrival - silent_from AS silent_ms
    FROM (SELECT DISTINCT store_id, {sql.millis_of("received_at")} AS arrival
          FROM {sql.CHANGES} WHERE store_id IS NOT NULL)
    QUALIFY silent_ms > {HOUR_MS}"""


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that differ between a batch-synced target and a streaming mirror."""

    def run_batch_sync() -> DataFrame:
        target = create_target_from_log(spark, data_dir)
        sync(read_table(spark, data_dir, "visits"), target)
        return target.read()

    def run_stream_sync() -> MirrorTable:
        work_dir = create_scratch_folder(spark, "mirror")
        mirror = MirrorTable.open(work_dir / "visits", VISITS)
        mirror.follow(
            replay_visit_feed(spark, data_dir), work_dir / "progress"
        ).awaitTermination()
        return mirror

    batch_rows, stream_mirror = run_concurrently(
        spark, [run_batch_sync, run_stream_sync]
    )
    return stream_mirror.disagreements(batch_rows)


STREAM_BATCH_PARITY_SQL = f"""
    SELECT streamed.id,
           CASE WHEN op = 'd' THEN CASE WHEN polled.id IS NOT NULL THEN 'batch_only' END
                WHEN polled.id IS NULL THEN 'stream_only'
                WHEN NOT {sql.visits_equal("polled", "streamed")} THEN 'different' END AS finding,
           polled.updated_at AS batch_version,
           CASE WHEN op <> 'd' THEN streamed.updated_at END AS stream_version
    FROM (SELECT {sql.STORED_COLUMNS}, op FROM {sql.LATEST_EVENTS}) streamed
    LEFT JOIN {sql.select_current_rows(sql.SYNCED_LOG)} polled ON polled.id = streamed.id
    WHERE finding IS NOT NULL"""
