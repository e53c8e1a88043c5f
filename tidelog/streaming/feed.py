"""Change feed sources and helpers for running streaming queries on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidelog.folders import Folder, create_scratch_folder
from tidelog.schemas import FEED_MESSAGES
from tidelog.spec import TableSpec
from tidelog.streaming.envelope import decode_valid_changes

# A Kafka record's partition is encoded in the low bits of its `feed_offset`.
_PARTITION_BITS = 20


@dataclass(frozen=True)
class ChangeFeed:
    """A streaming source of `feed_offset`, `received_at`, `message_key` and `payload`.

    Attributes:
        spec: The table whose changes the feed carries.
        format: `kafka`, or a file format whose files contain these four columns.
        options: Source options, such as `subscribe` or `path`.
        interval: The trigger interval, such as `30 seconds`. If unset, a job processes all
            available messages and then stops.
        state_partitions: The number of state store partitions, which can't be changed after a
            job's first run. Defaults to the session's number of shuffle partitions.
        expected_keys: The estimated number of distinct keys over the feed's lifetime, used to size
            a job's state layout on its first run. It is not a limit and doesn't affect results.
    """

    spec: TableSpec
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    interval: str | None = None
    state_partitions: int | None = None
    expected_keys: int = 50_000_000

    def messages(self, spark: SparkSession) -> DataFrame:
        """Stream raw messages from the earliest offset; an existing checkpoint takes precedence."""
        reader = spark.readStream.format(self.format)
        if self.format == "kafka":
            return from_kafka(
                reader.option("startingOffsets", "earliest").load(**self.options)
            )
        return reader.schema(FEED_MESSAGES).load(**self.options)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Return the stream of valid, decoded change events."""
        return decode_valid_changes(self.messages(spark), self.spec)

    def start(self, writer: DataStreamWriter, progress: Folder) -> StreamingQuery:
        """Start a query that checkpoints its offsets and any state to `progress`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", progress.path)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        progress: Folder,
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `write_batch`; a restart may replay one."""
        return self.start(
            df.writeStream.outputMode("update").foreachBatch(write_batch), progress
        )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages with a `feed_offset` that is unique in the topic.

    Within a partition, `feed_offset` increases with the Kafka offset, so it orders a row's changes
    if the topic is partitioned by primary key.
    """
    return records_df.selectExpr(
        f"offset * {2**_PARTITION_BITS} + partition AS feed_offset",
        "timestamp AS received_at",
        "CAST(key AS string) AS message_key",
        "CAST(value AS string) AS payload",
    )


def create_replay_feed(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    batch_messages: int = 50_000_000,
    min_batches: int = 3,
    task_messages: int = 250_000,
    min_tasks: int = 3,
    state_partitions: int | None = None,
) -> ChangeFeed:
    """Create a feed that replays a Parquet table of messages from the beginning.

    Each micro-batch has at most `batch_messages` messages, or fewer if needed to produce
    `min_batches` batches. The table is first split into files of at most `task_messages` messages,
    with at least `min_tasks` files per batch.
    """
    messages_df = spark.read.schema(FEED_MESSAGES).parquet(path)
    message_count = messages_df.count()
    batch_size = min(batch_messages, _compute_chunk_size(message_count, min_batches))
    files_per_batch = min(batch_size, max(min_tasks, ceil(batch_size / task_messages)))
    rows_per_file = min(
        batch_messages // files_per_batch,
        _compute_chunk_size(message_count, min_batches * files_per_batch),
    )
    staging_dir = create_scratch_folder(spark, "feed") / "messages"
    messages_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        staging_dir.path
    )
    staging_dir.stamp_in_order(
        [name for name in staging_dir.names() if name.endswith(".parquet")]
    )
    options = {"path": staging_dir.path, "maxFilesPerTrigger": str(files_per_batch)}
    return ChangeFeed(
        spec,
        "parquet",
        options,
        state_partitions=state_partitions,
        expected_keys=message_count,
    )


def _compute_chunk_size(item_count: int, min_chunks: int) -> int:
    """Return items per chunk, rounded up to avoid a tiny last chunk unless too few chunks result."""
    chunk_size = max(1, ceil(item_count / min_chunks))
    return (
        chunk_size
        if ceil(item_count / chunk_size) >= min_chunks
        else max(1, item_count // min_chunks)
    )
