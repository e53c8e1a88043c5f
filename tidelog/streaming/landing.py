"""Streaming queries that write change events to storage.

All are stateless, append-only and have no watermark. Write cost depends only on the micro-batch,
and events are ordered on read, so late-arriving changes are never dropped.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidelog.folders import Folder
from tidelog.operators.conform import conform
from tidelog.operators.delta import as_stored
from tidelog.operators.ranking import max_row_per_group
from tidelog.operators.reconcile import (
    compare_fingerprints,
    current_fingerprints,
    fingerprints,
)
from tidelog.session import run_concurrently
from tidelog.sources.monthly import MonthlyTable
from tidelog.sources.version_log import SyncTarget
from tidelog.spec import MONTH, TableSpec
from tidelog.streaming.envelope import DELETE, EVENT_ORDER, INSERT, UPDATE, decode
from tidelog.streaming.feed import ChangeFeed

EVENT_COLUMNS = (
    StructField("feed_offset", LongType()),
    StructField("op", StringType()),
    StructField("ts_ms", LongType()),
)


class _EventLog(MonthlyTable):
    """A log of row images with their event metadata. Duplicate events are harmless."""

    bookkeeping = EVENT_COLUMNS
    operations: tuple[str, ...]

    def follow(
        self, feed: ChangeFeed, progress: Folder, fill_versions: bool = True
    ) -> StreamingQuery:
        """Append the feed's events. With `fill_versions` a null version becomes 0, as in a sync."""
        events_df = feed.changes(self.spark).where(col("op").isin(*self.operations))
        conformed_df = (as_stored if fill_versions else conform)(
            events_df, self.spec.widened(EVENT_COLUMNS)
        )
        return feed.for_each_batch(
            conformed_df, lambda batch_df, _: self.append(batch_df), progress
        )


class FeedVersionLog(_EventLog):
    """A log of streamed inserts and updates. As in a polled log, the highest version is current."""

    kind = "feed log"
    operations = (INSERT, UPDATE)

    @property
    def precedence(self) -> tuple[str, ...]:
        return (self.spec.version, *EVENT_ORDER)


class MirrorTable(_EventLog):
    """A replica of the source that reflects each key's latest event, including hard deletes."""

    kind = "mirror"
    operations = (INSERT, UPDATE, DELETE)

    @property
    def precedence(self) -> tuple[str, ...]:
        return EVENT_ORDER

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Load snapshot rows. Any event supersedes them, so the feed may overlap the snapshot."""
        self.append(
            as_stored(
                snapshot_df.select(*self.spec.columns), self.spec.widened(EVENT_COLUMNS)
            )
        )

    def current(self) -> DataFrame:
        return super().current().where(~col("op").eqNullSafe(DELETE))

    def drop_months(self, months: Collection[int]) -> None:
        """Drop month partitions without resurrecting rows that their events superseded.

        If a superseded row is in a retained partition, the event is first written there as a
        key-only delete marker. The marker persists as long as any partition contains that key.
        """
        spec = self.spec
        is_dropped = col(MONTH).isin(list(months))
        if months and spec.created:
            event_order = struct(*EVENT_ORDER)
            grouped_by_key = self.read().groupBy(*spec.key)
            latest_events_df = grouped_by_key.agg(
                F.max(when(is_dropped, event_order)).alias("_leaving"),
                F.max(when(~is_dropped, event_order)).alias("_staying"),
                F.max(when(~is_dropped, struct(MONTH, spec.created))).alias("_place"),
            )
            deletes_df = latest_events_df.where("_leaving > _staying").select(
                *spec.key, "_leaving.*", "_place.*", lit(DELETE).alias("op")
            )
            self.append(
                deletes_df.unionByName(self.read().limit(0), allowMissingColumns=True)
            )
        super().drop_months(months)

    def disagreements(self, polled_df: DataFrame) -> DataFrame:
        """Return mismatches between a polled log and the mirror, for keys that have events."""
        event_fingerprints_df = fingerprints(
            self.read().where(isnotnull("op")), self.spec, "op", *EVENT_ORDER
        )
        comparison_df = compare_fingerprints(
            max_row_per_group(event_fingerprints_df, self.spec.key, EVENT_ORDER),
            current_fingerprints(polled_df, self.spec),
            self.spec,
            "left",
        )
        is_deleted = col("op") == DELETE
        status = col("status")
        mismatch_type = (
            when(is_deleted, when(status != "missing", "batch_only"))
            .when(status == "missing", "stream_only")
            .when(status == "changed", "different")
        )
        return comparison_df.select(
            *self.spec.key,
            mismatch_type.alias("finding"),
            col("target_version").alias("batch_version"),
            when(~is_deleted, col("source_version")).alias("stream_version"),
        ).where(isnotnull("finding"))


def mirror_tables(
    feeds: Sequence[ChangeFeed], folder: Folder
) -> dict[str, MirrorTable]:
    """Mirror several tables concurrently, with values unchanged, until all streams terminate.

    Each table has its own feed, with a mirror and checkpoint in a subfolder named after the table.
    If one stream fails, the others continue, and the error is raised once they finish.
    """

    def mirror_table(feed: ChangeFeed) -> tuple[str, MirrorTable]:
        table_dir = folder / feed.spec.name
        mirror = MirrorTable.open(table_dir / "mirror", feed.spec)
        mirror.follow(
            feed, table_dir / "progress", fill_versions=False
        ).awaitTermination()
        return feed.spec.name, mirror

    jobs = [partial(mirror_table, feed) for feed in feeds]
    return dict(run_concurrently(folder.spark, jobs, at_once=max(len(jobs), 1)))


def stream_to_target(
    feed: ChangeFeed, target: SyncTarget, progress: Folder
) -> StreamingQuery:
    """Append inserts and updates to an existing sync target, either a folder or a database table.

    Readers are unaffected by the cutover from polling, and the target's row filter still applies.
    The target has no event order column, so for equal versions the later batch wins. A folder can
    instead be converted to a `handover.HybridVersionLog`, which preserves event order and applies
    hard deletes.
    """
    spec = target.spec
    changes_df = feed.changes(progress.spark).where(col("op") != DELETE)
    changes_df = changes_df.where(target.scope.condition)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = max_row_per_group(
            batch_df, [*spec.key, spec.version], EVENT_ORDER
        )
        target.append_batch(deduplicated_df.select(*spec.columns), target.position())

    return feed.for_each_batch(
        as_stored(changes_df, spec.widened(EVENT_COLUMNS)), write_batch, progress
    )


def follow_deletes(
    feed: ChangeFeed, delete_log: Folder, progress: Folder
) -> StreamingQuery:
    """Append each hard delete's key and `deleted_at` to a Parquet table. Duplicates are harmless."""
    deletes_df = feed.changes(progress.spark).where(col("op") == DELETE)
    entries_df = deletes_df.select(*feed.spec.key, col("ts_ms").alias("deleted_at"))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.hint("rebalance").write.mode("append").parquet(delete_log.path)

    return feed.for_each_batch(entries_df, write_batch, progress)


def land_changes(
    feed: ChangeFeed, write_batch: Callable[[DataFrame, int], None], progress: Folder
) -> StreamingQuery:
    """Pass each micro-batch of valid changes to `write_batch`.

    `BatchTable.write` gives exactly-once semantics: a batch replayed after a restart has the same
    ID and the same messages, and is not written again.
    """
    changes_df = feed.changes(progress.spark).select(
        *build_landing_schema(feed.spec).fieldNames()
    )
    return feed.for_each_batch(changes_df, write_batch, progress)


def build_landing_schema(spec: TableSpec) -> StructType:
    """Return the event and table columns, all nullable because a row image may omit any field."""
    return StructType([*EVENT_COLUMNS, *spec.schema]).toNullable()


class DecodedFeed:
    """A table of every feed message with its validation `status`.

    Valid messages are stored decoded in the `usable=true` partition. Invalid ones are quarantined
    in `usable=false` with their raw payload, and don't fail the stream.
    """

    def __init__(self, folder: Folder, feed: ChangeFeed) -> None:
        self.folder, self.feed = folder, feed
        self._messages = (folder / "messages").path

    def follow(self) -> StreamingQuery:
        is_valid = col("status") == "ok"
        decoded_df = decode(
            self.feed.messages(self.folder.spark), self.feed.spec
        ).withColumns({"payload": when(~is_valid, col("payload")), "usable": is_valid})
        writer = (
            decoded_df.drop("message_key")
            .writeStream.format("parquet")
            .partitionBy("usable")
        )
        return self.feed.start(
            writer.option("path", self._messages), self.folder / "progress"
        )

    def read(self) -> DataFrame:
        metadata_ddl = (
            "status string, received_at timestamp, payload string, usable boolean"
        )
        schema = StructType(
            [*build_landing_schema(self.feed.spec), *StructType.fromDDL(metadata_ddl)]
        )
        return self.folder.spark.read.schema(schema).parquet(self._messages)
