"""Streaming aggregations over the change feed.

Each has a folder for its tables, state and checkpoint, can be stopped and restarted at any point,
and produces the same result regardless of micro-batch boundaries.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    lag,
    lit,
    pmod,
    struct,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidelog.folders import Folder
from tidelog.functions.times import window_start
from tidelog.operators.versions import build_signed_deltas
from tidelog.session import with_settings
from tidelog.sources.batches import KeyedTable
from tidelog.sources.state import JsonStateStore
from tidelog.sources.totals import RunningTotals
from tidelog.streaming.envelope import DELETE, EVENT_ORDER, payload_digest
from tidelog.streaming.feed import ChangeFeed

# State grows with the feed, so use RocksDB to keep it on executor disk instead of the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each Python state function call takes milliseconds, so amortize it over about this many keys.
_KEYS_PER_BUCKET = 500

# Timestamp keys must serialize to JSON at full precision and independently of the session time zone.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class WindowedChangeTotals:
    """Maintains a change count and the sum of one column per `op` and commit-time window.

    Redelivered payloads are deduplicated by digest. Duplicates can arrive arbitrarily late, so no
    watermark is set and every digest is retained in state.
    """

    def __init__(
        self, folder: Folder, feed: ChangeFeed, amount: str, width_ms: int
    ) -> None:
        self.folder = folder
        self.feed = feed
        self.amount = amount
        self.width_ms = width_ms
        schema = StructType.fromDDL(
            "window_start bigint, op string, changes bigint, total double"
        )
        self._windows = KeyedTable(folder / "windows", schema, ["window_start", "op"])

    def follow(self) -> StreamingQuery:
        changes = self.feed.changes(self.folder.spark).select(
            payload_digest().alias("digest"),
            window_start(col("ts_ms"), self.width_ms).alias("window_start"),
            "op",
            self.amount,
        )
        totals = (
            changes.dropDuplicates(["digest"])
            .groupBy("window_start", "op")
            .agg(
                count("*").alias("changes"),
                F.sum(self.amount).cast("double").alias("total"),
            )
        )
        return _upsert_aggregates(
            self.feed, totals, self._windows, self.folder / "progress"
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class InactivityGaps:
    """Detects gaps longer than `longer_than_ms` between a sender's consecutive messages.

    Arrivals are grouped into tumbling windows of that length. A qualifying gap cannot fit inside
    one window, so only each window's first and last arrival times are stored. A late message can
    still split an existing gap.
    """

    def __init__(
        self, folder: Folder, feed: ChangeFeed, sender: str, longer_than_ms: int
    ) -> None:
        self.folder = folder
        self.feed = feed
        self.sender = sender
        self.longer_than_ms = longer_than_ms
        time_fields = StructType.fromDDL("slot bigint, first_ms bigint, last_ms bigint")
        schema = StructType([feed.spec.schema[sender], *time_fields])
        self._activity = KeyedTable(folder / "activity", schema, [sender, "slot"])

    def follow(self) -> StreamingQuery:
        arrival_ms = unix_millis("received_at")
        activity = (
            self.feed.changes(self.folder.spark)
            .where(isnotnull(self.sender))
            .groupBy(
                self.sender, window_start(arrival_ms, self.longer_than_ms).alias("slot")
            )
            .agg(
                F.min(arrival_ms).alias("first_ms"), F.max(arrival_ms).alias("last_ms")
            )
        )
        return _upsert_aggregates(
            self.feed, activity, self._activity, self.folder / "progress"
        )

    def read(self) -> DataFrame:
        prev_last_ms = lag("last_ms").over(
            Window.partitionBy(self.sender).orderBy("slot")
        )
        gaps = self._activity.read().select(
            self.sender,
            prev_last_ms.alias("silent_from"),
            col("first_ms").alias("silent_until"),
            (col("first_ms") - prev_last_ms).alias("silent_ms"),
        )
        return gaps.where(col("silent_ms") > self.longer_than_ms)


class StreamingTotals:
    """Maintains a row count and the sum of one column per group over the current source rows.

    Spark's state store holds each key's latest event and its contribution to the totals. A newer
    event retracts that contribution and adds its own row image; an older event is ignored. Keys
    are hashed into small buckets, with the bucket count derived from the feed's `expected_keys`,
    so a micro-batch only accesses the buckets containing its keys.
    """

    def __init__(
        self, folder: Folder, feed: ChangeFeed, group: str, amount: str
    ) -> None:
        self.folder, self.feed = folder, feed
        self._entry = StructType(
            [feed.spec.schema[group], feed.spec.schema[amount]]
        ).toNullable()
        self._totals = RunningTotals(folder / "totals", self._entry[group], amount)

    def follow(self) -> StreamingQuery:
        # Serialize entries to JSON so that any data type passes through the state function intact.
        entry_json = when(col("op") != DELETE, to_json(struct(*self._entry.names)))
        key_json = to_json(struct(*self.feed.spec.key), _LOSSLESS_TIMESTAMP_OPTIONS)
        # A single null would make pandas cast the bucket's whole column to float, losing precision.
        order_cols = (coalesce(name, lit(-(2**63))).alias(name) for name in EVENT_ORDER)
        events = self.feed.changes(self.folder.spark).select(
            pmod(xxhash64(*self.feed.spec.key), lit(self._buckets())).alias("bucket"),
            key_json.alias("key"),
            *order_cols,
            entry_json.alias("entry"),
        )
        state_changes = _get_state_changes(events.groupBy("bucket"))
        new_entry, old_entry = (from_json(name, self._entry) for name in ("new", "old"))
        deltas = build_signed_deltas(state_changes, new_entry, old_entry)
        totals = self._totals
        checkpoint_dir = self.folder / "progress"
        return _write_updates(
            self.feed, deltas, totals.holds, totals.book, checkpoint_dir
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def _buckets(self) -> int:
        """Return the bucket count, fixed on first start since rehashed keys would lose state."""
        layout_store = JsonStateStore(self.folder / "layout")
        if layout_store.last() is None:
            layout_store.append(buckets=self.feed.expected_keys // _KEYS_PER_BUCKET + 1)
        return layout_store.last()["buckets"]


def _get_state_changes(events_by_bucket: GroupedData) -> DataFrame:
    """Return the `new` and `old` entries for each key whose latest event changed in the batch."""

    def update_state(
        bucket: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        keys, *event_fields = state.get if state.exists else [()]
        latest = dict(zip(keys, zip(*event_fields)))
        old = {}
        for pdf in pdfs:
            for key, event in zip(pdf.key, zip(pdf.ts_ms, pdf.feed_offset, pdf.entry)):
                stored_event = latest.get(key)
                if stored_event is None or event[:2] > stored_event[:2]:
                    old.setdefault(key, stored_event[2] if stored_event else None)
                    latest[key] = event
        if old:
            state.update((list(latest), *map(list, zip(*latest.values()))))
            yield pd.DataFrame(
                {"new": [latest[key][2] for key in old], "old": list(old.values())}
            )

    state_schema = "key array<string>, ts_ms array<bigint>, feed_offset array<bigint>, entry array<string>"
    return events_by_bucket.applyInPandasWithState(
        update_state,
        "new string, old string",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _upsert_aggregates(
    feed: ChangeFeed, aggregates: DataFrame, table: KeyedTable, progress: Folder
) -> StreamingQuery:
    return _write_updates(feed, aggregates, table.holds, table.upsert, progress)


def _write_updates(
    feed: ChangeFeed,
    updates: DataFrame,
    is_batch_written: Callable[[int], bool],
    write_batch: Callable[[DataFrame, int], None],
    progress: Folder,
) -> StreamingQuery:
    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_written(batch_id):
            # A replayed batch is not rewritten, but must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    spark_conf = dict(_ROCKSDB_STATE_STORE_CONF)
    if feed.state_partitions:
        spark_conf["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
    # A streaming query copies the session config at startup, so a temporary override is enough.
    with with_settings(updates.sparkSession, spark_conf):
        return feed.for_each_batch(updates, write_batch_idempotently, progress)
