"""Cut over from polling to streaming: the change feed appends to the sync's existing log."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.folders import Folder, materialize, create_scratch_folder, workspace
from tidelog.operators.delta import as_stored
from tidelog.operators.skew import salted_join
from tidelog.session import create_local_dataframe
from tidelog.sources.monthly import MonthlyTable, read_table_metadata
from tidelog.sources.places import select_rows_at, with_row_locations
from tidelog.sources.version_log import VersionLog
from tidelog.spec import BATCH_ID
from tidelog.streaming.envelope import DELETE, EVENT_ORDER
from tidelog.streaming.feed import ChangeFeed


class HybridVersionLog(MonthlyTable):
    """A log of both polled and streamed row versions, with a delete log applied on read.

    A delete masks its key's rows up to and including the delete time, compared by commit time for
    streamed rows and by version for polled rows. The highest remaining version is current. Ties go
    to streamed rows, ranked by event order, so the result doesn't depend on batch boundaries.
    """

    kind = "streamed log"
    bookkeeping = tuple(
        StructField(name, LongType()) for name in (BATCH_ID, *EVENT_ORDER)
    )

    @classmethod
    def take_over(cls, folder: Folder) -> Self:
        """Convert a version log to a hybrid log without rewriting data. Syncs then reject it."""
        if read_table_metadata(folder)["kind"] != cls.kind:
            cls._define(folder, VersionLog.open(folder).spec)
        return cls.open(folder)

    @property
    def precedence(self) -> tuple[str, ...]:
        return (self.spec.version, *EVENT_ORDER, BATCH_ID)

    def current(self) -> DataFrame:
        """Return current rows. Only keys and times are joined and ranked; full rows are scanned."""
        versions_df = with_row_locations(self.read())
        scratch_dir = create_scratch_folder(self.spark, "current")
        return select_rows_at(versions_df, self.current_places(), scratch_dir).drop(
            "_file", "_row"
        )

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        join_keys = list(self.spec.key)
        latest_deletes_df = (
            self.deletes()
            .groupBy(*join_keys)
            .agg(F.max("deleted_at").alias("_deleted_at"))
        )
        is_deleted = coalesce("ts_ms", self.spec.millis(self.spec.version)) <= col(
            "_deleted_at"
        )
        joined_df = salted_join(
            versions_df, latest_deletes_df, join_keys, self.precedence, "left"
        )
        return super().resolve(
            joined_df.where(~is_deleted.eqNullSafe(True)).drop("_deleted_at")
        )

    def deletes(self) -> DataFrame:
        """Read the delete log's key columns and `deleted_at`. Duplicate entries are harmless."""
        key_fields = (self.spec.schema[name] for name in self.spec.key)
        schema = StructType([*key_fields, StructField("deleted_at", LongType())])
        if not self._delete_log.exists():
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self._delete_log.path)

    def log_deletes(self, deletes_df: DataFrame) -> None:
        entries_df = deletes_df.select(*self.spec.key, "deleted_at").hint("rebalance")
        entries_df.write.parquet(self._delete_log.path, mode="append")

    def follow(self, feed: ChangeFeed, progress: Folder) -> StreamingQuery:
        """Append inserts and updates that match the log's row filter, and log every hard delete."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            with workspace(self.spark, "batch") as scratch_dir:
                events_df = materialize(batch_df, "events", within=scratch_dir)
                is_delete = col("op") == DELETE
                self.log_deletes(
                    events_df.where(is_delete).withColumn("deleted_at", col("ts_ms"))
                )
                upserts_df = events_df.where(~is_delete).where(self.scope.condition)
                self.append(as_stored(upserts_df, self.spec.widened(self.bookkeeping)))

        return feed.for_each_batch(
            feed.changes(self.spark).drop("payload"), write_batch, progress
        )

    @property
    def _delete_log(self) -> Folder:
        return self.folder / "_deletes" / "rows"
