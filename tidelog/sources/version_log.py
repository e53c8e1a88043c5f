"""The append-only target of a sync."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.functions.rows import quoted
from tidelog.session import fork_session
from tidelog.sources.monthly import MonthlyTable, Written
from tidelog.sources.state import JsonStateStore, WatermarkHolds, RowFilterStore
from tidelog.spec import BATCH_ID, TableSpec

_METADATA_DIR = "_standing"

# Let Spark compute `max` from Parquet footers instead of scanning the column. It looks up column
# statistics by position rather than by name, so pushdown is only safe for the leading columns.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Position:
    """A target's watermark (its highest version, or 0 if empty) and its next batch ID."""

    mark: int = 0
    next_batch: int = 1


@dataclass(frozen=True)
class _LogMetadata:
    """A log's persisted statistics. `newest_version` is valid only when `exact` is true."""

    exact: bool = False
    newest_version: int | None = None
    last_batch: int | None = None
    rewrites: int = 0


class SyncTarget(Protocol):
    """The interface that a sync writes to, backed by either a folder or a database table."""

    spec: TableSpec

    @property
    def holds(self) -> WatermarkHolds: ...

    @property
    def scope(self) -> RowFilterStore: ...

    def position(self) -> Position: ...

    def next_batch(self) -> int: ...

    def read(self) -> DataFrame: ...

    def current(self) -> DataFrame: ...

    def add_columns(self, columns: Sequence[StructField]) -> None: ...

    def append_batch(
        self, rows: DataFrame, start: Position, chunk_rows: int | None = None
    ) -> Written: ...


class VersionLog(MonthlyTable):
    """A month-partitioned table of every replicated row version, tagged with its `batch_id`."""

    kind = "version log"
    bookkeeping = (StructField(BATCH_ID, LongType()),)

    @property
    def holds(self) -> WatermarkHolds:
        return WatermarkHolds(self.folder / "_holds")

    def position(self) -> Position:
        """Return the sync position from the last append's metadata, without scanning any rows.

        Falls back to the Parquet footers after a rewrite or a failed append.
        """
        metadata = self._exact_standing()
        return Position(metadata.newest_version or 0, (metadata.last_batch or 0) + 1)

    def next_batch(self) -> int:
        return self.position().next_batch

    def reserve_batch(self) -> int:
        """Reserve the next batch ID so that no other job uses it, even if no rows are written."""
        metadata = self._exact_standing()
        batch_id = (metadata.last_batch or 0) + 1
        self._record(replace(metadata, last_batch=batch_id))
        return batch_id

    def rewrites(self) -> int:
        """Return a counter that increases whenever stored rows may have been removed."""
        return self._standing().rewrites

    def append(self, rows: DataFrame, chunk_rows: int | None = None) -> Written:
        metadata = self._exact_standing()
        self._record(replace(metadata, exact=False))
        stats = super().append(rows, chunk_rows)
        self._record(
            replace(
                metadata,
                newest_version=_max_ignoring_none(
                    metadata.newest_version, stats.newest_version
                ),
                last_batch=_max_ignoring_none(metadata.last_batch, stats.last_batch),
            )
        )
        return stats

    def append_batch(
        self, rows: DataFrame, start: Position, chunk_rows: int | None = None
    ) -> Written:
        """Append the changes since `start`, tagged with its next batch ID."""
        return self.append(with_batch_id(rows, start.next_batch), chunk_rows)

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches. Parquet statistics let Spark skip the files of other batches."""
        return self.read().where(col(BATCH_ID).isin(*batch_ids))

    def _observed(self) -> list[Column]:
        return [*super()._observed(), F.max(BATCH_ID).alias("last_batch")]

    def _months_swapped(self) -> None:
        metadata = self._standing()
        self._record(replace(metadata, exact=False, rewrites=metadata.rewrites + 1))

    def _standing(self) -> _LogMetadata:
        record = JsonStateStore(self.folder / _METADATA_DIR).last()
        return _LogMetadata(**record["standing"]) if record else _LogMetadata()

    def _record(self, metadata: _LogMetadata) -> None:
        JsonStateStore(self.folder / _METADATA_DIR).append(standing=asdict(metadata))

    def _exact_standing(self) -> _LogMetadata:
        metadata = self._standing()
        max_version = None
        last_batch = None
        if metadata.exact:
            return metadata
        if self.months():
            reader = self._footer_session.read.schema(
                StructType(self._leading_columns())
            )
            max_exprs = F.max(self.spec.millis(self.spec.version)), F.max(BATCH_ID)
            max_version, last_batch = (
                reader.parquet(self.folder.path).agg(*max_exprs).first()
            )
        return _LogMetadata(
            True,
            max_version,
            _max_ignoring_none(metadata.last_batch, last_batch),
            metadata.rewrites,
        )

    @cached_property
    def _footer_session(self) -> SparkSession:
        return fork_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)


def create_views(table: MonthlyTable | SyncTarget) -> None:
    """Register temp views: `<name>` for the current state, `<name>_versions` for all versions."""
    table.current().createOrReplaceTempView(quoted(table.spec.name))
    table.read().createOrReplaceTempView(quoted(f"{table.spec.name}_versions"))


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID, lit(batch_id).cast("long"))


def _max_ignoring_none(left: int | None, right: int | None) -> int | None:
    return max((value for value in (left, right) if value is not None), default=None)
