"""Sync sources and targets backed by database tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.folders import Folder
from tidelog.functions.rows import fingerprint
from tidelog.operators.conform import conform
from tidelog.operators.delta import select_delta
from tidelog.operators.ranking import max_row_per_group
from tidelog.session import create_local_dataframe
from tidelog.sources.database import JDBC_FETCH_SIZE, Database, identifier
from tidelog.sources.database_ranges import (
    ALL_ROWS_PREDICATE,
    build_range_predicates,
    literal,
)
from tidelog.sources.monthly import Written
from tidelog.sources.state import WatermarkHolds, RowFilterStore
from tidelog.sources.version_log import Position
from tidelog.spec import TableSpec


class DatabaseSource:
    """A source table read over parallel JDBC connections.

    `row_filter` optionally restricts the rows, for example to a list of stores.
    """

    def __init__(
        self, database: Database, table: str, row_filter: Column | None = None
    ) -> None:
        self.database = database
        self.table = table
        self.only = row_filter

    @property
    def schema(self) -> StructType:
        table_schema = self.database.columns(self.table)
        if table_schema is None:
            raise LookupError(f"the database has no table {self.table}")
        return table_schema

    def where(self, condition: str) -> DatabaseSource:
        row_filter = (
            expr(condition) if self.only is None else self.only & expr(condition)
        )
        return DatabaseSource(self.database, self.table, row_filter)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the full table."""
        return conform(self._in_ranges(spec, from_ms=None), spec)

    def read_delta(self, spec: TableSpec, from_ms: int) -> DataFrame:
        """Read the rows changed since `from_ms`, filtered in the database and ready to write.

        The connections don't share a snapshot, so a change seen by a later connection could
        advance the watermark past one that an earlier connection missed. Changes made after the
        read starts are therefore deferred to the next run.
        """
        max_version = self.database.highest_version(self.table, spec)
        version = col(spec.version)
        is_before_cutoff = version.isNull() | (
            version < spec.moment(spec.version, max_version + 1)
        )
        return select_delta(
            self._in_ranges(spec, from_ms).where(is_before_cutoff), spec, from_ms
        )

    def _in_ranges(self, spec: TableSpec, from_ms: int | None) -> DataFrame:
        """Read the table in partitions balanced over all rows, or those changed since `from_ms`."""
        time_cols = [name for name in (spec.version, spec.created) if name]
        predicate = ALL_ROWS_PREDICATE
        if from_ms is not None:
            predicate = " OR ".join(
                _lower_bound_predicate(spec.schema[name], from_ms) for name in time_cols
            )
        # Prefer partitioning by creation time, since a bulk update gives all its rows one version.
        ranges = build_range_predicates(
            self.database, self.table, time_cols[-1], predicate, JDBC_FETCH_SIZE
        )
        df = self.database.read(self.table, ranges)
        return df if self.only is None else df.where(self.only)


class DatabaseLog:
    """An append-only sync target backed by a database table with no unique key.

    Each connection commits independently, so a failed append can leave a partial write.
    The watermark holds that guard against this are stored in the `state` folder.
    """

    def __init__(self, database: Database, spec: TableSpec, state: Folder) -> None:
        self.database = database
        self.spec = spec
        self.holds = WatermarkHolds(state)
        self.scope = RowFilterStore(state / "scope")

    @classmethod
    def open(cls, database: Database, spec: TableSpec, state: Folder) -> DatabaseLog:
        """Open the table `spec.name`, creating it if it does not exist.

        Columns in `spec` that are missing from an existing table are ignored until they are added.
        """
        existing_schema = database.columns(spec.name)
        if existing_schema is None:
            database.append(
                spec.name, create_local_dataframe(database.spark, [], spec.schema)
            )
            return cls(database, spec, state)
        common_schema = StructType(
            [field for field in spec.schema if field.name in existing_schema.names]
        )
        return cls(database, replace(spec, schema=common_schema), state)

    def position(self) -> Position:
        return Position(self.database.highest_version(self.spec.name, self.spec))

    def next_batch(self) -> int:
        return Position.next_batch

    def add_columns(self, fields: Sequence[StructField]) -> None:
        self.database.add_columns(self.spec.name, fields)
        self.spec = self.spec.widened(
            StructField(field.name, field.dataType) for field in fields
        )

    def append_batch(
        self, df: DataFrame, start: Position, chunk_rows: int | None = None
    ) -> Written:
        """Append rows with the declared columns only. The table has no batch ID column."""
        # Spark doesn't report observed metrics for JDBC writes. Cache to read the source only once.
        df = df.persist()
        try:
            stats = Written(*df.agg(*Written.aggregates(self.spec)).first())
            self.database.append(self.spec.name, df, chunk_rows)
        finally:
            df.unpersist()
        return stats

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return DatabaseSource(self.database, self.spec.name).read(self.spec)

    def current(self) -> DataFrame:
        """Return the latest row for each key.

        The table doesn't record insertion order, so version ties are broken deterministically
        by a hash of the row's values.
        """
        df = self.read().withColumn("_tie", fingerprint(self.spec.columns))
        return max_row_per_group(df, self.spec.key, [self.spec.version, "_tie"]).drop(
            "_tie"
        )


def _lower_bound_predicate(field: StructField, from_ms: int) -> str:
    """Build a SQL predicate matching values at or after `from_ms`.

    It only affects partition balance, so the database's time zone needn't match the local one.
    """
    bound = (
        from_ms
        if field.dataType == LongType()
        else datetime.fromtimestamp(from_ms // 1000)
    )
    return f"{identifier(field.name)} >= {literal(bound)}"
