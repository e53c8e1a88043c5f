"""A plain Parquet table partitioned by creation month."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import attrgetter
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegerType, StructField, StructType

from tidelog.folders import Folder
from tidelog.functions.rows import quoted
from tidelog.functions.times import month_key_from_millis
from tidelog.operators.ranking import max_row_per_group
from tidelog.sources.places import (
    ROW_LOCATION_COLUMNS,
    create_ranking_session,
    create_rewrite_session,
    rebalance_by_month,
    with_row_locations,
)
from tidelog.sources.state import JsonStateStore, RowFilterStore
from tidelog.spec import MONTH, TableSpec

logger = logging.getLogger(__name__)

_METADATA_PATH = "_definition"
_REPLACED_DIR = "_replaced"
_SWAP_PLAN_FILE = "months.json"


@dataclass(frozen=True)
class Written:
    """Metrics for a write: row count, maximum version in epoch milliseconds and last batch ID."""

    rows: int = 0
    newest_version: int | None = None
    last_batch: int | None = None

    @staticmethod
    def aggregates(spec: TableSpec) -> list[Column]:
        max_version = F.max(spec.millis(spec.version))
        return [count("*").alias("rows"), max_version.alias("newest_version")]


class MonthlyTable:
    """A table partitioned as `created_month=YYYYMM` and sorted by key within each file.

    Any Parquet reader can read the folder. Concurrent writers are not supported. Replaced or
    dropped partitions are deleted only if this run created the table's folder. Otherwise they are
    archived under `_replaced`, which readers ignore.
    """

    kind = "monthly table"
    bookkeeping: Sequence[StructField] = ()

    def __init__(self, folder: Folder) -> None:
        """Open an existing table for reading, loading its `spec` from the stored metadata."""
        self.folder = folder
        self.spark = folder.spark
        self._swaps = folder / "_swaps"
        metadata = read_table_metadata(folder)
        if metadata["kind"] != self.kind:
            raise ValueError(
                f"{folder.path} is a {metadata['kind']}, not a {self.kind}"
            )
        self.spec = TableSpec.from_json(metadata["spec"])

    @classmethod
    def open(cls, folder: Folder, spec: TableSpec | None = None) -> Self:
        """Open a table for writing and complete any interrupted partition swaps.

        A missing table is created from `spec`. An existing table keeps its schema, but its key,
        version and creation time columns must match `spec`.
        """
        if spec and JsonStateStore(folder / _METADATA_PATH).last() is None:
            if any(not name.startswith(("_", ".")) for name in folder.names()):
                raise FileExistsError(
                    f"{folder.path} holds something other than a monthly table"
                )
            cls._define(folder, spec)
        table = cls(folder)
        get_column_roles = attrgetter("key", "version", "created")
        if spec and get_column_roles(spec) != get_column_roles(table.spec):
            raise ValueError(
                f"key, version and creation of {folder.path} are {get_column_roles(table.spec)}"
            )
        for swap_dir in table._unfinished_swaps():
            table._finish_swap(swap_dir)
        return table

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting data. The new columns are null for existing rows."""
        self.spec = self.spec.widened(
            StructField(field.name, field.dataType) for field in fields
        )
        self._define(self.folder, self.spec)

    @property
    def scope(self) -> RowFilterStore:
        return RowFilterStore(self.folder / "_scope")

    def months(self) -> list[int]:
        return _list_month_partitions(self.folder)

    def set_aside(self) -> dict:
        """Return the `path` and `bytes` of archived partitions, which an operator may delete."""
        archive_dir = self.folder / _REPLACED_DIR
        return {
            "path": archive_dir.path,
            "bytes": archive_dir.size_bytes() if archive_dir.exists() else 0,
        }

    def read(self) -> DataFrame:
        """Read all stored rows, including the `created_month` partition column."""
        return self._read(self.spark)

    def read_to_rewrite(self, months: Collection[int]) -> DataFrame:
        """Read the given months with row locations, to minimize shuffling when rewriting them."""
        df = with_row_locations(self._read(create_rewrite_session(self.spark)))
        return df.where(col(MONTH).isin(list(months)))

    @property
    def precedence(self) -> tuple[str, ...]:
        """Ordering columns for deduplication. The row with the highest values is kept per key."""
        return tuple(field.name for field in self._leading_columns())

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.resolve(self.read())

    def current_places(self) -> DataFrame:
        """Return the key and location of each row kept by `resolve`, reading only a few columns."""
        df = with_row_locations(self._read(create_ranking_session(self.spark)))
        return self.resolve(df).select(*self.spec.key, *ROW_LOCATION_COLUMNS)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key. Requires only the key and `precedence` columns."""
        return max_row_per_group(df, self.spec.key, self.precedence)

    def read_months(self, months: Collection[int]) -> DataFrame:
        return self.read().where(col(MONTH).isin(list(months)))

    def read_created(self, from_ms: int, until_ms: int) -> DataFrame:
        """Read the rows created in `[from_ms, until_ms)`, using partition pruning."""
        created_col = self.spec.created
        return self.read().where(
            col(MONTH).between(
                month_key_from_millis(from_ms), month_key_from_millis(until_ms - 1)
            )
            & (col(created_col) >= self.spec.moment(created_col, from_ms))
            & (col(created_col) < self.spec.moment(created_col, until_ms))
        )

    def append(self, rows: DataFrame, chunk_rows: int | None = None) -> Written:
        """Append rows by column name, writing at most `chunk_rows` rows per file."""
        return self._write(rows, self.folder, chunk_rows)

    def replace_months(self, months: Collection[int], rows: DataFrame) -> Written:
        """Overwrite the `months` partitions with `rows`, which may be read from this table.

        The old rows stay in place until the new ones are fully written. A listed partition that
        receives no rows is dropped, and unlisted partitions are unchanged.
        """
        if not months:
            return Written()
        swap_dir = self._new_swap()
        try:
            stats = self._write(rows, swap_dir / "new")
            extra_months = set(_list_month_partitions(swap_dir / "new")) - set(months)
            if extra_months:
                raise ValueError(
                    f"got rows of months that are not being replaced: {extra_months}"
                )
        except Exception:
            swap_dir.remove()
            raise
        self._commit_swap(swap_dir, months)
        return stats

    def drop_months(self, months: Collection[int]) -> None:
        """Drop the given month partitions without reading or writing any rows."""
        if months:
            self._commit_swap(self._new_swap(), months)

    @classmethod
    def _define(cls, folder: Folder, spec: TableSpec) -> None:
        JsonStateStore(folder / _METADATA_PATH).append(
            kind=cls.kind, spec=spec.to_json()
        )

    def _leading_columns(self) -> list[StructField]:
        """Return the columns that come first in every file, regardless of schema evolution."""
        return [self.spec.schema[self.spec.version], *self.bookkeeping]

    def _observed(self) -> list[Column]:
        return Written.aggregates(self.spec)

    def _months_swapped(self) -> None:
        """Hook called at least once per partition swap, before the table is readable again."""

    def _read(self, spark: SparkSession) -> DataFrame:
        if self._unfinished_swaps():
            raise RuntimeError(
                f"months of {self.folder.path} are being swapped; if that job has died, the next"
                " one that opens the table for writing completes the swap"
            )
        fields = [
            *self.spec.schema,
            *self.bookkeeping,
            StructField(MONTH, IntegerType()),
        ]
        return spark.read.schema(StructType(fields)).parquet(self.folder.path)

    def _write(
        self, rows: DataFrame, folder: Folder, chunk_rows: int | None = None
    ) -> Written:
        spec = self.spec
        leading_cols = [field.name for field in self._leading_columns()]
        columns = map(quoted, dict.fromkeys([*leading_cols, *spec.columns, MONTH]))
        rows = rebalance_by_month(rows.withColumn(MONTH, spec.month())).selectExpr(
            *columns
        )
        observation = Observation()
        rows = rows.observe(observation, *self._observed())

        # Keys and timestamps rarely repeat, so dictionary encoding them is wasted work.
        high_cardinality_cols = filter(None, (*spec.key, spec.version, spec.created))
        options = {
            f"parquet.enable.dictionary#{name}": False for name in high_cardinality_cols
        }
        # A unique attempt ID stops this write from committing files left by a killed write.
        options["mapreduce.job.application.attempt.id"] = secrets.randbelow(2**31)
        if chunk_rows:
            options["maxRecordsPerFile"] = chunk_rows
        writer = rows.sortWithinPartitions(MONTH, *spec.key).write.options(**options)
        writer.parquet(folder.path, mode="append", partitionBy=MONTH)
        return Written(**observation.get)

    def _new_swap(self) -> Folder:
        return self._swaps.new_child(datetime.now(UTC).strftime("%Y%m%dT%H%M%S"))

    def _unfinished_swaps(self) -> list[Folder]:
        swap_dirs = (self._swaps / name for name in self._swaps.names())
        return [
            swap_dir for swap_dir in swap_dirs if (swap_dir / _SWAP_PLAN_FILE).exists()
        ]

    def _commit_swap(self, swap_dir: Folder, months: Collection[int]) -> None:
        """Commit a swap by saving its plan, then apply it. The next run resumes it after a crash."""
        old_months = sorted(set(months) & set(self.months()))
        swap_dir.write_text(_SWAP_PLAN_FILE, json.dumps(old_months))
        self._finish_swap(swap_dir)

    def _finish_swap(self, swap_dir: Folder) -> None:
        old_months = set(json.loads(swap_dir.read_text(_SWAP_PLAN_FILE))) - set(
            _list_month_partitions(swap_dir / "old")
        )
        new_months = set(_list_month_partitions(swap_dir / "new"))
        for month in sorted(old_months | new_months):
            partition = f"{MONTH}={month}"
            if month in old_months:
                (self.folder / partition).move_to(swap_dir / "old" / partition)
            if month in new_months:
                (swap_dir / "new" / partition).move_to(self.folder / partition)
        self._months_swapped()
        if swap_dir.made_here:
            swap_dir.remove()
        else:
            archive_dir = self.folder / _REPLACED_DIR / swap_dir.name
            swap_dir.move_to(archive_dir)
            logger.info("The replaced months are kept in %s", archive_dir.path)


def read_table_metadata(folder: Folder) -> dict:
    """Read a table's stored metadata: its `kind` and `spec`."""
    metadata = JsonStateStore(folder / _METADATA_PATH).last()
    if metadata is None:
        raise FileNotFoundError(f"there is no monthly table at {folder.path}")
    return metadata


def _list_month_partitions(folder: Folder) -> list[int]:
    prefix = f"{MONTH}="
    names = (name for name in folder.names() if name.startswith(prefix))
    return sorted(int(name.removeprefix(prefix)) for name in names)
