"""The specification of a replicated table, shared by operators and jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tidelog.functions.times import TIME_TYPES, from_millis, month_key, to_millis

BATCH_ID = "batch_id"
MONTH = "created_month"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and time columns.

    Attributes:
        name: The table's name in databases and watermark stores.
        schema: The columns, in order. Non-nullable columns are required.
        key: The primary key columns.
        version: The last-modified time column, in epoch milliseconds or as a timestamp.
        created: The creation time column, if any. It is the fallback for a null version
            when selecting changes, and determines a row's month partition.
        soft_delete: The soft-delete flag column, which is 0 for active rows.
        defaults: Default values for columns missing from the input.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    version: str = "updated_at"
    created: str | None = "created_at"
    soft_delete: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(f"{self.name} needs a key")
        referenced = [
            *self.key,
            self.version,
            self.created,
            self.soft_delete,
            *self.defaults,
        ]
        missing = [
            name for name in referenced if name is not None and name not in self.columns
        ]
        if missing:
            raise ValueError(f"{self.name} has no column {', '.join(missing)}")
        for name in filter(None, (self.version, self.created)):
            if not isinstance(self.schema[name].dataType, TIME_TYPES):
                raise ValueError(f"{self.name}.{name} must be a bigint or a timestamp")

    @classmethod
    def from_json(cls, value: dict) -> TableSpec:
        schema = StructType.fromJson(value["schema"])
        key = tuple(value["key"])
        return cls(**{**value, "schema": schema, "key": key})

    def to_json(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "defaults": dict(self.defaults),
        }

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def widened(self, columns: Iterable[StructField]) -> TableSpec:
        """Return a copy of this spec with `columns` appended to its schema."""
        return replace(self, schema=StructType([*self.schema, *columns]))

    def millis(self, column_name: str | None) -> Column:
        """Return a time column in epoch milliseconds, or null if `column_name` is None."""
        if column_name is None:
            return lit(None).cast("long")
        return to_millis(col(column_name), self.schema[column_name].dataType)

    def moment(self, column_name: str, millis: int) -> Column:
        """Return `millis` as a literal of the time column's type, to allow predicate pushdown."""
        return from_millis(millis, self.schema[column_name].dataType)

    def month(self) -> Column:
        """Return a row's month partition value as YYYYMM."""
        return month_key(self.millis(self.created))
