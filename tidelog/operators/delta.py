"""Select the source rows to copy in an incremental sync."""

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tidelog.functions.times import UNDATED_MONTH, month_bounds
from tidelog.operators.conform import conform
from tidelog.spec import TableSpec


def change_time(spec: TableSpec) -> Column:
    """Return a source row's last change time: its version, falling back to its creation time."""
    return coalesce(spec.millis(spec.version), spec.millis(spec.created))


def changed_between(
    spec: TableSpec, from_ms: int | None, until_ms: int | None = None
) -> Column:
    """Build a predicate for change times in [`from_ms`, `until_ms`); None means unbounded.

    Rows without any timestamp never match. Each column is compared separately to allow predicate
    pushdown to databases and Parquet readers, which a `coalesce` would prevent.
    """
    version_in_range = _in_time_range(spec, spec.version, from_ms, until_ms)
    if spec.created is None:
        return version_in_range
    return version_in_range | (
        isnull(spec.version) & _in_time_range(spec, spec.created, from_ms, until_ms)
    )


def created_in(spec: TableSpec, months: Collection[int]) -> Column:
    """Build a predicate for rows created in `months`, using ranges that can be pushed down."""
    if spec.created is None:
        return lit(UNDATED_MONTH in months)
    predicates = [
        _in_time_range(spec, spec.created, *month_bounds(month)) for month in months
    ]
    if UNDATED_MONTH in months:
        predicates.append(isnull(spec.created))
    return reduce(operator.or_, predicates, lit(False))


def fill_null_version(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill null versions with 0, which never advances the watermark or outranks a real version."""
    return df.withColumn(
        spec.version, coalesce(spec.version, spec.moment(spec.version, 0))
    )


def as_stored(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform source rows for the target. Filter by change time first: null versions become 0."""
    return fill_null_version(conform(source, spec), spec)


def select_delta(
    source: DataFrame, spec: TableSpec, from_ms: int | None, until_ms: int | None = None
) -> DataFrame:
    """Return the rows changed in [`from_ms`, `until_ms`), ready to write to the target."""
    return as_stored(source.where(changed_between(spec, from_ms, until_ms)), spec)


def marks(log_df: DataFrame, spec: TableSpec, *by: str) -> DataFrame:
    """Return the watermark (max version) as `mark`, overall or per group; 0 for an empty log."""
    return log_df.groupBy(*by).agg(
        coalesce(F.max(spec.millis(spec.version)), lit(0)).alias("mark")
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Apply a SQL-style `UPDATE`. Values are literals or expressions over the original row."""
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def _in_time_range(
    spec: TableSpec, col_name: str, from_ms: int | None, until_ms: int | None
) -> Column:
    predicate = isnotnull(col_name)
    if from_ms is not None:
        predicate &= col(col_name) >= spec.moment(col_name, from_ms)
    if until_ms is not None:
        predicate &= col(col_name) < spec.moment(col_name, until_ms)
    return predicate
