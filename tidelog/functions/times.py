"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    dayofmonth,
    expr,
    greatest,
    least,
    lit,
    pmod,
    timestamp_add,
    timestamp_diff,
    timestamp_millis,
    unix_date,
    unix_millis,
)
from pyspark.sql.types import DataType, LongType, TimestampNTZType, TimestampType

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

TIME_TYPES = (LongType, TimestampType, TimestampNTZType)
UNDATED_MONTH = 197001

# Spark stores dates as 32-bit day counts. Out-of-range timestamps are clamped so that a single
# corrupt value cannot fail a load.
_DAY_LIMIT = 2**31 - 1
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def window_start(millis: Column, width_ms: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    return millis - pmod(millis, lit(width_ms))


def to_millis(timestamp: Column, data_type: DataType) -> Column:
    """Convert to epoch milliseconds, rounding down. TIMESTAMP_NTZ is interpreted as UTC."""
    if isinstance(data_type, TimestampType):
        return unix_millis(timestamp)
    if isinstance(data_type, TimestampNTZType):
        return floor_div(
            timestamp_diff("MICROSECOND", expr(_EPOCH_NTZ), timestamp), 1000
        )
    return timestamp


def from_millis(millis: int, data_type: DataType) -> Column:
    """Convert epoch milliseconds to a literal of the given time type."""
    value = lit(millis).cast("long")
    if isinstance(data_type, TimestampType):
        return timestamp_millis(value)
    if isinstance(data_type, TimestampNTZType):
        return timestamp_add("MILLISECOND", value, expr(_EPOCH_NTZ))
    return value


def utc_date(millis: Column) -> Column:
    """Return the UTC date of a timestamp, or 1970-01-01 for null."""
    epoch_day = floor_div(coalesce(millis, lit(0)), DAY_MS)
    clamped_day = greatest(least(epoch_day, lit(_DAY_LIMIT)), lit(-_DAY_LIMIT))
    return date_from_unix_date(clamped_day.cast("int"))


def month_key(millis: Column) -> Column:
    """Return the UTC month of a timestamp as a YYYYMM integer, or 197001 for null."""
    date = utc_date(millis)
    return F.year(date) * 100 + F.month(date)


def month_start(millis: Column) -> Column:
    """Truncate epoch milliseconds to the start of the UTC month. Null returns 0."""
    date = utc_date(millis)
    return (unix_date(date).cast("long") - dayofmonth(date) + 1) * DAY_MS


def utc_millis(iso_string: str) -> int:
    """Parse an ISO 8601 UTC date or time, such as `2025-12-01T00:30`, to epoch milliseconds."""
    return int(np.datetime64(iso_string, "ms").astype(int))


def month_key_from_millis(millis: int) -> int:
    """Compute `month_key` for a Python integer."""
    day = max(-_DAY_LIMIT, min(millis // DAY_MS, _DAY_LIMIT))
    years, month = divmod(
        int(np.datetime64(day, "D").astype("datetime64[M]").astype(int)), 12
    )
    return (1970 + years) * 100 + month + 1


def month_bounds(month: int) -> tuple[int | None, int | None]:
    """Return the [start, end) of a YYYYMM in epoch milliseconds. Out-of-range bounds are None."""
    year, month_of_year = divmod(month, 100)
    if not 1 <= month_of_year <= 12:
        raise ValueError(f"{month} is not a month of the form YYYYMM")
    period = np.datetime64((year - 1970) * 12 + month_of_year - 1, "M")
    start, end = (
        int(bound.astype("datetime64[ms]").astype(int))
        for bound in (period, period + 1)
    )
    limit_ms = _DAY_LIMIT * DAY_MS
    return (start if start > -limit_ms else None, end if end <= limit_ms else None)
