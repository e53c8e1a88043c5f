"""Partition a database table into ranges with equal row counts for parallel JDBC reads.

Equal-width ranges are prone to skew: a single timestamp stored in seconds stretches the span to
over fifty years and puts all other rows in one partition.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from tidelog.sources.database import Database, identifier, quote_table_name

ALL_ROWS_PREDICATE = "1 = 1"

# Each query splits an oversized bin into up to 2^12 bins, so six queries reach single values.
_BITS_PER_QUERY = 12


class _HistogramBin(NamedTuple):
    """A histogram bin with inclusive numeric bounds, a row count and its minimum column value."""

    lowest: int
    highest: int
    rows: int
    start: int | datetime | None


def build_range_predicates(
    database: Database,
    table: str,
    column: str,
    row_filter: str = ALL_ROWS_PREDICATE,
    min_rows: int = 1,
) -> list[str]:
    """Build SQL predicates for ascending ranges of an integer or timestamp column.

    Every row matches exactly one predicate. Rows matching the SQL condition `row_filter` are spread
    evenly over one range per connection, or fewer ranges if one would have under `min_rows` rows.
    Nulls go to the first range. A skewed value (a second, for timestamps) that exceeds the target
    size gets its own range, and the remaining rows are spread over the other ranges.
    """
    col_sql = identifier(column)
    from_sql = f"{quote_table_name(table)} WHERE ({row_filter})"
    stats_sql = f"SELECT COUNT(*) AS n, MIN({col_sql}) AS lowest FROM {from_sql}"
    row_count, min_value = database.query(stats_sql).first()
    num_ranges = min(database.connections, int(row_count) // min_rows)
    if num_ranges < 2 or min_value is None:
        return [ALL_ROWS_PREDICATE]

    numeric_sql = col_sql
    if isinstance(min_value, datetime):
        numeric_sql = (
            f"{{fn TIMESTAMPDIFF(SQL_TSI_SECOND, {literal(min_value)}, {col_sql})}}"
        )
    subquery = (
        f"(SELECT {col_sql} AS val, {numeric_sql} AS num FROM {from_sql}) numbered"
    )
    bins = _query_bins(database, subquery)
    null_count = int(row_count) - sum(bin_.rows for bin_ in bins)
    null_bins = [_HistogramBin(0, 0, null_count, None)] if null_count > 0 else []
    while oversized := _find_oversized_bins([*null_bins, *bins], num_ranges):
        bins = sorted(
            [*(set(bins) - set(oversized)), *_split_bins(database, subquery, oversized)]
        )

    bounds = list(
        map(
            literal,
            sorted(set(_iter_range_boundaries([*null_bins, *bins], num_ranges))),
        )
    )
    if not bounds:
        return [ALL_ROWS_PREDICATE]
    return [
        f"{col_sql} < {bounds[0]} OR {col_sql} IS NULL",
        *(
            f"{col_sql} >= {low} AND {col_sql} < {high}"
            for low, high in pairwise(bounds)
        ),
        f"{col_sql} >= {bounds[-1]}",
    ]


def literal(value: int | datetime) -> str:
    """Format a value as a portable SQL literal, using JDBC escape syntax for timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ', 'microseconds')}'}}"
    return str(value)


def _target_rows_per_range(bins: list[_HistogramBin], num_ranges: int) -> float:
    """Return the target row count per range after giving each skewed value its own range."""
    remaining_rows = sum(bin_.rows for bin_ in bins)
    for frequency in sorted(
        (bin_.rows for bin_ in bins if bin_.lowest == bin_.highest), reverse=True
    ):
        if frequency > remaining_rows / num_ranges:
            remaining_rows = remaining_rows - frequency
            num_ranges = num_ranges - 1
    return max(remaining_rows / num_ranges, 1)


def _find_oversized_bins(
    bins: list[_HistogramBin], num_ranges: int
) -> list[_HistogramBin]:
    max_rows = _target_rows_per_range(bins, num_ranges) / 2
    return [
        bin_ for bin_ in bins if bin_.rows > max_rows and bin_.lowest < bin_.highest
    ]


def _split_bins(
    database: Database, subquery: str, bins: list[_HistogramBin]
) -> list[_HistogramBin]:
    # Power-of-two widths keep each new bin within its parent bin.
    span_bits = max(bin_.highest - bin_.lowest for bin_ in bins).bit_length()
    width = 2 ** max(0, span_bits - _BITS_PER_QUERY)
    predicate = " OR ".join(
        f"num BETWEEN {bin_.lowest} AND {bin_.highest}" for bin_ in bins
    )
    binned_sql = f"(SELECT val, num, num - MOD(num, {width}) AS cell FROM {subquery} WHERE {predicate})"
    return _query_bins(database, f"{binned_sql} parts GROUP BY cell")


def _iter_range_boundaries(
    bins: list[_HistogramBin], num_ranges: int
) -> Iterator[int | datetime]:
    """Yield the lower bound of each range after the first, dividing the remaining rows evenly."""
    target_rows = _target_rows_per_range(bins, num_ranges)
    weights = [min(bin_.rows, target_rows) for bin_ in bins]
    remaining, range_weight = sum(weights), 0.0
    for index, (bin_, weight) in enumerate(zip(bins, weights)):
        is_full = (
            range_weight + weight / 2 > remaining / num_ranges
            or len(bins) - index < num_ranges
        )
        if range_weight and num_ranges > 1 and is_full:
            yield bin_.start
            remaining = remaining - range_weight
            range_weight = 0.0
            num_ranges = num_ranges - 1
        range_weight += weight


def _query_bins(database: Database, from_sql: str) -> list[_HistogramBin]:
    aggregates = (
        "MIN(num) AS lowest, MAX(num) AS highest, COUNT(num) AS n, MIN(val) AS earliest"
    )
    rows = database.query(f"SELECT {aggregates} FROM {from_sql}").collect()
    return [_HistogramBin(*map(int, row[:3]), row[3]) for row in rows if row[2]]
