"""Top-N selection and row numbering that avoid sending an entire group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tidelog.folders import materialize

POSITION = "position"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    Spark applies a small limit on a row number both before and after the shuffle, so even a very
    large group shuffles at most `limit` rows from each input partition.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(POSITION, position).where(col(POSITION) <= limit)


def max_row_per_group(
    df: DataFrame, group_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `by` values in each group, ranking nulls lowest.

    As in `top_per_group`, most other rows are dropped before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*map(desc, by)))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def max_row_per_group_where(
    df: DataFrame, group_cols: Sequence[str], by: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of `max_row_per_group` that satisfy `condition`.

    Non-matching rows can still rank higher, so they are included, but pruned to the grouping and
    ranking columns. With a selective condition, most of the table is neither read nor shuffled.
    """
    matching_df = df.where(condition).withColumn("_is_wanted", lit(True))
    non_matching_df = df.where(~condition.eqNullSafe(True)).select(*group_cols, *by)
    combined_df = matching_df.unionByName(non_matching_df, allowMissingColumns=True)
    return (
        max_row_per_group(combined_df, group_cols, by)
        .where("_is_wanted")
        .drop("_is_wanted")
    )


def top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows, with their 1-based `position` as the first column."""
    # Each task computes a local top N, and at most `limit` rows end up in the single partition.
    top_df = df.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias(POSITION), "*"
    )


def add_global_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add `position`, a global 1-based row number. `order` must not produce ties.

    Rows are sorted in parallel and numbered within each range partition. Only the partition sizes
    are collected, to offset each partition's row numbers by the number of preceding rows.
    """
    indexed_df = df.orderBy(*order).withColumn("_row_id", monotonically_increasing_id())
    sorted_df = materialize(indexed_df, "sorted")
    partition_id = shiftright("_row_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        POSITION, partition_offset + col("_row_id") % 2**_ROW_BITS
    ).drop("_row_id")
