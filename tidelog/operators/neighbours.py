"""Skew-tolerant lag and lead: add the previous and next row within each key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
    struct,
)

from tidelog.folders import materialize
from tidelog.operators.ranking import POSITION, add_global_row_number
from tidelog.operators.skew import build_hot_key_predicate

SLICE_ROWS = 1000


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    numbered: bool = False,
) -> DataFrame:
    """Add `previous` (lag) and `next` (lead) struct columns over each key's ordered rows.

    Regular keys need a single shuffle. Hot keys are split into slices instead, so that no task
    processes all rows of a hot key.

    Args:
        df: The input rows for all keys.
        key: The columns to partition by. Must not be null.
        order: The columns to sort by within a key. Must not produce ties.
        carry: The columns to include in the structs. The struct itself is null when there is no
            previous or next row.
        deduplicate: Removes duplicates by grouping on the key and additional columns. It is
            applied here so that it can reuse the shuffle.
        numbered: Whether to add `sequence_no`, the 1-based row number within each key.
    """
    is_hot_key = build_hot_key_predicate(df, key)
    regular_df = df if is_hot_key is None else df.where(~is_hot_key)
    result_df = _add_lag_lead(
        deduplicate(regular_df.repartition(*key)), key, order, carry
    )
    if is_hot_key is not None:
        sorted_df = add_global_row_number(
            deduplicate(df.where(is_hot_key)), list(map(asc, [*key, *order]))
        )
        sliced_df = _add_lag_lead_sliced(sorted_df, key, carry)
        if numbered:
            offsets_df = materialize(
                sorted_df.groupBy(*key).agg(F.min(POSITION).alias("_start")), "keys"
            )
            sequence_no = col(POSITION) - col("_start") + 1
            sliced_df = sliced_df.join(offsets_df, list(key)).withColumn(
                "sequence_no", sequence_no
            )
        result_df = result_df.unionByName(sliced_df.select(*result_df.columns))
    return result_df if numbered else result_df.drop("sequence_no")


def _add_lag_lead(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumns(
        {
            "previous": lag(struct(*carry)).over(window),
            "next": lead(struct(*carry)).over(window),
            "sequence_no": row_number().over(window).cast("long"),
        }
    )


def _add_lag_lead_sliced(
    sorted_df: DataFrame, key: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Compute lag and lead per slice, replicating boundary rows into the adjacent slice."""
    prev_slice, own_slice, next_slice = (
        expr(f"({POSITION} + {offset}) div {SLICE_ROWS}") for offset in (-1, 0, 1)
    )
    exploded_df = sorted_df.withColumn(
        "_slice", explode(sequence(prev_slice, next_slice))
    )
    # An explicit partition count prevents adaptive query execution from coalescing the slices.
    num_partitions = int(
        sorted_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    result_df = _add_lag_lead(
        exploded_df.repartition(num_partitions, "_slice"),
        ["_slice", *key],
        [POSITION],
        carry,
    )
    return result_df.where(col("_slice") == own_slice)
