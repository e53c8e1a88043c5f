"""Avoid shuffling a large table when only a few of its keys are needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

BROADCAST_BYTES = 64 * 2**20

# Per-row memory overhead of a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key is in `lookup_df`, which should be materialized.

    If the keys are small enough to broadcast, a semi-join drops unmatched rows during the scan.
    Otherwise `df` is returned unchanged: a shuffle semi-join would send all rows of a skewed key
    to one task, so it is better to aggregate first and join afterwards.
    """
    keys_df = lookup_df.select(*key_cols)
    row_bytes = octet_length(concat_ws("", *key_cols)) + _ROW_OVERHEAD_BYTES
    if (keys_df.agg(F.sum(row_bytes)).first()[0] or 0) > BROADCAST_BYTES:
        return df
    return df.join(broadcast(keys_df), list(key_cols), "left_semi")
