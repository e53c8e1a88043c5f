"""Hot key detection and salted joins for skewed data.

Rows are first counted per hash bucket, which needs bounded memory and very little shuffling.
A value can only be frequent if its bucket is.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from tidelog.functions.rows import quoted

NUM_BUCKETS = 4096

# A key is hot if it has more rows than this, regardless of table size.
CROWDED_ROWS = 20_000

# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution.
MAX_SALTED_KEYS = 1000


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a predicate matching all keys too large for one task, or None if there are none.

    It also matches other keys in the same hash buckets, so use it only to choose between code
    paths that produce the same result.
    """
    bucket_sql = _hash_bucket_sql(*map(quoted, key))
    counts_df = _count_hot_keys(rows, key)
    hot_buckets = (
        []
        if counts_df is None
        else counts_df.select(expr(bucket_sql)).distinct().collect()
    )
    return (
        _is_in(bucket_sql, [bucket_id for (bucket_id,) in hot_buckets])
        if hot_buckets
        else None
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join to a table with few rows per key, salting hot keys to distribute them across tasks.

    Args:
        rows: The left side, which is scanned again to detect hot keys.
        lookup_df: The right side. Its rows for the top `MAX_SALTED_KEYS` hot keys are replicated.
        key: The join key columns, which must have the same types on both sides.
        salt_cols: The columns hashed to compute the salt. They should vary within a key.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        measured_on: A table to detect hot keys on instead of `rows`. It should be cheaper to scan
            and have the same hot keys.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quoted, key))})"
    counts_df = _count_hot_keys(rows if measured_on is None else measured_on, key)
    hot_keys = []
    if counts_df is not None:
        hot_keys = (
            counts_df.selectExpr(key_hash_sql, "count")
            .orderBy(desc("count"))
            .take(MAX_SALTED_KEYS)
        )
    if not hot_keys:
        return rows.join(lookup_df, list(key), how)

    hashes, sizes = zip(*hot_keys)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_salts = min(num_partitions, ceil(sizes[0] / CROWDED_ROWS))
    num_salts = when(_is_in(key_hash_sql, hashes), max_salts).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find each column's values, including null, that occur in at least `min_fraction` of rows.

    Returns `column_name`, `value` as a string and `rows`. Only values in frequent buckets are
    counted individually, and a column has at most 1 / `min_fraction` such buckets.
    """
    string_values = array(*(col(name).cast("string") for name in columns))
    values_df = rows.select(posexplode(string_values).alias("column_no", "value"))
    bucket = expr(f"column_no * {NUM_BUCKETS} + {_hash_bucket_sql('value')}")
    is_frequent = col("count") >= min_fraction * rows.count() * (1 - 1e-12)
    frequent_buckets = [
        bucket_id
        for bucket_id, _ in values_df.groupBy(bucket)
        .count()
        .where(is_frequent)
        .collect()
    ]
    counts_df = (
        values_df.where(bucket.isin(frequent_buckets))
        .groupBy("column_no", "value")
        .count()
    )
    return counts_df.where(is_frequent).select(
        lit(list(columns))[col("column_no")].alias("column_name"),
        "value",
        col("count").alias("rows"),
    )


def _count_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their `count`, or None if the bucket counts rule out hot keys."""
    bucket_sql = _hash_bucket_sql(*map(quoted, key))
    sizes = dict(rows.groupBy(expr(bucket_sql)).count().collect())
    min_size = min(sizes.get(bucket_id, 0) for bucket_id in range(NUM_BUCKETS))
    candidate_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size - min_size > CROWDED_ROWS
    ]
    if not candidate_buckets:
        return None
    # In a very large table, bucket sizes can vary this much by chance, so confirm with key counts.
    counts_df = rows.where(_is_in(bucket_sql, candidate_buckets)).groupBy(*key).count()
    return counts_df.where(col("count") > CROWDED_ROWS)


def _is_in(expression: str, values: Sequence[int]) -> Column:
    return expr(f"{expression} IN ({', '.join(map(str, values))})")


def _hash_bucket_sql(*expressions: str) -> str:
    return f"pmod(xxhash64({', '.join(expressions)}), {NUM_BUCKETS})"
