"""Deterministic row keys, sampling and replication that are safe under task retries."""

import math
from collections.abc import Mapping
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidelog.functions.rows import quoted
from tidelog.operators.ranking import POSITION, top_per_group

# Maximum number of copies a task generates from a single input row.
COPIES_PER_ROW = 64


def document_key() -> Column:
    """Return a non-null key that is equal for rows with the same `doc_id` and `text`."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def hash_metadata(documents: DataFrame) -> Column:
    """Hash all columns except `text`, regardless of their data types."""
    metadata = struct(
        *(col(quoted(name)) for name in documents.columns if name != "text")
    )
    # JSON distinguishes null from "null", and the cast preserves the microseconds that JSON drops.
    return xxhash64(to_json(metadata), metadata.cast("string"))


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed columns."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def sample_per_group(
    df: DataFrame, group: Column, quotas: Mapping[int, int], sample_key: Column
) -> DataFrame:
    """Sample each group's distinct rows with the lowest uniform `sample_key`, up to its quota.

    Groups are counted first so that the scan can pre-filter to slightly more rows than the quota.
    """
    keyed = df.select(
        struct("*").alias("row"), group.alias("group"), sample_key.alias("draw")
    )
    sizes = dict(
        keyed.where(col("group").isin(*quotas)).groupBy("group").count().collect()
    )
    fraction, quota = lit(0.0), lit(0)
    for group_id, size in sizes.items():
        oversample_size = quotas[group_id] + 6 * math.sqrt(quotas[group_id]) + 10
        fraction = when(col("group") == group_id, oversample_size / size).otherwise(
            fraction
        )
        quota = when(col("group") == group_id, quotas[group_id]).otherwise(quota)
    candidates = keyed.where(col("draw") < fraction).distinct()
    ranked = top_per_group(
        candidates, ["group"], [asc("draw"), asc("row")], max(quotas.values())
    )
    return ranked.where(col(POSITION) <= quota).select("row.*")


def sample(df: DataFrame, limit: int, sample_key: Column) -> DataFrame:
    """Sample up to `limit` distinct rows with the lowest uniform `sample_key`, sorted by it."""
    oversample_size = limit + 6 * math.sqrt(limit) + 10
    candidates = df.where(sample_key < oversample_size / max(df.count(), 1)).distinct()
    return candidates.orderBy(sample_key, *df.columns).limit(limit)


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return `good` per `doc_id` by majority vote on binary `quality`, dropping nulls and ties."""
    vote = when(col("quality").cast("int") > 0, 1).when(col("quality").isNotNull(), -1)
    votes = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.sum(vote).alias("votes"))
    )
    return votes.where("votes <> 0").select("doc_id", (col("votes") > 0).alias("good"))


def replicate_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row according to its `copies` column, adding a zero-based `copy_no`.

    `max_copies` is an upper bound on `copies`. To avoid task skew, rows with many copies are
    exploded and repartitioned in stages, each with a fan-out of at most `COPIES_PER_ROW`.
    """

    def explode_copies(subset: DataFrame, stride: int) -> DataFrame:
        last_copy_no = (
            least(col("copy_no") + stride * COPIES_PER_ROW, col("copies")) - 1
        )
        copy_numbers = sequence("copy_no", last_copy_no, lit(stride).cast("long"))
        return subset.withColumn("copy_no", explode(copy_numbers))

    df = df.withColumn("copy_no", lit(0).cast("long"))
    low_fanout = df.where(col("copies").between(1, COPIES_PER_ROW))
    if max_copies > COPIES_PER_ROW:
        high_fanout = df.where(col("copies") > COPIES_PER_ROW)
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        strides = takewhile(
            lambda stride: stride < max_copies, (COPIES_PER_ROW**n for n in count(1))
        )
        for stride in reversed(list(strides)):
            high_fanout = explode_copies(high_fanout, stride).repartition(n_partitions)
        low_fanout = low_fanout.unionByName(high_fanout)
    return explode_copies(low_fanout, 1).drop("copies")
