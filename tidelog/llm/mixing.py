"""Mix sources to target weights by Poisson resampling.

A source's sampling *rate* is its target size in the mix divided by its current size. Each of its
documents appears a Poisson-distributed number of times with that mean, which both downsamples
large sources and upsamples small ones. The count is the inverse CDF evaluated at a hash of the
document, so it is deterministic across runs, partitionings and retries.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    isnull,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidelog.folders import materialize
from tidelog.functions.rows import quoted
from tidelog.llm.rows import hash_metadata, replicate_rows, deterministic_uniform
from tidelog.operators.skew import salted_join
from tidelog.session import create_local_dataframe


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    size: Column | None = None,
    total: float | None = None,
) -> DataFrame:
    """Return a materialized table of each `source` with its `size`, target `share` and `rate`.

    Args:
        documents: DataFrame with a `source` column. Null is treated as its own source.
        weights: Target weight per source, on any scale. Unlisted sources get zero weight, and the
            weight of a missing or zero-size source is redistributed proportionally.
        temperature: Without `weights`, a source's weight is `size ** (1 / temperature)`.
            1 preserves the input proportions, and higher values make the mix more uniform.
        size: Each row's contribution to its source's size, such as its token count. Defaults to 1.
            Null and negative sizes count as 0.
        total: Expected size of the mix. Defaults to the input size.
    """
    if temperature <= 0 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "the temperature must be positive, and weights finite and not negative"
        )
    row_size = greatest(lit(1) if size is None else size, lit(0)).cast("double")
    sizes = (
        documents.select("source", row_size.alias("size")).groupBy("source").sum("size")
    )
    sizes = sizes.toDF("source", "size")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_local_dataframe(
            documents.sparkSession, weight_rows, "name string, weight double"
        )
        weighted = sizes.join(
            weights_df, expr("source <=> name AND size > 0"), "left"
        ).drop("name")
    weighted = materialize(weighted.fillna({"weight": 0.0}), "sources")

    input_size, weight_sum = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (weight_sum or 1.0)
    target_size = share * ((input_size or 0.0) if total is None else total)
    rate = coalesce(try_divide(target_size, "size"), lit(0.0))
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix(
    documents: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Resample each row at its source's `rate` and shuffle all copies.

    The output has the input columns. If `numbered`, it also has a zero-based `copy_no` and the
    `shuffle_key` it is sorted by, replacing any input columns with those names. Rows whose source
    has no rate are dropped. A row that occurs n times is sampled once at n times its rate, which is
    equivalent to n independent draws. Values are copied unchanged, including nulls, and empty
    input produces empty output.
    """
    deduplicated, max_repeats = _deduplicate_with_counts(documents, seed)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("source")
    with_rates = salted_join(
        deduplicated.withColumn("source", struct("row.source")),
        rates.select(join_key, "rate"),
        ["source"],
        ["identity"],
        measured_on=documents.select(join_key),
    )
    mean = col("rate") * col("repeats")
    copies = arrow_udf(poisson_quantiles, "long")(
        deterministic_uniform("identity"), mean
    )
    max_mean = (rates.agg(F.max("rate")).first()[0] or 0.0) * max_repeats
    with_counts = with_rates.select("row", "identity", copies.alias("copies"))
    replicated = replicate_rows(with_counts, _copy_count_range(max_mean)[-1])
    keyed_df = replicated.withColumn("shuffle_key", xxhash64("identity", "copy_no"))
    added_columns = ("copy_no", "shuffle_key") if numbered else ()
    input_columns = [
        f"row.{quoted(name)}"
        for name in documents.columns
        if name.lower() not in added_columns
    ]
    return _sort_by_hash(keyed_df, "shuffle_key").select(*input_columns, *added_columns)


def poisson_quantiles(draws: pa.Array, rates: pa.Array) -> pa.Array:
    """For each uniform draw in [0, 1), return the smallest count whose Poisson CDF exceeds it."""
    draws, rates = draws.to_numpy(), rates.to_numpy()
    quantiles = np.zeros(len(draws), np.int64)
    for rate in np.unique(rates[rates > 0]):
        counts = np.array(_copy_count_range(rate))
        # Work in log space, since exp(-rate) underflows for high rates.
        log_weights = np.cumsum(np.log(rate) - np.log(np.maximum(counts, 1)))
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        mask = rates == rate
        quantiles[mask] = counts[
            np.searchsorted(cumulative / cumulative[-1], draws[mask], "right")
        ]
    return pa.array(quantiles)


def _deduplicate_with_counts(documents: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return each distinct `row` with its `identity` and `repeats`, and an upper bound on `repeats`.

    The identity is a hash of the id and text, plus the other columns only if the id is null.
    Deduplication is skipped when all ids are unique, which avoids comparing the texts.
    """
    metadata_hash = hash_metadata(documents)
    identity = xxhash64(
        lit(seed), "doc_id", "text", when(isnull("doc_id"), metadata_hash)
    )
    hashed_df = documents.select(
        struct("*").alias("row"),
        identity.alias("identity"),
        metadata_hash.alias("details"),
    )
    max_repeats = (
        documents.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    )
    if max_repeats == 1:
        return hashed_df.select("row", "identity", lit(1).alias("repeats")), max_repeats
    grouped = hashed_df.groupBy("identity", "details")
    deduplicated = grouped.agg(first("row").alias("row"), count("*").alias("repeats"))
    return deduplicated.drop("details"), max_repeats


def _sort_by_hash(df: DataFrame, key: str) -> DataFrame:
    """Sort by a uniform hash. Equal-width ranges are balanced, so no sampling pass is needed."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = shiftright(
        (shiftright(key, 32) + 2**31) * num_partitions, 32
    ).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(key)


def _copy_count_range(rate: float) -> range:
    """Return the count range outside which probabilities are below a 53-bit draw's resolution."""
    half_width = 9 * math.sqrt(rate) + 15
    return range(
        max(0, math.floor(rate - half_width)), math.ceil(rate + half_width) + 1
    )
