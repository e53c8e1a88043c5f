"""Pack documents into training sequences using best-fit-decreasing bin packing with conflicts.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve
language modeling", 2024). The pieces are hash-partitioned into lots of bounded size, which spreads
a skewed source or cluster evenly. Within a lot, pieces are sorted by descending length, then by
descending conflict count, and each is assigned to the feasible bin with the least free capacity.
Open bins are sorted by free capacity and track their sources and duplicate clusters in bitmasks;
the search starts at the first bin with enough capacity and skips conflicting bins.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tidelog.folders import materialize
from tidelog.llm.rows import replicate_rows
from tidelog.operators.skew import salted_join

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id long, copy_no long, source string, cluster long, start long, n_tokens long"
)
_PLACEMENT_SCHEMA = f"{_PIECE_SCHEMA}, bin_id long, bin_offset long"
_BIN_BITS = 24


@dataclass(slots=True)
class _Bin:
    number: int
    clusters: int = 0
    full_sources: int = 0
    sources: list[int] = field(default_factory=list)


def pack_sequences(
    items: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    max_per_source: int | None = 1,
    lot_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of every item to exactly one bin.

    Returns one row per piece: `doc_id`, `copy_no` (distinguishes duplicate rows), `source`,
    `cluster`, `start` (token offset in the document), `n_tokens`, `bin_id` and `bin_offset`. Bin
    IDs are unique but not consecutive. The result is independent of input row order.

    Args:
        items: Rows with `doc_id`, `source`, `cluster` (a long) and `n_tokens`. Pieces of the same
            cluster never share a bin. A null source or cluster never conflicts. A null, zero or
            negative length produces one empty piece.
        capacity: Maximum number of tokens per bin.
        max_per_source: Maximum number of pieces from the same source per bin; None for no limit.
        lot_pieces: Approximate number of pieces a task packs together. Larger values improve
            packing density but take longer.
    """
    if any(
        size is not None and size < 1 for size in (capacity, max_per_source, lot_pieces)
    ):
        raise ValueError("capacity, max_per_source and lot_pieces must be positive")
    normalized = items.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("cluster").cast("long"),
        greatest(col("n_tokens").cast("long"), lit(0)).alias("length"),
    )
    item_counts = materialize(
        normalized.groupBy(*normalized.columns).agg(count("*").alias("copies")), "items"
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    n_pieces, max_copies = item_counts.agg(
        F.sum(F.size(starts) * col("copies")), F.max("copies")
    ).first()
    n_lots = max(1, math.ceil((n_pieces or 0) / lot_pieces))

    pieces = replicate_rows(item_counts, max_copies or 0).withColumn(
        "start", explode(starts)
    )
    key_columns = "doc_id", "copy_no", "source", "cluster", "start"
    bucketed = pieces.select(
        *key_columns,
        least(col("length") - col("start"), lit(capacity)).alias("n_tokens"),
        pmod(xxhash64(*key_columns, "length"), lit(n_lots)).alias("lot"),
    )

    def pack_lot(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by([(name, "ascending") for name in key_columns])
        conflict_counts = _frequencies(lot["source"]) + _frequencies(lot["cluster"])
        lot = lot.take(np.lexsort((-conflict_counts, -lot["n_tokens"].to_numpy())))
        piece_specs = zip(
            lot["n_tokens"].to_pylist(), _bits(lot["source"]), _bits(lot["cluster"])
        )
        bin_numbers, offsets = zip(
            *pack_best_fit(piece_specs, capacity, max_per_source)
        )
        bin_ids = [
            lot["lot"][0].as_py() << _BIN_BITS | number for number in bin_numbers
        ]
        placed = lot.drop_columns("lot").append_column(
            "bin_id", pa.array(bin_ids, pa.int64())
        )
        return placed.append_column("bin_offset", pa.array(offsets, pa.int64()))

    return bucketed.groupBy("lot").applyInArrow(pack_lot, _PLACEMENT_SCHEMA)


def assemble_sequences(placed: DataFrame, piece_tokens: DataFrame) -> DataFrame:
    """Build one sequence per bin: `bin_id`, token `ids`, and each piece's `doc_ids` and `lengths`.

    Training needs the lengths to mask attention across pieces. Sequences are not padded, and empty
    pieces are dropped. The job fails if a piece's token IDs are missing or don't match its packed
    length, since that would shift all subsequent pieces.

    Args:
        placed: The output of `pack_sequences`.
        piece_tokens: One row of token `ids` for each distinct `doc_id`, `cluster` and `start`.
    """
    # A struct join key makes the join null-safe for doc_id and cluster.
    key_columns = "doc_id", "cluster", "start"
    join_key = struct(
        *(col(name).cast("long").alias(name) for name in key_columns)
    ).alias("piece")
    non_empty = placed.where("n_tokens > 0").select(
        join_key, "bin_id", "bin_offset", "n_tokens"
    )
    joined = salted_join(
        non_empty, piece_tokens.select(join_key, "ids"), ["piece"], ["bin_id"], "left"
    )
    mismatch = raise_error(
        format_string("%s has other ids than packed", to_json("piece"))
    )
    ids = when(F.size("ids") == col("n_tokens"), col("ids")).otherwise(mismatch)
    part = struct("bin_offset", "piece.doc_id", ids.alias("ids"))
    bins = joined.groupBy("bin_id").agg(sort_array(collect_list(part)).alias("parts"))
    return bins.select(
        "bin_id",
        flatten("parts.ids").alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        transform("parts.ids", lambda piece_ids: F.size(piece_ids)).alias("lengths"),
    )


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int | None
) -> Iterator[tuple[int, int]]:
    """Yield (bin number, offset) per (size, source bit, cluster bit). Ties go to the oldest bin."""
    open_bins: list[tuple[int, int, _Bin]] = []
    n_bins = 0
    for size, source_bit, cluster_bit in pieces:
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            free_capacity, _, target_bin = open_bins[index]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                del open_bins[index]
                break
        else:
            free_capacity, target_bin = capacity, _Bin(n_bins)
            n_bins += 1
        yield target_bin.number, capacity - free_capacity

        target_bin.clusters |= cluster_bit
        target_bin.sources.append(source_bit)
        if target_bin.sources.count(source_bit) == max_per_source:
            target_bin.full_sources |= source_bit
        insort(open_bins, (free_capacity - size, target_bin.number, target_bin))


def _bits(values: pa.ChunkedArray) -> Iterator[int]:
    """Encode each value as a one-hot bitmask, or 0 for null."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)


def _frequencies(values: pa.ChunkedArray) -> np.ndarray:
    """Return the frequency of each row's value, or 0 for null."""
    codes = (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    return np.bincount(codes)[codes] * (codes > 0)
