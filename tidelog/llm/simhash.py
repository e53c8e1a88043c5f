"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment
that differs in at most one bit. Each distinct segment is indexed by all of its single-bit wildcard
variants, and an equi-join on the variants finds segments at distance 1. Fingerprints whose segments
are identical or at distance 1 form a candidate bucket, in which exact distances are verified.

No step is quadratic in the number of duplicates: fingerprints are deduplicated first, a variant
matches at most two segments, oversized buckets are split, and a bucket emits fewer edges than it
has members.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lower,
    lpad,
    struct,
)

from tidelog.folders import Folder, materialize, workspace
from tidelog.llm.batches import make_text_udf
from tidelog.llm.rows import hash_metadata, document_key
from tidelog.operators.components import connected_components
from tidelog.operators.ranking import max_row_per_group
from tidelog.operators.skew import salted_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the strict bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are weighted by
    frequency. A text shorter than a shingle forms a single shingle; one without words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_simhash(text.lower().split(), shingle_words) for text in encoded
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return make_text_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint` and `component_id`, the connected component's lowest ID.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Null,
    empty and blank texts share one group. Each input row yields one output row, including
    duplicates, and `component_id` is null only if every `doc_id` in the group is null.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    representatives = _find_representatives(fingerprints, col("doc_id"), max_distance)
    return salted_join(
        fingerprints, representatives, ["fingerprint"], ["doc_id"]
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the lowest `doc_id`, nulls last.

    Ties, such as between duplicate rows, are broken by row content. Texts are shuffled only once.
    """
    fingerprints = documents.select(
        "doc_id",
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    rank = struct(isnull("doc_id").alias("nameless"), "doc_id", "key")
    representatives = _find_representatives(
        materialize(fingerprints, "fingerprints"), rank, max_distance
    )
    retained_keys = representatives.where("first = leader").select("leader.key")

    keyed = documents.select(
        struct("*").alias("row"),
        document_key().alias("key"),
        hash_metadata(documents).alias("tie"),
    )
    return (
        max_row_per_group(keyed, ["key"], ["tie"])
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    work_dir: Folder,
    max_distance: int = 3,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return fingerprint edges (`a`, `b`) with the same connectivity as the full similarity graph.

    A task compares at most `bucket_rows` fingerprints pairwise; this limit does not reduce recall.
    """
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the logarithm of bucket_rows"
        )
    members = _buckets(fingerprints, max_distance // 2 + 1, work_dir)
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = None
    while True:
        members = materialize(members, "buckets", within=work_dir)
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        oversized = bucket_stats.where(
            (col("size") > bucket_rows) & (col("varying") != 0)
        )
        oversized = materialize(oversized, "crowded", within=work_dir)
        converged = oversized.isEmpty()
        small_buckets = (
            members if converged else members.join(oversized, "bucket", "left_anti")
        )
        grouped = small_buckets.groupBy("bucket").agg(
            collect_set("fingerprint").alias("members")
        )
        candidates = grouped.where("size(members) > 1").select("members")
        new_edges = candidates.mapInArrow(find_edges, "a long, b long")
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        if converged:
            return edges
        members = _split_oversized_buckets(members, oversized, max_distance + 1)


def _find_representatives(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint's minimum rank (`first`) and its component's (`leader`)."""
    with workspace(fingerprints.sparkSession, "simhash") as work_dir:
        distinct = fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("first"))
        distinct = materialize(distinct, "distinct", within=work_dir)
        components = connected_components(
            link_fingerprints(distinct, work_dir, max_distance), work_dir
        )
        labelled = distinct.join(
            components, col("fingerprint") == col("node"), "left"
        ).select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
        labelled = materialize(labelled, "labelled", within=work_dir)
        min_ranks = labelled.groupBy("component").agg(F.min("first").alias("leader"))
        min_ranks = materialize(min_ranks, "lowest", within=work_dir)
        representatives = salted_join(
            labelled, min_ranks, ["component"], ["fingerprint"]
        )
        return materialize(representatives.drop("component"), "leaders")


def _buckets(fingerprints: DataFrame, n_segments: int, work_dir: Folder) -> DataFrame:
    """Return (`bucket`, `fingerprint`) rows; pairs with a segment within 1 bit share a bucket."""
    bounds = pairwise(FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1))
    segments_sql = ", ".join(
        f"named_struct('low', {low}, 'width', {high - low}, 'segment',"
        f" shiftrightunsigned(shiftleft(fingerprint, {FINGERPRINT_BITS - high}), {FINGERPRINT_BITS - high + low}))"
        for low, high in bounds
    )
    segments = fingerprints.selectExpr("fingerprint", f"inline(array({segments_sql}))")
    # An explicit partition count stops AQE from coalescing partitions just before the explode.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    segment_counts = segments.groupBy("low", "width", "segment").count()
    segment_counts = materialize(segment_counts, "segments", within=work_dir)
    variants = segment_counts.repartition(n_partitions, "segment").selectExpr(
        "low", "segment", "explode(sequence(0, width - 1)) AS wildcard"
    )

    def select_variants(masked_bit: int) -> DataFrame:
        return variants.where(f"getbit(segment, wildcard) = {masked_bit}").selectExpr(
            f"low * {FINGERPRINT_BITS} + wildcard AS place",
            "segment | shiftleft(1L, wildcard) AS variant",
        )

    matches = select_variants(0).join(
        select_variants(1).hint("merge"), ["variant", "place"]
    )
    neighbour_buckets = matches.selectExpr(
        "xxhash64(variant, place) AS bucket",
        f"int(place div {FINGERPRINT_BITS}) AS low",
        f"explode(array(variant, variant ^ shiftleft(1L, place % {FINGERPRINT_BITS}))) AS segment",
    )
    exact_buckets = segment_counts.where("count > 1").selectExpr(
        "xxhash64(segment, -1 - low) AS bucket", "low", "segment"
    )
    buckets = neighbour_buckets.unionByName(exact_buckets)
    members = salted_join(segments, buckets, ["segment", "low"], ["fingerprint"])
    return members.select("bucket", "fingerprint")


def _split_oversized_buckets(
    members: DataFrame, oversized: DataFrame, n_parts: int
) -> DataFrame:
    """Reassign the members of oversized buckets to smaller buckets.

    A bucket's varying bits are divided into `n_parts` masks, one more than the maximum distance, so
    any near-duplicate pair matches exactly under at least one. Each split reduces the varying bits.
    """
    masks_sql = f"""transform(sequence(0, {n_parts - 1}), part -> aggregate(
        filter(filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1),
               (bit, place) -> place % {n_parts} = part),
        0L, (mask, bit) -> mask | shiftleft(1L, bit)))"""
    with_masks = members.join(
        oversized.selectExpr("bucket", f"{masks_sql} AS masks"), "bucket"
    )
    return with_masks.withColumn("mask", explode("masks")).selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Run a breadth-first search per bucket and link each root to every node reachable from it."""
    for batch in batches:
        edges = []
        for members in batch["members"]:
            unvisited = np.sort(members.values.to_numpy()).view(np.uint64)
            while len(unvisited) > 1:
                component, unvisited = [unvisited[0]], unvisited[1:]
                for member in component:
                    is_neighbour = np.bitwise_count(unvisited ^ member) <= max_distance
                    component.extend(unvisited[is_neighbour])
                    unvisited = unvisited[~is_neighbour]
                edges.extend((component[0], member) for member in component[1:])
        unique_edges = np.unique(
            np.array(edges, np.uint64).reshape(-1, 2), axis=0
        ).view(np.int64)
        yield pa.record_batch({"a": unique_edges[:, 0], "b": unique_edges[:, 1]})


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, np.uint64, min(_SHINGLE_BATCH_SIZE, n_shingles - start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
