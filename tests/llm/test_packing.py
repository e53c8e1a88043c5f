import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows
from tidelog.llm import plans
from tidelog.llm.packing import pack_best_fit, pack_sequences
from tidelog.session import create_local_dataframe

ITEMS_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
BITMASKS = st.sampled_from([0, 1, 2, 4, 8])


def brute_force_best_fit(chunks, capacity, max_per_source):
    bins = []
    for size, source_mask, cluster_mask in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if sum(chunk[0] for chunk in bin_chunks) + size <= capacity
            and not any(chunk[2] & cluster_mask for chunk in bin_chunks)
            and sum(chunk[1] & source_mask > 0 for chunk in bin_chunks)
            != max_per_source
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source_mask, cluster_mask))
        yield bin_id, -negated_offset


def collect_and_validate_bins(
    packed_df, capacity: int, max_per_source: int = 1
) -> list[list]:
    bins = defaultdict(list)
    for chunk in packed_df.sort("bin_offset", "n_tokens").collect():
        assert chunk.bin_offset == sum(
            previous.n_tokens for previous in bins[chunk.bin_id]
        )
        assert chunk.bin_offset + chunk.n_tokens <= capacity
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        for column, limit in (("cluster", 1), ("source", max_per_source)):
            counts = Counter(
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return list(bins.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 10), BITMASKS, BITMASKS)),
    st.sampled_from([1, 2, None]),
)
def test_best_fit_matches_brute_force(chunks, max_per_source):
    expected = list(brute_force_best_fit(chunks, 10, max_per_source))
    assert list(pack_best_fit(chunks, 10, max_per_source)) == expected


def test_conflicting_chunk_falls_back_to_next_best_bin(spark):
    items = [(1, "a", 1, 9), (2, "b", 2, 8), (3, "c", 3, 7), (4, "a", 2, 1)]
    packed_df = pack_sequences(
        create_local_dataframe(spark, items, ITEMS_SCHEMA), 10
    ).select("doc_id", "bin_id", "bin_offset")
    assert collect_sorted_rows(packed_df) == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 2, 0),
        (4, 2, 7),
    ]


def test_skewed_source_and_cluster_pack_efficiently_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            f"s{doc_id % 20 if doc_id % 3 else 0}",
            doc_id if doc_id % 5 else -1,
            rng.randint(1, 250),
        )
        for doc_id in range(4000)
    ]
    items_df = create_local_dataframe(spark, rows, ITEMS_SCHEMA)
    packed_df = pack_sequences(items_df, 100, lot_pieces=1000)
    assert (
        sum(row[3] for row in rows) / len(collect_and_validate_bins(packed_df, 100))
        >= 97
    )
    expected_chunks = [
        (doc_id, start, min(100, n - start))
        for doc_id, _, _, n in rows
        for start in range(0, n, 100)
    ]
    assert (
        collect_sorted_rows(packed_df.select("doc_id", "start", "n_tokens"))
        == expected_chunks
    )
    assert collect_sorted_rows(
        pack_sequences(items_df.repartition(7), 100, lot_pieces=1000)
    ) == collect_sorted_rows(packed_df)


def test_nulls_never_conflict_and_duplicates_use_separate_bins(spark):
    null_rows = [(None, None, None, size) for size in (None, -1, 0, 4, 4)]
    assert list(
        map(
            len,
            collect_and_validate_bins(
                pack_sequences(
                    create_local_dataframe(spark, null_rows, ITEMS_SCHEMA), 10
                ),
                10,
            ),
        )
    ) == [5]
    packed_df = pack_sequences(
        create_local_dataframe(spark, [(1, "a", 7, 1)] * 200, ITEMS_SCHEMA),
        10,
        max_per_source=None,
    )
    assert (
        len(collect_and_validate_bins(packed_df, 10))
        == packed_df.select("copy_no").distinct().count()
        == 200
    )


def test_packing_handles_edge_case_and_empty_corpora(awkward, no_documents):
    packed_df = plans.pack_documents(awkward)
    collect_and_validate_bins(packed_df, 2048)
    assert packed_df.where("start = 0").count() == len(make_edge_case_rows())
    assert plans.pack_documents(no_documents).count() == 0
    with pytest.raises(ValueError):
        pack_sequences(packed_df, max_per_source=0)


def test_packed_sample_token_counts_match_shards(spark, sample_dir):
    packed_df = plans.packed_sequences(spark, sample_dir)
    token_counts = collect_sorted_rows(
        plans.token_shard_checksums(spark, sample_dir).select("doc_id", "n_tokens")
    )
    assert (
        collect_sorted_rows(packed_df.groupBy("doc_id").sum("n_tokens")) == token_counts
    )
    assert (
        sum(n for _, n in token_counts)
        / len(collect_and_validate_bins(packed_df, 2048))
        >= 0.98 * 2048
    )
