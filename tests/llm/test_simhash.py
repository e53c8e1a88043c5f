import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, documents, prose
from tests.support import column
from tidelog.llm import plans
from tidelog.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tidelog.session import create_local_dataframe


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    encoded_shingles = (" ".join(shingle).encode() for shingle in shingles)
    hashes = np.array(
        [xxhash.xxh64(shingle, 42).intdigest() for shingle in encoded_shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def brute_force_components(fingerprints, max_distance: int = 3) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_components(fingerprints, edges)


def expected_rows(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    min_doc_ids = {}
    for component in brute_force_components([fp for _, fp in doc_fingerprints]):
        doc_ids = (
            doc_id
            for doc_id, fp in doc_fingerprints
            if fp in component and doc_id is not None
        )
        min_doc_ids.update(dict.fromkeys(component, min(doc_ids, default=None)))
    return [(doc_id, f"{fp:016x}", min_doc_ids[fp]) for doc_id, fp in doc_fingerprints]


def test_groups_match_brute_force_on_sample(spark, sample_dir):
    expected = expected_rows(plans.read_documents(spark, sample_dir).collect())
    assert_rows_equal(
        collect_sorted_rows(plans.near_duplicate_groups(spark, sample_dir)), expected
    )


def test_groups_match_brute_force_on_edge_cases(awkward):
    assert_rows_equal(
        collect_sorted_rows(find_near_duplicate_groups(awkward)),
        expected_rows(make_edge_case_rows()),
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(3, 2048), (3, 16), (1, 16), (4, 64), (0, 8)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, work, distance, bucket_rows
):
    rng, fingerprints = random.Random(distance), set()
    for centre, num_bits, cluster_size in [(0, 64, 200), (2**64 - 1, 32, 300)] + [
        (rng.getrandbits(64), 64, 4) for _ in range(150)
    ]:
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(num_bits), rng.randint(0, 5))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_local_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, work, distance, bucket_rows).collect()
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def test_deduplication_keeps_one_document_per_group(spark):
    original = prose(5, 4000)
    near_duplicates = [
        original.upper(),
        original.replace(" ", "\n "),
        f"{original} and more",
    ]
    corpus_df = documents(spark, [prose(1), *near_duplicates * 40, original, prose(2)])
    assert column(drop_near_duplicates(corpus_df), "doc_id") == [0, 1, 122]


def test_deduplicates_identical_rows_and_blank_texts(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    doc_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ]
    assert doc_ids == [None, 1, 1, 10, *range(13, 21)]


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).count() == 0
