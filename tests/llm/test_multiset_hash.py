import struct

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, documents
from tests.support import get_physical_plan
from tidelog.llm import multiset_hash as hashing
from tidelog.llm import plans


def reference_hash(text: str | None) -> list[int]:
    lanes = [0] * 64
    for paragraph in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        seeds = (xxhash.xxh64_intdigest(struct.pack("<i", i), 42) for i in range(1, 9))
        digest = b"".join(xxhash.xxh64_digest(paragraph, seed)[::-1] for seed in seeds)
        lanes = [(lane + 2 * byte - 255) % 2**32 for lane, byte in zip(lanes, digest)]
    return lanes


def of(*paragraphs: object):
    return hashing.multiset_hash(lit("\n".join(map(str, paragraphs))))


def values(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_edge_case_hashes_match_python_reference(awkward):
    actual = list(map(tuple, hashing.fingerprint_documents(awkward).collect()))
    assert_rows_equal(
        actual, [(row[0], reference_hash(row[1])) for row in make_edge_case_rows()]
    )


def test_hash_ignores_order_and_surrounding_whitespace_but_not_duplicates(spark):
    reordered_matches = of("a", "b") == of(" b\r", "", "a")
    duplicated_matches = of("a", "b") == of("a", "b", "b")
    assert values(spark, reordered_matches, duplicated_matches) == [True, False]


def test_incremental_update_matches_full_rehash_after_hex_round_trip(spark):
    restored_hash = hashing.from_hex(hashing.to_hex(of("a", "b", "b", "c")))
    updated_hash = hashing.updated(
        restored_hash, inserted=lit("d\ne"), deleted=lit("b\na")
    )
    empty_hash = hashing.subtract(restored_hash, of("c", "b", "a", "b"))
    assert values(spark, updated_hash, empty_hash) == [
        reference_hash("b\nc\nd\ne"),
        [0] * 64,
    ]


def test_cosine_similarity_tracks_paragraph_overlap(spark):
    shifted_hashes = (of(*range(shift, shift + 400)) for shift in (0, 20, 200, 400))
    similarities = values(
        spark,
        *(
            hashing.estimate_cosine_similarity(of(*range(400)), other)
            for other in shifted_hashes
        )
    )
    assert similarities[0] == 1 and similarities == sorted(similarities, reverse=True)
    assert similarities == pytest.approx([1, 0.95, 0.5, 0], abs=0.25)
    assert values(
        spark,
        hashing.estimate_cosine_similarity(of(), of()),
        hashing.estimate_cosine_similarity(of(), of("a")),
    ) == [1, 0]


def test_corpus_hash_is_independent_of_document_boundaries(spark, no_documents):
    def hash_corpus(df) -> list[int]:
        return (
            hashing.aggregate_fingerprints(hashing.fingerprint_documents(df))
            .first()
            .fingerprint
        )

    assert hash_corpus(documents(spark, ["a\nb", None, "c\na"])) == reference_hash(
        "a\na\nb\nc"
    )
    assert hash_corpus(no_documents) == [0] * 64


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        hashing.fingerprint_documents(plans.read_documents(spark, sample_dir))
    )
    assert "Python" not in plan and "Exchange" not in plan
