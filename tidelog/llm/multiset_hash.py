"""A homomorphic multiset hash of a text's paragraphs, using only built-in Spark SQL functions.

Each paragraph is hashed to a vector of `LANES` integers, and the fingerprint is the sum of these
vectors modulo 2^32 (based on Bellare and Micciancio, "A new paradigm for collision-free hashing",
1997). The fingerprint is therefore independent of paragraph order and can be updated incrementally:
inserting or deleting a paragraph adds or subtracts its vector without rehashing the rest.

A paragraph vector encodes 512 hash bits as small zero-centred integers. Their sums rarely overflow,
so the cosine similarity of two fingerprints also estimates paragraph overlap. The hash protects
against accidental collisions, not adversarial ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    conv,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

LANES = 64
LANE_BITS = 32
MODULUS = 2**LANE_BITS

_LANES_PER_HASH = 8
_LANE_DIGITS = LANE_BITS // 4


def split_paragraphs(text: Column) -> Column:
    """Split text into trimmed, non-blank lines. Null text yields an empty array."""
    lines = split(coalesce(text, lit("")), "\n")
    return array_remove(
        transform(lines, lambda line: btrim(line, lit(" \t\r\f\v"))), ""
    )


def multiset_hash(text: Column) -> Column:
    """Return the fingerprint as an array of `LANES` longs, all 0 if the text has no paragraphs."""

    def hashes_to_lanes(hashes: Column) -> Column:
        # Each byte b of a paragraph hash maps to the odd integer 2b - 255.
        def compute_lane(shift: Column) -> Column:
            def add_byte(acc: Column, value: Column) -> Column:
                return acc + call_function(
                    "shiftrightunsigned", value, shift
                ).bitwiseAND(255)

            byte_sum = aggregate(hashes, lit(0).cast("long"), add_byte)
            return _wrap_lane(2 * byte_sum - 255 * size(hashes).cast("long"))

        return transform(sequence(lit(0), lit(56), lit(8)), compute_lane)

    def hash_paragraphs(paragraphs: Column) -> Column:
        def hash_with_seed(seed: Column) -> Column:
            return _evaluate_once(
                transform(paragraphs, lambda p: xxhash64(seed, p)), hashes_to_lanes
            )

        return flatten(
            transform(sequence(lit(1), lit(LANES // _LANES_PER_HASH)), hash_with_seed)
        )

    return _evaluate_once(split_paragraphs(text), hash_paragraphs)


def add(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of both inputs."""
    return zip_with(left, right, lambda a, b: _wrap_lane(a + b))


def subtract(left: Column, right: Column) -> Column:
    """Return the fingerprint of `left` with the paragraphs of `right` removed."""
    return zip_with(left, right, lambda a, b: _wrap_lane(a - b))


def updated(fingerprint: Column, inserted: Column, deleted: Column) -> Column:
    """Update a fingerprint incrementally, given the inserted and deleted paragraphs as text."""
    return subtract(add(fingerprint, multiset_hash(inserted)), multiset_hash(deleted))


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two fingerprints' paragraph counts, clamped to [0, 1].

    Equal fingerprints score exactly 1, and an empty text scores 0 against any non-empty text. The
    standard error is 1/8 for unrelated texts and decreases as similarity increases.
    """

    def dot_product(u: Column, v: Column) -> Column:
        terms = zip_with(u, v, lambda a, b: _to_signed(a) * _to_signed(b))
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    cosine = try_divide(
        dot_product(left, right),
        sqrt(dot_product(left, left) * dot_product(right, right)),
    )
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(fingerprint: Column) -> Column:
    hex_lanes = transform(
        fingerprint, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0")
    )
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    def parse_lane(start: Column) -> Column:
        return conv(substring(hex_string, start, _LANE_DIGITS), 16, 10).cast("long")

    return transform(
        sequence(lit(1), lit(LANES * _LANE_DIGITS), lit(_LANE_DIGITS)), parse_lane
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` per row, keeping duplicates. Null text counts as empty."""
    return documents.select("doc_id", multiset_hash(col("text")).alias("fingerprint"))


def aggregate_fingerprints(
    fingerprints: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the combined `fingerprint` of each group, or of the whole table if `by` is empty.

    The result is independent of how paragraphs are split across documents. Partial aggregation
    makes this safe for groups of any size. A global aggregate of no rows is the empty fingerprint.
    """
    lane_exprs = (
        f"bigint(coalesce(sum(CAST(fingerprint[{lane}] AS DECIMAL(20))), 0) % {MODULUS})"
        for lane in range(LANES)
    )
    return fingerprints.groupBy(*by).agg(
        expr(f"array({', '.join(lane_exprs)})").alias("fingerprint")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def _wrap_lane(lane: Column) -> Column:
    return lane.bitwiseAND(MODULUS - 1)


def _to_signed(lane: Column) -> Column:
    return shiftright(shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS).cast("double")
