"""Detect and redact PII using built-in formats and patterns learned from the corpus.

Valid email addresses, IP addresses, card numbers and phone numbers are always detected. They form
the *seeds*, along with values that follow a keyword such as "password" and any supplied by the
caller. Each identifier-like value is linked to the lexical patterns that match it, and this graph
is scored iteratively (based on Agichtein and Gravano, "Snowball", 2000): a pattern is trusted if
its values are mostly known and of one kind. Its label then propagates to its unknown values, which
can make further patterns trusted. Dates, amounts and numbers that fail validation serve as negative
examples to prevent semantic drift.

Values are written to scratch storage only as hashes.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tidelog.folders import Folder, materialize, workspace
from tidelog.llm.batches import make_text_udf
from tidelog.llm.mentions import BASE_KINDS, HARMLESS, find_mentions
from tidelog.llm.rows import document_key
from tidelog.operators.skew import salted_join

LEARNED_KIND = "identifier"
KINDS = (*BASE_KINDS, LEARNED_KIND)

# Weight of an unknown value as evidence against a pattern; a value of another kind has weight 1.
UNKNOWN_WEIGHT = 0.1

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, base: boolean, seed_kind: string, value: bigint,"
    " patterns: array<string>>>"
)
_MENTION_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "base": pa.bool_(),
        "seed_kind": pa.string(),
        "value": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class PiiExtraction:
    """PII spans and patterns extracted from a corpus.

    Attributes:
        spans: The `spans` of each document `key` containing PII, sorted by `KINDS`, then by start.
        patterns: The trusted patterns for review: `pattern`, `kind`, `confidence` and `support`.
    """

    spans: DataFrame
    patterns: DataFrame

    def annotate(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans`, an array of (`kind`, `start`, `end`), for every row.

        The array is empty if the text is null or has no PII. Duplicate rows get the same spans.
        """
        return self._with_spans(documents, col("doc_id"))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`.

        Overlapping spans are merged into one placeholder. `n_chars` is recomputed if present.
        Rows without spans, including those with null text, are returned unchanged.
        """
        annotated = self._with_spans(documents, struct("*").alias("row"))
        redacted_text = _redact_column(col("row.text"), col("spans"))
        redacted_row = col("row").withField("text", redacted_text)
        if "n_chars" in documents.columns:
            n_chars = length(redacted_text).cast(documents.schema["n_chars"].dataType)
            redacted_row = redacted_row.withField("n_chars", n_chars)
        row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
        return annotated.select(inline(array(row)))

    def _with_spans(self, documents: DataFrame, projection: Column) -> DataFrame:
        empty_spans = array().cast(_SPANS_SCHEMA)
        joined = documents.select(projection, document_key().alias("key")).join(
            self.spans, "key", "left"
        )
        return joined.withColumn("spans", coalesce("spans", empty_spans)).drop("key")


def extract_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.8,
    min_support: int = 5,
) -> PiiExtraction:
    """Extract PII by scanning the texts once and bootstrapping patterns from the mentions found.

    Spans that match no built-in format have the kind `identifier`. Once a value is detected, all
    of its occurrences are flagged, even where no trusted pattern matches.

    Args:
        documents: Rows with `doc_id` and `text`.
        seeds: Additional known entities, as `value` and `kind`. The kind `harmless` marks a
            negative example.
        rounds: Maximum number of bootstrapping iterations.
        min_confidence: Minimum fraction of a pattern's evidence that must support a single kind.
        min_support: Minimum number of distinct known values per pattern. Duplicates don't count.
    """
    with workspace(documents.sparkSession, "personal_data") as work_dir:
        mention_array = make_text_udf(_find_mentions_batch, _MENTIONS_SCHEMA)("text")
        mentions = documents.select(document_key().alias("key"), inline(mention_array))
        mentions = materialize(mentions, "mentions", within=work_dir)
        edges = mentions.select(
            explode("patterns").alias("pattern"), "value"
        ).distinct()
        edges = materialize(edges, "edges", within=work_dir)

        known_values = materialize(
            _build_seed_values(mentions, seeds), "seeds", within=work_dir
        )
        known_values, patterns = _bootstrap(
            edges, known_values, work_dir, rounds, min_confidence, min_support
        )
        spans = _group_spans_by_document(
            mentions, known_values.where(col("kind") != HARMLESS)
        )
        return PiiExtraction(
            materialize(spans, "spans"), materialize(patterns, "patterns")
        )


def _group_spans_by_document(mentions: DataFrame, pii_values: DataFrame) -> DataFrame:
    learned = salted_join(
        mentions.where("NOT base"), pii_values, ["value"], ["key"], "left_semi"
    )
    spans = mentions.where("base").unionByName(
        learned.withColumn("seed_kind", lit(LEARNED_KIND))
    )
    rank = array_position(lit(list(KINDS)), col("seed_kind")).alias("rank")
    sorted_spans = array_sort(collect_set(struct(rank, "start", "end", "seed_kind")))
    span_array = transform(
        sorted_spans, lambda span: struct(span.seed_kind, span.start, span.end)
    )
    return spans.groupBy("key").agg(span_array.cast(_SPANS_SCHEMA).alias("spans"))


def _build_seed_values(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Merge detected and user-supplied seeds. Values with conflicting labels are treated as PII."""
    labelled = mentions.select("value", col("seed_kind").alias("kind"))
    if seeds is not None:
        user_seeds = seeds.dropna(subset="value").select(
            xxhash64("value").alias("value"), "kind"
        )
        labelled = labelled.unionByName(user_seeds)
    kind = coalesce(F.min(nullif(col("kind"), lit(HARMLESS))), lit(HARMLESS))
    return (
        labelled.dropna()
        .groupBy("value")
        .agg(kind.alias("kind"), lit(1.0).alias("confidence"))
    )


def _bootstrap(
    edges: DataFrame,
    known_values: DataFrame,
    work_dir: Folder,
    rounds: int,
    min_confidence: float,
    min_support: int,
) -> tuple[DataFrame, DataFrame]:
    """Return known values and trusted patterns. New values take their best pattern's confidence."""
    is_trusted = (col("confidence") >= min_confidence) & (col("support") >= min_support)
    is_trusted &= col("kind") != HARMLESS
    patterns = _score_patterns(edges, known_values).where(is_trusted)
    for _ in range(rounds):
        patterns = materialize(patterns, "patterns", within=work_dir)
        matches_by_value = salted_join(edges, patterns, ["pattern"], ["value"]).groupBy(
            "value"
        )
        best_matches = matches_by_value.agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        new_values = best_matches.select("value", "best.*").join(
            known_values, "value", "left_anti"
        )
        new_values = materialize(new_values, "discovered", within=work_dir)
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
        patterns = _score_patterns(edges, known_values).where(is_trusted)
    return known_values, patterns


def _score_patterns(edges: DataFrame, known_values: DataFrame) -> DataFrame:
    # Sum as exact decimals so that threshold comparisons don't depend on row order.
    confidence_sum = F.sum(col("confidence").cast("decimal(8,7)"))
    by_kind = (
        salted_join(edges, known_values, ["value"], ["pattern"], "left")
        .groupBy("pattern", "kind")
        .agg(confidence_sum.alias("mass"), count("*").alias("support"))
    )
    evidence = coalesce(
        "mass", col("support") * lit(UNKNOWN_WEIGHT).cast("decimal(3,2)")
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max(struct("mass", "kind", "support")).alias("best"),
        F.sum(evidence).alias("evidence"),
    )
    # Smooth with one negative pseudo-count so that low-support patterns aren't overconfident.
    confidence = col("best.mass").cast("double") / (col("evidence").cast("double") + 1)
    return scored.select(
        "pattern", "best.kind", confidence.alias("confidence"), "best.support"
    )


def _find_mentions_batch(texts: pa.Array) -> pa.Array:
    def hash_value(value: str) -> int:
        return int.from_bytes(
            xxhash.xxh64_digest(value.encode(), _SPARK_HASH_SEED), signed=True
        )

    mention_lists = [
        [
            mention._asdict() | {"value": hash_value(mention.value)}
            for mention in find_mentions(text)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(mention_lists, pa.list_(_MENTION_ARROW_TYPE))


def _redact_column(text: Column, spans: Column) -> Column:
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _redact_text(text, spans) for text, spans in pairs], pa.string()
        )

    # Only texts that contain a span are serialized from the JVM to the Python worker.
    return arrow_udf(redact_batch, "string")(when(size(spans) > 0, text), spans)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= offset:
            parts += text[offset : span["start"]], f"[{span['kind'].upper()}]"
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
