"""Predefined pipelines that run the corpus operators on a directory with `documents` and `labels`.

Each plan is a function `(spark, data_dir) -> DataFrame` over the full tables. Where some of a
plan's columns can be expressed in SQL, a DuckDB reference query follows it; tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    xxhash64,
)

from tidelog.folders import create_scratch_folder
from tidelog.llm import (
    cotraining,
    decision_list,
    mixing,
    personal_data,
    simhash,
    word_pieces,
)
from tidelog.llm.encoding import Encoder, resolve_tokenizer_path
from tidelog.llm.mentions import BASE_KINDS
from tidelog.llm.packing import SEQUENCE_LENGTH, assemble_sequences, pack_sequences
from tidelog.llm.token_shards import TokenShards
from tidelog.sources.dataset import discover_table

BYTE_PAIR_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, using two co-trained views."""
    views = cotraining.build_feature_views(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    return cotraining.co_train(views).score(views)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text counts and classify documents by fixed thresholds and label-trained rules."""
    documents = read_documents(spark, data_dir)
    rules = decision_list.learn_rules(documents, read_labels(spark, data_dir))
    return decision_list.apply_rules(documents, rules)


TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER along AS second, lead(word, 2) OVER along AS third
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeats, range(3) steps(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's lowest ID (Hamming distance <= 3)."""
    return simhash.find_near_duplicate_groups(read_documents(spark, data_dir))


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back and checksum each document's token IDs."""
    shards = TokenShards.write(
        read_documents(spark, data_dir),
        create_scratch_folder(spark, "tokens"),
        Encoder(resolve_tokenizer_path(BYTE_PAIR_FILE)),
        END_ID,
    )
    return shards.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to the same expected size and shuffle, weighting each source by sqrt(size)."""
    documents = read_documents(spark, data_dir)
    return mixing.mix(documents, mixing.compute_sampling_rates(documents))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those in built-in formats."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    documents = read_documents(spark, data_dir)
    annotated = personal_data.extract_pii(documents).annotate(documents)
    return annotated.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy longest-match word pieces."""
    vocabulary = word_pieces.read_vocabulary(resolve_tokenizer_path(WORD_PIECE_FILE))
    automaton = word_pieces.LongestMatchAutomaton(vocabulary)
    return word_pieces.count_tokens(read_documents(spark, data_dir), automaton)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in 2,048-token sequences."""
    return pack_documents(read_documents(spark, data_dir))


def pack_documents(documents: DataFrame, **limits: int | None) -> DataFrame:
    """Run `pack_sequences` on the lengths stored in token shards, clustering identical texts."""
    length = Encoder(resolve_tokenizer_path(BYTE_PAIR_FILE)).length("text")
    items = documents.select(
        "doc_id", "source", _duplicate_cluster_id(), (length + 1).alias("n_tokens")
    )
    return pack_sequences(items, **limits)


def fill_sequences(
    documents: DataFrame, placed: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble sequences from saved `pack_documents` output. Duplicate rows are tokenized once."""
    pieces = Encoder(resolve_tokenizer_path(BYTE_PAIR_FILE)).pieces(
        "text", END_ID, capacity
    )
    texts = documents.select("doc_id", _duplicate_cluster_id(), "text").dropDuplicates(
        ["doc_id", "cluster"]
    )
    piece_tokens = texts.select(
        "doc_id", "cluster", posexplode(pieces).alias("number", "ids")
    )
    return assemble_sequences(
        placed, piece_tokens.withColumn("start", col("number").cast("long") * capacity)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return discover_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return discover_table(spark, data_dir, "labels")


def _duplicate_cluster_id() -> Column:
    return xxhash64(coalesce("text", lit(""))).alias("cluster")
