"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tidelog.llm import plans
from tidelog.llm.mentions import find_base_spans, find_mentions
from tidelog.llm.personal_data import extract_pii
from tidelog.session import create_local_dataframe

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"a@._+- ()\né٣0",
    *(
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "0001",
        "+1 ",
        "555",
        "5500 0000 0000 0004",
        CARD_NUMBER,
    ),
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in PII_PATTERNS
        for match in re.finditer(PII_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def redact_texts(spark, texts: list[str], **options) -> list[str]:
    corpus = documents(spark, texts)
    return [
        row.text
        for row in extract_pii(corpus, **options)
        .redact(corpus)
        .sort("doc_id")
        .collect()
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_scans_match_reference_regexes(text):
    assert list(find_base_spans(text)) == reference_spans(text)
    mentions = list(find_mentions(text))
    base_offsets = {
        offset
        for mention in mentions
        if mention.base
        for offset in range(mention.start, mention.end)
    }
    assert all(
        base_offsets.isdisjoint(range(mention.start, mention.end))
        for mention in mentions
        if not mention.base
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1(", "a1-", "(1) ", "='", ": "]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(find_mentions(unit * 100_000 + "@"))
    assert time.process_time() - start_time < 10


def test_sample_spans_match_reference_regexes(spark, sample_dir):
    texts_by_id = dict(
        plans.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = plans.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        spans = reference_spans(texts_by_id[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]


def test_bootstrapping_learns_patterns_from_discovered_values(spark):
    seed_texts = [f"reach me on +44 20 7946 00{i}" for i in range(10, 40)]
    first_round_texts = [f"reach me on ab{i}-xy" for i in range(10, 22)]
    new_context_texts = [f"pager: ab{i}-xy" for i in range(10, 22)]
    unseen_texts = [
        "pager: 77/Q/1234",
        "elsewhere 77/Q/1234",
        "reach me on 2025-01-31",
        "part 77-1234",
    ]
    texts = seed_texts + first_round_texts + new_context_texts + unseen_texts
    assert redact_texts(spark, texts, rounds=1)[-5:] == [
        "pager: [IDENTIFIER]",
        *unseen_texts,
    ]
    newly_redacted = ["pager: [IDENTIFIER]", "elsewhere [IDENTIFIER]"]
    assert redact_texts(spark, texts)[-4:] == [*newly_redacted, *unseen_texts[2:]]


def test_patterns_are_not_learned_from_duplicates_or_ambiguous_contexts(spark):
    duplicate_texts = ["see +44 20 7946 0000"] * 50 + ["see item-123456"]
    ambiguous_texts = [
        f"by {value}"
        for i in range(10, 20)
        for value in (f"10.0.0.{i}", f"2025-01-{i}")
    ]
    redacted = redact_texts(
        spark, [*ambiguous_texts, "by item-654321", *duplicate_texts]
    )
    assert redacted[20] == "by item-654321" and redacted[-1] == "see item-123456"


def test_custom_seeds_bootstrap_new_pii_type(spark):
    seeds = [(f"P-{i}", "patient") for i in range(1000, 1012)]
    seeds += [("T-0000", "harmless"), (None, "patient")]
    texts = [f"chart {value}" for value, _ in seeds[:-1]] + ["chart zz.9876"]
    redacted = redact_texts(
        spark,
        texts,
        seeds=create_local_dataframe(spark, seeds, "value string, kind string"),
    )
    assert redacted[-3:] == ["chart [IDENTIFIER]", "chart T-0000", "chart [IDENTIFIER]"]


def test_redacts_overlapping_and_adjacent_spans(spark):
    expected_by_text = {
        f"\N{GRINNING FACE} jo@example.org, {CARD_NUMBER}.": "\N{GRINNING FACE} [EMAIL], [CARD].",
        "root@10.0.0.1 ok": "[EMAIL] ok",
        f"10.0.0.12 {CARD_NUMBER}": "[IP] [IDENTIFIER]",
        f"+1 (202) 555-0100 {CARD_NUMBER} {CARD_NUMBER}": "[IDENTIFIER] [IDENTIFIER] [IDENTIFIER]",
        "password=hunter2222 and 999.1.1.1": "password=[IDENTIFIER] and 999.1.1.1",
        prose(1): prose(1),
    }
    assert redact_texts(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_keyword_prefixed_credentials_are_fully_redacted_even_when_rare(spark):
    expected_by_text = {
        'ACCESS_TOKEN = "0A1B2C3D4E5F"': 'ACCESS_TOKEN = "[IDENTIFIER]"',
        '{"password": "horse&battery!"}': '{"password": "[IDENTIFIER]"}',
        f"secret='ab{CARD_NUMBER}cd'": "secret='[IDENTIFIER]'",
        "Authorization: Bearer ab12.cd34.ef56": "Authorization: Bearer [IDENTIFIER]",
        "then send 0A1B2C3D4E5F again": "then send [IDENTIFIER] again",
    }
    clean_texts = [
        "The secret: patience.",
        'title = "Wanderings"',
        "token = next_token",
        'token = ";"',
    ]
    assert redact_texts(spark, [*expected_by_text, *clean_texts]) == [
        *expected_by_text.values(),
        *clean_texts,
    ]


def test_redacts_all_credentials_in_sample(spark, sample_dir):
    corpus = plans.read_documents(spark, sample_dir)
    has_credential = "text RLIKE '[0-9a-fA-F]{32}'"
    assert not corpus.where(has_credential).isEmpty()
    assert extract_pii(corpus).redact(corpus).where(has_credential).isEmpty()


def test_redaction_preserves_edge_case_rows_and_changes_only_pii(spark):
    pii_rows = [(None, "to a@b.cd", None, None, None)] * 2 + [
        (1, "a@b.cd", "en", "a", 6)
    ]
    redacted_rows = [(None, "to [EMAIL]", None, None, 10)] * 2 + [
        (1, "[EMAIL]", "en", "a", 7)
    ]
    corpus = with_conflicting_columns(table(spark, make_edge_case_rows() + pii_rows))
    detected_pii = extract_pii(corpus)
    expected_df = with_conflicting_columns(
        table(spark, make_edge_case_rows() + redacted_rows)
    )
    assert sorted(map(str, detected_pii.redact(corpus).collect())) == sorted(
        map(str, expected_df.collect())
    )
    span_count_histogram = collect_sorted_rows(
        detected_pii.annotate(corpus)
        .selectExpr("size(spans) AS n")
        .groupBy("n")
        .count()
    )
    assert span_count_histogram == [(0, len(make_edge_case_rows())), (1, 3)]


def test_empty_corpus_returns_no_spans(no_documents):
    assert extract_pii(no_documents).annotate(no_documents).count() == 0
