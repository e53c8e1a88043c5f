import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows
from tidelog.llm import plans
from tidelog.llm.encoding import resolve_tokenizer_path
from tidelog.llm.word_pieces import (
    UNKNOWN_TOKEN_ID,
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
).map("".join)


def reference_piece_count(word: str, vocabulary: set[str]) -> int:
    start, piece_count = 0, 0
    while start < len(word):
        prefix, candidate_ends = "##" if start else "", range(
            min(len(word), start + 4), start, -1
        )
        start = next(
            (end for end in candidate_ends if prefix + word[start:end] in vocabulary),
            None,
        )
        if start is None:
            return UNKNOWN_TOKEN_ID
        piece_count += 1
    return piece_count


@settings(max_examples=500, deadline=None, database=None)
@given(st.sets(PIECES, max_size=30), st.lists(st.text("abc", max_size=12), min_size=5))
def test_automaton_counts_match_greedy_reference(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        reference_piece_count(word, vocabulary) for word in words
    ]


def test_token_counts_match_wordpiece_tokenizer_on_sample(spark, sample_dir):
    vocabulary = [
        "[UNK]",
        *read_vocabulary(resolve_tokenizer_path(plans.WORD_PIECE_FILE)),
    ]
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(vocabulary)},
        unk_token="[UNK]",
    )
    expected = []
    for row in plans.read_documents(spark, sample_dir).collect():
        words = re.findall(WORD_PATTERN, row.text)
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((row.doc_id, len(words), len(token_ids), token_ids.count(0)))
    assert_rows_equal(
        collect_sorted_rows(plans.token_counts(spark, sample_dir)), expected
    )


def test_count_tokens_handles_edge_cases_and_long_words(
    awkward, no_documents, tmp_path
):
    vocabulary = {"x", "##x", "##xxx", "ba", "##ba", "##ce", "one", "a", "漢", "##字"}
    (tmp_path / "vocabulary.txt").write_text(
        "\n".join(vocabulary) + "\n", encoding="utf-8"
    )
    automaton = LongestMatchAutomaton(read_vocabulary(tmp_path / "vocabulary.txt"))
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        counts = [
            reference_piece_count(word, vocabulary)
            for word in re.findall(WORD_PATTERN, text or "")
        ]
        expected.append(
            (doc_id, len(counts), sum(map(abs, counts)), counts.count(UNKNOWN_TOKEN_ID))
        )
    assert_rows_equal(collect_sorted_rows(count_tokens(awkward, automaton)), expected)
    assert count_tokens(no_documents, automaton).count() == 0
