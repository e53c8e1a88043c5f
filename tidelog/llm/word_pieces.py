"""Linear-time token counting for greedy longest-match WordPiece tokenization.

The vocabulary is a trie with failure links (Song et al., "Fast WordPiece tokenization", 2021). When
a node has no transition for the next character, matching resumes at its failure link and adds a
precomputed count of the pieces completed along the way. Pieces are never materialized and each
character is read only once.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidelog.llm.batches import (
    LARGE_CHUNK_BYTES,
    make_text_udf,
    split_words,
    counts_to_struct,
)

CONTINUATION_PREFIX = "##"
UNKNOWN_TOKEN_ID = -1

_WORD_START, _WORD_INSIDE, _NOWHERE = 0, 1, -1
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class LongestMatchAutomaton:
    """Greedy matcher for a WordPiece vocabulary, where continuation pieces start with `##`."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                is_terminal = node in terminal_nodes
                link = (
                    (_WORD_INSIDE, 1)
                    if is_terminal
                    else self._inherited_link(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or `UNKNOWN_TOKEN_ID` if greedy matching fails."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                n_pieces += pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return UNKNOWN_TOKEN_ID
            node = child
        while node > _WORD_INSIDE:
            n_pieces += pop_counts[node]
            node = failure_links[node]
        return UNKNOWN_TOKEN_ID if node == _NOWHERE else n_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _WORD_INSIDE if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _inherited_link(self, parent: int, char: str) -> tuple[int, int]:
        """Follow the parent's failure links until a node has a transition for `char`."""
        node = self._failure[parent]
        n_pieces = self._popped[parent]
        while node != _NOWHERE and char not in self._children[node]:
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return (
            (_NOWHERE, 0)
            if node == _NOWHERE
            else (self._children[node][char], n_pieces)
        )


def read_vocabulary(path: str | Path) -> list[str]:
    """Read a vocabulary from a text file (one piece per line) or a SentencePiece `.model`.

    For SentencePiece models, pieces with a leading space start a word, all others continue one,
    and single characters can do both.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    vocabulary = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix(_SENTENCEPIECE_SPACE)
        if stripped == piece:
            vocabulary.add(CONTINUATION_PREFIX + piece)
        if (stripped != piece or len(piece) == 1) and not stripped.startswith(
            CONTINUATION_PREFIX
        ):
            vocabulary.add(stripped)
    return sorted(
        piece for piece in vocabulary if piece and _SENTENCEPIECE_SPACE not in piece
    )


def count_tokens(documents: DataFrame, automaton: LongestMatchAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that can't be tokenized
    counts as one unknown token. Null and empty texts have zero counts, and duplicate rows are kept.
    """

    def count_batch(texts: pa.Array) -> pa.StructArray:
        doc_indices, word_ids, unique_words = split_words(texts)
        piece_counts = np.fromiter(
            map(automaton.count, unique_words.to_pylist()), np.int64
        )[word_ids]
        is_unknown = piece_counts == UNKNOWN_TOKEN_ID
        metrics = {
            "n_words": None,
            "n_tokens": np.where(is_unknown, 1, piece_counts),
            "n_unknown": is_unknown,
        }
        return counts_to_struct(
            {
                name: np.bincount(doc_indices, weights, len(texts))
                for name, weights in metrics.items()
            }
        )

    return_type = "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"
    counts = make_text_udf(count_batch, return_type, LARGE_CHUNK_BYTES)("text")
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
