"""Turning texts into token ids with a tokenizer file of the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidelog.llm.batches import (
    LARGE_CHUNK_BYTES,
    lengths_to_offsets,
    make_text_udf,
    utf8_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")

# A task forgets the words that it has encoded when they take more memory than this.
MEMO_BYTES = 32 * 2**20
_WORDS_PER_CALL = 128


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in `folder`, by default in the one that `TOKENIZER_DIR` names."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Gives exactly the ids that the tokenizer gives for whole texts, adding no special tokens.

    A byte-level tokenizer never joins a word with the space, comma or full stop after it. So its
    texts are cut there, and a task has it encode each distinct word once, which is many times
    faster. The file is read where the job starts and travels with the tasks. A special token that
    a text spells out is encoded as that token, as the tokenizer does by default.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _is_plain_byte_level(json.loads(self._definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of each text's ids."""
        if not self._by_words:
            return self._encode_whole(texts)
        content, text_offsets = utf8_bytes(texts)
        is_cut = _find_word_boundaries(content)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = _split_at_offsets(content, cuts, pa.large_string()).dictionary_encode()
        ids, word_offsets = utf8_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(cuts, text_offsets)] // TOKEN_ID_DTYPE.itemsize
        )
        return ids.view(TOKEN_ID_DTYPE), offsets

    def length(self, text: Column | str) -> Column:
        """The number of ids of a text column; 0 for null."""

        def lengths(texts: pa.Array) -> pa.Array:
            return pa.array(np.diff(self.encode(texts)[1]))

        return make_text_udf(lengths, "long", LARGE_CHUNK_BYTES)(text)

    def pieces(self, text: Column | str, end_id: int, size: int) -> Column:
        """A text's ids and then `end_id`, as arrays of `size` ids; only the last may be shorter."""

        def cut(texts: pa.Array) -> pa.Array:
            ids, offsets = self.encode(texts)
            tokens = np.insert(ids, offsets[1:], end_id).astype(np.int32)
            bounds = pairwise(lengths_to_offsets(np.diff(offsets) + 1).tolist())
            starts = [range(first, end, size) for first, end in bounds]
            pieces = pa.ListArray.from_arrays(
                [*chain.from_iterable(starts), len(tokens)], tokens
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, starts))), pieces
            )

        return make_text_udf(cut, "array<array<int>>", LARGE_CHUNK_BYTES)(text)

    def _recall(self, words: pa.Array) -> pa.Array:
        """The bytes of the ids of distinct words; those that are new are encoded first."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, words.take(new)])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(words.take(new))])
        return self._ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words that stay apart are encoded in one call, and told apart by their tokens' bytes."""
        content, offsets = utf8_bytes(words)
        splits = ~_find_word_boundaries(content)[offsets]
        splits[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            _split_at_offsets(content, offsets[splits], pa.large_string())
        )
        firsts = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        return _split_at_offsets(
            ids, firsts * TOKEN_ID_DTYPE.itemsize, pa.large_binary()
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, lists)))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """By id. A byte-level vocabulary spells each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[number] = len(token.content.encode())
        return sizes


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether this is a plain byte-level tokenizer, whose tokens spell out every byte of a text."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", ())
        )
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """For each place up to the end, whether no token can span it.

    That holds for a space or line break after anything but white space, and for a comma or full
    stop after a letter.
    """
    ends = np.zeros(len(content) + 1, bool)
    gaps = np.flatnonzero((content[1:] == ord(" ")) | (content[1:] == ord("\n"))) + 1
    last, second, third = (content.take(gaps - back, mode="clip") for back in (1, 2, 3))
    # White space beyond ASCII is two bytes led by C2 or three led by E1 to E3.
    ends[gaps] = (
        (last > ord(" ")) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    )
    stops = np.flatnonzero((content[1:] == ord(",")) | (content[1:] == ord("."))) + 1
    ends[stops] = (content[stops - 1] >= ord("a")) & (content[stops - 1] <= ord("z"))
    return ends


def _split_at_offsets(
    content: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)
