"""Helpers for processing Arrow batches of text in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20

# Larger chunks amortize work that is done once per distinct word.
LARGE_CHUNK_BYTES = 4 * 2**20


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in order: each word's parent text index and index in `distinct`."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `limit` bytes of text, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // limit)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to texts chunk by chunk, treating nulls as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk].fill_null(""))
            for chunk in iter_chunk_slices(texts, limit)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into non-empty words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return TokenizedWords(
        word_lists.value_parent_indices().to_numpy()[non_empty],
        codes[non_empty],
        words.dictionary,
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, plus the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def counts_to_struct(counts: dict[str, np.ndarray]) -> pa.StructArray:
    columns = [pa.array(np.asarray(values, np.int64)) for values in counts.values()]
    return pa.StructArray.from_arrays(columns, list(counts))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, width)
