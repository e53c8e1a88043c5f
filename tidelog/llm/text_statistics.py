"""Document-level text counts and derived ratios used for quality filtering."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log1p

from tidelog.llm.batches import make_text_udf, split_words, counts_to_struct

CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": ".,;:!?",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
SHORT_WORD_CHARS = 3

COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)

# Maps each simple ratio to its (numerator, denominator) counts.
_RATIO_OPERANDS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
RATIO_NAMES = (*_RATIO_OPERANDS, "word_variety")


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of `COUNT_NAMES`, all 0 for null text. Words are split on ASCII whitespace.

    - `word_chars`: code points in words.
    - `n_doubled_words`: words equal to the preceding word.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNT_NAMES)
    return make_text_udf(_compute_batch_counts, f"struct<{fields}>")(text)


def compute_ratios(counts: Column) -> dict[str, Column]:
    """Compute each ratio in `RATIO_NAMES` from a struct of counts, or 0 if its denominator is 0.

    `word_variety` is the log type-token ratio. The raw ratio of distinct to total words decreases
    with text length, which would make long texts look repetitive.
    """
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIO_OPERANDS.items()
    }
    variety = log1p(counts["n_distinct_words"]) / log1p(
        greatest(counts["n_words"], lit(1))
    )
    return {**ratios, "word_variety": variety}


def _compute_batch_counts(texts: pa.Array) -> pa.StructArray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = (
        _compute_word_counts(texts)
        | _compute_line_counts(encoded)
        | _count_character_classes(encoded)
    )
    return counts_to_struct({name: counts[name] for name in COUNT_NAMES})


def _compute_word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_indices, codes, vocabulary = split_words(texts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]

    def sum_per_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Dictionary-encode (left, right) pairs as dense integer IDs."""
        pairs = left[: len(right)].astype(np.int64) << 32 | right
        return pa.array(pairs).dictionary_encode().indices.to_numpy()

    # Word IDs are scoped to their text, so a trigram that spans two texts never matches another.
    word_ids = encode_pairs(text_indices, codes)
    trigram_ids = encode_pairs(encode_pairs(word_ids, word_ids[1:]), word_ids[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    repeat_mask = np.zeros(len(word_ids), bool)
    repeat_mask[
        np.concatenate([repeat_starts, repeat_starts + 1, repeat_starts + 2])
    ] = True
    return {
        "n_words": sum_per_text(),
        "word_chars": sum_per_text(word_lengths),
        "n_short_words": sum_per_text(word_lengths <= SHORT_WORD_CHARS),
        "n_distinct_words": np.rint(sum_per_text(1 / np.bincount(word_ids)[word_ids])),
        "n_doubled_words": sum_per_text(np.diff(word_ids, prepend=-1) == 0),
        "n_repeat_words": sum_per_text(repeat_mask),
    }


def _compute_line_counts(texts: list[bytes]) -> dict[str, list[int]]:
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _count_character_classes(texts: list[bytes]) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(texts), 256), np.int32)
    for histogram, text in zip(histograms, texts):
        histogram[:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in CHARACTER_CLASSES.items()
    }
