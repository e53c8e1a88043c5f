"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tidelog.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key tie counts content metadata good score kept fingerprint spans value copies first rate"
    " size weight name identity copy_no shuffle_key cluster n_tokens n_words host path start"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def prose(seed: int, n_words: int = 200) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    ).strip()


def make_low_quality_text(seed: int) -> str:
    words = prose(seed, 120).split()
    corrupted_variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [word for word in words[:4] for _ in range(30)],
    )
    return " ".join(corrupted_variants[seed % len(corrupted_variants)])


LONG_TEXT = prose(99, 200_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two words",
    "a b c a b c a b",
    "same line\n \nsame line\n \nsame line \r\nsame line",
    "ÄÖ É ß İ \N{NO-BREAK SPACE} \N{EM SPACE} \x85 \x1c 漢字 \N{GRINNING FACE} x\x00y",
    "it's  we'll \n\n\n<|endoftext|>  #1 | 100% <b>",
    "x" * 70_000,
    LONG_TEXT,
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], n_sources: int = 3
) -> DataFrame:
    indexed_texts = enumerate(texts)
    rows = [
        (doc_id, text, "en", f"s{doc_id % n_sources}", len(text or ""))
        for doc_id, text in indexed_texts
    ]
    return table(spark, rows)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, duplicates, a reused id and `EDGE_CASE_TEXTS`."""
    duplicate_row = (1, prose(1), "en", "a", 1000)
    return [
        *[duplicate_row] * 3,
        (1, prose(2), None, "a", -5),
        (None, prose(3), "en", None, None),
        (None, None, None, None, None),
        *((10 + i, text, "de", "b", None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "dotted.name": create_map(lit("k"), lit(1))}
    )


def make_labelled_corpus(
    spark: SparkSession, size: int, labelled: int
) -> tuple[DataFrame, DataFrame]:
    """Return documents and noisy labels, where every fifth document is low quality.

    Only the first `labelled` documents have labels, and every 23rd label is flipped.
    """
    texts = [
        make_low_quality_text(i) if i % 5 == 0 else prose(i, 60 + i % 300)
        for i in range(size)
    ]
    labels = [(i, int((i % 5 != 0) != (i % 23 == 22))) for i in range(labelled)]
    return documents(spark, texts), create_local_dataframe(spark, labels, LABELS_SCHEMA)
