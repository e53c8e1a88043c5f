"""URL filtering with explicit allow/block rules and a trained classifier as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. It is trained
on a small labelled table and has a fixed size, so classifying a crawl takes one scan and no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    struct,
    tanh,
    translate,
    when,
)

from tidelog.llm.batches import make_text_udf, utf8_bytes
from tidelog.llm.logistic import sigmoid
from tidelog.llm.rows import sample_per_group, deterministic_uniform

ALLOW, BLOCK = "allow", "block"

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 17

_URL_PARTS = ("host", "path")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class UrlRule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression intercept and per-bucket weights for the host and path n-grams."""

    intercept: float
    weights: np.ndarray

    def block_chance(self, host: Column, path: Column) -> Column:
        def compute_logit(weights: np.ndarray, url_part: Column) -> Column:
            def score_batch(texts: pa.Array) -> pa.Array:
                return pa.array(Grams.of(texts).times(weights))

            return make_text_udf(score_batch, "double", limit=2**18)(
                _add_boundary_markers(url_part)
            )

        host_logit, path_logit = map(compute_logit, self.weights, (host, path))
        return 0.5 + 0.5 * tanh((self.intercept + host_logit + path_logit) / 2)


class Grams(NamedTuple):
    """A sparse n-gram feature matrix (texts by hash buckets) whose rows have roughly unit norm."""

    n_texts: int
    owners: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Grams":
        text_bytes, offsets = utf8_bytes(texts)
        byte_to_row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        row_indices = []
        buckets = []
        ngrams = np.ones(len(text_bytes), np.uint64)
        for size in range(1, max(NGRAM_SIZES) + 1):
            end_rows = byte_to_row[size - 1 :]
            ngrams = ngrams[: len(end_rows)] << np.uint64(8) | text_bytes[size - 1 :]
            if size in NGRAM_SIZES:
                in_same_row = byte_to_row[: len(end_rows)] == end_rows
                row_indices.append(end_rows[in_same_row])
                buckets.append(
                    ngrams[in_same_row] * _GOLDEN_RATIO >> np.uint64(64 - BUCKET_BITS)
                )
        row_indices = np.concatenate(row_indices)
        buckets = np.concatenate(buckets).astype(np.int64)
        return cls(
            len(texts),
            row_indices,
            buckets,
            np.bincount(row_indices)[row_indices] ** -0.5,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.owners, weights[self.buckets] * self.values, self.n_texts
        )
        return sums.astype(np.float64)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.buckets, errors[self.owners] * self.values, 2**BUCKET_BITS
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path (without query or fragment) after the first
    `://`. Both are empty if the URL is null or has no `://`."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return host.alias("host"), path.alias("path")


def train_url_model(
    labelled_df: DataFrame,
    max_per_class: int = 5000,
    l2_penalty: float = 1e-4,
    n_steps: int = 200,
) -> UrlModel:
    """Train the model on `url` and the boolean label `blocked`, with balanced class weights.

    At most `max_per_class` distinct URLs are sampled per class, by hash. Unlabelled rows are
    ignored; if there are no labelled rows, the model blocks nothing.
    """
    examples_df = labelled_df.select(
        *extract_host_and_path(col("url")), col("blocked").cast("int")
    )
    sample_sizes = {0: max_per_class, 1: max_per_class}
    sampled_df = sample_per_group(
        examples_df, col("blocked"), sample_sizes, deterministic_uniform(*_URL_PARTS)
    )
    table = sampled_df.withColumns(
        {part: _add_boundary_markers(col(part)) for part in _URL_PARTS}
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    labels = table["blocked"].to_numpy()
    sample_weights = 0.5 / np.bincount(labels)[labels]
    features = [Grams.of(table[part].combine_chunks()) for part in _URL_PARTS]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = params[0] + sum(
            matrix.times(coefs)
            for matrix, coefs in zip(features, np.split(params[1:], 2))
        )
        errors = sample_weights * (sigmoid(logits) - labels)
        part_gradients = (matrix.transposed_times(errors) for matrix in features)
        loss_gradient = np.concatenate([[errors.sum()], *part_gradients])
        return loss_gradient + l2_penalty * params

    # Nesterov accelerated gradient descent. Unit-norm rows make a learning rate of 1 safe.
    weights = lookahead = np.zeros(1 + len(_URL_PARTS) * 2**BUCKET_BITS)
    for step in range(n_steps):
        prev_weights = weights
        weights = lookahead - compute_gradient(lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return UrlModel(
        float(weights[0]), weights[1:].reshape(len(_URL_PARTS), -1).astype(np.float32)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_score` for each page's `url`.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    the page is blocked when the model's score exceeds the threshold. Rules are inlined into the
    query plan, which suits a hand-written list of up to a few hundred. Each input row produces one
    output row; null or malformed URLs are classified with an empty host and path.
    """
    host, path = col("host"), col("path")
    rule_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, rule)
        )
    ]
    matched_rule = coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    scored_df = pages.select("page_id", *extract_host_and_path(col("url"))).withColumns(
        {"ruling": matched_rule, "block_score": model.block_chance(host, path)}
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "ruling.rule", verdict, "block_score"
    )


def _add_boundary_markers(url_part: Column) -> Column:
    """Lowercase a URL part and wrap it in `^` and `$` so n-grams capture prefixes and suffixes."""
    return concat(lit("^"), lower(url_part), lit("$"))
