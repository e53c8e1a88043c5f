"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

Each document has two feature views. The *content* view holds word and character statistics.
The *metadata* view holds what a crawl records about a page: source, language, size, compressed
size and layout. Each view has its own classifier. In every round, each classifier scores all
unlabelled documents and passes a sample of its high-confidence predictions to the other as
pseudo-labels. The final score is a weighted combination of the two calibrated predictions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    struct,
    tanh,
    xxhash64,
)

from tidelog.folders import materialize
from tidelog.llm.batches import as_matrix, make_text_udf
from tidelog.llm.logistic import Basis, LinearModel, fit_logistic
from tidelog.llm.rows import (
    document_key,
    resolve_quality_labels,
    sample,
    sample_per_group,
    deterministic_uniform,
)
from tidelog.llm.text_statistics import RATIO_NAMES, compute_ratios, compute_text_counts

CATEGORY_BUCKETS = 64
CALIBRATION_FOLDS = 3
PSEUDO_LABEL_WEIGHT = 0.3


@dataclass(frozen=True)
class FeatureView:
    """A feature vector column: its name, length and number of leading categorical features."""

    name: str
    width: int
    n_categories: int


CONTENT_VIEW = FeatureView("content", len(RATIO_NAMES), 0)
METADATA_VIEW = FeatureView("metadata", 7, 2)
VIEWS = (CONTENT_VIEW, METADATA_VIEW)


@dataclass(frozen=True)
class ViewClassifier:
    view: FeatureView
    basis: Basis
    linear: LinearModel
    calibration: LinearModel
    pseudo_labels: int

    def log_odds(self, vectors: Column) -> Column:
        """Return the calibrated log-odds that a document is good."""

        def predict(batch: pa.Array) -> pa.Array:
            raw_log_odds = self.linear(self.basis(as_matrix(batch, self.view.width)))
            return pa.array(self.calibration(raw_log_odds[:, None]))

        return arrow_udf(predict, "double")(vectors)


@dataclass(frozen=True)
class QualityModel:
    content: ViewClassifier
    metadata: ViewClassifier
    combination: LinearModel

    def score(self, views: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, per-view and combined (`score`) quality probabilities, and `kept`."""
        score_columns = (score.alias(name) for name, score in self._scores().items())
        return views.select("doc_id", *score_columns).withColumn(
            "kept", col("score") >= threshold
        )

    def keep_good(
        self, documents: DataFrame, views: DataFrame, threshold: float = 0.5
    ) -> DataFrame:
        """Drop documents whose `views` score below `threshold`, preserving all columns."""
        rejected_keys = views.where(self._scores()["score"] < threshold).select("key")
        keyed_df = documents.select(
            struct("*").alias("row"), document_key().alias("key")
        )
        return keyed_df.join(rejected_keys, "key", "left_anti").select("row.*")

    def _scores(self) -> dict[str, Column]:
        content = self.content.log_odds(col("content"))
        metadata = self.metadata.log_odds(col("metadata"))
        content_weight, metadata_weight = self.combination.weights.tolist()
        return {
            "content_score": _log_odds_to_probability(content),
            "metadata_score": _log_odds_to_probability(metadata),
            "score": _log_odds_to_probability(
                self.combination.intercept
                + content_weight * content
                + metadata_weight * metadata
            ),
        }


def build_feature_views(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `key`, the `content` and `metadata` vectors, and any `good` label.

    The texts are scanned once; training and scoring need only this narrow table. A null source or
    language is its own category, null text is treated as empty and a null `n_chars` defaults to the
    text length. Returns one row per input row, including duplicates; null ids are unlabelled.
    """
    views = documents.select(
        "doc_id",
        document_key().alias("key"),
        _content_view().alias("content"),
        _metadata_view().alias("metadata"),
    )
    resolved_labels = materialize(resolve_quality_labels(labels), "labels")
    return materialize(views.join(resolved_labels, "doc_id", "left"), "views")


def co_train(
    views: DataFrame,
    max_labelled: int = 10_000,
    rounds: int = 3,
    max_pseudo_labels: int = 500,
    confidence: float = 0.9,
) -> QualityModel:
    """Co-train both classifiers. Without labels, every document scores 0.5 and is kept.

    Args:
        views: The output of `build_feature_views`.
        max_labelled: Maximum number of labelled documents to train on, sampled by hash.
        rounds: Number of pseudo-labelling rounds.
        max_pseudo_labels: Maximum pseudo-labels per classifier per round. The quota is capped at
            the number of labels and split between good and bad in the labels' class ratio.
        confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
    """
    labelled = sample(
        views.where("good IS NOT NULL"), max_labelled, deterministic_uniform("key")
    ).toArrow()
    labels = labelled["good"].to_numpy()
    max_pseudo_labels = min(max_pseudo_labels, len(labels))
    good_quota = round(max_pseudo_labels * labels.sum() / max(len(labels), 1))
    quotas = {False: max_pseudo_labels - good_quota, True: good_quota}

    pseudo_labelled = dict.fromkeys(VIEWS, labelled[:0])
    fitted = [
        _fit_view_classifier(view, labelled, pseudo_labelled[view]) for view in VIEWS
    ]
    for round_no in range(rounds if max_pseudo_labels else 0):
        teachers = [classifier for classifier, _ in fitted]
        batches = _sample_pseudo_labels(views, teachers, quotas, confidence, round_no)
        for student_view, batch in zip(reversed(VIEWS), batches):
            new_rows = batch.filter(
                pc.invert(pc.is_in(batch["key"], pseudo_labelled[student_view]["key"]))
            )
            pseudo_labelled[student_view] = pa.concat_tables(
                [pseudo_labelled[student_view], new_rows]
            )
        fitted = [
            _fit_view_classifier(view, labelled, pseudo_labelled[view])
            for view in VIEWS
        ]

    classifiers, oof_log_odds = zip(*fitted)
    return QualityModel(
        *classifiers, fit_logistic(np.column_stack(oof_log_odds), labels)
    )


def _sample_pseudo_labels(
    views: DataFrame,
    teachers: list[ViewClassifier],
    quotas: dict[bool, int],
    confidence: float,
    round_no: int,
) -> list[pa.Table]:
    """Sample each teacher's high-confidence predictions across all unlabelled documents."""
    log_odds = array(
        *(teacher.log_odds(col(teacher.view.name)) for teacher in teachers)
    )
    scored = views.where("good IS NULL").withColumn("opinions", log_odds)
    predictions = scored.select(
        *views.columns, posexplode("opinions").alias("teacher", "log_odds")
    )
    confident = predictions.where(
        F.abs("log_odds") >= math.log(confidence / (1 - confidence))
    )
    sampled = sample_per_group(
        confident.withColumn("good", col("log_odds") > 0),
        2 * col("teacher") + col("good").cast("int"),
        {
            2 * i + label: quotas[label]
            for i in range(len(teachers))
            for label in quotas
        },
        deterministic_uniform(lit(round_no), "key"),
    )
    table = sampled.toArrow().sort_by("key")
    batches = (
        table.filter(pc.equal(table["teacher"], i)) for i in range(len(teachers))
    )
    return [batch.select(views.columns) for batch in batches]


def _fit_view_classifier(
    view: FeatureView, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[ViewClassifier, np.ndarray]:
    """Fit a view's classifier and return it with calibrated log-odds for each labelled document.

    The log-odds are out-of-fold predictions, and pseudo-labels are excluded from calibration, so
    a classifier can't reinforce its own confidence.
    """
    table = pa.concat_tables([labelled, pseudo_labelled])
    examples = as_matrix(table[view.name], view.width)
    labels = table["good"].to_numpy()
    is_labelled = np.arange(len(table)) < len(labelled)
    sample_weight = np.where(is_labelled, 1.0, PSEUDO_LABEL_WEIGHT)
    basis = Basis.of(examples, view.n_categories)
    design = basis(examples)

    oof_log_odds = np.zeros((len(table), 1))
    for fold in range(CALIBRATION_FOLDS):
        held_out = is_labelled & (np.arange(len(table)) % CALIBRATION_FOLDS == fold)
        oof_log_odds[held_out, 0] = fit_logistic(
            design[~held_out], labels[~held_out], sample_weight[~held_out]
        )(design[held_out])
    calibration = fit_logistic(oof_log_odds[is_labelled], labels[is_labelled])
    linear = fit_logistic(design, labels, sample_weight)
    return ViewClassifier(
        view, basis, linear, calibration, len(pseudo_labelled)
    ), calibration(oof_log_odds[is_labelled])


def _content_view() -> Column:
    return array(*compute_ratios(compute_text_counts("text")).values()).cast(
        "array<float>"
    )


def _metadata_view() -> Column:
    categories = [
        pmod(xxhash64(name), lit(CATEGORY_BUCKETS)) for name in ("source", "lang")
    ]
    log_size = log1p(greatest(coalesce("n_chars", length("text")), lit(0)))
    crawl_features = array(*categories, log_size).cast("array<float>")
    return concat(
        crawl_features, make_text_udf(_extract_layout_features, "array<float>")("text")
    )


def _extract_layout_features(texts: pa.Array) -> pa.Array:
    """Compute each page's compression ratio and log-scaled line count, mean and max line length."""
    compressor = zstandard.ZstdCompressor(level=1)
    features = []
    for page in texts.cast(pa.large_binary()).to_pylist():
        line_lengths = list(map(len, page.split(b"\n")))
        compression_ratio = min(len(compressor.compress(page)) / max(len(page), 1), 1.0)
        line_stats = len(line_lengths), len(page) / len(line_lengths), max(line_lengths)
        features.append([compression_ratio, *map(math.log1p, line_stats)])
    return pa.array(features, pa.list_(pa.float32()))


def _log_odds_to_probability(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)
