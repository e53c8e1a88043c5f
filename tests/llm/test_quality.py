import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import LABELS_SCHEMA, make_edge_case_rows, make_labelled_corpus
from tests.support import column, get_physical_plan
from tidelog.llm import plans
from tidelog.llm.cotraining import co_train, build_feature_views
from tidelog.llm.decision_list import (
    FEATURES,
    DecisionList,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from tidelog.llm.rows import resolve_quality_labels
from tidelog.session import create_local_dataframe


@pytest.fixture(scope="module")
def corpus(spark):
    return make_labelled_corpus(spark, size=700, labelled=150)


@pytest.fixture(scope="module")
def trained(corpus):
    views = build_feature_views(*corpus)
    return views, co_train(views)


def accuracy_on_unlabelled(predictions_df) -> float:
    is_correct = col("kept") == (col("doc_id") % 5 != 0)
    return (
        predictions_df.where("doc_id >= 150")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )


def reference_text_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_labels_are_resolved_by_majority_vote(spark):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
    ]
    assert collect_sorted_rows(
        resolve_quality_labels(create_local_dataframe(spark, votes, LABELS_SCHEMA))
    ) == [(1, True), (2, False)]


def test_co_training_classifies_unlabelled_documents(trained):
    views, model = trained
    assert accuracy_on_unlabelled(model.score(views)) >= 0.99
    assert model.content.pseudo_labels > 50 and model.metadata.pseudo_labels > 50


def test_each_view_is_calibrated_to_positive_class_rate(trained):
    views, model = trained
    means_df = model.score(views).agg(
        *map(avg, ("content_score", "metadata_score", "score"))
    )
    assert list(means_df.first()) == pytest.approx([0.78] * 3, abs=0.06)


def test_quality_filter_matches_predictions(trained, corpus):
    views, model = trained
    expected_ids = column(model.score(views).where("kept"), "doc_id")
    assert column(model.keep_good(corpus[0], views), "doc_id") == expected_ids


def test_training_is_independent_of_partitioning(trained):
    views, model = trained
    retrained_model = co_train(views.repartition(5))
    assert retrained_model.content.linear.weights == pytest.approx(
        model.content.linear.weights
    )


def test_co_training_and_rules_are_accurate_on_held_out_labels(spark, sample_dirs):
    documents_df = plans.read_documents(spark, sample_dirs["0.1"])
    labels_df = plans.read_labels(spark, sample_dirs["0.1"])
    train_df = labels_df.where("doc_id % 4 = 0")
    test_df = labels_df.where("doc_id % 4 <> 0")
    views = build_feature_views(documents_df, train_df)
    rule_predictions_df = apply_rules(
        documents_df, learn_rules(documents_df, train_df)
    ).where("n_words >= 50")
    for predictions_df in (co_train(views).score(views), rule_predictions_df):
        accuracy_df = predictions_df.join(test_df, "doc_id").selectExpr(
            "avg(int(int(kept) = quality))"
        )
        assert accuracy_df.first()[0] >= 0.98


def test_scores_every_edge_case_row(spark, awkward, trained):
    views = build_feature_views(
        awkward,
        create_local_dataframe(
            spark, [(1, 1), (1, 1), (10, 0), (None, None)], LABELS_SCHEMA
        ),
    )
    scores = co_train(views, rounds=1).score(views).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in scores
    )
    assert trained[1].keep_good(awkward, views).where("doc_id = 1").count() == 4
    assert trained[1].keep_good(awkward, views).columns == awkward.columns


def test_keeps_all_documents_when_labels_are_empty(spark, awkward, no_documents):
    labels_df = create_local_dataframe(spark, [], LABELS_SCHEMA)
    views = build_feature_views(awkward, labels_df)
    assert collect_sorted_rows(
        co_train(views).score(views).select("score", "kept").distinct()
    ) == [(0.5, True)]
    assert learn_rules(awkward, labels_df).rules == ()
    views = build_feature_views(no_documents, labels_df)
    assert co_train(views).score(views).count() == 0
    assert apply_rules(no_documents, learn_rules(no_documents, labels_df)).count() == 0


def test_learned_rules_classify_unlabelled_documents(corpus):
    decision_list = learn_rules(*corpus)
    predictions_df = apply_rules(corpus[0], decision_list)
    assert accuracy_on_unlabelled(predictions_df) >= 0.98
    assert not predictions_df.where(
        "NOT base_failed AND NOT kept AND rule IS NOT NULL"
    ).isEmpty()
    assert 1 <= len(decision_list.rules) <= 4 and decision_list.sql().startswith(
        "CASE\n  WHEN "
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = rng.random((6000, len(FEATURES)))
    is_low_quality = (examples[:, 0] > 0.6) & (examples[:, 3] <= 0.5) | (
        examples[:, 5] > 0.93
    )
    rules = fit_sequential_covering(
        examples,
        is_low_quality ^ (rng.random(6000) < 0.03),
        max_thresholds=4,
        min_gain=20,
    ).rules
    actual = {
        frozenset(
            (condition.feature, condition.above, round(condition.value, 1))
            for condition in rule
        )
        for rule in rules
    }
    assert actual == {
        frozenset({(FEATURES[0], True, 0.6), (FEATURES[3], False, 0.5)}),
        frozenset({(FEATURES[5], True, 0.9)}),
    }


def test_text_counts_match_reference_on_edge_cases(spark, awkward):
    decision_list = learn_rules(
        awkward,
        create_local_dataframe(spark, [(1, 1), (10, 0), (11, 0)], LABELS_SCHEMA),
    )
    actual = collect_sorted_rows(
        apply_rules(awkward, decision_list).drop("kept", "rule")
    )
    assert_rows_equal(
        actual,
        [(row[0], *reference_text_counts(row[1])) for row in make_edge_case_rows()],
    )


def test_text_counts_match_reference_sql(spark, sample_dir):
    predictions_df = plans.quality_rule_verdicts(spark, sample_dir)
    assert_matches_sql(
        predictions_df.drop("kept", "rule"), plans.TEXT_COUNTS_SQL, sample_dir
    )


def test_rules_are_applied_in_one_pass(spark, sample_dir):
    plan = get_physical_plan(
        apply_rules(plans.read_documents(spark, sample_dir), DecisionList(()))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
