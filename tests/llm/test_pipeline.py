import subprocess
import sys

import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_labelled_corpus,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import column
from tidelog.folders import materialize
from tidelog.llm import plans
from tidelog.llm.encoding import resolve_tokenizer_path
from tidelog.llm.word_pieces import LongestMatchAutomaton
from tidelog.session import fork_session


def write_tables(folder, documents_df, labels_df) -> str:
    documents_df.write.parquet(f"{folder}/documents.parquet")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    documents_df, labels_df = make_labelled_corpus(spark, size=300, labelled=150)
    # The email address is fictitious test data.
    injected_texts = {
        1000: prose(7, 67),
        1001: f"{prose(1001, 300)} Write to jo@example.org today.",
    }
    edge_case_rows = [
        (row[0] and row[0] + 2000, *row[1:]) for row in make_edge_case_rows()
    ]
    extra_df = table(
        spark,
        [
            (doc_id, text, "en", "rare", len(text))
            for doc_id, text in injected_texts.items()
        ]
        + edge_case_rows,
    )
    corpus_df = with_conflicting_columns(documents_df.union(extra_df))
    return write_tables(tmp_path_factory.mktemp("corpus"), corpus_df, labels_df)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, monkeypatch):
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    source_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results
    assert all(df.dtypes == source_df.dtypes for df in results[:-1])

    clean_ids = [doc_id for doc_id in range(300) if doc_id % 5]
    assert column(filtered_df.where("doc_id < 2000"), "doc_id") == [
        *clean_ids,
        1000,
        1001,
    ]
    assert column(deduplicated_df.where("doc_id < 2000"), "doc_id") == [
        *clean_ids,
        1001,
    ]
    (changed_row,) = (
        redacted_df.select("text").exceptAll(deduplicated_df.select("text")).collect()
    )
    assert (
        changed_row.text.endswith("Write to [EMAIL] today.")
        and redacted_df.count() == deduplicated_df.count()
    )
    assert (
        mixed_df.select("doc_id", "text")
        .subtract(redacted_df.select("doc_id", "text"))
        .isEmpty()
    )
    assert mixed_df.where("source = 'rare'").count() > 1
    assert collect_sorted_rows(
        packed_df.where("start = 0").select("doc_id")
    ) == collect_sorted_rows(mixed_df.select("doc_id"))

    # The end-to-end result is the same with auto-broadcast disabled and every repeated key salted.
    monkeypatch.setattr("tidelog.operators.skew.CROWDED_ROWS", 1)
    no_broadcast_spark = fork_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(no_broadcast_spark, corpus_dir)
    ) == collect_sorted_rows(packed_df)


def test_failed_job_resumes_and_outputs_redacted_tokens(
    spark, corpus_dir, given, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('cut off')) AS text")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="cut off"):
        corpus_pipeline.prepare_corpus(spark, corpus_dir, given)
    assert given.names() == sorted(name for name, _ in stages[:2])

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    *_, mixed_df, _, sequences_df = corpus_pipeline.prepare_corpus(
        spark, corpus_dir, given
    ).values()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(plans.BYTE_PAIR_FILE)))
    texts = [text or "" for (text,) in mixed_df.select("text").collect()]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    expected = sorted(
        token for encoding in encodings for token in [*encoding.ids, plans.END_ID]
    )
    assert (
        sorted(token for row in sequences_df.collect() for token in row.ids) == expected
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path, given):
    input_dir = write_tables(tmp_path, *make_labelled_corpus(spark, size=0, labelled=0))
    assert corpus_pipeline.run_pipeline(spark, input_dir).count() == 0
    results = corpus_pipeline.prepare_corpus(spark, input_dir, given / "output")
    assert all(df.isEmpty() for df in results.values())


def test_pickled_task_code_runs_without_library_installed():
    payload = cloudpickle.dumps(LongestMatchAutomaton(["a", "##b"]))
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).count('abb'))"
    isolated_command = [sys.executable, "-I", "-c", script]
    result = subprocess.run(isolated_command, input=payload, capture_output=True)
    assert result.stdout.strip() == b"3", result.stderr
