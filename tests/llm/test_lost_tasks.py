"""Tests that mid-task failures, such as those caused by executor loss, do not change results."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import documents, prose
from tidelog.folders import Folder, materialize
from tidelog.llm import mixing, personal_data, plans, simhash
from tidelog.llm.encoding import Encoder, resolve_tokenizer_path
from tidelog.llm.token_shards import TokenShards


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it emits them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def make_flaky_encoder(tokenizer_path) -> Encoder:
    """Return an encoder that fails each task's first attempt after some shards are written."""

    class FailingEncoder(Encoder):
        calls = 0

        def encode(self, texts):
            self.calls += 1
            if self.calls == 4 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            return super().encode(texts)

    return FailingEncoder(tokenizer_path)


def run_operators(
    corpus: DataFrame, encoder: Encoder, folder: Folder
) -> tuple[list, int]:
    """Return several operators' sorted rows and the number of shard files not in the manifest."""
    shards = TokenShards.write(corpus, folder, encoder, plans.END_ID, shard_tokens=500)
    results = (
        shards.documents(),
        simhash.find_near_duplicate_groups(corpus),
        personal_data.extract_pii(corpus).redact(corpus),
        mixing.mix(corpus, mixing.compute_sampling_rates(corpus)),
        plans.pack_documents(corpus),
    )
    orphan_count = (
        sum(name.endswith(".wvm") for name in folder.names())
        - shards.manifest().count()
    )
    return [sorted(map(tuple, df.collect())) for df in results], orphan_count


def run_with_and_without_losses(folder: str) -> list[tuple[list, int]]:
    spark = (
        SparkSession.builder.master("local[2, 2]")
        .config("spark.checkpoint.dir", f"{folder}/shared")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    with spark:
        # The email addresses are synthetic.
        texts = [f"{prose(i % 40)} Ask jo{i % 40}@example.org" for i in range(60)]
        corpus = materialize(documents(spark, texts), "corpus")
        tokenizer_path = resolve_tokenizer_path(plans.BYTE_PAIR_FILE)
        work_folder = Folder(spark, folder)
        return [
            run_operators(corpus, Encoder(tokenizer_path), work_folder / "calm"),
            run_operators(
                fail_first_attempt(corpus),
                make_flaky_encoder(tokenizer_path),
                work_folder / "troubled",
            ),
        ]


def test_task_retries_do_not_change_results(tmp_path):
    # Retries are configured in the master URL, so this needs its own session in a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        runs = pool.submit(run_with_and_without_losses, str(tmp_path)).result()
    (baseline_results, baseline_orphans), (retried_results, retried_orphans) = runs
    assert retried_results == baseline_results and all(baseline_results)
    assert baseline_orphans == 0 and retried_orphans > 0
