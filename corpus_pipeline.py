"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir) -> DataFrame`, where `sf_dir` is the directory of
the input tables. All stages except the last preserve their input columns, including extra ones.
Every stage accepts nulls in any column, treats null text as empty, processes text without
truncation, and returns an empty result for empty input.
"""

import argparse
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidelog.folders import Folder, materialize, create_scratch_folder
from tidelog.llm import cotraining, mixing, personal_data, plans, simhash


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the co-trained classifier. Duplicate rows are kept or dropped together."""
    views = cotraining.build_feature_views(docs, plans.read_labels(spark, sf_dir))
    return cotraining.co_train(views).keep_good(docs, views)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped."""
    return personal_data.extract_pii(docs).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Copies keep their document id."""
    return mixing.mix(docs, mixing.compute_sampling_rates(docs), numbered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences, keeping copies and same-source chunks apart."""
    return plans.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is materialized in shared scratch space for the next stage, so losing an executor
    does not recompute earlier stages. It is deleted as soon as the next result is written.
    """
    docs = plans.read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), "result", within=folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def prepare_corpus(
    spark: SparkSession, sf_dir: str, output: Folder
) -> dict[str, DataFrame]:
    """Write each stage's result to `output/<stage name>` and the token ids to `output/sequences`.

    Writes are atomic and existing results are reused, so an interrupted job resumes after its
    last completed stage. Use a different output folder for different input.
    """
    docs = plans.read_documents(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        docs = results[name] = _load_or_compute(
            output, name, partial(stage, spark, docs, sf_dir)
        )
    *_, mixed_df, packed_df = results.values()
    results["sequences"] = _load_or_compute(
        output, "sequences", partial(plans.fill_sequences, mixed_df, packed_df)
    )
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="gets a Parquet table for each stage"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    results = prepare_corpus(spark, args.data, Folder(spark, args.output))
    print(json.dumps({name: df.count() for name, df in results.items()}))


def _load_or_compute(
    output: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not (output / name).exists():
        staging_folder = output.new_child(f"_{name}")
        try:
            compute().write.parquet((staging_folder / name).path)
            (staging_folder / name).move_to(output / name)
        finally:
            staging_folder.remove()
    return output.spark.read.parquet((output / name).path)


if __name__ == "__main__":
    main()
