import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_distinct, explode, lit

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import table
from tidelog.llm import plans
from tidelog.llm.mixing import mix, poisson_quantiles, compute_sampling_rates
from tidelog.llm.rows import replicate_rows


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 9000 + ["warm"] * 900 + [None] * 99 + ["rare"]
    return table(
        spark,
        [(doc_id, "text", "en", source, 4) for doc_id, source in enumerate(sources)],
    )


@pytest.mark.parametrize("rate", [0.0, 1e-9, 0.3, 1.0, 7.5, 2000.0])
def test_poisson_quantile_frequencies_match_pmf(rate):
    uniform_draws = (np.arange(100_000) + 0.5) / 100_000
    histogram = Counter(
        poisson_quantiles(
            pa.array(uniform_draws), pa.array([rate] * len(uniform_draws))
        ).to_pylist()
    )
    for count, frequency in histogram.items():
        probability = math.exp(
            count * math.log(rate or 1) - rate - math.lgamma(count + 1)
        )
        assert frequency / len(uniform_draws) == pytest.approx(probability, abs=2e-5)


def test_sampling_rates_are_derived_from_weights_and_sizes(skewed):
    weights = {"hot": 3, None: 1, "absent": 9}
    rates = compute_sampling_rates(skewed, weights, size=col("n_chars"), total=1584)
    expected = [("hot", 36000.0, 0.75, 0.033), (None, 396.0, 0.25, 1.0)]
    expected += [("warm", 3600.0, 0.0, 0.0), ("rare", 4.0, 0.0, 0.0)]
    assert_rows_equal(collect_sorted_rows(rates), expected)
    proportional_rates = compute_sampling_rates(skewed, temperature=1)
    assert [row.rate for row in proportional_rates.collect()] == pytest.approx([1] * 4)
    with pytest.raises(ValueError):
        compute_sampling_rates(skewed, {"hot": -1})


def test_mix_matches_weights_even_for_single_document_source(skewed):
    weights = {"hot": 4, "warm": 3, None: 2, "rare": 1}
    mixed_rows = mix(skewed, compute_sampling_rates(skewed, weights)).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"hot": 4000, "warm": 3000, None: 2000, "rare": 1000}, rel=0.1
    )
    rare_copy_numbers = sorted(
        row.copy_no for row in mixed_rows if row.source == "rare"
    )
    assert rare_copy_numbers == list(range(source_counts["rare"]))
    assert len({(row.doc_id, row.copy_no) for row in mixed_rows}) == len(mixed_rows)
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert len({row.source for row in mixed_rows[:100]}) == 4


def test_mix_reads_text_column_once(spark, skewed):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(texts: pa.Array) -> pa.Array:
        read_count.add(len(texts))
        return texts

    instrumented_df = skewed.withColumn(
        "text", arrow_udf(count_reads, "string")("text")
    )
    mix(
        instrumented_df, compute_sampling_rates(instrumented_df, temperature=1)
    ).collect()
    assert read_count.value == skewed.count()


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    rates = compute_sampling_rates(skewed)
    baseline = mix(skewed, rates).collect()
    assert baseline == mix(skewed.repartition(7), rates).collect()
    assert baseline != mix(skewed, rates, seed=1).collect()


@pytest.mark.parametrize("doc_id", [-1, None])
def test_heavily_duplicated_row_keeps_weight_and_is_evenly_distributed(
    spark, skewed, doc_id
):
    corpus = skewed.union(table(spark, [(doc_id, "again", "en", "copies", 5)] * 5000))
    mixed_rows = mix(
        corpus, compute_sampling_rates(corpus, {"hot": 4, "copies": 1})
    ).collect()
    positions = [
        position for position, row in enumerate(mixed_rows) if row.source == "copies"
    ]
    assert len(positions) == pytest.approx(3000, rel=0.1)
    assert sorted(mixed_rows[position].copy_no for position in positions) == list(
        range(len(positions))
    )
    quintile_counts = Counter(5 * position // len(mixed_rows) for position in positions)
    assert quintile_counts == pytest.approx(dict.fromkeys(range(5), 600), rel=0.2)


def test_duplicate_row_does_not_affect_other_rows(spark, skewed):
    rates = compute_sampling_rates(skewed)
    corpus = skewed.union(table(spark, [(-1, "again", "en", "warm", 5)] * 2))
    assert (
        mix(corpus, rates).where("doc_id >= 0").collect()
        == mix(skewed, rates).collect()
    )


def test_replicate_rows_assigns_unique_copy_numbers_at_any_size(spark):
    sizes = [0, 1, 64, 65, 4096, 4097, 300_000]
    df = spark.range(1).select(explode(lit(sizes)).alias("size"))
    copies_by_size = replicate_rows(
        df.withColumn("copies", col("size")), max(sizes)
    ).groupBy("size")
    stats_df = copies_by_size.agg(
        F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert sorted(stats_df.collect()) == [
        (size, size, size, size - 1) for size in sizes if size
    ]


def test_mix_preserves_edge_case_columns_and_values(awkward):
    rates = compute_sampling_rates(awkward, total=60)
    mixed_df = mix(awkward, rates, numbered=False)
    input_rows = awkward.collect()
    assert mixed_df.columns == awkward.columns and all(
        row in input_rows for row in mixed_df.collect()
    )
    assert mix(awkward, rates).dtypes[-2:] == [
        ("copy_no", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert mix(awkward, rates).columns.count("copy_no") == 1


def test_empty_corpus_or_weights_return_no_rows(skewed, no_documents):
    assert mix(no_documents, compute_sampling_rates(no_documents)).count() == 0
    assert mix(skewed, compute_sampling_rates(skewed, {})).count() == 0


def test_mix_approximately_preserves_sample_row_count(spark, sample_dir):
    input_count = plans.read_documents(spark, sample_dir).count()
    assert plans.source_mix(spark, sample_dir).count() == pytest.approx(
        input_count, rel=0.1
    )
