"""Tests for source mixing by Poisson replication."""

import math
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from basketline.llm.mixing import mix_sources, poisson_quantile
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def docs(spark):
    """Return 9,000 web documents, 900 book documents and 100 with a null source."""
    source = F.when(F.col("id") < 9_000, "web").when(F.col("id") < 9_900, "books")
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit("word").alias("text"), source.alias("source")
    )


def poisson_pmf(count: int, mean: float) -> float:
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def count_per_source(mixture) -> Counter:
    return Counter(source for (source,) in rows(mixture, "source"))


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    means = [0.001, 0.7, 3.0, 499.0, 501.0, 4e4]
    cases = list(product([1e-9, 0.01, 0.37, 0.5, 0.9, 0.999999], means))

    def reference_quantile(probability: float, mean: float) -> int:
        cdf = accumulate(poisson_pmf(count, mean) for count in range(50_000))
        return next(
            count for count, cumulative in enumerate(cdf) if cumulative > probability
        )

    input_df = make_df(spark, "fraction double, mean double", cases)
    result_df = input_df.withColumn(
        "count", poisson_quantile(F.col("fraction"), F.col("mean"))
    )
    assert rows(result_df) == [
        (*case, reference_quantile(*case)) for case in sorted(cases)
    ]


def test_source_shares_match_weights_and_copy_counts_are_poisson(docs):
    weights = {"web": 5, "books": 3, None: 2, "absent": 50}
    mixture = mix_sources(docs, weights, epochs=2).toArrow()
    expected = {"web": 10_000, "books": 6_000, None: 4_000}
    assert count_per_source(mixture) == pytest.approx(expected, rel=0.04)
    assert dict(rows(mixture, "source", "rate")) == pytest.approx(
        {"web": 10 / 9, "books": 60 / 9, None: 40}
    )

    copy_counts = Counter(mixture["doc_id"].to_pylist())
    assert rows(mixture, "doc_id", "copy") == [
        (doc_id, i + 1)
        for doc_id in sorted(copy_counts)
        for i in range(copy_counts[doc_id])
    ]
    histogram = Counter(copy_counts[doc_id] for doc_id in range(9_000))
    for count in range(5):
        assert histogram[count] / 9_000 == pytest.approx(
            poisson_pmf(count, 10 / 9), abs=0.015
        )


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    sqrt_sizes = {"web": 9_000**0.5, "books": 30, None: 10}
    expected = {
        source: 10_000 * weight / sum(sqrt_sizes.values())
        for source, weight in sqrt_sizes.items()
    }
    assert count_per_source(mix_sources(docs)) == pytest.approx(expected, rel=0.1)


def test_weights_apply_to_text_length_and_unweighted_sources_are_dropped(docs):
    text_col = F.when(F.col("source") == "books", "x" * 40).otherwise("word")
    actual = count_per_source(
        mix_sources(docs.withColumn("text", text_col), {"web": 1, "books": 1})
    )
    assert actual == pytest.approx({"web": 9_050, "books": 905}, rel=0.1)


def test_order_is_shuffled_and_depends_only_on_seed(docs, with_settings):
    def get_shuffled_ids(df, seed: int) -> list[int]:
        mixture = mix_sources(df, seed=seed).toArrow()
        assert mixture["position"].to_pylist() == sorted(
            mixture["position"].to_pylist()
        )
        return mixture["doc_id"].to_pylist()

    baseline = get_shuffled_ids(docs, seed=1)
    assert sum(a < b for a, b in zip(baseline, baseline[1:])) / len(
        baseline
    ) == pytest.approx(0.5, abs=0.02)
    with_settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        get_shuffled_ids(docs.repartition(5), seed=1)
        == baseline
        != get_shuffled_ids(docs, seed=2)
    )


def test_copies_of_one_document_are_spread_across_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    single_doc_df = make_df(
        spark, "doc_id bigint, text string, source string", [(1, "word", "rare")]
    )
    partition_sizes = Counter(
        rows(mix_sources(single_doc_df, epochs=40_000).select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == pytest.approx(40_000, rel=0.02)
    assert max(partition_sizes.values()) < 6_000


def test_empty_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, {}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})
