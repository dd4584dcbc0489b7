"""Tests for bottom-k sketches, using exact shingle sets as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketline.llm import sketches
from basketline.llm.queries import document_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    random_text,
    records,
)
from tests.support import make_df, rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def compute_exact_metrics(
    text: str | None, other_text: str | None
) -> tuple[float, float, float]:
    left, right = shingles(text), shingles(other_text)
    intersection_size = len(left & right)
    union_size = len(left | right)
    return (
        len(left),
        intersection_size / union_size if union_size else 1,
        intersection_size / len(left) if left else 1,
    )


def compute_sketch_estimates(spark, pairs: list[tuple]) -> np.ndarray:
    data = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    docs = make_df(spark, "doc_id bigint, text string, other string", data)
    columns = "doc_id", "distinct_shingles", "other_resemblance", "other_containment"
    return np.array(rows(sketches.fingerprint_documents(docs, ["other"]), *columns))[
        :, 1:
    ]


def test_estimates_are_exact_when_all_shingles_fit_in_sketch(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 40), random_text(1, 120), "la " * 500]
    pairs = [(left, right) for left in texts for right in texts]
    assert compute_sketch_estimates(spark, pairs) == pytest.approx(
        np.array([compute_exact_metrics(*pair) for pair in pairs])
    )


def test_estimates_for_long_texts_are_accurate_and_unbiased(spark):
    def make_overlapping_pair(seed: int) -> tuple[str, str]:
        shared = random_text(seed, 50 * seed)
        return (
            f"{shared} {random_text(seed + 100, 1_000)}",
            f"{random_text(seed + 200, 2_000)} {shared}",
        )

    pairs = [make_overlapping_pair(seed) for seed in range(60)]
    estimated = compute_sketch_estimates(spark, pairs)
    exact = np.array([compute_exact_metrics(*pair) for pair in pairs])
    errors = np.column_stack(
        [estimated[:, 0] / exact[:, 0] - 1, estimated[:, 1:] - exact[:, 1:]]
    )
    assert (np.abs(errors.mean(axis=0)) < [0.03, 0.015, 0.02]).all()
    assert (errors.std(axis=0) < [0.11, 0.045, 0.06]).all()


def test_resemblance_weights_start_and_end_of_long_text_equally(spark):
    prefix = random_text(1, 50_000)
    ((_, resemblance, _),) = compute_sketch_estimates(
        spark, [(prefix, f"{prefix} {random_text(2, 50_000)}")]
    )
    assert resemblance == pytest.approx(0.5, abs=0.13)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = random_text(1, 900).split()
    chunks = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    (full_sketch,) = collect_column(
        sketches.fingerprint_documents(make_documents(spark, [" ".join(words)])),
        "sketch",
    )

    data = [
        *((None, chunk) for chunk in chunks),
        (None, chunks[0]),
        (None, None),
        ("blank", ""),
    ]
    sketches_df = sketches.fingerprint_documents(
        make_df(spark, "hash string, text string", data)
    )
    assert rows(sketches.merge_sketches(sketches_df, ["hash"])) == [
        (None, full_sketch),
        ("blank", []),
    ]

    sketch_a, sketch_b, sketch_c = (sketches.sketch(F.lit(chunk)) for chunk in chunks)
    merged = sketches.merge(sketches.merge(sketch_a, sketch_b), sketch_c)
    assert rows(spark.range(1).select(merged.alias("merged"))) == [(full_sketch,)]


def test_sketches_round_trip_through_hex(spark, sample_dir):
    sf_dir = sample_dir("sf0.001")
    parsed_sketch = sketches.sketch_from_hex(F.col("sketch"))
    actual_df = document_sketches(spark, sf_dir).withColumn("sketch", parsed_sketch)
    expected_df = sketches.fingerprint_documents(
        spark.read.parquet(f"{sf_dir}/documents.parquet")
    )
    assert records(actual_df) == records(expected_df.select(*actual_df.columns))
