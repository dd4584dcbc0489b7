"""Tests for quality filtering. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketline.llm.documents import read_labels
from basketline.llm.quality import TEXT_STATISTICS, fit_log_ratios, score_quality
from basketline.llm.queries import is_held_out, quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    random_text,
)
from tests.support import rows


def reference_statistics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
    num_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(word_pattern, line)
        ),
        num_repeated_words,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a b c d ",
        "a ",
        "é😀 ",
        "\n",
        "\r\n",
        " \n",
        "x\n",
        "#|",
        " ",
        random_text(1, 9) + " ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)
    ]
    docs = make_documents(spark, texts)
    scored = score_quality(
        docs, fit_log_ratios(docs, F.lit(None).cast("boolean"))
    ).toArrow()
    assert rows(scored, "doc_id", *TEXT_STATISTICS, "base_failed") == [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in enumerate(texts)
    ]
    # With no trusted documents, filtering depends only on the base rules.
    outcomes = set(rows(scored, "log_ratio", "base_failed", "kept"))
    assert outcomes == {(0, True, False), (0, False, True)}


def test_log_ratio_matches_unhashed_unigram_and_bigram_reference(spark):
    texts = [
        "good text, good words",
        "good words here",
        "BUY now!! BUY now!!",
        "now here",
        "",
    ]

    def extract_ngrams(text: str) -> list:
        words = re.findall(r"\w+|[^\w\s]+", text)
        return [*words, *zip(words, words[1:])]

    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )

    def reference_log_ratio(text: str) -> float:
        scale = target_counts.total() / raw_counts.total()
        log_ratios = [
            math.log((target_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
            for ngram in extract_ngrams(text)
        ]
        return sum(log_ratios) / max(len(log_ratios), 1)

    docs = make_documents(spark, texts)
    scored_df = score_quality(docs, fit_log_ratios(docs, F.col("doc_id") < 2))
    assert collect_column(scored_df, "log_ratio") == pytest.approx(
        [reference_log_ratio(text) for text in texts]
    )


def test_rejects_low_quality_text_and_keeps_unseen_prose_at_any_length(spark):
    clean_texts = [random_text(seed, 100) for seed in range(200)] + [
        random_text(200, 25),
        random_text(201, 30_000),
    ]
    low_quality_texts = [
        random_text(300 + size, size).replace(" ", " | ") for size in (25, 400, 9_000)
    ]
    docs = make_documents(spark, clean_texts + low_quality_texts)
    scored = score_quality(docs, fit_log_ratios(docs, F.col("doc_id") < 100)).toArrow()
    assert not any(scored["base_failed"].to_pylist())
    assert [is_kept for _, is_kept in rows(scored, "doc_id", "kept")] == [
        True
    ] * 202 + [False] * 3


def test_predictions_agree_with_held_out_labels(spark, sample_dir, tmp_path):
    labels_df = read_labels(spark, sample_dir("sf0.1"))
    labels_df.filter(~is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_dir('sf0.1')}/documents.parquet"
    )
    scored_df = quality_verdicts(spark, str(tmp_path)).filter(
        is_held_out() & ~F.col("base_failed")
    )
    is_kept, is_high_quality = np.array(
        rows(scored_df.join(labels_df, "doc_id"), "kept", "quality"), bool
    ).T
    assert is_kept[is_high_quality].mean() > 0.99
    assert is_kept[~is_high_quality].mean() < 0.05
