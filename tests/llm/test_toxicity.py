"""Tests for the factorization machine and the toxicity model. All toxic terms are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketline.llm.documents import read_documents, read_labels
from basketline.llm.factorization import FactorizationMachine, SparseFeatureMatrix
from basketline.llm.queries import is_held_out, toxicity_scores
from basketline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import collect_column, make_documents, random_text
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-0.5, rng.normal(size=6), rng.normal(size=(3, 6)))
    feature_sets = [[], [2], [0, 5], [0, 1, 3, 4]]

    def expected_probability(features: list[int]) -> float:
        pairwise_sum = sum(a @ b for a, b in combinations(model.factors.T[features], 2))
        logit = (
            model.bias
            + model.weights[features].sum()
            + pairwise_sum / max(len(features) - 1, 1)
        )
        return 1 / (1 + np.exp(-logit))

    assert model.probabilities(
        SparseFeatureMatrix(pa.array(feature_sets))
    ) == pytest.approx([*map(expected_probability, feature_sets)])


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    label_by_phrase = {
        "grubby zorbians": 1,
        "grubby carpets": 0,
        "edible zorbians": 0,
        "edible carpets": 1,
    }
    phrases = list(label_by_phrase) * 150
    docs_df = make_documents(
        spark, [f"{random_text(i, 12)} {phrase}" for i, phrase in enumerate(phrases)]
    )
    true_labels = [label_by_phrase[phrase] for phrase in phrases]
    labels_df = make_df(spark, LABELS_SCHEMA, list(enumerate(true_labels))[:400])

    def held_out_accuracy(rank: int) -> float:
        scored_df = score_toxicity(
            docs_df, fit_toxicity(docs_df, labels_df, rank=rank), threshold=0.5
        )
        return np.mean(
            np.equal(collect_column(scored_df, "predicted"), true_labels)[400:]
        )

    assert held_out_accuracy(rank=4) > 0.97
    assert held_out_accuracy(rank=0) < 0.8


def test_detects_toxic_term_regardless_of_case_inflection_and_position(spark):
    rng = random.Random(0)
    true_labels = [int(rng.random() < 0.2) for _ in range(300)]
    texts = [
        random_text(i, 40) + f" snorf{rng.choice('aeiou')}" * is_toxic
        for i, is_toxic in enumerate(true_labels)
    ]
    edge_case_labels = [(None, 1), (0, None), (1, 7), (999, 1), (2, true_labels[2])]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [*enumerate(true_labels), *edge_case_labels]
    )
    model = fit_toxicity(make_documents(spark, texts), labels_df)

    long_text = random_text(1_000, 50_000)
    test_df = make_documents(
        spark, ["You SNORFLINGS!", f"{long_text} snorfa.", long_text, "", None]
    )
    assert collect_column(score_toxicity(test_df, model), "predicted") == [
        1,
        1,
        0,
        0,
        0,
    ]
    assert rows(drop_toxic(test_df, model), "doc_id") == [(2,), (3,), (4,)]


def test_learns_rare_toxic_term_repeated_within_examples(spark):
    insults = (
        [" snorf"] * 27
        + [" blargo blargish blargen"] * 3
        + [" snorf" + " teapot" * 200]
    )
    texts = [random_text(i, 40) + "".join(insults[i : i + 1]) for i in range(300)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, int(i < len(insults))) for i in range(300)]
    )
    model = fit_toxicity(make_documents(spark, texts), labels_df)
    test_df = make_documents(
        spark, [random_text(1_000, 40) + word for word in (" blargest", " teapot")]
    )
    assert collect_column(score_toxicity(test_df, model), "predicted") == [1, 0]


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    shared_text = " ".join(f"word{i}" for i in range(400))
    texts = [random_text(i, 40) + " snorf" * (i < 30) for i in range(200)]
    texts += [f"{shared_text} snorf edit{i}" for i in range(300)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, int("snorf" in text)) for i, text in enumerate(texts)],
    )
    model = fit_toxicity(make_documents(spark, texts), labels_df)
    assert collect_column(
        score_toxicity(make_documents(spark, [shared_text, "snorf"]), model),
        "predicted",
    ) == [0, 1]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_documents(spark, ["some words", None, "other words"])
    model = fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_column(score_toxicity(docs_df, model), "predicted") == [0, 0, 0]


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    labelled_df = toxicity_scores(spark, data_dir).join(
        read_labels(spark, data_dir), "doc_id"
    )
    predicted, toxic = np.array(
        rows(labelled_df.filter("held_out"), "predicted", "toxic"), bool
    ).T
    assert toxic[predicted].mean() > 0.95
    assert predicted[toxic].mean() > 0.85


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.01")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_labels(spark, data_dir).withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, data_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, data_dir)
    )
