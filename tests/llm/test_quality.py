"""Tests for co-training on a synthetic corpus with deliberately corrupted low-quality documents."""

import random

import numpy as np
import pytest

from mealmart.llm.learning import fit_logistic, fit_logistic_distributed, sigmoid
from mealmart.llm.quality import QualityModel
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

CORRUPTIONS = {
    "none": lambda words: words,
    "shouted": lambda words: [f"{word.upper()}!!" for word in words],
    "stuttered": lambda words: [
        word for word in words[:4] for _ in range(len(words) // 4)
    ],
}


def corpus(rng, corruptions, source=None):
    """Yield one document per entry in `corruptions`. Corrupted ones default to the source `farm`."""
    for doc_id, corruption in enumerate(corruptions):
        text = " ".join(
            CORRUPTIONS[corruption](prose(rng, rng.randint(40, 120)).split())
        )
        yield doc_id, text, "aa", source or (
            "press" if corruption == "none" else "farm"
        )


@pytest.fixture(scope="module")
def models(spark):
    """Fit models with and without co-training. Only unlabeled rows have the second corruption type."""
    corruptions = ["none", "shouted"] * 150 + [
        "none",
        "none",
        "shouted",
        "stuttered",
    ] * 200
    docs = with_conflicting_columns(
        documents(spark, corpus(random.Random(1), corruptions)), "label", "content"
    )
    label_rows = [
        (doc_id, int(corruption == "none"), None)
        for doc_id, corruption in enumerate(corruptions[:300])
    ]
    labels = table(spark, "labels", label_rows)
    return {
        n: QualityModel.fit(docs, labels, exchanges=n, confidence=0.9) for n in (0, 2)
    }


def test_content_view_learns_new_corruption_from_metadata_pseudo_labels(spark, models):
    corruptions = ["none", "shouted", "stuttered"] * 30
    held_out_df = documents(
        spark, corpus(random.Random(2), corruptions, source="elsewhere")
    )

    def compute_accuracy(model, column):
        scored = collect_by_id(model.score(held_out_df))
        return np.mean(
            [
                (scored[n][column] > 0.5) == (c == "none")
                for n, c in enumerate(corruptions)
            ]
        )

    assert compute_accuracy(models[0], "content_score") < 0.8
    assert (
        min(
            compute_accuracy(models[2], "content_score"),
            compute_accuracy(models[2], "score"),
        )
        > 0.95
    )
    assert all(min(label_counts.values()) > 0 for label_counts in models[2].exchanged)


def test_pseudo_labels_all_high_confidence_documents(spark):
    corruptions = ["none", "shouted"] * 2500
    docs = documents(spark, corpus(random.Random(3), corruptions))
    labels = table(
        spark, "labels", [(n, int(corruptions[n] == "none"), None) for n in range(300)]
    )
    model = QualityModel.fit(docs, labels, exchanges=1, confidence=0.9)
    assert model.exchanged == [{"content": 4700, "metadata": 4700}]


def test_handles_edge_case_rows(spark, models):
    long_spam_text = "kalo mi. " * 50 + "SALE!! " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀\0"),
        (4, long_spam_text, "aa", "farm"),
        (1, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "_views", "content_score"
    )
    scored = models[2].score(docs).collect()
    assert all(
        0 <= row[name] <= 1 for row in scored for name in ("score", "metadata_score")
    )
    assert (
        scored[0] == scored[4] and scored[3].score < 0.1 and scored[0]["_views"] == "x"
    )
    assert models[2].score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n_docs", [0, 2])
def test_scores_are_neutral_without_valid_labels(spark, n_docs):
    docs = documents(spark, [(1, "kalo"), (2, None)])
    labels = table(spark, "labels", [(1, 0, 0), (1, 1, 0), (2, None, 0), (3, 1, 0)])
    model = QualityModel.fit(docs.limit(n_docs), labels, exchanges=1)
    assert {row.score for row in model.score(docs).collect()} == {0.5}


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = (rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)).astype(int)
    weights, intercept = fit_logistic(features, labels, ridge=1.0)
    assert [*weights, intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_weighted_distributed_fit_matches_local_fit_on_repeated_rows(spark):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 2))
    repeats = rng.integers(1, 4, 300)
    labels = (rng.random(300) < sigmoid(features @ [2, -1] + 0.5)).astype(int)
    train_df = spark.createDataFrame(
        list(zip(features.tolist(), labels.tolist(), repeats.astype(float).tolist())),
        "features array<double>, label int, weight double",
    )
    actual = fit_logistic_distributed(
        train_df, np.zeros(2), np.ones(2), 1.0, np.zeros(3)
    )
    expected = fit_logistic(
        features.repeat(repeats, axis=0), labels.repeat(repeats), 1.0
    )
    assert np.append(*actual) == pytest.approx(np.append(*expected), abs=0.005)
