"""Tests for language identification using three synthetic languages."""

import random

import numpy as np
import pytest

from mealmart.llm import corpus, queries
from mealmart.llm.language_id import LanguageModel, select_mixtures
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, prose(rng, 100, lang), lang)
        for lang in ["aa"] * 40 + ["bb"] * 9 + ["cc"] * 3
    ]
    invalid_rows = [(1, None, "zz"), (2, "123", "zz"), (3, prose(rng, 9), None)]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, rows + invalid_rows), "bucket")
    )


def test_identifies_unseen_monolingual_texts(spark, model):
    rng = random.Random(2)
    rows = [(n, prose(rng, 1 + n, lang), lang) for n in range(40) for lang in SYLLABLES]
    for row in model.identify(documents(spark, rows)).collect():
        assert row.languages == [(row.lang, 1.0)] and row.lang_pred == row.lang
    assert model.languages == ("aa", "bb", "cc")


def test_recovers_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(3)
    mixtures = [
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
        {"aa": 200, "cc": 1},
    ]
    texts = [
        " ".join(prose(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    rows_by_id = collect_by_id(model.identify(documents(spark, enumerate(texts))))
    expected = [{"bb": 0.7, "aa": 0.3}, {"cc": 0.5, "aa": 0.3, "bb": 0.2}, {"aa": 1}]
    for doc_id, weights in enumerate(expected):
        assert dict(rows_by_id[doc_id].languages) == pytest.approx(weights, abs=0.02)
        assert rows_by_id[doc_id].score == pytest.approx(
            weights[rows_by_id[doc_id].lang_pred], abs=0.02
        )


def test_mixture_weights_maximize_likelihood():
    likelihoods = np.array([[1] * 70 + [0.05] * 30, [0.1] * 70 + [1] * 30], np.float32)
    weights, _ = select_mixtures(likelihoods, np.array([100]), penalty=1)
    grid = np.linspace(0, 1, 1001)[:, None]
    log_likelihoods = np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]).sum(
        axis=1
    )
    assert weights[0, 0] == pytest.approx(grid[log_likelihoods.argmax(), 0], abs=0.002)
    assert select_mixtures(likelihoods, np.array([100]), penalty=50)[0][
        :, 0
    ].tolist() == [1, 0]


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    long_mixed_text = prose(rng, 50_000) + " " + prose(rng, 150_000, "bb").upper()
    rows = [
        (1, None),
        (2, ""),
        (None, "12 \N{COMBINING ACUTE ACCENT} 😀"),
        (4, "字"),
        (4, "字"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, long_mixed_text)]), "score", "LANG_PRED"
    )
    actual = [
        (row.lang_pred, round(row.score, 2)) for row in model.identify(docs).collect()
    ]
    assert actual == [("und", 0)] * 3 + [("aa", 0.33)] * 2 + [("bb", 0.75)]
    assert model.identify(docs.limit(0)).collect() == []
    assert LanguageModel.fit(docs.limit(0)).identify(docs).tail(1)[0].lang_pred == "und"


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    ground_truth = corpus.read(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .join(ground_truth, "doc_id")
        .where("held_out")
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out_df.collect()]) > 0.98
