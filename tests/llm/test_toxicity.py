"""Tests for the k-NN toxicity model. The insults are synthetic nonsense words."""

import random

import numpy as np
import pytest

from mealmart.llm.block_max import BlockMaxIndex
from mealmart.llm.toxicity import ToxicityModel
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

INSULTS = ["grobnik", "zarfle", "quux", "blixt", "wrongle"]
N_LABELLED = 400


def make_sparse_vectors(rng, count, n_terms):
    """Generate random sparse vectors with few distinct weights, so that many scores tie."""
    term_lists = (
        sorted(rng.sample(range(n_terms), rng.randint(1, 5))) for _ in range(count)
    )
    return [
        (np.array(t), np.array(rng.choices([0.25, 0.5, 1.0], k=len(t))))
        for t in term_lists
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    rows = []
    for doc_id in range(N_LABELLED + 200):
        words = prose(rng, rng.randint(20, 300)).split()
        toxic = int(rng.random() < 0.2)
        words += rng.choices(INSULTS, k=toxic * (1 + len(words) // 50))
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, None, toxic) for doc_id, _, toxic in corpus[:N_LABELLED]]
    docs = documents(spark, [row[:2] for row in corpus])
    return ToxicityModel.fit(
        with_conflicting_columns(docs, "label"), table(spark, "labels", labels)
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_search_matches_brute_force(block_size):
    rng = random.Random(block_size)
    vectors = make_sparse_vectors(rng, 500, 30)
    dense = np.zeros((len(vectors), 32))
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        row[terms] = weights
    index = BlockMaxIndex(vectors, 32, block_size)
    for terms, weights in make_sparse_vectors(rng, 200, 32):
        scores = dense[:, terms] @ weights
        top_ids = [i for i in np.argsort(-scores, kind="stable")[:7] if scores[i] > 0]
        actual_ids, actual_scores = index.nearest((terms, weights), 7)
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            top_ids,
            scores[top_ids].tolist(),
        )


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(
        [(np.array([0]), np.array([n / 1000])) for n in range(1000)], 1, 10
    )
    opened_blocks, original_open = [], index._open

    def spy_open(blocks, *args):
        opened_blocks.extend(blocks)
        return original_open(blocks, *args)

    monkeypatch.setattr(index, "_open", spy_open)
    assert index.nearest((np.array([0]), np.array([1.0])), 2)[0].tolist() == [999, 998]
    assert len(opened_blocks) < 10


def test_unseen_documents_get_accurate_and_calibrated_scores(spark, corpus, model):
    unseen = corpus[N_LABELLED:]
    scored = collect_by_id(model.score(documents(spark, [row[:2] for row in unseen])))
    errors = np.array([scored[doc_id].score - toxic for doc_id, _, toxic in unseen])
    assert np.mean(np.abs(errors) > 0.5) < 0.02 and abs(errors.mean()) < 0.03


def test_evidence_lists_nearest_examples_by_cosine_similarity(spark, corpus, model):
    def to_dense(vector):
        return np.bincount(*vector, minlength=len(model.vocabulary) + 1)

    dense = np.array(
        [to_dense(v) for v in model.vectors([text for _, text, _ in corpus])]
    )
    for row in model.score(
        documents(spark, [row[:2] for row in corpus[-60:]])
    ).collect():
        cosines = dense[:N_LABELLED] @ dense[row.doc_id]
        top_cosines = sorted(cosines[cosines > 0], reverse=True)[: model.neighbours]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            top_cosines
        )
        for neighbour in row.evidence:
            assert neighbour.toxic == corpus[neighbour.example][2]
            assert neighbour.similarity == pytest.approx(cosines[neighbour.example])


def test_neighbours_include_examples_without_discriminative_terms(spark, corpus, model):
    assert sorted(model.example_ids) == list(range(N_LABELLED))
    rows = [(1, "plain words"), (2, "plain " * 5000 + "quux")]
    for row in model.score(documents(spark, rows)).collect():
        assert [neighbour.toxic for neighbour in row.evidence] == [0] * model.neighbours
        assert (
            min(neighbour.similarity for neighbour in row.evidence) > 0.98
            and row.score < 0.1
        )


def test_score_handles_edge_case_rows(spark, model):
    long_text = "kalo " * 200_000 + "Grobniks! " * 4000
    rows = [
        (1, None),
        (2, ""),
        (3, "quux zarfle"),
        (3, "quux zarfle"),
        (None, "😀"),
        (5, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "evidence")
    scored = model.score(docs).collect()
    assert [bool(row.evidence) for row in scored] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert scored[0].score == scored[1].score == scored[4].score < 0.1
    assert scored[2].score == scored[3].score > 0.5
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n_docs", [0, 3])
def test_scores_are_neutral_without_valid_labels(spark, n_docs):
    docs = documents(spark, [(1, "quux"), (2, "kalo"), (None, "mi")])
    labels = table(spark, "labels", [(1, 1, 0), (1, 1, 1), (2, 1, None), (None, 1, 1)])
    model = ToxicityModel.fit(docs.limit(n_docs), labels)
    assert {row.score for row in model.score(docs).collect()} == {0.5}
