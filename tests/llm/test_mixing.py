"""Tests for token budgets against hand-computed values and sampling against a sequential scan."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mealmart.llm.mixing import MixLevel, MixConfig
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.builders import get_final_plan
from tests.support.comparison import assert_same_rows

# The first letter of a source is its domain.
LEVELS = (
    MixLevel("domain", {"w": 3, "b": 1}),
    MixLevel("lang", {"en": 2, "b/en": 1, "xx": 0}),
    MixLevel("source"),
)


def with_domain(docs):
    return docs.withColumn("domain", F.left("source", F.lit(1)))


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (120, 1, [30, 30, 30, 15, 15]),
        # w1 has too few tokens, so its shortfall is reallocated entirely to its sibling.
        (400, 1, [50, 150, 100, 50, 50]),
        # All of w/en is exhausted, so w/de covers the shortfall; the other domain is unaffected.
        (1200, 1, [50, 250, 600, 150, 150]),
        (1200, 2, [100, 500, 300, 150, 150]),
        # The shortfall propagates to the root only once the whole domain is exhausted.
        (2000, 1, [50, 250, 1000, 500, 200]),
        (10**6, 1, [50, 250, 1000, 5000, 200]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    leaf_sizes = [("en", "w1", 50), ("en", "w2", 250), ("de", "w1", 1000)]
    leaf_sizes += [("en", "b1", 5000), ("de", "b1", 200), ("xx", "w1", 9000)]
    docs = with_domain(
        table(spark, "documents", [(0, "", *leaf) for leaf in leaf_sizes])
    )
    mix = MixConfig(LEVELS, total_tokens=total, max_epochs=max_epochs, tokens="n_chars")
    actual = {tuple(row.path[1:]): row.budget for row in mix.budgets(docs).collect()}
    assert actual == {
        leaf[:2]: budget for leaf, budget in zip(leaf_sizes, expected, strict=False)
    }


@pytest.mark.usefixtures("as_if_large")
def test_samples_shortest_prefix_that_meets_each_leaf_budget(spark):
    rng = random.Random(1)
    sources = rng.choices(["w1", "w2", "b1", "b2"], [60, 3, 2, 35], k=4000)
    rows = [
        (doc_id, "word " * rng.randrange(30), rng.choice(["en", "de"]), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = with_domain(documents(spark, rows))
    mix = MixConfig(LEVELS, 0.7, max_epochs=3, seed=5)
    remaining_budgets = {
        "/".join(row.path): row.budget for row in mix.budgets(docs).collect()
    }
    assert sum(remaining_budgets.values()) == round(
        0.7 * sum(row[1].count("word") for row in rows)
    )

    all_samples = (
        replace(mix, share=3).draw(docs).orderBy("epoch", "draw_order").collect()
    )
    assert len(all_samples) == 3 * len(rows)
    expected, doc_ids_by_epoch = [], defaultdict(list)
    for sample in all_samples:
        doc_ids_by_epoch[sample.epoch].append(sample.doc_id)
        if remaining_budgets[sample.leaf] > 0:
            remaining_budgets[sample.leaf] -= sample.n_tokens
            expected.append(sample)
    sampled_df = mix.draw(docs.repartition(5))
    assert_same_rows(
        sampled_df.where("n_tokens > 0"),
        [sample for sample in expected if sample.n_tokens],
    )
    assert doc_ids_by_epoch[0] != doc_ids_by_epoch[
        1
    ] and "Python" not in get_final_plan(sampled_df)


def test_different_seeds_sample_different_documents(spark):
    docs = documents(spark, [(doc_id, "word") for doc_id in range(100)])
    sample_a, sample_b = (
        MixConfig([MixLevel("lang")], 0.5, seed=seed).draw(docs).collect()
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 50
    assert {row.doc_id for row in sample_a} != {row.doc_id for row in sample_b}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (1, "c"),
        (1, "c"),
        (2, None),
        (3, "d " * 10**6),
        (4, "", "en", "w1"),
    ]
    docs = with_conflicting_columns(
        with_domain(documents(spark, rows)), "epoch", "path", "_leaf", "n_tokens"
    )
    sampled_df = (
        MixConfig(LEVELS)
        .draw(docs)
        .select("doc_id", "n_tokens", "leaf", "epoch", "path")
    )
    sizes = [(None, 2), (1, 1), (1, 1), (2, 0), (3, 10**6)]
    assert_same_rows(
        sampled_df, [(*size, "unknown/unknown/unknown", 0, "x") for size in sizes]
    )
    assert MixConfig(LEVELS).draw(docs.limit(0)).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixLevel("lang", {"en": -1})
