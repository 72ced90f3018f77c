"""Tests for the corpus pipeline stages, individually and end to end."""

import random

import pytest

import corpus_pipeline
from mealmart.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import documents, prose, table, with_conflicting_columns

BENCHMARK_ITEM = prose(random.Random(0), 30)
N_CLEAN = 200


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, prose(rng, 80, lang), lang, "src0")
        for n, lang in enumerate(["aa", "bb"] * 100)
    ]
    rows[0] = (0, rows[0][1], None, None)
    rows[2] = (2, prose(rng, 100_000), "aa", "src0")
    rows += [
        (300, None, "aa"),
        (301, "1 2 3", "aa"),
        (302, " ".join(prose(rng, 30, lang) for lang in ("aa", "bb", "cc")), "cc"),
        (310, rows[4][1], "aa"),
        (311, rows[6][1] + " kalo", "aa"),
        (None, prose(rng, 50), "aa"),
        rows[8],
        (320, f"{prose(rng, 50)} {BENCHMARK_ITEM.upper()[:-3]} {prose(rng, 50)}", "aa"),
    ]
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, "benchmark", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_stages_filter_expected_rows_and_match_end_to_end_run(
    spark, corpus_dir, tmp_path
):
    docs, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = with_conflicting_columns(
            docs, "score", "component_id", "matches", "epoch"
        )
        stage(spark, input_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert (
            tuple(docs.columns) == DOCUMENT_COLUMNS
            and docs.where("lang IS NULL").isEmpty()
        )
        ids_by_stage[name] = [
            row.doc_id for row in docs.orderBy("doc_id").select("doc_id").collect()
        ]

    clean_ids = list(range(N_CLEAN))
    assert ids_by_stage["language_id"] == [
        None,
        *sorted([*clean_ids, 8]),
        310,
        311,
        320,
    ]
    assert ids_by_stage["near_duplicates"] == [*clean_ids, 320]
    assert ids_by_stage["decontamination"] == clean_ids
    assert set(ids_by_stage["mixing"]) < set(clean_ids)

    stored_rows = corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == ids_by_stage["mixing"]
    assert stored_rows[-1].start == sum(row.n_tokens for row in stored_rows[:-1])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus_dir, stage):
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []
