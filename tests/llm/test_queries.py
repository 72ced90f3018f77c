"""Tests that run the corpus queries on the sample tables through the CLI."""

import html
import re

import pandas as pd
import pytest

from mealmart.llm.__main__ import main


@pytest.fixture
def result(sample_dir, tmp_path):
    """Return a function that runs a query and joins its output to a sample table by ID."""

    def run_query(query, table):
        main([query, sample_dir, str(tmp_path / query)])
        input_df = pd.read_parquet(f"{sample_dir}/{table}.parquet")
        output_df = pd.read_parquet(tmp_path / query)
        return output_df.merge(
            input_df, on=input_df.columns[0], suffixes=("", "_given")
        )

    return run_query


def test_flags_exactly_the_documents_containing_benchmark_items(result, sample_dir):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text
    df = result("benchmark_contamination", "documents")
    contains_item = df.text.map(lambda text: any(item in text for item in items))
    assert contains_item.any() and df.contaminated.equals(contains_item)


def test_only_identical_texts_share_a_fingerprint(result):
    df = result("document_fingerprints", "documents")
    assert df.fingerprint.nunique() == df.text.nunique() < len(df)


def test_main_text_matches_article_element(result):
    def extract_article_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    df = result("page_main_text", "pages")
    assert df.text.tolist() == df.html.map(extract_article_text).tolist()


def test_held_out_toxicity_precision_and_recall(result):
    df = result("toxicity_scores", "labels").query("held_out")
    true_positives = (df.predicted & df.toxic).sum()
    assert (
        true_positives >= 0.8 * df.predicted.sum()
        and true_positives >= 0.5 * df.toxic.sum()
    )


def test_held_out_quality_accuracy(result):
    df = result("quality_scores", "labels").query("held_out")
    assert (df.keep == df.quality).mean() >= 0.97


def test_training_mix_matches_language_weights(result):
    tokens_by_lang = result("training_mix", "documents").groupby("lang").n_tokens.sum()
    expected_weights = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
    assert (tokens_by_lang / tokens_by_lang.sum()).to_dict() == pytest.approx(
        expected_weights, abs=0.03
    )
