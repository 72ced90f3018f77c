"""Corpus pipeline: language ID, near-deduplication, decontamination, mixing and tokenization.

Every stage takes (spark, docs, sf_dir) and processes the previous stage's full output, without
subsampling its input or truncating texts. All but the last return the `documents` schema. Extra
input columns are ignored, and empty input yields empty output. This module is part of
`mealmart.llm`.

    python corpus_pipeline.py CORPUS STORE
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm import corpus
from mealmart.llm.corpus import DOCUMENT_COLUMNS
from mealmart.llm.decontamination import flag_contamination
from mealmart.llm.jaccard_join import near_duplicate_classes
from mealmart.llm.language_id import LanguageModel
from mealmart.llm.queries import build_production_mix, write_and_summarise_token_store
from mealmart.operators.dedup import first_per_key
from mealmart.runtime.scratch import materialize, scope
from mealmart.session import build_session

MIN_LANGUAGE_SCORE = 0.5
# Fraction of tokens retained in the mix. Documents are sampled without replacement so that doc_id
# remains a unique key in the token store.
MIX_BUDGET_RATIO = 0.8


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language and set `lang` to the predicted language.

    The model is trained on rows with a language label; if there are none, all rows are dropped.
    Null texts and texts without letters are dropped. Duplicate rows are kept or dropped together.
    """
    predictions = LanguageModel.fit(docs).identify(docs.select(*DOCUMENT_COLUMNS))
    accepted = predictions.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate cluster.

    Null and blank texts never count as duplicates. Rows with a null doc_id are dropped, and rows
    sharing a doc_id are deduplicated to the first one, ordered by the remaining columns.
    """
    clusters = near_duplicate_classes(docs)
    canonical_ids = clusters.where(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = docs.select(*DOCUMENT_COLUMNS).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return first_per_key(canonical_docs, "doc_id", DOCUMENT_COLUMNS[1:])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    benchmark = corpus.read(spark, sf_dir, "benchmark")
    flagged = flag_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark)
    return flagged.where(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the target mixture weights.

    A null language or source is treated as `unknown`, a null text uses none of the token budget,
    and duplicate rows are sampled together.
    """
    mix = build_production_mix(share=MIX_BUDGET_RATIO, max_epochs=1)
    return mix.draw(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs and return doc_id, start, n_tokens and ids_crc32.

    Null texts are treated as empty.
    """
    return write_and_summarise_token_store(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", draw_mix),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, stages: list = STAGES) -> DataFrame:
    """Apply the stages to `documents`, materializing each result as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name, supersedes=docs)
    return docs


def main() -> None:
    """Run the pipeline, write a persistent token store and clean up intermediate data."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="new folder for the token ids")
    parser.add_argument("--tokenizer-dir", help="default: the variable TOKENIZER_DIR")
    args = parser.parse_args()
    spark = build_session("mealmart corpus pipeline")
    with scope(spark):
        write_and_summarise_token_store(
            run(spark, args.corpus, STAGES[:-1]), args.store, args.tokenizer_dir
        )


if __name__ == "__main__":
    main()
