"""Queries that run each corpus operator with production settings on the full corpus tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm import corpus, fingerprints, jaccard_join, token_store
from mealmart.llm.decontamination import flag_contamination
from mealmart.llm.html_extraction import extract_main_text
from mealmart.llm.language_id import LanguageModel
from mealmart.llm.line_dedup import deduplicate_lines
from mealmart.llm.mixing import MixLevel, MixConfig
from mealmart.llm.quality import QualityModel
from mealmart.llm.toxicity import ToxicityModel
from mealmart.runtime import scratch

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# Tokenizer file name under TOKENIZER_DIR, and the EOS token id appended to each document.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Curated sources by domain; all others default to `web`. Sources are weighted equally.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
    "forums": ("src9", "src10", "src11", "src12"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the matches and their edit distances."""
    docs, benchmark = (
        corpus.read(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "matches"
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's fingerprint for diffing against a later version."""
    fingerprint = fingerprints.fingerprint(fingerprints.hash_paragraphs("text"))
    return corpus.read(spark, sf_dir, "documents").select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(corpus.read(spark, sf_dir, "pages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training split and return each document's toxicity score and nearest examples."""
    docs = corpus.read(spark, sf_dir, "documents")
    model = ToxicityModel.fit(docs, _read_training_labels(spark, sf_dir))
    return model.score(docs).select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line to within one character or a few words."""
    docs = corpus.read(spark, sf_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs, by_words=True)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.near_duplicate_classes(corpus.read(spark, sf_dir, "documents"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read back a summary of each."""
    return write_and_summarise_token_store(corpus.read(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit without the held-out labels and return each document's quality score and `keep` flag."""
    docs = corpus.read(spark, sf_dir, "documents")
    model = QualityModel.fit(docs, _read_training_labels(spark, sf_dir))
    return model.score(docs).select(
        "doc_id",
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).alias("keep"),
        "content_score",
        "metadata_score",
        corpus.held_out().alias("held_out"),
    )


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a training mix the size of the corpus, using each document at most four times."""
    samples = build_production_mix(share=1.0, max_epochs=4).draw(
        corpus.read(spark, sf_dir, "documents")
    )
    return samples.select(
        "doc_id", "lang", "source", "leaf", "n_tokens", "epoch", "draw_order"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training split and identify each document's languages."""
    docs = corpus.read(spark, sf_dir, "documents")
    model = LanguageModel.fit(docs.where(~corpus.held_out()))
    return model.identify(docs).select(
        "doc_id", corpus.held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def build_production_mix(share: float, max_epochs: int) -> MixConfig:
    """Build the domain, language and source hierarchy with its target weights."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = (
        MixLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel("source"),
    )
    return MixConfig(levels, share=share, max_epochs=max_epochs)


def write_and_summarise_token_store(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, and read back each document's doc_id, start, n_tokens and ids_crc32.

    Args:
        folder: New directory for the store; defaults to one in the shared scratch space.
        tokenizer_dir: Defaults to the TOKENIZER_DIR environment variable.
    """
    spark = docs.sparkSession
    folder = folder or scratch.new_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store.write_token_store(
        docs, folder, tokenizer_file, EOS_TOKEN_ID, word_by_word=True
    )
    stored_docs = token_store.read_token_store(spark, folder)
    return stored_docs.withColumn("ids_crc32", token_store.ids_crc32("ids")).drop("ids")


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return corpus.read(spark, sf_dir, "labels").where(~corpus.held_out())
