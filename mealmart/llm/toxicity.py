"""Toxicity scoring by exact k-nearest-neighbour search with TF-IDF cosine similarity.

A few abusive words make a long text toxic, but cosine similarity over all words would be dominated
by its topic. So only the terms (words and stems) associated with toxic labels get their own
dimension, weighted by corpus-wide IDF. All other words are pooled into one extra dimension, which
distinguishes an isolated abusive word in a long text from a text full of them. Each document's
nearest labelled examples are retrieved from a block-max index. Their votes are weighted by squared
similarity, and the result is calibrated on examples held out from feature selection.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mealmart.llm.block_max import EMPTY_VECTOR, BlockMaxIndex, SparseVector
from mealmart.llm.columns import with_struct_fields
from mealmart.llm.learning import fit_logistic, sigmoid, with_labels
from mealmart.llm.words import Words, ngram_hashes, sorted_distinct
from mealmart.llm.workers import eager_shuffle_cleanup, text_udf
from mealmart.operators.dedup import top_per_key
from mealmart.runtime.scratch import materialize, scope

# Stem words by truncating to this prefix length, which matches inflections and compounds.
_STEM_LENGTH = 4
# The pooled dimension is this weight times sqrt(word count), like the norm of separate dimensions.
_POOLED_WEIGHT = 0.5
# Weight of the base-rate prior in each vote.
_PRIOR_WEIGHT = 0.5
# One of these folds is held out from feature selection and used for calibration.
_CALIBRATION_FOLDS = 5
_RESULT_SCHEMA = "score double, evidence array<struct<example: bigint, toxic: int, similarity: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with parameters to calibrate votes into probabilities.

    Attributes:
        vocabulary: Term hashes in ascending order, aligned with `idf`.
        base_rate: Smoothed toxic rate among examples that contain no vocabulary terms.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    base_rate: float
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = 10,
        max_examples: int = 50_000,
        max_terms: int = 20_000,
    ) -> "ToxicityModel":
        """Fit the model on the `docs` labelled 0 or 1 in `labels` (doc_id, toxic).

        Duplicate texts count once per label. Without usable labels, every score is 0.5.

        Args:
            max_examples: Maximum number of labelled documents to train on, sampled by hash.
            max_terms: Maximum vocabulary size; the most discriminative terms are kept.
                Together, these limits bound the size of the model, which is broadcast.
        """
        spark = docs.sparkSession
        texts = docs.select("doc_id", "text")
        with eager_shuffle_cleanup(spark), scope(spark):
            labelled = with_labels(texts, labels, "toxic", max_examples).dropna(
                subset="label"
            )
            examples = materialize(_deduplicate_examples(labelled), "examples")
            training = examples.where("NOT calibrates")
            vocabulary = _select_discriminative_terms(
                _keep_first_per_key_and_label(training, "family", "text_hash"),
                max_terms,
            )
            bag_schema = "terms array<bigint>, counts array<bigint>"
            bag = text_udf(
                spark, partial(_count_terms, vocabulary=vocabulary), bag_schema
            )("text")
            idf = _compute_idf(texts.select(bag.terms.alias("terms")), len(vocabulary))
            featurized = examples.select(
                "text_hash", "label", "doc_id", "calibrates", bag.alias("bag")
            )
            return cls._of_examples(
                sorted(featurized.collect()), vocabulary, idf, neighbours
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole text is toxic, and `evidence` to `docs`.

        `evidence` lists the doc_id, label and cosine similarity of the nearest examples, closest
        first, with ties broken deterministically. Null, empty and wordless texts have no evidence
        and get the calibrated base rate. Identical texts get identical scores, existing output
        columns are overwritten, and empty input produces empty output.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: list[str]) -> list[tuple]:
            # Deduplicate before searching: texts with only pooled words all have the same vector.
            vectors = model.value.vectors(texts)
            keys = [(terms.tobytes(), weights.tobytes()) for terms, weights in vectors]
            unique_vectors = dict(zip(keys, vectors))
            results = {
                key: model.value._assess(vector)
                for key, vector in unique_vectors.items()
            }
            return [results[key] for key in keys]

        return with_struct_fields(
            docs, text_udf(docs.sparkSession, score_batch, _RESULT_SCHEMA)("text")
        )

    def vectors(self, texts: list[str]) -> list[SparseVector]:
        """Return an L2-normalized TF-IDF vector per text, or an empty one if it has no words."""
        return [_tf_idf(*bag, self.idf) for bag in _count_terms(texts, self.vocabulary)]

    @classmethod
    def _of_examples(
        cls, rows: list[Row], vocabulary: np.ndarray, idf: np.ndarray, neighbours: int
    ) -> "ToxicityModel":
        examples = [(row, _tf_idf(*map(np.array, row.bag), idf)) for row in rows]
        out_of_vocab_rows = [row for row, (terms, _) in examples if len(terms) <= 1]
        indexed = [(row, vector) for row, vector in examples if len(vector[0])]
        # Sort by pooled weight so similar weights share a block, tightening the block-max bounds.
        indexed.sort(key=lambda example: example[1][1][-1])
        model = cls(
            vocabulary,
            idf,
            BlockMaxIndex([vector for _, vector in indexed], len(vocabulary) + 1),
            np.array([row.doc_id for row, _ in indexed], np.int64),
            np.array([row.label for row, _ in indexed], np.int64),
            (sum(row.label for row in out_of_vocab_rows) + 0.5)
            / (len(out_of_vocab_rows) + 1),
            neighbours,
        )

        # Leave-one-out calibration: exclude each example from its own neighbours.
        wordless_rows = [row for row, (terms, _) in examples if not len(terms)]
        samples = [
            (model._log_odds(*EMPTY_VECTOR), row.label)
            for row in wordless_rows
            if row.calibrates
        ]
        for position, (row, vector) in enumerate(indexed):
            if row.calibrates:
                indices, similarities = model.index.nearest(vector, neighbours + 1)
                non_self = np.flatnonzero(indices != position)[:neighbours]
                samples.append(
                    (
                        model._log_odds(indices[non_self], similarities[non_self]),
                        row.label,
                    )
                )
        calibration = np.array(samples).reshape(-1, 2)
        (slope,), intercept = fit_logistic(
            calibration[:, :1], calibration[:, 1], ridge=2.0, prior=1.0
        )
        return replace(model, slope=max(slope, 0.0), intercept=intercept)

    def _assess(self, vector: SparseVector) -> tuple[float, list[tuple]]:
        indices, similarities = self.index.nearest(vector, self.neighbours)
        score = sigmoid(
            self.slope * self._log_odds(indices, similarities) + self.intercept
        )
        evidence = (
            self.example_ids[indices],
            self.example_labels[indices],
            similarities,
        )
        return float(score), list(zip(*(column.tolist() for column in evidence)))

    def _log_odds(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        weights = np.square(similarities)
        toxic_weight = (
            weights @ self.example_labels[indices] + _PRIOR_WEIGHT * self.base_rate
        )
        return math.log(toxic_weight / (weights.sum() + _PRIOR_WEIGHT - toxic_weight))


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate by text and label, and add `family`, a MinHash near-duplicates tend to share.

    Feature selection counts each family once; otherwise all of its rare words would look toxic.
    """

    def compute_minhashes(texts: list[str]) -> list[int]:
        words = Words.of_letters(texts)
        word_hashes = words.per_text(words.hashes())
        shingles = (
            ngram_hashes(hashes, min(max(len(hashes), 1), 3)) for hashes in word_hashes
        )
        return [
            int(hashes.view(np.int64).min(initial=2**63 - 1)) for hashes in shingles
        ]

    deduplicated = _keep_first_per_key_and_label(
        labelled.withColumn("text_hash", F.xxhash64("text")), "text_hash", "doc_id"
    )
    minhash = text_udf(labelled.sparkSession, compute_minhashes, "bigint")("text")
    is_holdout = F.pmod("family", F.lit(_CALIBRATION_FOLDS)) == 0
    return deduplicated.withColumn("family", minhash).withColumn(
        "calibrates", is_holdout
    )


def _keep_first_per_key_and_label(
    examples: DataFrame, key: str, order_by: str
) -> DataFrame:
    return top_per_key(examples, [key, "label"], [order_by], 1, "place").drop("place")


def _hash_terms(texts: list[str]) -> list[np.ndarray]:
    """Return the word and stem hashes of each text."""
    words = Words.of_letters(texts)
    term_hashes = np.column_stack([words.hashes(), ~words.hashes(_STEM_LENGTH)]).view(
        np.int64
    )
    return [terms.ravel() for terms in words.per_text(term_hashes)]


def _count_terms(
    texts: list[str], vocabulary: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a bag of words for each text, as (vocabulary indices, term counts).

    The last entry has index `len(vocabulary)` and represents the pooled dimension.
    """
    bags = []
    padded_vocab = np.append(vocabulary, 0)
    for terms in map(np.sort, _hash_terms(texts)):
        indices = np.searchsorted(vocabulary, terms)
        term_ids, counts = np.unique(
            indices[padded_vocab[indices] == terms], return_counts=True
        )
        bags.append(
            (np.append(term_ids, len(vocabulary)), np.append(counts, len(terms) // 2))
        )
    return bags


def _tf_idf(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    if not counts[-1]:
        return EMPTY_VECTOR
    term_weights = (1 + np.log(counts[:-1])) * idf[terms[:-1]]
    weights = np.append(term_weights, _POOLED_WEIGHT * math.sqrt(counts[-1]))
    return terms, weights / math.sqrt(weights @ weights)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select statistically significant terms that are at least twice as common in toxic examples.

    The likelihood-ratio threshold grows with the number of examples, because a larger sample has
    more rare terms that could pass by chance.
    """
    is_toxic = F.col("label") == 1
    n_toxic, n_clean = examples.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)

    def extract_distinct_terms(texts: list[str]) -> list[np.ndarray]:
        return list(map(sorted_distinct, _hash_terms(texts)))

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        """Return the log-likelihood of these label counts under their observed toxic rate."""
        total = toxic + clean
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0) for n in (toxic, clean)
        )

    terms = text_udf(examples.sparkSession, extract_distinct_terms, "array<bigint>")(
        "text"
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    selected_terms = (
        examples.select("label", terms.alias("terms"))
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
        .where(toxic / n_toxic >= 2 * clean / n_clean)
        .withColumn(
            "gain",
            split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean)),
        )
        .where(F.col("gain") >= math.log((n_toxic + n_clean) / 2))
        .orderBy(F.desc("gain"), "term")
        .limit(max_terms)
    )
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())


def _compute_idf(bags: DataFrame, n_terms: int) -> np.ndarray:
    """Compute each term's smoothed IDF, using the pooled term's frequency as the document count."""
    doc_freqs = np.zeros(n_terms + 1)
    term_counts = bags.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, count in term_counts.collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
