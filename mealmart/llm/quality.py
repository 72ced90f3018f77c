"""Document quality scoring by co-training two classifiers on separate feature views.

The content view uses text features: character-class bigrams, hashed word frequencies and repetition
rates. The metadata view uses only the source, language, declared size and mean line length. In each
co-training round, each classifier scores all unlabelled documents, and its confident predictions
become pseudo-labels for the other. Labelled rows held out from both classifiers are used to
calibrate each view, weight its pseudo-labels, and fit the weights that combine the two views.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.llm.columns import with_struct_fields
from mealmart.llm.learning import (
    fit_logistic,
    fit_logistic_distributed,
    log_loss,
    with_labels,
)
from mealmart.llm.words import Words, code_points, ngram_hashes, sorted_distinct
from mealmart.llm.workers import eager_shuffle_cleanup, text_udf
from mealmart.operators.frames import unique_column_name
from mealmart.runtime.scratch import materialize, scope

VIEWS = ("content", "metadata")

# Character classes used by the content view.
_CAPITAL, _LETTER, _DIGIT, _SPACE, _PAUSE, _SYMBOL = _KINDS = range(6)
_WORD_BUCKETS = 32
_N_CONTENT_FEATURES = len(_KINDS) ** 2 + _WORD_BUCKETS + 4
_N_METADATA_FIELDS = 4
_METADATA_BUCKETS = 1024
# Labelled rows are split into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 4


class _Rows(NamedTuple):
    """Feature matrices for both views, with ground-truth labels or pseudo-labels."""

    content: np.ndarray
    metadata: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Rows":
        def to_matrix(view: str, n_features: int) -> np.ndarray:
            return (
                table[view]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, n_features)
            )

        return cls(
            to_matrix("content", _N_CONTENT_FEATURES),
            to_matrix("metadata", _N_METADATA_FIELDS),
            table["label"].to_numpy(),
        )


@dataclass(frozen=True)
class _ContentClassifier:
    """Logistic regression on the content features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, rows: _Rows) -> "_ContentClassifier":
        n_rows = max(len(rows.labels), 1)
        mean = rows.content.sum(axis=0, dtype=np.float64) / n_rows
        scale = np.sqrt(np.square(rows.content - mean).sum(axis=0) / n_rows) + 0.05
        weights, intercept = fit_logistic(
            (rows.content - mean) / scale, rows.labels, ridge=1.0
        )
        return cls(weights / scale, intercept - mean @ (weights / scale))

    def refit(self, train_df: DataFrame) -> "_ContentClassifier":
        """Fit a new classifier on all rows of `train_df` (features, label, weight)."""
        value = F.col("value").cast("double")
        weight = F.col("weight")
        moments = (
            train_df.select(
                "weight", F.posexplode("features").alias("feature", "value")
            )
            .groupBy("feature")
            .agg(
                *(
                    F.sum(weight * power) / F.sum(weight)
                    for power in (value, value * value)
                )
            )
        )
        _, mean, second_moment = np.array(sorted(moments.collect())).T
        scale = np.sqrt(np.maximum(second_moment - np.square(mean), 0)) + 0.05
        initial_params = np.append(
            self.weights * scale, self.intercept + mean @ self.weights
        )
        weights, intercept = fit_logistic_distributed(
            train_df, mean, scale, 1.0, initial_params
        )
        return _ContentClassifier(weights / scale, intercept - mean @ (weights / scale))

    def margins(self, rows: _Rows) -> np.ndarray:
        return rows.content @ self.weights + self.intercept

    def margin(self, features: Column) -> Column:
        terms = F.zip_with(
            features,
            _double_array_literal(self.weights),
            lambda value, weight: value * weight,
        )
        return F.aggregate(
            terms, F.lit(float(self.intercept)), lambda acc, term: acc + term
        )


@dataclass(frozen=True)
class _MetadataClassifier:
    """Naive Bayes on the hashed metadata values. Unseen values do not affect the log-odds."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, rows: _Rows) -> "_MetadataClassifier":
        neg_counts, pos_counts = (
            np.bincount(
                rows.metadata[rows.labels == label].ravel(), minlength=_METADATA_BUCKETS
            )
            for label in (0, 1)
        )
        return cls._of_counts(neg_counts, pos_counts)

    def refit(self, train_df: DataFrame) -> "_MetadataClassifier":
        """Fit a new classifier on all rows of `train_df` (features, label, weight)."""
        counts = np.zeros((2, _METADATA_BUCKETS))
        exploded = train_df.select(
            "label", "weight", F.explode("features").alias("bucket")
        )
        for label, bucket, weight in (
            exploded.groupBy("label", "bucket").sum("weight").collect()
        ):
            counts[label, bucket] = weight
        return self._of_counts(*counts)

    @classmethod
    def _of_counts(
        cls, neg_counts: np.ndarray, pos_counts: np.ndarray, pseudocount: int = 10
    ) -> "_MetadataClassifier":
        n_neg = neg_counts.sum() / _N_METADATA_FIELDS
        n_pos = pos_counts.sum() / _N_METADATA_FIELDS
        base_rate = (n_pos + 1) / (n_neg + n_pos + 2)
        likelihood_ratios = (pos_counts / base_rate + pseudocount) / (
            neg_counts / (1 - base_rate) + pseudocount
        )
        return cls(np.log(likelihood_ratios), np.log(base_rate / (1 - base_rate)))

    def margins(self, rows: _Rows) -> np.ndarray:
        return self.weights[rows.metadata].sum(axis=1) + self.intercept

    def margin(self, buckets: Column) -> Column:
        weights = _double_array_literal(self.weights)
        intercept = F.lit(float(self.intercept))
        return F.aggregate(
            buckets, intercept, lambda acc, bucket: acc + weights[bucket]
        )


_Classifier = _ContentClassifier | _MetadataClassifier


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of two calibrated classifiers, combined by a weighted sum of their log-odds.

    Attributes:
        exchanged: Number of pseudo-labels each view generated in each co-training round.
    """

    classifiers: dict[str, _Classifier]
    view_weights: np.ndarray
    intercept: float
    exchanged: list[dict[str, int]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exchanges: int = 3,
        confidence: float = 0.95,
        max_examples: int = 40_000,
    ) -> "QualityModel":
        """Co-train on all `docs` using `labels` (doc_id, quality), where 1 is good and 0 is poor.

        Without usable labels, every score is 0.5.

        Args:
            confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
            max_examples: Maximum number of labelled documents to use, sampled by hash. This
                bounds driver memory; pseudo-labelled rows are never collected.
        """
        spark = docs.sparkSession
        with eager_shuffle_cleanup(spark), scope(spark):
            sample_key = F.xxhash64("doc_id", "text").alias("draw")
            views = docs.select("doc_id", sample_key, _views(docs).alias("views"))
            features = views.select("doc_id", "draw", "views.*")
            examples = materialize(
                with_labels(features, labels, "quality", max_examples), "views"
            )
            unlabelled = examples.where(F.col("label").isNull())
            labelled = _collect_sample(examples.dropna(subset="label"), max_examples)
            is_holdout = labelled["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
            seed_table = labelled.filter(~is_holdout)
            holdout = _Rows.of(labelled.filter(is_holdout))
            seed_df = spark.createDataFrame(
                seed_table, examples.select(*seed_table.column_names).schema
            )

            classifier_types = zip(VIEWS, (_ContentClassifier, _MetadataClassifier))
            uncalibrated = {
                view: classifier_type.fit(_Rows.of(seed_table))
                for view, classifier_type in classifier_types
            }
            classifiers, counts_by_round = (
                _calibrate_classifiers(uncalibrated, holdout),
                [],
            )
            for _ in range(exchanges):
                pseudo_label_counts = {}
                for student, teacher in zip(VIEWS, reversed(VIEWS)):
                    pseudo_labelled = _generate_pseudo_labels(
                        unlabelled, teacher, classifiers, holdout, confidence
                    )
                    uncalibrated[student], pseudo_label_counts[teacher] = (
                        _refit_with_pseudo_labels(
                            uncalibrated[student], student, seed_df, pseudo_labelled
                        )
                    )
                classifiers = _calibrate_classifiers(uncalibrated, holdout)
                counts_by_round.append(pseudo_label_counts)

        margins = np.column_stack(
            [classifiers[view].margins(holdout) for view in VIEWS]
        )
        return cls(
            classifiers,
            *fit_logistic(margins, holdout.labels, 2.0, prior=0.5),
            counts_by_round,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is high quality, and a score for each view.

        The full text is scored. Null text is treated as empty, and null metadata is a category of
        its own. Identical rows get identical scores. Existing columns with the same names as the
        outputs are overwritten. Empty input produces empty output.
        """
        views_col = unique_column_name("_views", docs)
        margins = [
            self.classifiers[view].margin(F.col(views_col)[view]).alias(view)
            for view in VIEWS
        ]
        docs_with_margins = docs.withColumn(views_col, _views(docs)).withColumn(
            views_col, F.struct(*margins)
        )
        weighted_margins = (
            F.col(views_col)[view] * w
            for view, w in zip(VIEWS, self.view_weights.tolist())
        )
        results = F.struct(
            _margin_to_probability(sum(weighted_margins) + self.intercept).alias(
                "score"
            ),
            *(
                _margin_to_probability(F.col(views_col)[view]).alias(f"{view}_score")
                for view in VIEWS
            ),
        )
        return with_struct_fields(docs_with_margins, results).drop(views_col)


def _refit_with_pseudo_labels(
    classifier: _Classifier, view: str, labelled: DataFrame, pseudo_labelled: DataFrame
) -> tuple[_Classifier, int]:
    """Refit on ground truth and pseudo-labels; return the classifier and the pseudo-label count."""
    ground_truth = labelled.withColumns(
        {"weight": F.lit(1.0), "is_given": F.lit(False)}
    )
    examples = ground_truth.unionByName(
        pseudo_labelled.withColumn("is_given", F.lit(True))
    )
    view_examples = examples.select(
        "draw", F.col(view).alias("features"), "label", "weight", "is_given"
    )
    with scope(labelled.sparkSession):
        train_df = materialize(view_examples.distinct().drop("draw"), "lessons")
        n_rows, n_pseudo_labels = train_df.agg(
            F.count("*"), F.count_if("is_given")
        ).first()
        return (classifier.refit(train_df) if n_rows else classifier), n_pseudo_labels


def _calibrate_classifiers(
    classifiers: dict[str, _Classifier], holdout: _Rows
) -> dict[str, _Classifier]:
    """Calibrate each view's log-odds on the holdout set with Platt scaling."""
    calibrated = {}
    for view, classifier in classifiers.items():
        (slope,), shift = fit_logistic(
            classifier.margins(holdout)[:, None], holdout.labels, 2.0, prior=1.0
        )
        calibrated[view] = type(classifier)(
            slope * classifier.weights, slope * classifier.intercept + shift
        )
    return calibrated


def _compute_skill_score(classifier: _Classifier, holdout: _Rows) -> float:
    """Return the relative reduction in holdout log loss compared with predicting the base rate."""
    base_odds = (holdout.labels.sum() + 1) / ((1 - holdout.labels).sum() + 1)
    baseline_loss = log_loss(
        np.full(len(holdout.labels), np.log(base_odds)), holdout.labels
    )
    return float(
        1
        - (log_loss(classifier.margins(holdout), holdout.labels) + 1)
        / (baseline_loss + 1)
    )


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    view: str,
    classifiers: dict[str, _Classifier],
    holdout: _Rows,
    confidence: float,
) -> DataFrame:
    """Return all documents that a view classifies confidently, with a `label` and a `weight`.

    A weak classifier is often confident by chance, so pseudo-labels are weighted by its skill
    score. No pseudo-labels are generated unless that score is positive.
    """
    probability = _margin_to_probability(classifiers[view].margin(F.col(view)))
    skill_score = F.lit(_compute_skill_score(classifiers[view], holdout))
    return unlabelled.where(
        (skill_score > 0) & (F.abs(probability - 0.5) >= confidence - 0.5)
    ).select(
        "draw",
        *VIEWS,
        (probability > 0.5).cast("int").alias("label"),
        skill_score.alias("weight"),
    )


def _collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` distinct rows, in an order that does not depend on partitioning."""
    columns = ("draw", *VIEWS, "label")
    return df.select(*columns).distinct().orderBy(*columns).limit(max_rows).toArrow()


def _views(docs: DataFrame) -> Column:
    content = text_udf(docs.sparkSession, _extract_content_features, "array<float>")(
        "text"
    )
    mean_line_bytes = F.octet_length("text") / (F.regexp_count("text", F.lit("\n")) + 1)
    fields = (
        "source",
        "lang",
        *(F.floor(F.log2(size)) for size in ("n_chars", mean_line_bytes)),
    )
    buckets = (
        F.pmod(F.hash(F.lit(i), field), _METADATA_BUCKETS)
        for i, field in enumerate(fields)
    )
    return F.struct(content.alias("content"), F.array(*buckets).alias("metadata"))


def _extract_content_features(texts: list[str]) -> list[np.ndarray]:
    """Extract relative frequencies in [0, 1], square-root transformed to amplify small values."""
    words = Words.between_spaces(texts, fold_case=True)
    features = []
    for text, hashes in zip(texts, words.per_text(words.hashes())):
        char_classes = _build_char_class_table().take(code_points(text))
        bigram_counts = np.bincount(
            char_classes[:-1] * len(_KINDS) + char_classes[1:],
            minlength=len(_KINDS) ** 2,
        )
        bucket_counts = np.bincount(
            hashes.view(np.int64) % _WORD_BUCKETS, minlength=_WORD_BUCKETS
        )
        trigrams = ngram_hashes(hashes, 3)
        duplicate_counts = [
            len(ngrams) - len(sorted_distinct(ngrams)) for ngrams in (hashes, trigrams)
        ]
        word_features = np.append(
            bucket_counts,
            [*duplicate_counts, np.count_nonzero(hashes[1:] == hashes[:-1]), 1],
        )
        frequencies = np.append(
            bigram_counts / max(len(text), 1), word_features / max(len(hashes), 1)
        )
        features.append(np.sqrt(frequencies).astype(np.float32))
    return features


@cache
def _build_char_class_table() -> np.ndarray:
    def classify_char(char: str) -> int:
        if unicodedata.category(char)[0] in "LM":
            return _CAPITAL if char.isupper() else _LETTER
        if char.isspace():
            return _SPACE
        return _DIGIT if char.isdigit() else _PAUSE if char in ".,;:。，、" else _SYMBOL

    table = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    table[:0x10000] = [classify_char(chr(code_point)) for code_point in range(0x10000)]
    return table


def _margin_to_probability(margin: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(margin / 2)


def _double_array_literal(values: np.ndarray) -> Column:
    """Build a double array from a single string literal to avoid one Spark call per element."""
    return F.split(F.lit(" ".join(map(repr, values.tolist()))), " ").cast(
        "array<double>"
    )
