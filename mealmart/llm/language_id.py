"""Language identification with support for multilingual documents.

Each language has a distribution over letters and letter trigrams, which gives every word a
likelihood per language. A document is modelled as a mixture, with each word drawn from one
language. Expectation-maximisation (EM) estimates the mixture weights. Languages are added only
while each improves the log-likelihood by more than a penalty logarithmic in the word count.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.llm.columns import with_struct_fields
from mealmart.llm.words import Words
from mealmart.llm.workers import iter_text_chunks, prepare_workers, text_udf

UNDETERMINED_LANGUAGE = "und"

# N-grams are hashed into a fixed number of buckets, so a model takes half a megabyte per language.
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256
# Weight of the mean distribution added to each language, so no n-gram has zero probability.
_SMOOTHING = 0.01
# Each letter appears in three trigrams; giving each full weight would overstate the evidence.
_NGRAM_OVERLAP = 3
# Floor on a word's likelihood relative to its best language, as it may be a name or a loanword.
_OUTLIER_WORD_PROBABILITY = 1e-3
_EM_STEPS = 8
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of n-gram buckets against the pooled distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on the n-gram counts of all rows with a `lang` and a `text`, without sampling."""
        prepare_workers(docs.sparkSession)
        labelled_docs = docs.select("lang", "text").dropna(subset="lang")
        if labelled_docs.select("lang").distinct().count() > _MAX_LANGUAGES:
            raise ValueError(f"lang holds more than {_MAX_LANGUAGES} different values")
        partial_counts = labelled_docs.mapInArrow(
            _count_ngrams, "lang string, bucket bigint, n bigint"
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

        languages = sorted(totals["lang"].unique().to_pylist())
        lang_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((len(languages), _N_BUCKETS))
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        lang_probs = counts / counts.sum(axis=1, keepdims=True)
        pooled_probs = lang_probs.sum(axis=0) / max(len(languages), 1) + 1 / _N_BUCKETS
        return cls(
            tuple(languages),
            np.log(lang_probs / pooled_probs + _SMOOTHING).astype(np.float32),
        )

    def identify(self, docs: DataFrame, penalty: float = 2.0) -> DataFrame:
        """Add lang_pred, score and languages to `docs`, using the full text as the only input.

        `languages` lists the selected languages by descending share of words, and `lang_pred` is
        the first. `score` is its share times the probability that the best single language is
        among those selected. Ties are broken alphabetically.

        A text that is null or has no letters gets `und` with score 0, as does every text if the
        model has no languages. Duplicate rows each get a result, existing columns with the output
        names are overwritten, and empty input gives an empty result.

        Args:
            penalty: Log-likelihood gain needed to add a language, in units of log(1 + word count).
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def infer(texts: list[str]) -> list[tuple]:
            return broadcast_model.value._infer(texts, penalty)

        return with_struct_fields(
            docs, text_udf(docs.sparkSession, infer, _RESULT_SCHEMA)("text")
        )

    def _infer(self, texts: list[str], penalty: float) -> list[tuple]:
        results = [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(texts)
        valid_indices = [
            index for index, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if not valid_indices or not self.languages:
            return results

        words = Words.of_letters([texts[index] for index in valid_indices])
        unigrams, trigrams = _hash_ngrams_to_buckets(words)
        word_log_ratios = np.array(
            [
                np.add.reduceat(
                    row.take(unigrams) + row.take(trigrams), words.starts - 1
                )
                for row in self.log_ratios
            ]
        )
        likelihoods = (
            np.exp((word_log_ratios - word_log_ratios.max(axis=0)) / _NGRAM_OVERLAP)
            + _OUTLIER_WORD_PROBABILITY
        )
        weights, confidences = select_mixtures(
            likelihoods, np.diff(words.bounds), penalty
        )

        for index, mixture, confidence in zip(
            valid_indices, weights.T.tolist(), confidences.tolist()
        ):
            detected_langs = [
                entry for entry in zip(self.languages, mixture) if entry[1] > 0
            ]
            detected_langs.sort(key=lambda entry: -entry[1])
            results[index] = (
                detected_langs[0][0],
                min(detected_langs[0][1] * confidence, 1.0),
                detected_langs,
            )
        return results


def select_mixtures(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language mixture weights and confidence, using forward selection.

    Start with the best single language, then add others in order of their weight in the full
    mixture until the log-likelihood gain no longer exceeds the penalty. The confidence is the
    probability that the best single language is among those selected.

    Args:
        likelihoods: One row per language and one column per word, with documents concatenated.
        n_words: The word count of each document; must be positive.
    """
    n_languages = len(likelihoods)
    doc_indices = np.arange(len(n_words))
    single_lang_loglik = _sum_per_document(
        np.log(likelihoods, dtype=np.float64), n_words
    )
    best_lang = single_lang_loglik.argmax(axis=0)
    best_loglik = single_lang_loglik.max(axis=0)
    weights = np.zeros(single_lang_loglik.shape)
    weights[best_lang, doc_indices] = 1

    full_weights, full_loglik = _fit_mixture_weights(
        likelihoods, n_words, np.ones(single_lang_loglik.shape, bool)
    )
    full_weights[best_lang, doc_indices] = np.inf
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    min_gain = penalty * np.log1p(n_words)
    is_active = full_loglik > best_loglik + min_gain
    for mixture_size in range(2, n_languages + 1):
        active_docs = np.flatnonzero(is_active)
        if not len(active_docs):
            break
        active_likelihoods = likelihoods.compress(np.repeat(is_active, n_words), axis=1)
        new_weights, new_loglik = _fit_mixture_weights(
            active_likelihoods,
            n_words[active_docs],
            rank[:, active_docs] < mixture_size,
        )
        is_accepted = new_loglik > best_loglik[active_docs] + min_gain[active_docs]
        weights[:, active_docs[is_accepted]], best_loglik[active_docs[is_accepted]] = (
            new_weights[:, is_accepted],
            new_loglik[is_accepted],
        )
        is_active[active_docs] = is_accepted & (
            full_loglik[active_docs] > new_loglik + min_gain[active_docs]
        )

    odds = np.exp(single_lang_loglik - single_lang_loglik.max(axis=0))
    return weights / weights.sum(axis=0), (odds * (weights > 0)).sum(axis=0) / odds.sum(
        axis=0
    )


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_words: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in `lang_mask` and return the weights and log-likelihoods."""
    weights = lang_mask / lang_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        responsibilities = np.repeat(weights.astype(np.float32), n_words, axis=1)
        responsibilities *= likelihoods
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        weights = _sum_per_document(responsibilities, n_words) / n_words
    return weights, _sum_per_document(np.log(marginals, dtype=np.float64), n_words)


def _sum_per_document(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(n_words) - n_words, axis=-1)


def _hash_ngrams_to_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and centred trigram buckets of every symbol except the first and last.

    Word separators map to bucket 0, which is excluded from every language's counts.
    """
    prev_letters = words.symbols[:-2]
    letters = words.symbols[1:-1]
    next_letters = words.symbols[2:]
    unigram_hashes = letters * np.uint32(0x9E3779B1)
    trigram_hashes = (
        unigram_hashes
        + prev_letters * np.uint32(0x85EBCA77)
        + next_letters * np.uint32(0xC2B2AE3D)
    )
    trigram_hashes *= letters != 0
    return tuple(
        (hashes >> 32 - _BUCKET_BITS).astype(np.intp)
        for hashes in (unigram_hashes, trigram_hashes)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language and bucket, pre-aggregating each partition before the shuffle."""
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for buckets in _hash_ngrams_to_buckets(Words.of_letters(texts)):
                    counts[lang.as_py()] += np.bincount(buckets, minlength=_N_BUCKETS)
    for lang, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )
