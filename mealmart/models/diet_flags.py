"""Predict diet flags from dish names, to impute missing flags and detect mislabelled dishes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import NON_VEG, VEG, fill_null, sum_or_zero
from mealmart.functions.text import words
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize

# Pseudo-count that smooths each term towards the prior, so rare terms carry little weight.
_SMOOTHING = 10.0


def predict_diet_flags(food: DataFrame) -> DataFrame:
    """Predict each dish's vegetarian probability with naive Bayes on name unigrams and bigrams.

    Predictions are leave-one-out: a dish's own label is subtracted from the counts when scoring it.
    """
    flag = F.col("veg_or_non_veg")
    dishes = materialize(
        food.select(
            "f_id",
            F.when(flag.isin(VEG, NON_VEG), flag).alias("known_flag"),
            words("item").alias("words"),
        ),
        "dishes",
    )
    is_veg, is_non_veg = (
        F.col("known_flag").eqNullSafe(f).cast("int") for f in (VEG, NON_VEG)
    )
    n_veg, n_non_veg = dishes.agg(sum_or_zero(is_veg), sum_or_zero(is_non_veg)).first()
    prior = (n_veg - is_veg + 1) / (n_veg + n_non_veg - is_veg - is_non_veg + 2)

    dish_terms = dishes.select(
        "f_id", "known_flag", F.explode_outer(_extract_ngrams()).alias("term")
    )
    term_counts = dish_terms.groupBy("term").agg(
        F.sum(is_veg).alias("veg"), F.sum(is_non_veg).alias("other")
    )
    smoothed_veg = F.col("veg") - is_veg + _SMOOTHING * prior
    smoothed_non_veg = F.col("other") - is_non_veg + _SMOOTHING * (1 - prior)
    log_likelihood_ratio = F.log(smoothed_veg / smoothed_non_veg) - _log_odds(prior)

    log_odds = _log_odds(prior) + fill_null(F.sum(log_likelihood_ratio), 0.0)
    probability = F.col("veg_probability")
    return (
        lookup(dish_terms, term_counts, "term")
        .groupBy("f_id", "known_flag")
        .agg((1 / (1 + F.exp(-log_odds))).alias("veg_probability"))
        .withColumn(
            "predicted_flag", F.when(probability >= 0.5, VEG).otherwise(NON_VEG)
        )
    )


def _extract_ngrams() -> Column:
    """Return the distinct unigrams and bigrams. Bigrams distinguish 'mock duck' from 'duck'."""
    next_words = F.slice("words", 2, F.array_size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_union("words", F.array_compact(bigrams))


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
