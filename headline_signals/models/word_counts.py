"""Multinomial naive Bayes implemented with aggregations and joins, to fit and score many models at once.

Counts, weights and samples all have a ``trial`` column identifying their model. A full cross-validation therefore
takes one aggregation and one join instead of a fit per fold and setting. The weights remain in a DataFrame, so the
vocabulary size is unbounded.

An empty-string sentinel token is added once to every sample. Its counts are the class counts, its weights are the log
priors, and it prevents the join from dropping samples with no in-vocabulary words.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log,
    map_from_entries,
    struct,
    when,
)

from headline_signals.functions.labels import LABELS, class_column_names
from headline_signals.functions.logits import argmax, select_by_index, total
from headline_signals.sources.lookups import join_by_frequency
from headline_signals.sources.scratch import materialize

PRIOR_WORD = ""
COUNT_COLUMNS = class_column_names("n")
WEIGHT_COLUMNS = class_column_names("w")

_COMPARISON_DECIMALS = 8


def _explode_words() -> Column:
    return explode(array_prepend("words", PRIOR_WORD)).alias("word")


def count_words(samples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each word in ``words`` per label, grouped by ``group_cols``. Counts are additive across groups."""
    counts = [
        count_if(col("label") == label).alias(name)
        for label, name in zip(LABELS, COUNT_COLUMNS, strict=True)
    ]
    return (
        samples.select(*group_cols, "label", _explode_words())
        .groupBy(*group_cols, "word")
        .agg(*counts)
    )


def fit_log_likelihoods(counts_df: DataFrame) -> DataFrame:
    """Compute per-trial word log likelihoods with add-one smoothing. A class with no samples is never predicted."""
    counts_df = materialize(counts_df)
    is_word = col("word") != PRIOR_WORD
    smoothed_totals = struct(
        *((F.sum(name) + count("*")).alias(name) for name in COUNT_COLUMNS)
    )
    totals_df = (
        counts_df.filter(is_word).groupBy("trial").agg(smoothed_totals.alias("sizes"))
    )
    # The map has one entry per trial, regardless of data volume.
    totals_by_trial = totals_df.agg(
        map_from_entries(collect_list(struct("trial", "sizes")))
    ).scalar()
    n_occurrences = total([col(name) for name in COUNT_COLUMNS])

    def compute_weight(count_col: str) -> Column:
        log_prior = coalesce(log(col(count_col) / n_occurrences), lit(-math.inf))
        return when(
            is_word, log((col(count_col) + 1) / col("sizes")[count_col])
        ).otherwise(log_prior)

    weights = [
        compute_weight(count_col).alias(name)
        for count_col, name in zip(COUNT_COLUMNS, WEIGHT_COLUMNS, strict=True)
    ]
    with_totals_df = counts_df.withColumn("sizes", totals_by_trial[col("trial")])
    return materialize(
        with_totals_df.select("trial", "word", n_occurrences.alias("n"), *weights)
    )


def classify(
    samples: DataFrame, weights_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each sample's ``prediction`` and ``log_score`` from its trial's model, ignoring unknown words."""
    group_cols = ["trial", *key, "label"]
    matched_df = join_by_frequency(
        samples.select(*group_cols, _explode_words()),
        weights_df,
        ["trial", "word"],
        "n",
    )
    scores_df = matched_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in WEIGHT_COLUMNS)
    )
    predictions_df = scores_df.withColumn(
        "prediction",
        argmax([F.round(name, _COMPARISON_DECIMALS) for name in WEIGHT_COLUMNS]),
    )
    log_score = select_by_index(
        [col(name) for name in WEIGHT_COLUMNS], col("prediction")
    )
    return predictions_df.select(
        *group_cols, "prediction", log_score.alias("log_score")
    )
