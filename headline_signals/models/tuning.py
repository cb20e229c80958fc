"""Comparison of training configurations using naive Bayes models on binary bag-of-words features."""

from collections.abc import Sequence
from statistics import mean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lead,
    lit,
    size,
    trunc,
    unix_date,
    when,
)

from headline_signals.defaults import ARTICLE_THRESHOLDS, MAX_LEN, SEED
from headline_signals.functions.labels import LABELS, class_to_label
from headline_signals.functions.text import tokenize
from headline_signals.models.word_counts import (
    COUNT_COLUMNS,
    classify,
    count_words,
    fit_log_likelihoods,
)
from headline_signals.operators.evaluation import compute_metrics_by_group
from headline_signals.operators.news import TICKER_DAY_KEY
from headline_signals.operators.samples import with_fold, with_split
from headline_signals.operators.ticker_days import explode_thresholds
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import create_dataframe

TOKEN_BUDGETS = (32, 64, 128, 256)
FOLDS = 3


def _features(max_len: int) -> Column:
    return array_distinct(tokenize(col("titles"), max_len)).alias("words")


def _evaluate_trials(
    counts_df: DataFrame, holdout_df: DataFrame, key: Sequence[str]
) -> dict[int, tuple[float, float]]:
    """Return accuracy and macro-F1 for each trial that has both training counts and held-out samples."""
    predictions_df = classify(holdout_df, fit_log_likelihoods(counts_df), key)
    metrics_df = compute_metrics_by_group(
        predictions_df.withColumnRenamed("label", "true_label"), ["trial"]
    )
    return {row.trial: (row.accuracy, row.macro_f1) for row in metrics_df.collect()}


def _mark_best(rows: list[tuple], scores: list[float | None]) -> list[tuple]:
    """Append an ``is_best`` flag to each row, true only for the first row with the highest score."""
    valid_scores = [score for score in scores if score is not None]
    best_index = scores.index(max(valid_scores)) if valid_scores else None
    return [(*row, i == best_index) for i, row in enumerate(rows)]


def compare_token_budgets(
    samples: DataFrame,
    key: Sequence[str],
    budgets: Sequence[int] = TOKEN_BUDGETS,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute cross-validated macro-F1 for each token budget. Word counts are computed once per fold and reused."""
    budgets = sorted(set(budgets))
    folds_df = with_fold(samples, key, n_folds, seed).withColumn(
        "leading", tokenize(col("titles"), budgets[-1])
    )
    truncated_df = folds_df.withColumn("max_len", explode(lit(budgets)))
    truncated_df = truncated_df.withColumn(
        "words", array_distinct(F.slice("leading", 1, col("max_len")))
    )

    def build_trial_id(fold_col: str) -> Column:
        """Return a unique ID for each combination of token budget and validation fold."""
        return (col("max_len") * n_folds + col(fold_col)).alias("trial")

    other_folds = explode(array_except(lit(list(range(n_folds))), array("fold")))
    fold_counts_df = count_words(truncated_df, ["max_len", "fold"]).withColumn(
        "scored_fold", other_folds
    )
    counts_df = fold_counts_df.groupBy(build_trial_id("scored_fold"), "word").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    metrics = _evaluate_trials(
        counts_df, truncated_df.withColumn("trial", build_trial_id("fold")), key
    )

    n_samples = samples.count()
    rows, mean_scores = [], []
    for max_len in budgets:
        scores = [
            macro_f1
            for trial, (_, macro_f1) in metrics.items()
            if trial // n_folds == max_len
        ]
        mean_scores.append(mean(scores) if scores else None)
        rows.append(
            (
                max_len,
                n_samples,
                min(scores, default=None),
                mean_scores[-1],
                max(scores, default=None),
            )
        )
    schema = "max_len int, n_samples bigint, min_f1 double, mean_f1 double, max_f1 double, is_best boolean"
    return create_dataframe(samples.sparkSession, _mark_best(rows, mean_scores), schema)


def compare_article_thresholds(
    days_df: DataFrame,
    thresholds: Sequence[int] = ARTICLE_THRESHOLDS,
    max_len: int = MAX_LEN,
    seed: int = SEED,
) -> DataFrame:
    """Compute validation macro-F1 for each minimum article count, filtering labelled ticker-days before splitting."""
    thresholds = sorted(set(thresholds))
    label = class_to_label(col("var_class")).alias("label")
    features_df = materialize(
        days_df.select(*TICKER_DAY_KEY, "n_articles", label, _features(max_len))
    )
    trials_df = explode_thresholds(features_df, thresholds).withColumnRenamed(
        "min_articles", "trial"
    )
    split_df = with_split(trials_df, TICKER_DAY_KEY, seed=seed, within="trial")
    in_train, in_val = (col("split_name") == name for name in ("train", "val"))
    metrics = _evaluate_trials(
        count_words(split_df.filter(in_train), ["trial"]),
        split_df.filter(in_val),
        TICKER_DAY_KEY,
    )

    n_train_labels = size(collect_set(when(in_train, col("label"))))
    counts_df = split_df.groupBy("trial").agg(
        F.count("*"), count_if(in_train), count_if(in_val), n_train_labels
    )
    counts_by_trial = {trial: counts for trial, *counts in counts_df.collect()}
    rows, scores = [], []
    for min_articles in thresholds:
        n_samples, n_train, n_val, n_labels = counts_by_trial.get(
            min_articles, (0, 0, 0, 0)
        )
        scores.append(
            metrics[min_articles][1] if n_val and n_labels == len(LABELS) else None
        )
        rows.append((min_articles, n_samples, n_train, n_val, scores[-1]))
    schema = "min_articles int, n_samples bigint, n_train bigint, n_val bigint, val_f1 double, is_best boolean"
    return create_dataframe(days_df.sparkSession, _mark_best(rows, scores), schema)


def walk_forward_validate(
    samples: DataFrame, key: Sequence[str], max_len: int = MAX_LEN
) -> DataFrame:
    """Evaluate each calendar quarter with a model trained on all earlier samples, against a majority-class baseline.

    Words are counted once per quarter. A quarter's training counts are the running totals over preceding quarters.
    """
    quarterly_df = samples.withColumn("quarter", trunc("news_date", "quarter"))
    quarterly_df = quarterly_df.select(
        *key,
        "label",
        "quarter",
        unix_date("quarter").alias("trial"),
        _features(max_len),
    )
    class_counts = array(*(count_if(col("label") == label) for label in LABELS))
    quarters = sorted(
        quarterly_df.groupBy("trial", "quarter").agg(class_counts).collect()
    )

    # Forward-fill each word's running total into later quarters, up to and including the next one containing the word.
    word_window = Window.partitionBy("word").orderBy("trial")
    totals_df = count_words(quarterly_df, ["trial"]).select(
        "word",
        col("trial").alias("after"),
        lead("trial").over(word_window).alias("until"),
        *(F.sum(name).over(word_window).alias(name) for name in COUNT_COLUMNS),
    )
    target_trials = F.filter(
        lit([trial for trial, _, _ in quarters]).cast("array<int>"),
        lambda trial: (trial > col("after")) & (trial <= coalesce("until", trial)),
    )
    metrics = _evaluate_trials(
        totals_df.select(explode(target_trials).alias("trial"), "word", *COUNT_COLUMNS),
        quarterly_df,
        key,
    )

    rows = []
    train_counts = [0] * len(LABELS)
    for trial, quarter, test_counts in quarters:
        if trial in metrics:
            majority_label = train_counts.index(max(train_counts))
            rows.append(
                (
                    quarter,
                    sum(train_counts),
                    sum(test_counts),
                    test_counts[majority_label] / sum(test_counts),
                    *metrics[trial],
                )
            )
        train_counts = [
            total + count
            for total, count in zip(train_counts, test_counts, strict=True)
        ]
    schema = "quarter_start date, n_train bigint, n_test bigint, majority_accuracy double, accuracy double, macro_f1 double"
    return create_dataframe(samples.sparkSession, rows, schema)
