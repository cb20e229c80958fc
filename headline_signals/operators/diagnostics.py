"""Diagnostics for candidate models: sliced metrics, agreement, ensembles, confidence thresholds and ROC AUC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from headline_signals.functions.labels import (
    CLASS_NAMES,
    label_to_name,
    class_column_names,
)
from headline_signals.functions.logits import argmax, softmax
from headline_signals.functions.numbers import ratio_or_zero
from headline_signals.operators.evaluation import (
    CHECKPOINT_KEY,
    round_for_comparison,
    logits,
    compute_metrics_by_group,
)
from headline_signals.operators.large_groups import exclusive_running_sum

CONFIDENCE_PCTS = (0, 50, 60, 70, 80, 90)
DIRECTIONS = ("DOWN", "UP")

# Probabilities are quantized to nine decimals for ranking. At 2^16 steps per block, there are about 15,000 blocks.
_SCORE_QUANTIZATION_STEPS = 10**9
_SCORE_BLOCK_BITS = 16


def compute_metrics_by_slice(
    predictions: DataFrame, ticker_days: DataFrame
) -> DataFrame:
    """Compute each candidate's accuracy and macro-F1 by ticker and by month."""
    month = format_string("%04d-%02d", year("news_date"), F.month("news_date"))
    enriched = predictions.join(
        ticker_days.select("sample_id", "ticker", "news_date"), "sample_id"
    ).withColumn("month", month)
    slices = enriched.unpivot(
        ["candidate_id", "true_label", "prediction"],
        ["ticker", "month"],
        "slice_kind",
        "slice_value",
    )
    return compute_metrics_by_group(
        slices, ["candidate_id", "slice_kind", "slice_value"]
    )


def compute_pairwise_agreement(predictions: DataFrame) -> DataFrame:
    """Compute agreement counts and McNemar's statistic for each pair of candidates in a run.

    To avoid a self-join, each sample's predictions are collected into a vote pattern, identical patterns are counted,
    and only distinct patterns are exploded into pairs. Their number depends on the candidates, not on the sample count.
    """
    vote = struct(
        "candidate_id",
        "prediction",
        (col("prediction") == col("true_label")).alias("is_right"),
    )
    vote_patterns = predictions.groupBy("run_id", "sample_id").agg(
        sort_array(collect_list(vote)).alias("votes")
    )
    pattern_counts = vote_patterns.groupBy("run_id", "votes").count()
    left_votes = pattern_counts.select("*", posexplode("votes").alias("place", "a"))
    pairs = left_votes.withColumn(
        "b", explode(F.slice("votes", col("place") + 2, size("votes")))
    )

    def count_samples_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    pair_counts = pairs.groupBy(
        col("a.candidate_id").alias("candidate_a"),
        col("b.candidate_id").alias("candidate_b"),
        "run_id",
    ).agg(
        F.sum("count").alias("n"),
        count_samples_if(col("a.prediction") == col("b.prediction")).alias("n_same"),
        count_samples_if(col("a.is_right") & ~col("b.is_right")).alias("only_a_right"),
        count_samples_if(col("b.is_right") & ~col("a.is_right")).alias("only_b_right"),
    )
    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return pair_counts.withColumn(
        "mcnemar", try_divide(F.pow(only_a - only_b, 2), only_a + only_b)
    )


def average_probabilities(scores: DataFrame) -> DataFrame:
    """Return one ensemble prediction per run and sample by averaging the candidates' probabilities."""
    prob_cols = class_column_names("p")
    means = [
        avg(probability).alias(name)
        for probability, name in zip(softmax(logits()), prob_cols, strict=True)
    ]
    averaged = scores.groupBy("run_id", "sample_id").agg(
        count("*").cast("int").alias("n_models"), *means
    )
    return averaged.withColumn(
        "ensemble_label", argmax([round_for_comparison(name) for name in prob_cols])
    )


def compute_precision_by_confidence(
    scores: DataFrame, confidence_pcts: Sequence[int] = CONFIDENCE_PCTS
) -> DataFrame:
    """Compute precision and recall of each candidate's DOWN and UP predictions at each confidence threshold."""
    direction = explode(lit([CLASS_NAMES.index(name) for name in DIRECTIONS]))
    exploded = (
        scores.withColumn(
            "confidence", round_for_comparison(greatest(*softmax(logits())))
        )
        .withColumn("label", direction)
        .withColumn("min_confidence_pct", explode(lit(sorted(set(confidence_pcts)))))
    )
    is_positive = col("true_label") == col("label")
    is_predicted = (col("prediction") == col("label")) & (
        col("confidence") >= col("min_confidence_pct") / 100
    )
    n_predicted = count_if(is_predicted)
    n_correct = count_if(is_predicted & is_positive)
    return exploded.groupBy(
        "candidate_id",
        label_to_name(col("label")).alias("direction"),
        "min_confidence_pct",
    ).agg(
        n_predicted.alias("n_calls"),
        n_correct.alias("n_right"),
        ratio_or_zero(n_correct, n_predicted).alias("precision"),
        ratio_or_zero(n_correct, count_if(is_positive)).alias("recall"),
    )


def _merge_score_levels(
    levels: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Aggregate each group's score levels, adding concordant pairs across levels to the within-level ``wins``."""
    concordant_pairs = col("wins") + col("positives").cast(
        "double"
    ) * exclusive_running_sum(col("negatives"), group_cols, [order_col])
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    return levels.withColumn("wins", concordant_pairs).groupBy(*group_cols).agg(*totals)


def compute_one_vs_rest_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each checkpoint, split and label.

    Pairs are never enumerated: positives tie with negatives at the same quantized score and outrank all lower ones.
    Scores are aggregated into blocks and then blocks into curves, so no task has to sort an entire curve.
    """
    curve_key = [*CHECKPOINT_KEY, "split_name", "label"]
    quantized_scores = array(
        *(
            floor(probability * _SCORE_QUANTIZATION_STEPS + 0.5)
            for probability in softmax(logits())
        )
    )
    per_label = posexplode_outer("strengths").alias("label", "strength")
    label_scores = scores.withColumn("strengths", quantized_scores).select(
        *CHECKPOINT_KEY, "split_name", "true_label", per_label
    )
    is_positive = col("true_label") == col("label")
    levels = label_scores.groupBy(*curve_key, "strength").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    tie_credit = col("positives") / 2 * col("negatives")
    block = shiftright("strength", _SCORE_BLOCK_BITS)
    blocks = _merge_score_levels(
        levels.withColumns({"wins": tie_credit, "block": block}),
        [*curve_key, "block"],
        "strength",
    )
    auc = try_divide("wins", col("positives").cast("double") * col("negatives"))
    return _merge_score_levels(blocks, curve_key, "block").select(
        *curve_key,
        col("positives").alias("n_positive"),
        col("negatives").alias("n_negative"),
        auc.alias("auc")
    )
