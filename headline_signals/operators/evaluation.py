"""Compute learning curves, best checkpoints, reports and leaderboards from logged scores.

Scores are aggregated once into a confusion matrix per candidate, epoch and split. Downstream steps process
only a few rows per candidate.
"""

import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from headline_signals.functions import confusion
from headline_signals.functions.labels import (
    CLASS_NAMES,
    LABELS,
    label_to_class,
    label_to_name,
    class_column_names,
)
from headline_signals.functions.logits import argmax, softmax
from headline_signals.functions.numbers import finite_or_null, is_finite

CHECKPOINT_KEY = ["candidate_id", "epoch_no"]
SCORE_KEY = [*CHECKPOINT_KEY, "sample_id"]
HELD_OUT_SPLITS = ("val", "test")
BEST_MARK = "✓"

# Scores equal to this many decimals are tied, so floating-point summation order never decides a comparison.
COMPARISON_DECIMALS = 12


def logits() -> list[Column]:
    """Return the three logit columns produced by ``unpack_logits``."""
    return [col(name) for name in class_column_names("logit")]


def round_for_comparison(score: Column | str) -> Column:
    """Round a score to the precision used for comparisons."""
    return F.round(score, COMPARISON_DECIMALS)


def _has_valid_logits() -> Column:
    finite_checks = [is_finite(get("logits", label)) for label in LABELS]
    return reduce(operator.and_, finite_checks, size("logits") == len(LABELS))


def _unpack_validated_logits(validated_scores: DataFrame) -> DataFrame:
    logit_cols = [
        get("logits", label).cast("double").alias(name)
        for label, name in enumerate(class_column_names("logit"))
    ]
    return validated_scores.select(
        *SCORE_KEY, "split_name", "true_label", *logit_cols
    ).withColumn("prediction", argmax(logits()))


def unpack_logits(scores: DataFrame) -> DataFrame:
    """Unpack ``logits`` into three doubles and a ``prediction``; all null unless it is exactly three finite values."""
    return _unpack_validated_logits(
        scores.withColumn("logits", when(_has_valid_logits(), col("logits")))
    )


def _select_valid_scores(scores: DataFrame) -> DataFrame:
    return _unpack_validated_logits(
        scores.filter(_has_valid_logits() & col("true_label").isin(*LABELS))
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Return the distinct rows with valid logits and labels, including the logit columns."""
    return _select_valid_scores(scores).distinct()


def deduplicate_predictions(scores: DataFrame) -> DataFrame:
    """Like ``deduplicate_scores``, but drop the logits before the shuffle."""
    return _select_valid_scores(scores).drop(*class_column_names("logit")).distinct()


def decode_predictions(scores: DataFrame) -> DataFrame:
    """Return each logged sample's predicted label, class and confidence, or nulls if its logits are invalid."""
    prediction = col("prediction")
    return (
        unpack_logits(scores)
        .select(
            *SCORE_KEY,
            "split_name",
            prediction,
            greatest(*softmax(logits())).alias("confidence"),
        )
        .distinct()
        .withColumns(
            {
                "predicted_class": label_to_class(prediction),
                "class_name": label_to_name(prediction),
            }
        )
        .select(
            *SCORE_KEY,
            "split_name",
            "prediction",
            "predicted_class",
            "class_name",
            "confidence",
        )
    )


def build_confusion_matrices(predictions: DataFrame) -> DataFrame:
    """Build ``val`` and ``test`` confusion matrices per checkpoint, plus ``val_f1`` (null without validation scores)."""
    matrices = [
        confusion.confusion_matrix_agg(
            "true_label", "prediction", f"split_name = '{split}'"
        ).alias(split)
        for split in HELD_OUT_SPLITS
    ]
    return (
        predictions.groupBy(*CHECKPOINT_KEY)
        .agg(*matrices)
        .withColumn("val_f1", confusion.macro_f1("val"))
    )


def compute_metrics_by_group(
    predictions: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the score count ``n``, any extra aggregates, ``accuracy`` and ``macro_f1`` per group."""
    matrix = confusion.confusion_matrix_agg("true_label", "prediction").alias("matrix")
    aggregated = predictions.groupBy(*group_cols).agg(matrix, *extra_aggs)
    metrics = {
        "accuracy": confusion.accuracy("matrix"),
        "macro_f1": confusion.macro_f1("matrix"),
    }
    return aggregated.withColumns(
        {**metrics, "matrix": confusion.size("matrix")}
    ).withColumnRenamed("matrix", "n")


def compute_split_metrics(scores: DataFrame) -> DataFrame:
    """Compute valid and invalid row counts, accuracy and macro-F1 per checkpoint and split. Supports streaming."""
    predictions = unpack_logits(scores).drop(*class_column_names("logit")).distinct()
    metrics = compute_metrics_by_group(
        predictions, [*CHECKPOINT_KEY, "split_name"], count("*").alias("n_rows")
    )
    counts = [col("n").alias("n_scores"), (col("n_rows") - col("n")).alias("n_invalid")]
    return metrics.select(
        *CHECKPOINT_KEY, "split_name", *counts, "accuracy", "macro_f1"
    )


def select_best_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Select each candidate's checkpoint with the highest ``val_f1``, the earliest on ties. Ignores test scores."""
    rank_window = Window.partitionBy("candidate_id").orderBy(
        desc(round_for_comparison("val_f1")), "epoch_no"
    )
    ranked = checkpoints.filter(col("val_f1").isNotNull()).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") == 1).drop("place")


def filter_tested_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Keep the checkpoints that have test scores."""
    return checkpoints.filter(array_max("test") > 0)


def compute_learning_curves(steps: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return mean training loss and validation macro-F1 per candidate and epoch, flagging each new best F1."""
    losses = steps.select(
        "step_id", *CHECKPOINT_KEY, finite_or_null(col("loss")).alias("loss")
    ).distinct()
    epoch_losses = losses.groupBy(*CHECKPOINT_KEY).agg(
        count("loss").alias("n_steps"),
        count_if(col("loss").isNull()).alias("n_bad_steps"),
        avg("loss").alias("mean_loss"),
    )
    val_metrics = checkpoints.filter(col("val_f1").isNotNull()).select(
        *CHECKPOINT_KEY, "val_f1"
    )
    preceding_window = (
        Window.partitionBy("candidate_id")
        .orderBy("epoch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_best = coalesce(
        F.max(round_for_comparison("val_f1")).over(preceding_window), lit(0.0)
    )
    return (
        epoch_losses.join(val_metrics, CHECKPOINT_KEY, "full")
        .fillna({"n_steps": 0, "n_bad_steps": 0})
        .withColumn(
            "improved",
            coalesce(round_for_comparison("val_f1") > previous_best, lit(False)),
        )
    )


def explode_confusion_matrices(
    checkpoints: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Explode each checkpoint's validation and test matrices into 18 rows, one per cell."""
    matrices = checkpoints.unpivot(
        list(key_cols), list(HELD_OUT_SPLITS), "split_name", "matrix"
    )
    cells = matrices.select("*", confusion.explode_cells("matrix"))
    class_name_cols = [
        label_to_name(col(axis)).alias(axis) for axis in ("actual", "predicted")
    ]
    return cells.select(*key_cols, "split_name", *class_name_cols, "n")


def _build_report_row(
    name: str, metric_fn: Callable[[str], Column], support: Column
) -> Column:
    metric_cols = [
        metric_fn(metric).alias(metric) for metric in confusion.CLASS_METRICS
    ]
    return struct(lit(name).alias("row_name"), *metric_cols, support.alias("support"))


def build_classification_report(
    checkpoints: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Report each checkpoint's test precision, recall, F1 and support per class, plus accuracy and averages."""
    n_scores = confusion.size("test")
    rows = [
        _build_report_row(
            name,
            partial(confusion.class_metric, "test", label=label),
            confusion.support("test", label),
        )
        for label, name in enumerate(CLASS_NAMES)
    ]
    rows += [
        _build_report_row(
            "accuracy",
            lambda metric: when(lit(metric == "f1"), confusion.accuracy("test")),
            n_scores,
        ),
        _build_report_row(
            "macro avg", partial(confusion.macro_average, "test"), n_scores
        ),
        _build_report_row(
            "weighted avg", partial(confusion.weighted_average, "test"), n_scores
        ),
    ]
    return filter_tested_checkpoints(checkpoints).select(
        *key_cols, inline(array(*rows))
    )


def round_for_display(score: Column) -> Column:
    """Round a score to four decimal places, half to even, for leaderboard display."""
    return bround(
        score.cast(f"decimal({COMPARISON_DECIMALS + 1}, {COMPARISON_DECIMALS})"), 4
    ).cast("double")


def format_best_mark(is_best: Column) -> Column:
    """Return a check mark where ``is_best`` is true, and an empty string otherwise."""
    return when(is_best, BEST_MARK).otherwise("")


def build_leaderboard(entries: DataFrame) -> DataFrame:
    """Mark each run's best candidate by ``val_f1`` before display rounding. Ties go to the first declared model."""
    rank_window = Window.partitionBy("run_id").orderBy(
        desc(round_for_comparison("val_f1")), "model_order", "candidate_id"
    )
    marked = entries.withColumn(
        "best", format_best_mark(row_number().over(rank_window) == 1)
    )
    return marked.select(
        "candidate_id",
        "run_id",
        "model_order",
        "model_name",
        round_for_display(col("val_f1")).alias("val_f1"),
        "best",
    )
