"""Evaluate training runs from their logged scores, regardless of where the models were trained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headline_signals.defaults import SEED
from headline_signals.functions import confusion
from headline_signals.operators import diagnostics, evaluation
from headline_signals.operators.bootstrap import N_RESAMPLES, compute_macro_f1_intervals
from headline_signals.operators.calibration import fit_temperatures
from headline_signals.operators.evaluation import CHECKPOINT_KEY
from headline_signals.sources.csv_files import SUMMARY_CSV, export_csv_per_group
from headline_signals.sources.lookups import broadcast_if_small
from headline_signals.sources.outputs import JobFolder
from headline_signals.sources.tables import read_table


def _load_checkpoints(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    logits = read_table(spark, data_dir, "eval_logits").filter(
        col("split_name").isin(*splits)
    )
    return evaluation.build_confusion_matrices(
        evaluation.deduplicate_predictions(logits)
    )


def _load_best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each candidate's best checkpoint with its validation and test confusion matrices."""
    return evaluation.select_best_checkpoints(
        _load_checkpoints(spark, data_dir, "val", "test")
    )


def _load_best_checkpoint_logs(
    spark: SparkSession, data_dir: str, split: str
) -> DataFrame:
    """Load the logits of each candidate's best checkpoint for the given split."""
    best_checkpoint_keys = broadcast_if_small(
        evaluation.select_best_checkpoints(
            _load_checkpoints(spark, data_dir, "val")
        ).select(*CHECKPOINT_KEY)
    )
    logits = read_table(spark, data_dir, "eval_logits").filter(
        col("split_name") == split
    )
    return logits.join(best_checkpoint_keys, CHECKPOINT_KEY, "left_semi")


def _with_run_ids(scores: DataFrame, data_dir: str) -> DataFrame:
    runs = read_table(scores.sparkSession, data_dir, "candidates").select(
        "candidate_id", "run_id"
    )
    return scores.join(broadcast_if_small(runs), "candidate_id")


def argmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logits to predicted labels, price classes and confidences."""
    return evaluation.decode_predictions(read_table(spark, data_dir, "eval_logits"))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each candidate's learning curve: training loss, validation macro-F1, and the epochs that improved."""
    return evaluation.compute_learning_curves(
        read_table(spark, data_dir, "train_steps"),
        _load_checkpoints(spark, data_dir, "val"),
    )


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each candidate's best epoch by validation macro-F1, and report that checkpoint's test macro-F1."""
    return _load_best_checkpoints(spark, data_dir).select(
        "candidate_id",
        col("epoch_no").alias("best_epoch"),
        confusion.size("val").alias("n_val"),
        "val_f1",
        confusion.size("test").alias("n_test"),
        confusion.macro_f1("test").alias("test_f1"),
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation and test confusion matrices for each candidate's best checkpoint."""
    return evaluation.explode_confusion_matrices(
        _load_best_checkpoints(spark, data_dir), ["candidate_id"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate's test precision, recall, F1 and support per class, with accuracy and averages."""
    return evaluation.build_classification_report(
        _load_best_checkpoints(spark, data_dir), ["candidate_id"]
    )


def model_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's leaderboard to ``model_summary_csv``, flagging the model with the best validation score."""
    folder = JobFolder(spark, out_dir, "model_summary")
    best_checkpoints_df = evaluation.select_best_checkpoints(
        _load_checkpoints(spark, data_dir, "val")
    )
    candidate_metrics = best_checkpoints_df.join(
        read_table(spark, data_dir, "candidates"), "candidate_id"
    )
    summary = folder.save(
        "model_summary", evaluation.build_leaderboard(candidate_metrics)
    )
    sort_columns = ["model_order", "candidate_id"]
    export_csv_per_group(
        summary, folder.output("model_summary_csv"), SUMMARY_CSV, "run_id", sort_columns
    )
    return summary


def scores_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's test metrics by ticker and by month to find underperforming slices."""
    predictions = evaluation.deduplicate_predictions(
        _load_best_checkpoint_logs(spark, data_dir, "test")
    )
    return diagnostics.compute_metrics_by_slice(
        predictions, read_table(spark, data_dir, "labelled_days")
    )


def candidate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a run's candidates pairwise on the same test samples to check for significant differences."""
    predictions = evaluation.deduplicate_predictions(
        _load_best_checkpoint_logs(spark, data_dir, "test")
    )
    return diagnostics.compute_pairwise_agreement(_with_run_ids(predictions, data_dir))


def ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the probabilities from each candidate's best checkpoint into one prediction per run and test sample."""
    scores = evaluation.deduplicate_scores(
        _load_best_checkpoint_logs(spark, data_dir, "test")
    )
    return diagnostics.average_probabilities(_with_run_ids(scores, data_dir))


def directional_precision_by_confidence(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the precision of each candidate's UP and DOWN predictions at each confidence threshold."""
    return diagnostics.compute_precision_by_confidence(
        evaluation.deduplicate_scores(
            _load_best_checkpoint_logs(spark, data_dir, "test")
        )
    )


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest AUC, a threshold-independent ranking metric, for each checkpoint and class."""
    return diagnostics.compute_one_vs_rest_auc(
        evaluation.deduplicate_scores(read_table(spark, data_dir, "eval_logits"))
    )


def bootstrap_macro_f1(
    spark: SparkSession, data_dir: str, resamples: int = N_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each candidate's test macro-F1, to tell real differences from noise."""
    return compute_macro_f1_intervals(
        _load_best_checkpoints(spark, data_dir), resamples, seed=seed
    )


def temperature_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one temperature per candidate on its validation scores to calibrate its probabilities."""
    return fit_temperatures(
        evaluation.deduplicate_scores(
            _load_best_checkpoint_logs(spark, data_dir, "val")
        )
    )
