"""Model selection: train candidates on the same split, select the best, and report metrics for each."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from headline_signals.concurrency import run_concurrently
from headline_signals.functions import confusion
from headline_signals.models.candidates import Candidate, Classifier, candidate_named
from headline_signals.models.training import EpochResult, TrainingRun, best_epoch
from headline_signals.operators.evaluation import (
    format_best_mark,
    build_classification_report,
    explode_confusion_matrices,
    round_for_display,
)
from headline_signals.sources.csv_files import SUMMARY_CSV, export_csv
from headline_signals.sources.outputs import JobFolder
from headline_signals.sources.tables import create_dataframe

_RESULTS_SCHEMA = (
    "model_order int, model_name string, n_train bigint, n_val bigint, n_test bigint, best_epoch int, val_f1 double, "
    "val array<bigint>, test array<bigint>, is_best boolean"
)
_HISTORY_SCHEMA = "model_name string, epoch_no int, train_loss double, val_f1 double"


@dataclass(frozen=True)
class ModelSpec:
    """A named candidate classifier and the training run that provides its preprocessed data."""

    name: str
    run: TrainingRun
    candidate: Candidate


@dataclass(frozen=True)
class TrainedModel:
    """A trained model, restored to its best epoch and evaluated once on the test split."""

    entry: ModelSpec
    history: list[EpochResult]
    kept: EpochResult
    model: Classifier
    test_matrix: list[int]

    def figures(self) -> tuple:
        """Return the model name, split sizes, best epoch number and that epoch's metrics."""
        name = self.entry.name
        split_sizes = self.entry.run.sizes.values()
        best = self.kept
        return (
            name,
            *split_sizes,
            best.number,
            best.val_f1,
            best.val_matrix,
            self.test_matrix,
        )


def build_model_specs(run: TrainingRun, names: Sequence[str]) -> list[ModelSpec]:
    """Build one spec per candidate name, all sharing the same training run."""
    return [
        ModelSpec(candidate.name, run, candidate)
        for candidate in map(candidate_named, names)
    ]


def _train_and_evaluate(entry: ModelSpec, epochs: int) -> TrainedModel:
    history = entry.run.train(entry.candidate, epochs)
    best = best_epoch(history)
    model = entry.run.model_at(entry.candidate, best)
    return TrainedModel(entry, history, best, model, entry.run.test_matrix(model))


def _save_results(
    folder: JobFolder,
    models: Sequence[TrainedModel],
    best_model: TrainedModel,
    results_df: DataFrame,
) -> None:
    history_rows = [
        (model.entry.name, epoch.number, epoch.train_loss, epoch.val_f1)
        for model in models
        for epoch in model.history
    ]
    summary_df = results_df.withColumns(
        {
            "val_f1": round_for_display(col("val_f1")),
            "best": format_best_mark(col("is_best")),
        }
    )
    name = best_model.entry.name
    run = best_model.entry.run
    metadata = {
        "model_name": name,
        "settings": best_model.entry.candidate.settings_text(),
        "epoch": best_model.kept.number,
    }
    run_concurrently(
        folder.spark,
        [
            partial(run.keep, best_model.model, folder.output("model"), **metadata),
            partial(
                folder.save,
                "history",
                create_dataframe(folder.spark, history_rows, _HISTORY_SCHEMA).coalesce(
                    1
                ),
            ),
            partial(
                folder.save,
                "test_reports",
                build_classification_report(results_df, ["model_name"]),
            ),
            partial(
                folder.save,
                "confusion_matrices",
                explode_confusion_matrices(results_df, ["model_name"]),
            ),
            partial(
                export_csv,
                summary_df,
                folder.output("model_summary_csv"),
                SUMMARY_CSV,
                ["model_order"],
            ),
        ],
    )
    folder.report("selection", best_model=name, val_f1=best_model.kept.val_f1)


def select_model(
    folder: JobFolder, specs: Sequence[ModelSpec], epochs: int
) -> tuple[TrainedModel, DataFrame]:
    """Return the best model by validation macro-F1 and one result row per model. Ties go to the first spec.

    Writes the best ``model``, the per-epoch ``history``, ``test_reports``, ``confusion_matrices`` and
    ``model_summary_csv`` to ``folder``.
    """
    if not specs or len({spec.name for spec in specs}) < len(specs):
        raise ValueError("name at least one candidate, and none twice")
    with ExitStack() as stack:
        for run in {spec.run for spec in specs}:
            stack.enter_context(run.cached())
        models = run_concurrently(
            folder.spark, [partial(_train_and_evaluate, spec, epochs) for spec in specs]
        )
    best_model = max(models, key=lambda model: model.kept.val_f1 or 0.0)
    rows = [
        (order, *model.figures(), model is best_model)
        for order, model in enumerate(models, start=1)
    ]
    results_df = create_dataframe(folder.spark, rows, _RESULTS_SCHEMA).coalesce(1)
    _save_results(folder, models, best_model, results_df)
    return best_model, results_df.select(
        *(
            "model_order",
            "model_name",
            "n_train",
            "n_val",
            "n_test",
            "best_epoch",
            "val_f1",
        ),
        confusion.macro_f1("test").alias("test_f1"),
        confusion.accuracy("test").alias("test_accuracy"),
        "is_best",
    )
