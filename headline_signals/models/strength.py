"""Hyperparameter tuning on a single split, reporting the convergence status of each fit."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from headline_signals.concurrency import run_concurrently
from headline_signals.functions import confusion
from headline_signals.models.candidates import candidate_named
from headline_signals.models.scoring import fit_with_convergence_check
from headline_signals.models.training import TrainingRun
from headline_signals.sources.tables import create_dataframe

TRIALS = (
    "logistic_regression:steps_per_epoch=4,penalty=0.01",
    "logistic_regression:steps_per_epoch=50,penalty=0.01",
    "logistic_regression:steps_per_epoch=50,penalty=0.1",
    "naive_bayes:smoothing=0.1",
    "naive_bayes:smoothing=1",
    "naive_bayes:smoothing=3",
    "multilayer_perceptron:steps_per_epoch=2,hidden_units=8",
    "multilayer_perceptron:steps_per_epoch=4,hidden_units=8",
    "multilayer_perceptron:steps_per_epoch=8,hidden_units=16",
)

_RESULTS_SCHEMA = (
    "model_order int, trial_no int, model_name string, settings string, n_train bigint, n_val bigint, n_steps bigint, "
    "converged boolean, train_loss double, val_f1 double, test_f1 array<bigint>, is_best boolean"
)


def tune_hyperparameters(
    run: TrainingRun, trials: Sequence[str], epochs: int
) -> DataFrame:
    """Fit each trial (a candidate and its settings) and save the best by validation macro-F1 as the run's ``model``.

    Candidates are numbered by first appearance, and trials in order within each candidate. Ties go to the lowest
    candidate number, then the lowest trial number. Only the best trial is evaluated on the test split.
    """
    candidates = [candidate_named(trial) for trial in trials]
    if not candidates or len({(c.name, c.settings_text()) for c in candidates}) < len(
        candidates
    ):
        raise ValueError("name at least one trial, and none twice")
    names = list(dict.fromkeys(c.name for c in candidates))
    candidates.sort(key=lambda c: names.index(c.name))

    def run_trials(name: str) -> list[tuple]:
        # Run a candidate's trials sequentially, since each running fit caches its own copy of the training data.
        variants = [candidate for candidate in candidates if candidate.name == name]
        fits = (
            fit_with_convergence_check(
                candidate, run.train_rows, epochs, run.protocol.seed
            )
            for candidate in variants
        )
        return [(fit, run.validate(fit.model)) for fit in fits]

    with run.cached():
        trial_results = list(
            chain(
                *run_concurrently(
                    run.folder.spark, [partial(run_trials, name) for name in names]
                )
            )
        )
        best_index = max(
            range(len(candidates)), key=lambda i: trial_results[i][1]["val_f1"] or 0.0
        )
        best_candidate = candidates[best_index]
        model = trial_results[best_index][0].model
        test_matrix = run.test_matrix(model)
    run.keep(
        model,
        run.folder.output("model"),
        model_name=best_candidate.name,
        settings=best_candidate.settings_text(),
    )

    rows, trial_counts = [], Counter()
    for candidate, (fit, metrics) in zip(candidates, trial_results, strict=True):
        trial_counts[candidate.name] += 1
        trial = (
            names.index(candidate.name) + 1,
            trial_counts[candidate.name],
            candidate.name,
            candidate.settings_text(),
        )
        fit_stats = fit.n_steps, fit.converged, metrics["train_loss"], metrics["val_f1"]
        rows.append(
            (
                *trial,
                run.sizes["train"],
                run.sizes["val"],
                *fit_stats,
                test_matrix,
                candidate is best_candidate,
            )
        )
    results_df = create_dataframe(run.folder.spark, rows, _RESULTS_SCHEMA).coalesce(1)
    return results_df.withColumn(
        "test_f1", when(col("is_best"), confusion.macro_f1("test_f1"))
    )
