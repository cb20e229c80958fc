"""Candidate classifiers for model selection. Each is an MLlib model trained across the cluster."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    NaiveBayes,
    NaiveBayesModel,
    ProbabilisticClassificationModel,
)
from pyspark.sql import DataFrame

from headline_signals.functions.labels import LABELS
from headline_signals.models.features import DENSE_FEATURES, FEATURES, N_DENSE_FEATURES
from headline_signals.models.perceptron import fit_perceptron

Classifier = ProbabilisticClassificationModel


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier, its solver iteration count, and whether it stopped before the iteration limit."""

    model: Classifier
    n_steps: int = 1
    converged: bool = True


@dataclass(frozen=True)
class Candidate:
    """A classifier type with its hyperparameters (``settings``) and functions to train it and load a saved model.

    An epoch is ``steps_per_epoch`` L-BFGS iterations over the full training set. Candidates without that setting are
    trained in a single pass.
    """

    name: str
    train: Callable[..., FitResult]
    load: Callable[[str], Classifier]
    settings: Mapping[str, float]

    @property
    def iterative(self) -> bool:
        return "steps_per_epoch" in self.settings

    def settings_text(self) -> str:
        """Serialize the settings in the format parsed by ``candidate_named``."""
        return ",".join(f"{name}={value}" for name, value in self.settings.items())

    def fit(
        self, df: DataFrame, previous: Classifier | None, epochs: int, seed: int
    ) -> FitResult:
        """Train on preprocessed rows for ``epochs`` epochs, warm-starting from ``previous`` if given."""
        return self.train(df, previous, epochs, seed, **self.settings)


def warm_start(
    estimator: LogisticRegression, previous: LogisticRegressionModel | None
) -> LogisticRegression:
    """Initialize the estimator from a previous model's weights. MLlib's setter is not exposed in the Python API."""
    if previous is not None:
        estimator._java_obj.setInitialModel(previous._java_obj)
    return estimator


def _fit_naive_bayes(
    train: DataFrame,
    previous: Classifier | None,
    epochs: int,
    seed: int,
    smoothing: float,
) -> FitResult:
    return FitResult(NaiveBayes(featuresCol=FEATURES, smoothing=smoothing).fit(train))


def _fit_logistic_regression(
    train: DataFrame,
    previous: Classifier | None,
    epochs: int,
    seed: int,
    steps_per_epoch: int,
    penalty: float,
) -> FitResult:
    max_steps = epochs * steps_per_epoch
    estimator = LogisticRegression(
        featuresCol=FEATURES,
        family="multinomial",
        maxIter=max_steps,
        regParam=penalty,
        standardization=False,
    )
    model = warm_start(estimator, previous).fit(train)
    n_steps = model.summary.totalIterations
    return FitResult(model, n_steps, n_steps < max_steps)


def _initial_weights(hidden_units: int, seed: int) -> np.ndarray:
    """Return small input weights and large, centred output weights. MLlib's default init stalls for many steps."""
    rng = np.random.default_rng(seed)
    input_weights = rng.normal(0.0, 0.01, N_DENSE_FEATURES * hidden_units)
    output_weights = rng.normal(0.0, 1.0, (hidden_units, len(LABELS)))
    output_weights -= output_weights.mean(axis=0)
    return np.concatenate(
        [
            input_weights,
            np.zeros(hidden_units),
            output_weights.ravel(),
            np.zeros(len(LABELS)),
        ]
    )


def _fit_perceptron(
    train: DataFrame,
    previous: Classifier | None,
    epochs: int,
    seed: int,
    steps_per_epoch: int,
    hidden_units: int,
) -> FitResult:
    max_steps = epochs * steps_per_epoch
    weights = (
        previous.weights.toArray() if previous else _initial_weights(hidden_units, seed)
    )
    model, n_steps = fit_perceptron(
        train,
        DENSE_FEATURES,
        [N_DENSE_FEATURES, hidden_units, len(LABELS)],
        weights,
        max_steps,
    )
    return FitResult(model, n_steps, n_steps < max_steps)


CANDIDATES = {
    candidate.name: candidate
    for candidate in (
        Candidate(
            "logistic_regression",
            _fit_logistic_regression,
            LogisticRegressionModel.load,
            {"steps_per_epoch": 4, "penalty": 0.01},
        ),
        Candidate(
            "naive_bayes", _fit_naive_bayes, NaiveBayesModel.load, {"smoothing": 1.0}
        ),
        Candidate(
            "multilayer_perceptron",
            _fit_perceptron,
            MultilayerPerceptronClassificationModel.load,
            {"steps_per_epoch": 4, "hidden_units": 8},
        ),
    )
}
CANDIDATE_NAMES = tuple(CANDIDATES)
DEFAULT_CANDIDATE = "logistic_regression"


def candidate_named(text: str) -> Candidate:
    """Look up a candidate, with any settings after its name: ``logistic_regression:steps_per_epoch=9,penalty=0.1``."""
    name, _, overrides = text.partition(":")
    if name not in CANDIDATES:
        raise ValueError(
            f"unknown candidate {name!r}; choose from {', '.join(CANDIDATES)}"
        )
    settings = dict(CANDIDATES[name].settings)
    for override in filter(None, overrides.split(",")):
        setting, _, value = override.partition("=")
        if setting not in settings:
            raise ValueError(
                f"{name} has no setting {setting!r}; choose from {', '.join(settings)}"
            )
        settings[setting] = type(settings[setting])(value)
    return replace(CANDIDATES[name], settings=settings)
