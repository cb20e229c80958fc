"""An interpretable linear model with one weight per word and class, fitted until the gradient is within a tolerance.

The objective is the mean cross-entropy plus ``penalty`` times the sum of squared weights, with no intercept.

The weights are stored in a DataFrame, so the vocabulary size is unbounded and each round of gradient descent takes two
joins. Frequent words are correlated and slow convergence, so L-BFGS first fits a bounded number of the most frequent
words as a warm start. If that covers the whole vocabulary, no gradient descent steps are needed.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    size,
)

from headline_signals.defaults import MAX_LEN
from headline_signals.functions.labels import LABELS, class_column_names
from headline_signals.functions.logits import total
from headline_signals.functions.text import tokenize
from headline_signals.models.descent import minimize
from headline_signals.models.features import FEATURES, repartition_for_training
from headline_signals.models.sparse_rows import SparseBlock, cached_blocks, tree_sum
from headline_signals.operators.keywords import MIN_WORD_SAMPLES
from headline_signals.sources.lookups import join_by_frequency
from headline_signals.sources.scratch import IterationMaterializer, materialize
from headline_signals.sources.tables import create_dataframe

L2_PENALTY = 0.005
GRADIENT_TOLERANCE = 1e-4
MAX_SOLVER_WORDS = 2**16
MAX_ROUNDS = 500

_WEIGHTS = class_column_names("w")
_GRADIENTS = class_column_names("g")
_STEPPED = class_column_names("stepped")
_SOLVER_STEPS, _SOLVER_TOLERANCE = 2000, 1e-9


@dataclass(frozen=True)
class Convergence:
    """Convergence summary: L-BFGS ``iterations``, subsequent gradient descent ``rounds``, and the final gradient."""

    iterations: int
    rounds: int
    max_gradient: float
    converged: bool


def _solve_initial_weights(
    bags_of_words: DataFrame, vocabulary: list[str], n_samples: int, penalty: float
) -> tuple[list[tuple], int]:
    """Fit weights for ``vocabulary`` only and return them with the solver's iteration count.

    Features are not standardised, so the penalty and the words per sample bound the iteration count. MLlib's
    regression scales each feature by its standard deviation, which requires more iterations for rarer words.
    """
    if not vocabulary:
        return [], 0
    n_words = len(vocabulary)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol=FEATURES
    )
    with cached_blocks(
        repartition_for_training(vectorizer.transform(bags_of_words), n_samples),
        FEATURES,
    ) as blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            def compute_loss_and_gradient(block: SparseBlock) -> np.ndarray:
                losses, errors = block.cross_entropy(
                    block.project(weights.reshape(-1, n_words))
                )
                return np.append(losses.sum(), block.gradient(errors, n_words))

            means = tree_sum(blocks, compute_loss_and_gradient) / n_samples
            return (
                means[0] + penalty * weights @ weights,
                means[1:] + 2 * penalty * weights,
            )

        solution, n_iterations = minimize(
            objective, np.zeros(len(LABELS) * n_words), _SOLVER_STEPS, _SOLVER_TOLERANCE
        )
    return list(zip(vocabulary, *solution.reshape(-1, n_words).tolist())), n_iterations


def _with_gradients(
    weights: DataFrame, bags_of_words: DataFrame, n_samples: int, penalty: float
) -> DataFrame:
    occurrences = bags_of_words.select("sample_id", explode("words").alias("word"))
    weighted = join_by_frequency(
        occurrences,
        weights.select("word", "n_samples", *_WEIGHTS),
        ["word"],
        "n_samples",
    )
    scores = weighted.groupBy("sample_id").agg(
        *(F.sum(name).alias(name) for name in _WEIGHTS)
    )
    exp_logits = [exp(col(name) - greatest(*_WEIGHTS)) for name in _WEIGHTS]
    errors = {
        _GRADIENTS[label]: exp_logits[label] / total(exp_logits)
        - (col("label") == label).cast("int")
        for label in LABELS
    }
    word_errors = (
        bags_of_words.join(scores, "sample_id")
        .withColumns(errors)
        .select(explode("words").alias("word"), *_GRADIENTS)
    )
    error_sums = word_errors.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in _GRADIENTS)
    )
    gradients = {
        g: col(g) / n_samples + 2 * penalty * col(w)
        for g, w in zip(_GRADIENTS, _WEIGHTS)
    }
    return weights.join(error_sums, "word").withColumns(gradients)


def _nesterov_step(weights: DataFrame, momentum: float) -> DataFrame:
    """Apply one Nesterov update, using the inverse of each word's curvature bound as its step size."""
    updated = [col(w) - col(g) / col("curvature") for w, g in zip(_WEIGHTS, _GRADIENTS)]
    lookahead = [
        new + momentum * (new - col(old)) for new, old in zip(updated, _STEPPED)
    ]
    return weights.withColumns(
        dict(zip([*_STEPPED, *_WEIGHTS], updated + lookahead))
    ).drop(*_GRADIENTS)


def fit_word_weights(
    samples: DataFrame,
    max_len: int = MAX_LEN,
    min_samples: int = MIN_WORD_SAMPLES,
    penalty: float = L2_PENALTY,
    tolerance: float = GRADIENT_TOLERANCE,
    solver_words: int = MAX_SOLVER_WORDS,
    max_rounds: int = MAX_ROUNDS,
) -> tuple[DataFrame, Convergence]:
    """Fit weights for every word that occurs in the first ``max_len`` tokens of at least ``min_samples`` samples."""
    features = array_distinct(tokenize(col("titles"), max_len)).alias("words")
    bags_of_words = materialize(samples.select("sample_id", "label", features))
    n_samples = max(bags_of_words.count(), 1)
    # Half the total word count of the samples containing a word bounds the loss curvature for it (Böhning, 1992).
    curvature = (F.sum("n_words") / (2 * n_samples) + 2 * penalty).alias("curvature")
    occurrences = bags_of_words.select(
        size("words").alias("n_words"), explode("words").alias("word")
    )
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("n_samples"), curvature
    )
    vocabulary = materialize(word_stats.filter(col("n_samples") >= min_samples))
    n_words, max_curvature = vocabulary.agg(count("*"), F.max("curvature")).first()

    top_words = (
        vocabulary.orderBy(desc("n_samples"), "word")
        .limit(solver_words)
        .toArrow()["word"]
        .to_pylist()
    )
    weight_rows, iterations = _solve_initial_weights(
        bags_of_words, top_words, n_samples, penalty
    )
    initial_weights = create_dataframe(
        samples.sparkSession,
        weight_rows,
        ", ".join(["word string", *(f"{name} double" for name in _WEIGHTS)]),
    )
    weights = vocabulary.join(broadcast(initial_weights), "word", "left").fillna(
        0.0, _WEIGHTS
    )
    weights = weights.withColumns(dict(zip(_STEPPED, map(col, _WEIGHTS))))

    materializer = IterationMaterializer()
    for rounds in range(max_rounds + 1):
        weights = materializer.store(
            _with_gradients(weights, bags_of_words, n_samples, penalty)
        )
        max_gradient = (
            weights.agg(F.max(greatest(*map(F.abs, _GRADIENTS)))).first()[0] or 0.0
        )
        # Rare words start with small gradients, so require at least one step unless L-BFGS covered every word.
        converged = max_gradient <= tolerance and (
            rounds > 0 or n_words == len(top_words)
        )
        if converged or rounds == max_rounds:
            break
        inv_sqrt_condition = math.sqrt(2 * penalty / max_curvature)
        weights = _nesterov_step(
            weights,
            min(
                rounds / (rounds + 3),
                (1 - inv_sqrt_condition) / (1 + inv_sqrt_condition),
            ),
        )
    return weights.select("word", "n_samples", *_WEIGHTS), Convergence(
        iterations, rounds, max_gradient, converged
    )
