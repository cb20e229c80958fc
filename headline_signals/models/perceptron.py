"""Sparse training for MLlib's multilayer perceptron with one hidden layer.

MLlib's trainer caches a dense copy of every row, at eight bytes per feature dimension. This implementation uses the
same network, loss and optimizer steps, but stores and multiplies only the features present in each text.
"""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from headline_signals.models.descent import minimize
from headline_signals.models.sparse_rows import SparseBlock, cached_blocks, tree_sum

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MLlib averages the loss within groups of this many consecutive rows, then across groups. Groups never span blocks.
_ROWS_PER_GROUP = 128
_TOLERANCE = 1e-6


def _block_loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, block: SparseBlock
) -> np.ndarray:
    """Return a block's group count, summed group losses and gradient (in MLlib's weight order) as one flat array."""
    n_inputs, n_hidden, n_classes = layers
    offsets = np.cumsum([n_inputs * n_hidden, n_hidden, n_hidden * n_classes])
    w_hidden, b_hidden, w_output, b_output = np.split(weights, offsets)
    w_output = w_output.reshape(n_hidden, n_classes)
    # Sigmoid activation, computed with tanh to avoid overflow.
    hidden = (
        1
        + np.tanh(
            (block.project(w_hidden.reshape(n_inputs, n_hidden).T) + b_hidden[:, None])
            / 2
        )
    ) / 2
    losses, d_logits = block.cross_entropy(w_output.T @ hidden + b_output[:, None])

    group_ids = np.arange(len(losses)) // _ROWS_PER_GROUP
    sample_weights = 1 / np.bincount(group_ids)[group_ids]
    d_logits *= sample_weights
    d_hidden = (w_output @ d_logits) * hidden * (1 - hidden)
    gradients = (
        block.gradient(d_hidden, n_inputs).T,
        d_hidden.sum(axis=1),
        hidden @ d_logits.T,
        d_logits.sum(axis=1),
    )
    return np.concatenate(
        [[group_ids[-1] + 1, losses @ sample_weights], *map(np.ravel, gradients)]
    )


def _model_from_weights(
    spark: SparkSession, features_col: str, layers: Sequence[int], weights: np.ndarray
) -> MultilayerPerceptronClassificationModel:
    """Build an MLlib model from ``weights`` with a zero-iteration fit, since it has no public constructor."""
    zeros = array_to_vector(array_repeat(lit(0.0), layers[0]))
    dummy_df = spark.range(0, 1, numPartitions=1).select(
        col("id").alias("label"), zeros.alias(features_col)
    )
    return MultilayerPerceptronClassifier(
        featuresCol=features_col,
        layers=list(layers),
        maxIter=0,
        initialWeights=Vectors.dense(weights),
    ).fit(dummy_df)


def fit_perceptron(
    train_df: DataFrame,
    features_col: str,
    layers: Sequence[int],
    initial_weights: np.ndarray,
    max_steps: int,
) -> tuple[MultilayerPerceptronClassificationModel, int]:
    """Train on ``label`` and ``features_col`` from ``initial_weights``, and return the model and step count."""
    with cached_blocks(train_df, features_col) as blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums = tree_sum(blocks, partial(_block_loss_and_gradient, layers, weights))
            return sums[1] / sums[0], sums[2:] / sums[0]

        weights, n_steps = minimize(objective, initial_weights, max_steps, _TOLERANCE)
    return (
        _model_from_weights(train_df.sparkSession, features_col, layers, weights),
        n_steps,
    )
