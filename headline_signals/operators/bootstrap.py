"""Confidence intervals for macro-F1."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from headline_signals.defaults import SEED
from headline_signals.functions import confusion
from headline_signals.functions.labels import LABELS
from headline_signals.operators.evaluation import filter_tested_checkpoints

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_RESAMPLES = 20_000
CONFIDENCE_LEVEL = 0.95


def _bootstrap_interval(
    counts: list[int], seeds: list[int], n_resamples: int, level: float
) -> np.ndarray:
    rng = np.random.default_rng([seed % 2**64 for seed in seeds])
    n = sum(counts)
    matrices = rng.multinomial(n, np.divide(counts, n), n_resamples).reshape(
        n_resamples, len(LABELS), len(LABELS)
    )
    denominators = matrices.sum(axis=1) + matrices.sum(axis=2)
    f1 = 2 * matrices.diagonal(axis1=1, axis2=2) / np.maximum(denominators, 1)
    return np.quantile(
        f1.sum(axis=1) / np.count_nonzero(denominators, axis=1),
        [(1 - level) / 2, (1 + level) / 2],
    )


def compute_macro_f1_intervals(
    checkpoints: DataFrame,
    n_resamples: int = N_RESAMPLES,
    level: float = CONFIDENCE_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Compute each candidate's test macro-F1 and its percentile bootstrap interval.

    Macro-F1 depends only on the confusion matrix, and sampling n scores with replacement is equivalent to one
    multinomial draw over its nine cells. The cost of a resample is therefore independent of the number of scores.
    """

    @arrow_udf("array<double>")
    def compute_bounds(candidate_ids: pa.Array, matrices: pa.Array) -> pa.Array:
        pairs = zip(candidate_ids.to_pylist(), matrices.to_pylist(), strict=True)
        bounds = [
            _bootstrap_interval(counts, [seed, candidate_id], n_resamples, level)
            for candidate_id, counts in pairs
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    return (
        filter_tested_checkpoints(checkpoints)
        .withColumn("bounds", compute_bounds("candidate_id", "test"))
        .select(
            "candidate_id",
            confusion.size("test").alias("n"),
            confusion.macro_f1("test").alias("test_f1"),
            col("bounds")[0].alias("f1_low"),
            col("bounds")[1].alias("f1_high"),
        )
    )
