"""Tests that training on sparse features yields correct weights with bounded cache usage and iteration counts."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from headline_signals.models.descent import minimize
from headline_signals.models.features import N_DENSE_FEATURES
from headline_signals.models.perceptron import fit_perceptron
from headline_signals.models.word_weights import fit_word_weights
from headline_signals.plans import training
from tests.helpers import append_input_file, peak_cached_bytes

DENSE_ROW_BYTES = 8 * N_DENSE_FEATURES
SPARSE_ENTRY_BYTES = 12


def make_noisy_samples(n_samples):
    """Generate synthetic samples, each with one word that is a noisy predictor of its class."""
    rng = random.Random(3)

    def make_text(i):
        sentiment = i % 3 if rng.random() < 0.7 else rng.randrange(3)
        return " ".join(
            [f"mood{sentiment}", *(f"filler{n}" for n in rng.sample(range(60), 8))]
        )

    return [
        (i, date(2023, 1, 2), "AAA", make_text(i), i % 3 - 1) for i in range(n_samples)
    ]


def test_model_selection_does_not_cache_dense_features(spark, data_dir):
    append_input_file(data_dir, "labelled_days", make_noisy_samples(6000))
    with peak_cached_bytes(spark) as get_peak_bytes:
        (row,) = training.train_and_select_model(
            spark, data_dir, None, ["multilayer_perceptron"], epochs=1
        ).collect()
    assert row.test_f1 > 0.7
    assert 0 < get_peak_bytes() < row.n_train * DENSE_ROW_BYTES / 10


def test_perceptron_weights_match_mllib(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = np.random.default_rng(0)
    features = (rng.random((4500, 12)) < 0.2).astype(float)
    features[3000:] *= rng.normal(size=(1500, 12))
    features[[0, 2047, -1]] = 0
    labels = (features[:, :3] + rng.normal(0, 0.3, (4500, 3))).argmax(axis=1).tolist()
    vectors = [
        Vectors.sparse(12, np.flatnonzero(row), row[row != 0])
        for row in features[:4000]
    ]
    vectors += map(Vectors.dense, features[4000:])
    train_df = spark.createDataFrame(
        list(zip(labels, vectors, strict=True)), ["label", "marks"]
    ).coalesce(2)
    layers = [12, 4, 3]
    initial_weights = rng.normal(size=13 * 4 + 5 * 3)

    model, n_steps = fit_perceptron(train_df, "marks", layers, initial_weights, 15)
    expected = MultilayerPerceptronClassifier(
        featuresCol="marks",
        layers=layers,
        maxIter=15,
        initialWeights=Vectors.dense(initial_weights),
    ).fit(train_df)
    assert n_steps == expected.summary().totalIterations == 15
    assert model.weights.toArray() == pytest.approx(
        expected.weights.toArray(), abs=1e-8
    )


def test_minimize_converges_on_rosenbrock_and_respects_stopping_criteria():
    def rosenbrock(weights):
        x, y = weights
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    weights, n_steps = minimize(rosenbrock, np.array([-1.2, 1.0]), 100, 1e-9)
    assert weights == pytest.approx([1, 1]) and n_steps < 100
    assert minimize(rosenbrock, np.array([-1.2, 1.0]), 3, 1e-9)[1] == 3
    assert minimize(rosenbrock, np.ones(2), 3, 1e-9)[1] == 0


def test_rare_words_do_not_slow_word_weight_convergence(spark):
    # Synthetic word n appears in about 1 in n^3 samples, which all share a class when n is divisible by 3.
    word_ids_expr = "filter(sequence(1, 25), n -> id % (n * n * n) = 0)"
    titles_expr = (
        f"concat_ws(' ', transform({word_ids_expr}, n -> 'word' || n)) AS titles"
    )
    samples_df = spark.range(80_000).selectExpr(
        "id AS sample_id", "int(id % 3) AS label", titles_expr
    )
    weights_df, convergence = fit_word_weights(samples_df)
    assert weights_df.count() == 25
    assert convergence.iterations < 40
    assert (
        convergence.converged
        and convergence.rounds == 0
        and convergence.max_gradient < 1e-7
    )


def test_concurrent_trials_do_not_cache_dense_features(spark, data_dir):
    append_input_file(data_dir, "labelled_days", make_noisy_samples(6000))
    trials = [f"multilayer_perceptron:hidden_units={n}" for n in (4, 8, 16)]
    with peak_cached_bytes(spark) as get_peak_bytes:
        rows = training.training_strength_tuning(
            spark, data_dir, None, trials, epochs=1
        ).collect()
    assert [(row.n_train, row.n_steps, row.converged) for row in rows] == [
        (4200, 4, False)
    ] * 3
    assert 0 < get_peak_bytes() < 4200 * DENSE_ROW_BYTES / 10


def make_long_samples(n_samples, n_words):
    """Generate synthetic samples with `n_words` distinct words each."""
    rng = random.Random(4)
    texts = (
        " ".join(f"word{n}" for n in rng.sample(range(2000), n_words))
        for _ in range(n_samples)
    )
    return [
        (i, date(2023, 1, 2), "AAA", text, i % 3 - 1) for i, text in enumerate(texts)
    ]


def test_shared_cache_of_both_feature_vectors_is_smaller_than_one_uncompressed(
    spark, data_dir
):
    append_input_file(data_dir, "labelled_days", make_long_samples(3000, 100))
    with peak_cached_bytes(spark) as get_peak_bytes:
        (row,) = training.training_strength_tuning(
            spark, data_dir, None, ["naive_bayes"]
        ).collect()
    assert (row.n_train, row.n_val) == (2100, 450)
    assert 0 < get_peak_bytes() < 3000 * 100 * SPARSE_ENTRY_BYTES


def test_cache_usage_does_not_grow_with_trial_count(spark, data_dir):
    append_input_file(data_dir, "labelled_days", make_long_samples(3000, 100))
    param_grid = [
        f"steps_per_epoch=8,penalty={penalty}" for penalty in (0.01, 0.02, 0.03, 0.04)
    ]
    trials = [f"logistic_regression:{params}" for params in param_grid]
    with peak_cached_bytes(spark) as get_peak_bytes:
        rows = training.training_strength_tuning(
            spark, data_dir, None, trials, epochs=1
        ).collect()
    assert [(row.settings, row.n_train, row.n_steps) for row in rows] == [
        (params, 2100, 8) for params in param_grid
    ]
    # The limit covers the feature vectors shared by all trials plus the training rows of a single fit.
    assert 0 < get_peak_bytes() < (3000 + 2100) * 100 * SPARSE_ENTRY_BYTES
