"""Tests for classifier training: model quality, data leakage prevention and resuming from checkpoints."""

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from headline_signals.models.candidates import CANDIDATES, candidate_named
from headline_signals.models.scoring import score
from headline_signals.models.training import EpochResult, best_epoch
from headline_signals.models.word_weights import fit_word_weights
from headline_signals.operators.news import clean_articles, deduplicate_news
from headline_signals.operators.samples import compute_split_sizes
from headline_signals.operators.ticker_days import concat_titles
from headline_signals.plans import training
from headline_signals.plans.dataset_sql import TICKER_DAYS
from headline_signals.plans.prices_sql import DAILY_RETURNS
from headline_signals.plans.samples import load_archive_samples
from headline_signals.plans.shared_sql import SAMPLES
from headline_signals.sources.outputs import VersionedOutput
from headline_signals.streaming.dataset import stream_move_predictions
from tests.helpers import (
    assert_rows_equal,
    run_duckdb,
    read_csv_export,
    append_input_file,
    macro_f1,
    reported,
    read_output,
    get_output_version,
)
from tests.tiny_encoder import write_encoder

TOKEN_EMBEDDINGS = {
    "?": [0, 0, 0],
    "<s>": [0, 0.5, 0],
    "falls": [1, 0, 0],
    "holds": [0, 1, 0],
    "rises": [0, 0, 1],
}


def load_model(spark, out_dir):
    return PipelineModel.load(VersionedOutput(spark, f"{out_dir}/model").current_path())


def make_separable_samples(n_samples):
    """Build samples whose class is determined by their last word."""
    start_date = date(2023, 1, 2)
    verbs = ["falls", "holds", "rises"]
    return [
        (i, start_date + timedelta(i), "AAA", f"stock {verbs[i % 3]}", i % 3 - 1)
        for i in range(n_samples)
    ]


def test_model_selection_writes_reports_and_saved_model_reproduces_scores(
    spark, medium_dir, out_dir
):
    rows = training.train_and_select_model(spark, medium_dir, out_dir).collect()
    (best,) = (row for row in rows if row.is_best)
    assert [row.model_name for row in rows] == list(CANDIDATES)
    assert best == max(rows, key=lambda row: row.val_f1)
    assert min(row.test_f1 for row in rows) > 0.5

    split_report = reported(spark, out_dir, "split")
    expected_sizes = tuple(
        map(
            sum,
            zip(
                *compute_split_sizes(list(split_report["classes"].values())),
                strict=True,
            ),
        )
    )
    assert (best.n_train, best.n_val, best.n_test) == expected_sizes
    test_ids_df = (
        read_output(spark, out_dir, "split")
        .filter("split_name = 'test'")
        .select("sample_id")
    )
    scored_df = score(
        load_model(spark, out_dir),
        load_archive_samples(spark, medium_dir).join(test_ids_df, "sample_id"),
    )
    assert macro_f1(
        map(tuple, scored_df.select("label", "prediction").collect())
    ) == pytest.approx(best.test_f1)

    expected_summary = [
        [row.model_name, str(round(row.val_f1, 4)), "✓" * row.is_best] for row in rows
    ]
    assert read_csv_export(spark, out_dir, "model_summary_csv") == (
        "Model,Val F1,Best",
        expected_summary,
    )
    assert [
        read_output(spark, out_dir, name).count()
        for name in ("history", "test_reports")
    ] == [7, 18]
    assert sum(
        row.n for row in read_output(spark, out_dir, "confusion_matrices").collect()
    ) == 3 * sum(expected_sizes[1:])


def test_every_candidate_learns_from_rare_words_alone(spark, data_dir):
    rng = random.Random(2)

    def make_text(sample_id):
        return " ".join(
            [
                *(f"common{n}" for n in rng.sample(range(300), 12)),
                f"rare{sample_id % 45}",
            ]
        )

    samples = [
        (i, date(2023, 1, 2), "AAA", make_text(i), i % 3 - 1) for i in range(2250)
    ]
    top_words = Counter(
        word for sample in samples for word in sample[3].split()
    ).most_common(256)
    assert all(word.startswith("common") for word, _ in top_words)
    rows = training.train_and_select_model(
        spark, append_input_file(data_dir, "labelled_days", samples)
    ).collect()
    assert min(row.test_f1 for row in rows) > 0.9


def test_model_selection_is_independent_of_partitioning(
    spark, medium_dir, data_dir, configure
):
    labelled_days = pq.read_table(f"{medium_dir}/labelled_days.parquet")
    for indices in np.array_split(
        np.random.default_rng(1).permutation(labelled_days.num_rows), 19
    ):
        append_input_file(data_dir, "labelled_days", labelled_days.take(indices))
    expected = training.train_and_select_model(spark, medium_dir, epochs=1).collect()
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )
    assert_rows_equal(
        training.train_and_select_model(spark, data_dir, epochs=1), expected
    )


def test_strength_tuning_reports_convergence_and_saves_best_model(
    spark, medium_dir, out_dir, caplog
):
    trials = [
        "logistic_regression:steps_per_epoch=1",
        "naive_bayes",
        "logistic_regression:steps_per_epoch=50,penalty=0.1",
    ]
    rows = training.training_strength_tuning(
        spark, medium_dir, out_dir, trials
    ).collect()
    assert [(*row[:2], row.converged) for row in rows] == [
        (1, 1, False),
        (1, 2, True),
        (2, 1, True),
    ]
    assert (rows[0].n_steps, rows[2].n_steps) == (3, 1) and 3 < rows[1].n_steps < 150
    assert caplog.text.count("stopped before converging") == 1
    best = max(rows, key=lambda row: row.val_f1)
    assert (
        [row for row in rows if row.is_best]
        == [row for row in rows if row.test_f1 is not None]
        == [best]
    )
    assert (
        best.test_f1 > 0.5
        and VersionedOutput(spark, f"{out_dir}/model").current().note["settings"]
        == best.settings
    )


def test_changed_settings_trigger_retraining_and_unknown_settings_raise(
    spark, data_dir, out_dir
):
    append_input_file(data_dir, "labelled_days", make_separable_samples(30))
    for smoothing in (1, 1, 2):
        training.classifier_epoch_history(
            spark, data_dir, out_dir, f"naive_bayes:smoothing={smoothing}"
        )
    assert [
        get_output_version(spark, out_dir, name)
        for name in ("split", "checkpoints/naive_bayes/epoch_1")
    ] == [1, 2]
    with pytest.raises(ValueError, match="no setting 'penalty'"):
        candidate_named("naive_bayes:penalty=1")


def test_interrupted_training_resumes_from_last_checkpoint(
    spark, medium_dir, out_dir, monkeypatch
):
    expected_history = training.classifier_epoch_history(spark, medium_dir).collect()
    assert expected_history[2].train_loss < expected_history[0].train_loss
    assert [row.val_f1 > 0.5 for row in expected_history if row.is_kept] == [True]

    candidate = CANDIDATES["logistic_regression"]

    def fail_after_first_epoch(rows, previous, epochs, seed, **settings):
        if previous is not None:
            raise RuntimeError("the cluster went away")
        return candidate.train(rows, previous, epochs, seed, **settings)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setitem(
            CANDIDATES, candidate.name, replace(candidate, train=fail_after_first_epoch)
        )
        training.classifier_epoch_history(spark, medium_dir, out_dir)
    resumed_history = training.classifier_epoch_history(
        spark, medium_dir, out_dir
    ).collect()
    assert np.array(resumed_history, float) == pytest.approx(
        np.array(expected_history, float)
    )
    assert [
        get_output_version(spark, out_dir, name)
        for name in ("split", "checkpoints/logistic_regression/epoch_1")
    ] == [1, 1]


def test_best_epoch_is_earliest_with_highest_score():
    def get_best_epoch_number(*scores):
        return best_epoch(
            [
                EpochResult(epoch, "", None, f1, [])
                for epoch, f1 in enumerate(scores, start=1)
            ]
        ).number

    assert [
        get_best_epoch_number(0.58, 0.64, 0.62),
        get_best_epoch_number(0.5, 0.6, 0.6),
        get_best_epoch_number(0.0, 0.0),
        get_best_epoch_number(None, None),
    ] == [2, 2, 1, 1]


@pytest.mark.parametrize("n_samples", [0, 2])
def test_model_selection_handles_missing_classes_and_empty_splits(
    spark, data_dir, n_samples
):
    append_input_file(data_dir, "labelled_days", make_separable_samples(n_samples))
    rows = training.train_and_select_model(spark, data_dir, epochs=1).collect()
    assert [(row.val_f1, row.is_best) for row in rows] == [
        (None, True),
        (None, False),
        (None, False),
    ]


def test_probabilities_are_valid_and_held_out_words_do_not_leak(spark, data_dir):
    rng = random.Random(1)
    noise_samples = [
        (100 + i, date(2023, 1, 2), "BBB", f"word{i} " * 5, rng.choice([-1, 0, 1]))
        for i in range(30)
    ]
    overlong_samples = [
        (200 + i, date(2023, 1, 2), "CCC", "stock " * 128 + token, 0)
        for i, token in enumerate(TOKEN_EMBEDDINGS)
    ]
    append_input_file(
        data_dir,
        "labelled_days",
        [
            *make_separable_samples(90),
            *noise_samples,
            *overlong_samples,
            (300, date(2023, 1, 2), "DDD", "?!", 1),
        ],
    )
    rows = training.classifier_predictions(spark, data_dir).collect()
    probabilities = {row.sample_id: (row.p_down, row.p_flat, row.p_up) for row in rows}
    assert len(rows) == 126
    for row in rows:
        assert sum(probabilities[row.sample_id]) == pytest.approx(1)
        assert row.prediction == np.argmax(probabilities[row.sample_id])
        if row.sample_id < 100:
            assert row.prediction == row.label
        elif row.sample_id < 200 and row.split_name != "train":
            assert probabilities[row.sample_id] == probabilities[300]
    assert len({probabilities[sample_id] for sample_id, *_ in overlong_samples}) == 1


def test_batch_and_streaming_predictions_match_full_text_scoring(
    spark, medium_dir, data_dir, out_dir
):
    batch_df = training.score_new_ticker_days(spark, medium_dir, out_dir)
    news_df = deduplicate_news(
        clean_articles(spark.read.parquet(f"{medium_dir}/articles.parquet"))
    )
    expected_df = score(
        load_model(spark, out_dir), concat_titles(news_df).filter("n_articles >= 5")
    )
    assert_rows_equal(batch_df, expected_df.select(*batch_df.columns).collect())

    true_classes = {
        (day, ticker): var_class
        for ticker, day, _, _, var_class in run_duckdb(
            medium_dir, DAILY_RETURNS
        ).fetchall()
    }
    assert (
        np.mean(
            [
                true_classes[row[:2]] == row.predicted_class
                for row in batch_df.collect()
                if row[:2] in true_classes
            ]
        )
        > 0.5
    )

    articles = pq.read_table(f"{medium_dir}/articles.parquet")
    for indices in np.array_split(
        np.random.default_rng(0).permutation(articles.num_rows), 2
    ):
        append_input_file(data_dir, "articles", articles.take(indices))
        streamed_df = stream_move_predictions(
            spark, data_dir, f"{out_dir}/stream", model_dir=f"{out_dir}/model"
        )
    assert_rows_equal(streamed_df, batch_df.drop("confidence").collect())


def max_gradient(word_weights, data_dir):
    """Check the fitted vocabulary and return the largest absolute partial derivative of the word-weight objective."""
    samples = run_duckdb(
        data_dir, f"SELECT label, list_distinct(words[:128]) FROM {SAMPLES}"
    ).fetchall()
    doc_frequencies = Counter(word for _, words in samples for word in words)
    assert {row.word: row.n_samples for row in word_weights} == {
        word: n for word, n in doc_frequencies.items() if n >= 5
    }
    features = np.array(
        [[row.word in words for row in word_weights] for _, words in samples], float
    )
    weights = np.array([row[2:] for row in word_weights])
    exp_logits = np.exp(features @ weights)
    residuals = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True)
        - np.eye(3)[[label for label, _ in samples]]
    )
    return np.abs(features.T @ residuals / len(samples) + 0.01 * weights).max()


def test_word_weights_converge_when_vocabulary_exceeds_solver_limit(spark, data_dir):
    samples = [
        (*sample[:3], f"{sample[3]} rare{sample[0] % 12}", sample[4])
        for sample in make_separable_samples(72)
    ]
    samples_df = load_archive_samples(
        spark, append_input_file(data_dir, "labelled_days", samples)
    )
    weights_df, convergence = fit_word_weights(
        samples_df, tolerance=1e-3, solver_words=4
    )
    rows = weights_df.collect()
    assert convergence.converged and convergence.rounds > 1
    assert (
        max_gradient(rows, data_dir) == pytest.approx(convergence.max_gradient)
        and convergence.max_gradient <= 1e-3
    )


@pytest.mark.parametrize("solver_words", [1, 2])
def test_fits_weights_for_rare_word_in_large_dataset(spark, solver_words):
    titles_expr = "if(id < 15 AND id % 3 = 2, 'stock soars', 'stock') AS titles"
    samples_df = spark.range(60_000).selectExpr(
        "id AS sample_id", "int(id % 3) AS label", titles_expr
    )
    weights_df, convergence = fit_word_weights(samples_df, solver_words=solver_words)
    expected_weight = 5 / 60_000 / 0.01 / 3
    assert convergence.converged
    assert weights_df.filter("word = 'soars'").first()[2:] == pytest.approx(
        (-expected_weight, -expected_weight, 2 * expected_weight), rel=0.02
    )


def test_word_weights_converge_within_gradient_tolerance(
    spark, small_dir, data_dir, out_dir
):
    samples = pq.read_table(f"{small_dir}/labelled_days.parquet").to_pylist()
    # Edge cases: one word appears in every sample, and the UP class is absent.
    edge_case_samples = [
        {**sample, "titles": f"always {sample['titles']}"}
        for sample in samples
        if sample["var_class"] != 1
    ]
    append_input_file(
        data_dir, "labelled_days", [sample.values() for sample in edge_case_samples]
    )
    rows = training.word_weight_fit(spark, data_dir, out_dir).collect()

    gradient = max_gradient(rows, data_dir)
    assert gradient <= 1e-4
    report = reported(spark, out_dir, "fit")
    assert report["converged"] and report["max_gradient"] == pytest.approx(
        gradient, abs=1e-9
    )


def test_baseline_excludes_unseen_classes_and_breaks_ties_by_lowest_class(
    spark, data_dir
):
    train_samples = [sample for sample in make_separable_samples(9) if sample[-1] != -1]
    test_samples = [
        (100 + i, date(2023, 10, 1), "AAA", text, -1)
        for i, text in enumerate(["falls", "?", "RISES rises"])
    ]
    append_input_file(data_dir, "labelled_days", train_samples + test_samples)
    expected = [
        (100, -1, 0, math.log(1 / 2)),
        (101, -1, 0, math.log(1 / 2)),
        (102, -1, 1, math.log((4 / 9) ** 2 / 2)),
    ]
    assert_rows_equal(training.naive_bayes_baseline(spark, data_dir), expected)


def test_walk_forward_trains_only_on_past_data(spark, data_dir):
    # Simulate concept drift: the word-to-label mapping changes in October, after a summer with no samples.
    spring_samples = make_separable_samples(150)
    autumn_samples = [
        (1000 + sample_id, date(2023, 10, 1), "AAA", text, (var_class + 2) % 3 - 1)
        for sample_id, _, _, text, var_class in spring_samples[:31]
    ]
    append_input_file(data_dir, "labelled_days", spring_samples + autumn_samples)
    expected = [
        (date(2023, 4, 1), 89, 61, 20 / 61, 1.0, 1.0),
        (date(2023, 10, 1), 150, 31, 10 / 31, 0.0, 0.0),
    ]
    assert_rows_equal(training.walk_forward_evaluation(spark, data_dir), expected)


def test_token_budget_tuning_selects_smallest_budget_covering_predictive_token(
    spark, data_dir
):
    append_input_file(
        data_dir,
        "labelled_days",
        [
            (*sample[:3], "filler " * 100 + sample[3], sample[4])
            for sample in make_separable_samples(45)
        ],
    )
    rows = training.token_budget_tuning(spark, data_dir).collect()
    assert [
        (row.max_len, row.n_samples, row.min_f1 == 1, row.is_best) for row in rows
    ] == [
        (32, 45, False, False),
        (64, 45, False, False),
        (128, 45, True, True),
        (256, 45, True, False),
    ]


def test_min_articles_tuning_splits_and_scores_each_threshold(spark, medium_dir):
    *nonempty_trials, empty_trial = training.min_articles_tuning(
        spark, medium_dir, thresholds=(1, 5, 10_000)
    ).collect()
    ticker_days = run_duckdb(
        medium_dir, f"SELECT n_articles, var_class FROM ({TICKER_DAYS})"
    ).fetchall()
    for row in nonempty_trials:
        class_counts = [
            sum(
                n_articles >= row.min_articles and var_class == target_class
                for n_articles, var_class in ticker_days
            )
            for target_class in (-1, 0, 1)
        ]
        n_train, n_val, _ = map(
            sum, zip(*compute_split_sizes(class_counts), strict=True)
        )
        assert (row.n_samples, row.n_train, row.n_val) == (
            sum(class_counts),
            n_train,
            n_val,
        )
    assert [row for row in nonempty_trials if row.is_best] == [
        max(nonempty_trials, key=lambda row: row.val_f1)
    ]
    assert nonempty_trials[1].val_f1 > 0.5
    assert tuple(empty_trial) == (10_000, 0, 0, 0, None, False)


def test_encoder_scores_are_independent_of_padding_and_batching(
    spark, data_dir, tmp_path
):
    texts = [
        "falls",
        "rises rises unheard",
        "falls rises",
        "holds " * 3 + "rises " * 9,
        "",
        None,
    ]
    append_input_file(
        data_dir,
        "labelled_days",
        [(i, date(2023, 1, 2), "AAA", text, None) for i, text in enumerate(texts * 9)],
    )
    encoder_dir = write_encoder(tmp_path / "moods", TOKEN_EMBEDDINGS, summed=True)
    scored_df = training.score_with_finetuned_encoder(
        spark, data_dir, encoder_dir, max_len=5, batch_size=3
    )
    expected = [
        ([1.0, 0.5, 0.0], -1),
        ([0.0, 0.5, 2.0], 1),
        ([1.0, 0.5, 1.0], -1),
        ([0.0, 3.5, 1.0], 0),
    ]
    assert_rows_equal(scored_df.select("logits", "predicted_class"), expected * 9)


def test_best_frozen_encoder_is_selected_and_can_be_loaded(
    spark, data_dir, out_dir, tmp_path
):
    append_input_file(data_dir, "labelled_days", make_separable_samples(60))
    uninformative_encoder_dir = write_encoder(
        tmp_path / "blind", {"?": [1.0], "<s>": [0.0]}, summed=False
    )
    informative_encoder_dir = write_encoder(
        tmp_path / "sighted", TOKEN_EMBEDDINGS, summed=False
    )
    result_df = training.train_and_select_model(
        spark,
        data_dir,
        out_dir,
        (),
        [uninformative_encoder_dir, informative_encoder_dir],
        epochs=1,
    )
    assert_rows_equal(
        result_df.select("model_name", "is_best"),
        [("frozen_blind", False), ("frozen_sighted", True)],
    )
    scored_df = score(load_model(spark, out_dir), load_archive_samples(spark, data_dir))
    assert scored_df.filter("predicted_class = var_class").count() == 60
