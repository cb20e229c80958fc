"""Stage five: training, comparing, tuning and applying headline classifiers."""

import datetime
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from pathlib import PurePosixPath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from headline_signals.defaults import (
    ARTICLE_THRESHOLDS,
    EPOCHS,
    MAX_LEN,
    MIN_ARTICLES,
    SEED,
    TEST_RATIO,
    VAL_RATIO,
)
from headline_signals.functions.labels import label_to_class, class_column_names
from headline_signals.functions.text import tokenize
from headline_signals.models import strength, tuning, word_counts
from headline_signals.models.candidates import (
    CANDIDATE_NAMES,
    DEFAULT_CANDIDATE,
    candidate_named,
)
from headline_signals.models.encoders import (
    BATCH_SIZE,
    classify_with_encoder,
    encoder_preparation,
)
from headline_signals.models.scoring import fit_model, score, stored_model
from headline_signals.models.selection import ModelSpec, build_model_specs, select_model
from headline_signals.models.training import TrainingConfig, TrainingRun, best_epoch
from headline_signals.models.word_weights import fit_word_weights
from headline_signals.operators.news import (
    TICKER_DAY_KEY,
    clean_articles,
    deduplicate_news,
)
from headline_signals.operators.prices import compute_returns_for_news
from headline_signals.operators.samples import select_labelled_samples, with_split
from headline_signals.operators.ticker_days import build_model_texts, join_returns
from headline_signals.plans.samples import SAMPLE_KEY, load_archive_samples
from headline_signals.sources.csv_files import DATASET_CSV, read_csv
from headline_signals.sources.outputs import JobFolder, VersionedOutput, OutputVersion
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import (
    compute_fingerprint,
    read_table,
    read_table_balanced,
    create_dataframe,
    table_path,
)

BASELINE_TRAIN_CUTOFF = "2023-10-01"


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[str] = CANDIDATE_NAMES,
    encoders: Sequence[str] = (),
    max_len: int = MAX_LEN,
    epochs: int = EPOCHS,
    val_ratio: float = VAL_RATIO,
    test_ratio: float = TEST_RATIO,
    seed: int = SEED,
    dataset_csv: str | None = None,
) -> DataFrame:
    """Split the labelled texts, train the candidates, select the best by validation macro-F1 and report test metrics.

    Reads ``dataset_csv`` if given (e.g. the export of ``build_training_dataset``), otherwise the labelled archive.
    Writes the best ``model``, ``test_reports``, ``confusion_matrices`` and ``model_summary_csv``. A restarted run
    resumes after the last completed epoch.

    Hyperparameters may follow a candidate's name, as in ``logistic_regression:steps_per_epoch=20,penalty=0.1``.
    Each directory in ``encoders`` adds a candidate: a regression on the embeddings of that pre-trained transformer.
    """
    if dataset_csv:
        source_path = VersionedOutput(spark, dataset_csv).current_path()
        samples = materialize(
            select_labelled_samples(read_csv(spark, source_path, DATASET_CSV))
        )
        key = TICKER_DAY_KEY
    else:
        source_path = table_path(data_dir, "labelled_days")
        samples = load_archive_samples(spark, data_dir)
        key = SAMPLE_KEY
    folder = JobFolder(spark, out_dir, "train_and_select_model")
    config = TrainingConfig(max_len, val_ratio, test_ratio, seed)
    fingerprint = compute_fingerprint(spark, source_path)
    specs = (
        build_model_specs(
            TrainingRun(folder, samples, key, config, fingerprint), candidates
        )
        if candidates
        else []
    )
    for encoder in encoders:
        name = f"frozen_{PurePosixPath(encoder).name}"
        inputs = [fingerprint, compute_fingerprint(spark, encoder)]
        run = TrainingRun(
            folder.within(name),
            samples,
            key,
            config,
            inputs,
            partial(encoder_preparation, encoder),
        )
        specs.append(ModelSpec(name, run, candidate_named(DEFAULT_CANDIDATE)))
    _, results = select_model(folder, specs, epochs)
    return results


def training_strength_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: Sequence[str] = strength.TRIALS,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Tune each candidate's hyperparameters, report step counts and convergence, and save the best ``model``.

    A trial is a candidate with hyperparameters, in the format ``train_and_select_model`` accepts. Writes ``trials``.
    """
    folder = JobFolder(spark, out_dir, "training_strength_tuning")
    fingerprint = compute_fingerprint(spark, table_path(data_dir, "labelled_days"))
    run = TrainingRun(
        folder,
        load_archive_samples(spark, data_dir),
        SAMPLE_KEY,
        TrainingConfig(seed=seed),
        fingerprint,
    )
    return folder.save("trials", strength.tune_hyperparameters(run, trials, epochs))


def classifier_epoch_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidate: str = DEFAULT_CANDIDATE,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train one classifier with per-epoch validation and checkpoints, and save the best epoch as ``model``.

    A run that is interrupted, or rerun with more epochs, resumes from its last checkpoint with the same split.
    """
    folder = JobFolder(spark, out_dir, "classifier_epoch_history")
    fingerprint = compute_fingerprint(spark, table_path(data_dir, "labelled_days"))
    run = TrainingRun(
        folder,
        load_archive_samples(spark, data_dir),
        SAMPLE_KEY,
        TrainingConfig(),
        fingerprint,
    )
    learner = candidate_named(candidate)
    with run.cached():
        history = run.train(learner, epochs)
    best = best_epoch(history)
    run.keep(
        run.model_at(learner, best),
        folder.output("model"),
        model_name=learner.name,
        epoch=best.number,
    )
    rows = [
        (
            epoch.number,
            run.sizes["train"],
            run.sizes["val"],
            epoch.train_loss,
            epoch.val_f1,
            epoch is best,
        )
        for epoch in history
    ]
    schema = "epoch_no int, n_train bigint, n_val bigint, train_loss double, val_f1 double, is_kept boolean"
    return create_dataframe(spark, rows, schema)


def classifier_predictions(
    spark: SparkSession, data_dir: str, candidate: str = DEFAULT_CANDIDATE
) -> DataFrame:
    """Train one classifier on the training split and predict class probabilities for every sample."""
    samples = with_split(load_archive_samples(spark, data_dir), SAMPLE_KEY)
    model = fit_model(
        samples.filter(col("split_name") == "train"), candidate_named(candidate)
    )
    return score(model, samples).select(
        *SAMPLE_KEY, "label", "split_name", *class_column_names("p"), "prediction"
    )


def resolve_model_version(
    folder: JobFolder, data_dir: str, model_dir: str | None
) -> OutputVersion:
    """Return the model version to score with: the current one in ``model_dir`` if given, otherwise the job's own.

    The job's own model is fitted on the full labelled archive and reused until the archive changes.
    """
    spark = folder.spark
    if model_dir:
        return VersionedOutput(spark, model_dir).current()
    fingerprint = compute_fingerprint(spark, table_path(data_dir, "labelled_days"))
    return stored_model(
        folder.output("model"),
        load_archive_samples(spark, data_dir),
        DEFAULT_CANDIDATE,
        fingerprint,
    )


def score_new_ticker_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    """Write price move ``predictions`` for each ticker-day in the feed with enough articles, even without price data.

    ``model_dir`` points to the ``model`` output of a training job. If omitted, a model is fitted on the archive.
    """
    folder = JobFolder(spark, out_dir, "score_new_ticker_days")
    version = resolve_model_version(folder, data_dir, model_dir)
    news = deduplicate_news(clean_articles(read_table(spark, data_dir, "articles")))
    scored = score(
        PipelineModel.load(version.path),
        build_model_texts(news, version.note["max_len"], min_articles),
    )
    return folder.save(
        "predictions",
        scored.select(*TICKER_DAY_KEY, "n_articles", "predicted_class", "confidence"),
    )


def score_with_finetuned_encoder(
    spark: SparkSession,
    data_dir: str,
    encoder: str,
    max_len: int = MAX_LEN,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Score every stored ticker-day text with a fine-tuned transformer, returning three logits and a class for each.

    ``encoder`` is the directory containing the model's ONNX export and its tokenizer.
    """
    texts = read_table_balanced(spark, data_dir, "labelled_days").filter(
        col("titles") != ""
    )
    scored = classify_with_encoder(texts, encoder, max_len, batch_size)
    return scored.select(*SAMPLE_KEY, *TICKER_DAY_KEY, "logits", "predicted_class")


def naive_bayes_baseline(
    spark: SparkSession,
    data_dir: str,
    train_before: str = BASELINE_TRAIN_CUTOFF,
    max_len: int = MAX_LEN,
) -> DataFrame:
    """Train a deterministic naive Bayes baseline on samples dated before ``train_before`` and predict the rest."""
    samples = load_archive_samples(spark, data_dir)
    samples = samples.withColumns(
        {"trial": lit(0), "words": tokenize(col("titles"), max_len)}
    )
    is_train = col("news_date") < datetime.date.fromisoformat(train_before)
    weights = word_counts.fit_log_likelihoods(
        word_counts.count_words(samples.filter(is_train), ["trial"])
    )
    return word_counts.classify(samples.filter(~is_train), weights, SAMPLE_KEY).select(
        *SAMPLE_KEY,
        label_to_class(col("label")).alias("var_class"),
        label_to_class(col("prediction")).alias("predicted_class"),
        "log_score",
    )


def word_weight_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model to convergence and save each word's class coefficients as ``word_weights``."""
    folder = JobFolder(spark, out_dir, "word_weight_fit")
    weights, convergence = fit_word_weights(load_archive_samples(spark, data_dir))
    folder.report("fit", **asdict(convergence))
    return folder.save("word_weights", weights)


def walk_forward_evaluation(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Run quarterly walk-forward validation to check whether random-split scores hold on future data."""
    return tuning.walk_forward_validate(
        load_archive_samples(spark, data_dir), SAMPLE_KEY, max_len
    )


def token_budget_tuning(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[int] = tuning.TOKEN_BUDGETS,
    seed: int = SEED,
) -> DataFrame:
    """Tune the maximum number of headline tokens per ticker-day by cross-validated macro-F1."""
    return tuning.compare_token_budgets(
        load_archive_samples(spark, data_dir), SAMPLE_KEY, budgets, seed=seed
    )


def min_articles_tuning(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = ARTICLE_THRESHOLDS,
    max_len: int = MAX_LEN,
    seed: int = SEED,
) -> DataFrame:
    """Validate a model at each minimum article count to measure the trade-off between noise and dataset size."""
    articles = clean_articles(read_table(spark, data_dir, "articles"))
    returns = compute_returns_for_news(
        read_table(spark, data_dir, "daily_bars"), articles
    )
    ticker_days = join_returns(
        build_model_texts(deduplicate_news(articles), max_len, min(thresholds)), returns
    )
    return tuning.compare_article_thresholds(ticker_days, thresholds, max_len, seed)
