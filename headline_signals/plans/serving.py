"""Jobs for the serving model: prediction explanations, backtesting, drift monitoring, retraining and promotion."""

import datetime
import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from headline_signals.concurrency import run_concurrently
from headline_signals.defaults import MAX_LEN, MIN_ARTICLES
from headline_signals.functions import confusion
from headline_signals.functions.labels import class_to_label
from headline_signals.models.candidates import DEFAULT_CANDIDATE
from headline_signals.models.influence import compute_headline_influence
from headline_signals.models.scoring import score, stored_model
from headline_signals.operators import backtest
from headline_signals.operators.drift import compute_weekly_drift
from headline_signals.operators.news import (
    TICKER_DAY_KEY,
    clean_articles,
    deduplicate_news,
)
from headline_signals.operators.prices import compute_returns_for_news
from headline_signals.operators.samples import select_labelled_samples
from headline_signals.operators.ticker_days import (
    build_model_texts,
    materialize_news,
    join_returns,
)
from headline_signals.plans.samples import load_archive_samples
from headline_signals.plans.training import resolve_model_version
from headline_signals.sources.outputs import JobFolder, VersionedOutput, OutputVersion
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import compute_fingerprint, read_table, table_path

logger = logging.getLogger(__name__)

RETRAIN_CUTOFF = "2024-05-01"

_COMPARISON_DECIMALS = 12
_SAMPLE_COLUMNS = [*TICKER_DAY_KEY, "titles", "var_class", "label"]


def _warn_on_data_leakage(
    model: OutputVersion, first_day: datetime.date | None
) -> None:
    trained_through = model.note.get("trained_through")
    if (
        first_day
        and trained_through
        and datetime.date.fromisoformat(trained_through) >= first_day
    ):
        logger.warning(
            "the model has learned days through %s, but is judged from %s on",
            trained_through,
            first_day,
        )


def headline_influence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    """Compute each headline's contribution to its ticker-day's predicted move and write ``influences``.

    ``model_dir`` points to the ``model`` output of a training job. If omitted, a model is fitted on the archive.
    """
    folder = JobFolder(spark, out_dir, "headline_influence")
    version = resolve_model_version(folder, data_dir, model_dir)
    model = PipelineModel.load(version.path)
    news = materialize_news(read_table(spark, data_dir, "articles"))
    return folder.save(
        "influences",
        compute_headline_influence(model, news, version.note["max_len"], min_articles),
    )


def backtest_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    """Backtest the UP and DOWN predictions using the feed as of each market close, and compute their P&L.

    Writes ``positions`` and ``daily_results``. ``model_dir`` points to the ``model`` output of a training job. If
    omitted, a model is fitted on the archive.
    """
    folder = JobFolder(spark, out_dir, "backtest_calls")
    version = resolve_model_version(folder, data_dir, model_dir)
    news = deduplicate_news(
        backtest.filter_received_before_close(
            clean_articles(read_table(spark, data_dir, "articles"))
        )
    )
    scored = score(
        PipelineModel.load(version.path),
        build_model_texts(news, version.note["max_len"], min_articles),
    )
    predictions = scored.select(*TICKER_DAY_KEY, "n_articles", "predicted_class")
    positions = folder.save(
        "positions",
        backtest.with_next_day_returns(
            predictions, read_table(spark, data_dir, "daily_bars")
        ),
    )
    daily_pnl = folder.save("daily_results", backtest.daily_results(positions))
    first_day, n_without_return = daily_pnl.agg(
        F.min("news_date"), F.sum("n_without_return")
    ).first()
    _warn_on_data_leakage(version, first_day)
    folder.report(
        "backtest", first_day=first_day, calls_without_next_return=n_without_return or 0
    )
    return backtest.with_position_pnl(positions, daily_pnl)


def feed_wording_drift(
    spark: SparkSession, data_dir: str, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Compute weekly vocabulary drift between the feed and the archive to indicate when to retrain."""
    news = materialize_news(read_table(spark, data_dir, "articles"))
    return compute_weekly_drift(
        news, load_archive_samples(spark, data_dir), min_articles
    )


def _serve(
    serving: VersionedOutput, model: OutputVersion, replaced: OutputVersion
) -> None:
    serving.publish(
        PipelineModel.load(model.path).save,
        **model.note,
        copy_of=model.uid,
        replaced=replaced.number,
    )


def _get_champion_model(
    serving: VersionedOutput, retrained: OutputVersion
) -> OutputVersion:
    """Return the champion model to compare ``retrained`` against.

    If ``retrained`` is already serving, return the version it replaced so that a rerun reaches the same decision.
    """
    current = serving.current()
    return (
        serving.version(current.note["replaced"])
        if current.note.get("copy_of") == retrained.uid
        else current
    )


def _with_model_predictions(samples: DataFrame, **models: OutputVersion) -> DataFrame:
    for name, model in models.items():
        scored = score(PipelineModel.load(model.path), samples)
        samples = scored.select(
            *samples.columns, col("predicted_class").alias(f"{name}_class")
        )
    return samples


def _compute_macro_f1(predictions: DataFrame, name: str) -> float | None:
    encoded = predictions.withColumn("prediction", class_to_label(col(f"{name}_class")))
    matrix = encoded.agg(
        confusion.confusion_matrix_agg("label", "prediction").alias("matrix")
    )
    return matrix.select(confusion.macro_f1("matrix")).first()[0]


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = RETRAIN_CUTOFF,
    candidate: str = DEFAULT_CANDIDATE,
) -> DataFrame:
    """Retrain with newly labelled feed days and replace the serving ``model`` only if holdout macro F1 improves.

    If ``out_dir`` has no serving model yet, one is trained on the archive alone. Training uses only samples before
    ``train_before``; both models are evaluated on feed samples from that date onward. Promotion publishes a new version
    of ``model``, so the previous version stays loadable and an interrupted run still leaves a complete model.
    """
    folder = JobFolder(spark, out_dir, "retrain_and_promote")
    cutoff_date = datetime.date.fromisoformat(train_before)
    fingerprints = [
        compute_fingerprint(spark, table_path(data_dir, name))
        for name in ("labelled_days", "articles", "daily_bars")
    ]
    serving = folder.output("model")
    is_before_cutoff = col("news_date") < cutoff_date
    max_len = (
        max(MAX_LEN, serving.current().note["max_len"]) if serving.latest() else MAX_LEN
    )
    news = materialize_news(read_table(spark, data_dir, "articles"))
    returns = compute_returns_for_news(read_table(spark, data_dir, "daily_bars"), news)
    feed_samples = select_labelled_samples(
        join_returns(build_model_texts(news, max_len, MIN_ARTICLES), returns)
    )
    feed_samples = materialize(feed_samples.select(*_SAMPLE_COLUMNS))
    archive_train = (
        load_archive_samples(spark, data_dir)
        .filter(is_before_cutoff)
        .select(*_SAMPLE_COLUMNS)
    )
    feed_train = feed_samples.filter(is_before_cutoff)

    inputs = {"tables": fingerprints, "train_before": train_before}
    retrained, _ = run_concurrently(
        spark,
        [
            partial(
                stored_model,
                folder.output("retrained_model"),
                archive_train.union(feed_train),
                candidate,
                inputs,
            ),
            lambda: serving.latest()
            or stored_model(serving, archive_train, candidate, inputs),
        ],
    )
    champion = _get_champion_model(serving, retrained)
    _warn_on_data_leakage(champion, cutoff_date)
    n_old = archive_train.count()
    n_added = feed_train.count()
    holdout = feed_samples.filter(~is_before_cutoff & lit(n_old > 0))
    predictions = folder.save(
        "comparison",
        _with_model_predictions(holdout, serving=champion, retrained=retrained).drop(
            "titles"
        ),
    )
    serving_f1 = _compute_macro_f1(predictions, "serving")
    retrained_f1 = _compute_macro_f1(predictions, "retrained")
    promoted = round(retrained_f1 or 0, _COMPARISON_DECIMALS) > round(
        serving_f1 or 0, _COMPARISON_DECIMALS
    )
    folder.report(
        "promotion", serving_f1=serving_f1, retrained_f1=retrained_f1, promoted=promoted
    )
    if promoted and serving.current() == champion:
        _serve(serving, retrained, champion)
    return predictions.drop("label").withColumns(
        {
            "n_old": lit(n_old).cast("bigint"),
            "n_added": lit(n_added).cast("bigint"),
            "serving_f1": lit(serving_f1).cast("double"),
            "retrained_f1": lit(retrained_f1).cast("double"),
            "promoted": lit(promoted),
        }
    )
