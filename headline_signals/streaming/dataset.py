"""Streaming jobs that maintain a training row or a predicted move for each ticker-day with enough headlines."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from headline_signals.defaults import MIN_ARTICLES
from headline_signals.models.scoring import score
from headline_signals.operators import ticker_days as grouping
from headline_signals.operators.news import TICKER_DAY_KEY, clean_articles
from headline_signals.operators.prices import compute_labelled_returns
from headline_signals.plans.training import resolve_model_version
from headline_signals.sources.keyed_table import KeyedTable
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import read_table
from headline_signals.streaming.news import news_table
from headline_signals.streaming.runner import StreamJob

PREDICTIONS_SCHEMA = (
    "news_date date, ticker string, n_articles bigint, predicted_class int"
)


def _run_incremental_refresh(
    job: StreamJob, target: KeyedTable, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Maintain ``target`` as ``transform`` of all news by recomputing the ticker-days affected by each batch."""
    news = news_table(job)
    headlines = clean_articles(job.source("articles")).select(*news.columns)
    job.for_each_batch(
        headlines,
        lambda batch: target.merge(
            transform(news.add_to_groups(batch, TICKER_DAY_KEY))
        ),
    )
    return target.read()


def stream_training_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    """Maintain the ``dataset`` training table by joining the live feed to a price snapshot taken at startup."""
    job = StreamJob(
        spark, "stream_training_dataset", data_dir, out_dir, files_per_batch, interval
    )
    returns = materialize(
        compute_labelled_returns(read_table(spark, data_dir, "daily_bars"))
    )
    return _run_incremental_refresh(
        job,
        job.table("dataset", grouping.DATASET_SCHEMA, TICKER_DAY_KEY),
        lambda news: grouping.select_training_rows(
            grouping.join_returns(grouping.concat_titles(news), returns), min_articles
        ),
    )


def stream_move_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    """Predict a ticker's same-day move once it has enough headlines, updating ``predictions`` as more arrive.

    ``model_dir`` points to the ``model`` output of a training job. If omitted, the first run trains a model on the
    labelled archive and saves it. Either way the model version is pinned, so a restart loads the same model.
    """
    job = StreamJob(
        spark, "stream_move_predictions", data_dir, out_dir, files_per_batch, interval
    )
    if job.folder.reported("model") is None:
        version = resolve_model_version(job.folder, data_dir, model_dir)
        job.folder.report("model", path=version.path, max_len=version.note["max_len"])
    model_info = job.folder.reported("model")
    model = PipelineModel.load(model_info["path"])
    max_len = model_info["max_len"]
    return _run_incremental_refresh(
        job,
        job.table("predictions", PREDICTIONS_SCHEMA, TICKER_DAY_KEY),
        lambda news: score(
            model, grouping.build_model_texts(news, max_len, min_articles)
        ),
    )
