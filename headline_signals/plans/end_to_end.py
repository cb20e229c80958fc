"""End-to-end pipeline that runs all stages as one restartable job.

Each stage saves its output with lineage metadata: its parameters, the input table fingerprints, and the
upstream stage's version. A restart skips stages whose lineage is unchanged, so changing a parameter or input
reruns only the stages that depend on it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from headline_signals import defaults
from headline_signals.concurrency import run_concurrently
from headline_signals.functions.labels import label_to_class
from headline_signals.models.candidates import CANDIDATE_NAMES
from headline_signals.models.selection import build_model_specs, select_model
from headline_signals.models.training import TrainingConfig, TrainingRun
from headline_signals.operators import ticker_days as grouping
from headline_signals.operators.class_balance import compute_balance_by_threshold
from headline_signals.operators.encoding import PAD_ID
from headline_signals.operators.news import TICKER_DAY_KEY
from headline_signals.operators.prices import attach_returns, filter_labelled_rows
from headline_signals.operators.samples import select_labelled_samples
from headline_signals.plans.collection import ingest_news
from headline_signals.plans.enrichment import (
    materialize_news_returns,
    report_enrichment,
)
from headline_signals.plans.samples import split_and_encode
from headline_signals.sources.csv_files import (
    DATASET_CSV,
    ENRICHED_CSV,
    NEWS_CSV,
    CsvField,
    export_csv,
)
from headline_signals.sources.outputs import JobFolder
from headline_signals.sources.schemas import conform_to_schema
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import compute_fingerprint, read_table, table_path

_NEWS = "news_date date, ticker string, item_order int, title string"
STAGE_SCHEMAS = {
    "news": _NEWS,
    "enriched": f"{_NEWS}, price_var double, prc_var double, var_class int",
    "class_balance": "min_articles int, var_class int, class_name string, n bigint, total bigint, pct double",
    "dataset": grouping.DATASET_SCHEMA,
}


@dataclass(frozen=True)
class StageResult:
    """The saved, schema-validated output of a completed stage, and its version."""

    rows: DataFrame
    version: str


def run_stage(
    folder: JobFolder,
    name: str,
    inputs: dict[str, Any],
    build: Callable[[], DataFrame],
    inspect: Callable[[DataFrame], None] | None = None,
) -> StageResult:
    """Build and save a stage unless it has already completed with the same inputs.

    A stage is complete only after its rows are written, counted and passed to the optional ``inspect`` callback.
    """
    output = folder.output(name)
    version = output.made_from(inputs)
    if version is None:
        df = build()

        def write(path: str) -> None:
            df.write.parquet(path)
            saved_df = folder.spark.read.schema(df.schema).parquet(path)
            folder.report(name, rows=saved_df.count())
            if inspect:
                inspect(saved_df)

        version = output.publish(write, schema=df.schema.jsonValue(), inputs=inputs)
    return StageResult(
        conform_to_schema(output.read(version), STAGE_SCHEMAS[name], name), version.uid
    )


def _run_data_stages(
    folder: JobFolder,
    data_dir: str,
    months_back: int,
    threshold: float,
    thresholds: Sequence[int],
    min_articles: int,
) -> StageResult:
    spark = folder.spark

    def fingerprint_tables(*names: str) -> list[dict]:
        return [
            compute_fingerprint(spark, table_path(data_dir, name)) for name in names
        ]

    def export_stage(
        name: str,
        stage: StageResult,
        layout: Sequence[CsvField],
        order_by: Sequence[str],
    ) -> None:
        output = folder.output(name)
        inputs = {"stage": stage.version}
        if output.made_from(inputs) is None:
            export_csv(stage.rows, output, layout, order_by, inputs=inputs)

    news = run_stage(
        folder,
        "news",
        {
            "tables": fingerprint_tables("universe_pages", "news_responses"),
            "months_back": months_back,
        },
        lambda: ingest_news(folder, data_dir, months_back),
    )
    get_returns = cache(
        lambda: materialize_news_returns(
            news.rows, read_table(spark, data_dir, "daily_bars"), threshold
        )
    )
    enriched = run_stage(
        folder,
        "enriched",
        {
            "news": news.version,
            "tables": fingerprint_tables("daily_bars"),
            "threshold": threshold,
        },
        lambda: attach_returns(news.rows, get_returns()),
        lambda saved_df: report_enrichment(folder, saved_df, get_returns()),
    )
    labelled_news = filter_labelled_rows(enriched.rows)
    ticker_days = grouping.aggregate_enriched_days(labelled_news)
    run_balance_stage = partial(
        run_stage,
        folder,
        "class_balance",
        {"enriched": enriched.version, "thresholds": thresholds},
        lambda: compute_balance_by_threshold(ticker_days, thresholds),
    )
    run_dataset_stage = partial(
        run_stage,
        folder,
        "dataset",
        {"enriched": enriched.version, "min_articles": min_articles},
        lambda: grouping.assemble_dataset(
            materialize(ticker_days), labelled_news, min_articles, "item_order"
        ),
    )
    sort_columns = [*TICKER_DAY_KEY, "item_order"]
    export_tasks = [
        partial(export_stage, "news_csv", news, NEWS_CSV, sort_columns),
        partial(export_stage, "enriched_csv", enriched, ENRICHED_CSV, sort_columns),
    ]
    dataset, *_ = run_concurrently(
        spark, [run_dataset_stage, run_balance_stage, *export_tasks]
    )
    export_stage("dataset_csv", dataset, DATASET_CSV, TICKER_DAY_KEY)
    return dataset


def raw_to_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_back: int = defaults.LOOKBACK_MONTHS,
    threshold: float = defaults.CLASS_THRESHOLD,
    thresholds: Sequence[int] = defaults.ARTICLE_THRESHOLDS,
    min_articles: int = defaults.MIN_ARTICLES,
) -> DataFrame:
    """Run the four data stages to build the training set from raw pages, API responses and price bars.

    Writes ``news``, ``enriched``, ``class_balance`` and ``dataset``, exports ``news_csv``, ``enriched_csv`` and
    ``dataset_csv``, and records failed tickers in ``failed_replies`` and ``tickers_without_returns``.
    """
    folder = JobFolder(spark, out_dir, "raw_to_dataset")
    return _run_data_stages(
        folder, data_dir, months_back, threshold, thresholds, min_articles
    ).rows


def raw_to_encoded_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_back: int = defaults.LOOKBACK_MONTHS,
    threshold: float = defaults.CLASS_THRESHOLD,
    min_articles: int = defaults.MIN_ARTICLES,
    val_ratio: float = defaults.VAL_RATIO,
    test_ratio: float = defaults.TEST_RATIO,
    seed: int = defaults.SEED,
    vocabulary: str | None = None,
    pad_id: int = PAD_ID,
    max_len: int = defaults.MAX_LEN,
) -> DataFrame:
    """Run the four data stages, then split and encode the exported training set for neural network training.

    Writes the same outputs as ``raw_to_dataset`` and ``split_and_encode``.
    """
    folder = JobFolder(spark, out_dir, "raw_to_encoded_splits")
    _run_data_stages(
        folder,
        data_dir,
        months_back,
        threshold,
        defaults.ARTICLE_THRESHOLDS,
        min_articles,
    )
    csv_path = folder.output("dataset_csv").path
    return split_and_encode(
        spark,
        data_dir,
        folder.path,
        csv_path,
        val_ratio,
        test_ratio,
        seed,
        vocabulary,
        pad_id,
        max_len,
    )


def raw_to_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_back: int = defaults.LOOKBACK_MONTHS,
    threshold: float = defaults.CLASS_THRESHOLD,
    thresholds: Sequence[int] = defaults.ARTICLE_THRESHOLDS,
    min_articles: int = defaults.MIN_ARTICLES,
    candidates: Sequence[str] = CANDIDATE_NAMES,
    max_len: int = defaults.MAX_LEN,
    epochs: int = defaults.EPOCHS,
    val_ratio: float = defaults.VAL_RATIO,
    test_ratio: float = defaults.TEST_RATIO,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run all five stages, from raw pages, API responses and price bars to the best model and its predictions.

    Writes the same outputs as ``raw_to_dataset`` and ``train_and_select_model``. A restart reuses the split and
    skips completed stages, candidates and epochs.
    """
    folder = JobFolder(spark, out_dir, "raw_to_best_model")
    dataset = _run_data_stages(
        folder, data_dir, months_back, threshold, thresholds, min_articles
    )
    config = TrainingConfig(max_len, val_ratio, test_ratio, seed)
    run = TrainingRun(
        folder,
        select_labelled_samples(dataset.rows),
        TICKER_DAY_KEY,
        config,
        {"dataset": dataset.version},
    )
    best_candidate, _ = select_model(folder, build_model_specs(run, candidates), epochs)
    predictions = best_candidate.model.transform(run.vectors).select(
        *TICKER_DAY_KEY,
        label_to_class(col("label")).alias("var_class"),
        "split_name",
        lit(best_candidate.entry.name).alias("model_name"),
        label_to_class(col("prediction").cast("int")).alias("predicted_class"),
    )
    return folder.save("predictions", predictions)
