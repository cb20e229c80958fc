"""Stages three and four: choose the article threshold and build the training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headline_signals.concurrency import run_concurrently
from headline_signals.defaults import ARTICLE_THRESHOLDS, MIN_ARTICLES
from headline_signals.operators import class_balance, estimates
from headline_signals.operators import ticker_days as grouping
from headline_signals.operators.news import TICKER_DAY_KEY, clean_articles
from headline_signals.operators.prices import filter_labelled_rows
from headline_signals.operators.universe import list_tickers
from headline_signals.plans.collection import load_parsed_pages
from headline_signals.sources.csv_files import (
    DATASET_CSV,
    ENRICHED_CSV,
    export_csv,
    read_csv,
)
from headline_signals.sources.outputs import JobFolder, OutputVersion
from headline_signals.sources.scratch import cached, materialize
from headline_signals.sources.tables import read_table

PREVIEW_ROWS = 5


def load_articles_and_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training set's source tables, ``articles`` and ``daily_bars``."""
    return read_table(spark, data_dir, "articles"), read_table(
        spark, data_dir, "daily_bars"
    )


def _publish_dataset(
    folder: JobFolder, days: DataFrame, news: DataFrame, min_articles: int
) -> DataFrame:
    """Write the training set and report its funnel and class distribution, computed concurrently from ``days``."""

    def write_dataset() -> tuple[DataFrame, OutputVersion]:
        saved = folder.save(
            "dataset", grouping.assemble_dataset(days, news, min_articles)
        )
        return saved, export_csv(
            saved, folder.output("dataset_csv"), DATASET_CSV, TICKER_DAY_KEY
        )

    collect_funnel = grouping.compute_day_funnel(days, min_articles).first
    collect_distribution = class_balance.compute_class_distribution(
        grouping.filter_qualifying_days(days, min_articles)
    ).collect
    (dataset, export), funnel, distribution = run_concurrently(
        folder.spark, [write_dataset, collect_funnel, collect_distribution]
    )
    classes = {row.class_name: {"n": row.n, "pct": row.pct} for row in distribution}
    folder.report("dataset", **funnel.asDict(), classes=classes, csv=export.path)
    return dataset


def class_balance_by_threshold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Sequence[int] = ARTICLE_THRESHOLDS,
    enriched_csv: str | None = None,
) -> DataFrame:
    """Report how the dataset's size and class balance change with the minimum number of headlines per ticker-day.

    Days with few headlines add noise, but a high threshold leaves few samples. Reads ``enriched_csv`` if given,
    otherwise the feed and daily bars. Writes ``class_balance``.
    """
    folder = JobFolder(spark, out_dir, "class_balance_by_threshold")
    if enriched_csv:
        days = grouping.aggregate_enriched_days(
            read_csv(spark, enriched_csv, ENRICHED_CSV)
        )
    else:
        days = grouping.aggregate_feed_days(*load_articles_and_bars(spark, data_dir))
    with cached(days.select("n_articles", "var_class")) as day_counts:
        folder.report(
            "ticker_days",
            **grouping.compute_day_funnel(day_counts).drop("samples").first().asDict()
        )
        return folder.save(
            "class_balance",
            class_balance.compute_balance_by_threshold(day_counts, thresholds),
        )


def build_training_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_articles: int = MIN_ARTICLES,
    enriched_csv: str | None = None,
) -> DataFrame:
    """Build the training set: concatenated titles and a price label for each ticker-day that meets ``min_articles``.

    Reads ``enriched_csv`` if given, otherwise the feed and daily bars. Writes ``dataset``, plus ``dataset_csv`` sorted
    by date and ticker. Titles are concatenated only for the days that become samples.
    """
    folder = JobFolder(spark, out_dir, "build_training_dataset")
    if enriched_csv:
        news = materialize(read_csv(spark, enriched_csv, ENRICHED_CSV))
        days = materialize(grouping.aggregate_enriched_days(news))
    else:
        articles, bars = load_articles_and_bars(spark, data_dir)
        news = grouping.materialize_news(articles)
        days = grouping.materialize_priced_day_counts(news, bars)
    return _publish_dataset(folder, days, news, min_articles)


def ticker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labelled headlines into one row per ticker-day, without applying an article threshold."""
    return grouping.build_feed_day_texts(
        *load_articles_and_bars(spark, data_dir), min_articles=1
    )


def dataset_preview(
    spark: SparkSession, data_dir: str, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` rows of the training set in export order."""
    articles, bars = load_articles_and_bars(spark, data_dir)
    return grouping.build_preview_rows(
        grouping.select_sample_days(articles, bars), clean_articles(articles), n_rows
    )


def stage_row_counts(
    spark: SparkSession, data_dir: str, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Count the rows after each stage from the raw feed to the training set, to show where rows are dropped."""
    return grouping.compute_feed_funnel(
        *load_articles_and_bars(spark, data_dir), min_articles
    )


def label_band_sweep(
    spark: SparkSession,
    data_dir: str,
    bands_bp: Sequence[int] = class_balance.BANDS_BP,
    thresholds: Sequence[int] = ARTICLE_THRESHOLDS,
) -> DataFrame:
    """Report the class balance for each combination of FLAT band width and article threshold."""
    days = filter_labelled_rows(
        grouping.aggregate_feed_days(*load_articles_and_bars(spark, data_dir))
    )
    return class_balance.compute_balance_by_band(days, bands_bp, thresholds)


def approx_return_cutoffs(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = ARTICLE_THRESHOLDS
) -> DataFrame:
    """Estimate the return cutoffs that would balance the classes, for comparison with the 1% class threshold."""
    return estimates.estimate_return_tertiles(
        filter_labelled_rows(
            grouping.aggregate_feed_days(*load_articles_and_bars(spark, data_dir))
        ),
        thresholds,
    )


def sector_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training set's sample count, class distribution and most frequent ticker for each sector."""
    samples = grouping.select_sample_days(*load_articles_and_bars(spark, data_dir))
    return class_balance.compute_balance_by_sector(
        samples, list_tickers(load_parsed_pages(spark, data_dir))
    )
