"""Analyses of headlines and price moves that do not require a model."""

from pyspark.sql import DataFrame, SparkSession

from headline_signals.defaults import MIN_ARTICLES
from headline_signals.operators import market_studies
from headline_signals.operators.news import clean_articles, deduplicate_news
from headline_signals.operators.prices import compute_labelled_returns
from headline_signals.operators.ticker_days import (
    count_articles,
    select_sample_days,
    with_titles,
)
from headline_signals.plans.dataset import load_articles_and_bars
from headline_signals.sources.scratch import materialize


def _load_counts_and_returns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    articles, bars = load_articles_and_bars(spark, data_dir)
    return count_articles(
        deduplicate_news(clean_articles(articles))
    ), compute_labelled_returns(bars)


def news_volume_vs_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether days with more headlines have larger price moves, as the article threshold assumes."""
    bucketed = market_studies.bucket_by_volume(
        *_load_counts_and_returns(spark, data_dir)
    )
    return market_studies.summarize_absolute_returns(materialize(bucketed))


def news_volume_spikes(
    spark: SparkSession, data_dir: str, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Detect news volume spikes relative to each ticker's own baseline, as an alternative to a fixed threshold."""
    return market_studies.detect_volume_spikes(
        *_load_counts_and_returns(spark, data_dir), min_articles
    )


def returns_around_busy_days(
    spark: SparkSession, data_dir: str, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Average the returns before and after news-heavy days, to see whether headlines lead or lag the price."""
    return market_studies.run_event_study(
        *_load_counts_and_returns(spark, data_dir), min_articles
    )


def previous_class_baseline(
    spark: SparkSession, data_dir: str, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Compute a text-free persistence baseline: how often a sample's class matches the ticker's previous class."""
    return market_studies.count_class_transitions(
        *_load_counts_and_returns(spark, data_dir), min_articles
    )


def top_movers_with_headlines(
    spark: SparkSession, data_dir: str, places: int = market_studies.TOP_MOVERS
) -> DataFrame:
    """List each day's top gainers and losers among the news-heavy tickers, with their headlines."""
    articles, bars = load_articles_and_bars(spark, data_dir)
    movers = market_studies.rank_top_movers(select_sample_days(articles, bars), places)
    return with_titles(movers, clean_articles(articles))
