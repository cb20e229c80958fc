"""Stage two: enrich each headline with its same-day price move."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from headline_signals.concurrency import run_concurrently
from headline_signals.defaults import CLASS_THRESHOLD
from headline_signals.operators import prices
from headline_signals.operators.news import (
    NEWS_KEY,
    TICKER_DAY_KEY,
    clean_articles,
    deduplicate_news,
    number_by_seq,
)
from headline_signals.operators.ticker_days import count_articles
from headline_signals.sources.csv_files import (
    ENRICHED_CSV,
    NEWS_CSV,
    export_csv,
    read_csv,
)
from headline_signals.sources.news_files import filter_valid_records, parse_news_files
from headline_signals.sources.outputs import JobFolder
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import read_table, read_table_balanced

logger = logging.getLogger(__name__)


def materialize_news_returns(
    news: DataFrame, bars: DataFrame, threshold: float
) -> DataFrame:
    """Materialize returns for the saved news's tickers and date range, so the join and the report can share them."""
    return materialize(
        prices.compute_labelled_returns(
            prices.filter_bars_for_news(bars, news), threshold
        )
    )


def report_enrichment(
    folder: JobFolder, enriched: DataFrame, returns: DataFrame
) -> None:
    """Report news and price coverage metrics, and write ``tickers_without_returns``."""
    ticker_coverage = materialize(prices.compute_price_coverage(enriched))
    metrics = prices.summarize_price_coverage(ticker_coverage).first().asDict()
    unpriced_tickers = ticker_coverage.filter(
        col("rows_without_price") == col("rows")
    ).select("ticker")
    tickers_without_returns = folder.save(
        "tickers_without_returns", unpriced_tickers.join(returns, "ticker", "left_anti")
    )
    folder.report(
        "enrichment", **metrics, tickers_without_returns=tickers_without_returns.count()
    )
    if metrics["rows_without_price"]:
        logger.warning(
            "%d of %d headlines have no price",
            metrics["rows_without_price"],
            metrics["rows"],
        )


def enrich_news_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = CLASS_THRESHOLD,
    news_csv: str | None = None,
) -> DataFrame:
    """Add the same-day price move and class to every record in the headline files, preserving source order.

    Reads ``news_csv`` if given (e.g. the ``collect_news`` export), otherwise the ``news_files`` table. Writes
    ``enriched`` and ``enriched_csv``. Records without a price are kept with null price columns.
    """
    folder = JobFolder(spark, out_dir, "enrich_news_files")
    if news_csv:
        news = materialize(read_csv(spark, news_csv, NEWS_CSV))
        sort_columns = ["seq"]
    else:
        records = materialize(
            parse_news_files(read_table_balanced(spark, data_dir, "news_files"))
        )
        news = filter_valid_records(records)
        sort_columns = ["file_id", "record_no"]
    returns = materialize_news_returns(
        news, read_table(spark, data_dir, "daily_bars"), threshold
    )
    enriched = folder.save("enriched", prices.attach_returns(news, returns))
    export_task = partial(
        export_csv, enriched, folder.output("enriched_csv"), ENRICHED_CSV, sort_columns
    )
    run_concurrently(
        spark, [export_task, partial(report_enrichment, folder, enriched, returns)]
    )
    return enriched


def news_with_prices(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Add the same-day price move and class to the deduplicated feed, keeping headlines without a price."""
    cleaned_articles = clean_articles(read_table(spark, data_dir, "articles"))
    returns = prices.compute_returns_for_news(
        read_table(spark, data_dir, "daily_bars"), cleaned_articles, threshold
    )
    return prices.attach_returns(
        deduplicate_news(cleaned_articles).select("seq", *NEWS_KEY), returns
    )


def enriched_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the enriched feed to ``enriched_csv`` and read the labelled rows back, as the next stage would."""
    folder = JobFolder(spark, out_dir, "enriched_csv_roundtrip")
    enriched = news_with_prices(spark, data_dir)
    export = export_csv(
        enriched, folder.output("enriched_csv"), ENRICHED_CSV, [*TICKER_DAY_KEY, "seq"]
    )
    # Observe the row counts before and after the filter in the same pass that parses the files.
    read_observation = Observation()
    labelled_observation = Observation()
    records = read_csv(spark, export.path, ENRICHED_CSV).observe(
        read_observation, count("*").alias("read")
    )
    labelled_news = materialize(
        prices.filter_labelled_rows(records).observe(
            labelled_observation, count("*").alias("labelled")
        )
    )
    folder.report("rows", **read_observation.get, **labelled_observation.get)
    return number_by_seq(labelled_news).select(
        *TICKER_DAY_KEY, "item_order", "title", *prices.PRICE_MOVE_COLUMNS
    )


def price_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price date range needed for each ticker in the feed, and count the days that already have bars."""
    cleaned_articles = clean_articles(read_table(spark, data_dir, "articles"))
    return prices.compute_price_request_ranges(
        cleaned_articles, read_table(spark, data_dir, "daily_bars")
    )


def missing_price_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlabelled headlines by reason: weekend, holiday, unknown ticker, no bar or no return."""
    cleaned_articles = clean_articles(read_table(spark, data_dir, "articles"))
    bars = read_table(spark, data_dir, "daily_bars")
    returns = prices.compute_returns_for_news(bars, cleaned_articles)
    return prices.explain_missing_prices(
        count_articles(deduplicate_news(cleaned_articles)), returns, bars
    )


def next_session_labels(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Label each headline using the next market close, so that after-hours and weekend news is not dropped."""
    cleaned_articles = clean_articles(read_table(spark, data_dir, "articles"))
    return prices.label_with_next_session(
        cleaned_articles, read_table(spark, data_dir, "daily_bars"), threshold
    )
