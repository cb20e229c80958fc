"""Jobs that clean the article feed, import headline files and maintain a consolidated news table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from headline_signals.defaults import LOOKBACK_DAYS
from headline_signals.functions.text import trim_headline
from headline_signals.operators import estimates, ticker_links
from headline_signals.operators.changes import detect_news_changes
from headline_signals.operators.news import (
    NEWS_KEY,
    clean_articles,
    deduplicate_news,
    find_rejected_articles,
)
from headline_signals.sources.keyed_table import KeyedTable
from headline_signals.sources.news_files import filter_valid_records, parse_news_files
from headline_signals.sources.outputs import JobFolder, count_by
from headline_signals.sources.responses import parse_responses, explode_response_items
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import read_table, read_table_balanced

NEWS_STORE_SCHEMA = "news_date date, ticker string, title string, sources array<string>"


def feed_news(
    spark: SparkSession, data_dir: str, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Clean and deduplicate the article feed into distinct headlines per UTC day and ticker, keeping their order."""
    return deduplicate_news(
        clean_articles(
            read_table(spark, data_dir, "articles"), look_back_days=look_back_days
        )
    )


def article_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every rejected article to ``quarantine`` with its rejection reason."""
    folder = JobFolder(spark, out_dir, "article_rejects")
    rejects = folder.save(
        "quarantine", find_rejected_articles(read_table(spark, data_dir, "articles"))
    )
    folder.report("rejects", **count_by(rejects, "reason"))
    return rejects.select("seq", "ticker", "reason", "kept_seq")


def news_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import headline files from other desks, writing valid records to ``news`` and invalid ones to ``quarantine``."""
    folder = JobFolder(spark, out_dir, "news_csv_import")
    records = materialize(
        parse_news_files(read_table_balanced(spark, data_dir, "news_files"))
    )
    rejects = records.filter(col("status") != "ok").select(
        "file_id", "record_no", "status"
    )
    folder.save_all(news=filter_valid_records(records), quarantine=rejects)
    folder.report("records", **count_by(records, "status"))
    return records


def upsert_news_batch(
    store: KeyedTable, batch: DataFrame, source: str
) -> dict[str, int]:
    """Insert a batch's new headlines, add the source to existing ones, and return the count of each."""
    changes = materialize(detect_news_changes(store.read(), batch, source))
    store.merge(changes.filter(col("outcome") != "unchanged"), source=source)
    outcome_counts = count_by(changes, "outcome")
    n_inserted = outcome_counts.pop("inserted", 0)
    return {"inserted": n_inserted, "already_known": sum(outcome_counts.values())}


def news_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed, stored API responses and headline files into ``news_store``, deduplicating headlines.

    The sources overlap and each has stories that the others lack. Returns each headline with the source it was
    first seen in and the number of sources that contain it.
    """
    folder = JobFolder(spark, out_dir, "news_store_merge")
    store = KeyedTable(folder.output("news_store"), NEWS_STORE_SCHEMA, NEWS_KEY)
    response_items = explode_response_items(
        parse_responses(read_table_balanced(spark, data_dir, "news_responses"))
    )
    file_records = materialize(
        parse_news_files(read_table_balanced(spark, data_dir, "news_files"))
    )
    batches = {
        "feed": clean_articles(read_table(spark, data_dir, "articles")),
        "response": clean_articles(response_items, "fetched_at"),
        "file": filter_valid_records(file_records)
        .withColumn("title", trim_headline(col("title")))
        .filter("title != ''"),
    }
    for source, batch in batches.items():
        folder.report(source, **upsert_news_batch(store, batch, source))
    return store.read().select(
        *NEWS_KEY, col("sources")[0].alias("origin"), size("sources").alias("n_sources")
    )


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct headline and ticker counts per day and lookback window, to size a run in advance."""
    return estimates.estimate_distinct_headlines(
        clean_articles(read_table(spark, data_dir, "articles"))
    )


def approx_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate headline arrival delays per publisher, to show how long a ticker-day stays incomplete."""
    return estimates.estimate_feed_delays(read_table(spark, data_dir, "articles"))


def ticker_co_mentions(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = ticker_links.MIN_SHARED_STORIES,
) -> DataFrame:
    """Find ticker pairs that often co-occur in the same stories, and so share text but not labels."""
    return ticker_links.find_co_mentions(
        read_table(spark, data_dir, "articles"), min_shared
    )


def related_ticker_groups(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = ticker_links.MIN_SHARED_STORIES,
) -> DataFrame:
    """Find connected components of the ticker co-mention graph, to show which samples are not independent."""
    return ticker_links.cluster_linked_tickers(
        read_table(spark, data_dir, "articles"), min_shared
    )
