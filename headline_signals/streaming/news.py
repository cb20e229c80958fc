"""Streaming jobs that process only news data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from headline_signals.defaults import MIN_ARTICLES
from headline_signals.operators import bursts
from headline_signals.operators.news import (
    NEWS_KEY,
    NEWS_KEY_SCHEMA,
    TICKER_DAY_KEY,
    clean_articles,
)
from headline_signals.operators.ticker_days import compute_ready_times
from headline_signals.sources.keyed_table import AggregatingTable
from headline_signals.sources.responses import (
    failed_replies,
    parse_responses,
    explode_response_items,
)
from headline_signals.sources.scratch import cached
from headline_signals.streaming.runner import StreamJob

_SESSION_STATE_SCHEMA = "first_time bigint, last_time bigint"
_CORES_PER_LATE_FILE = 4


def news_table(job: StreamJob) -> AggregatingTable:
    """Return the state table of distinct headlines, each with its minimum ``seq``."""
    return job.aggregate(
        "news", f"{NEWS_KEY_SCHEMA}, seq bigint", NEWS_KEY, seq=F.min("seq")
    )


def stream_feed_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean and deduplicate the live feed, appending new headlines to ``news``, partitioned by date.

    The state store retains every headline because files can arrive in any order.
    """
    job = StreamJob(
        spark, "stream_feed_news", data_dir, out_dir, files_per_batch, interval
    )
    is_on_time = (col("received_at").cast("date") == col("news_date")).alias(
        "is_prompt"
    )
    headlines = (
        clean_articles(job.source("articles"))
        .select(*NEWS_KEY, is_on_time)
        .dropDuplicates(NEWS_KEY)
    )
    # Most rows in a live batch share one date, which is written by all cores. Late headlines span many dates and use
    # fewer partitions per date, to avoid writing a small file for every task and date.
    n_cores = spark.sparkContext.defaultParallelism
    n_files = when(col("is_prompt"), n_cores).otherwise(
        math.ceil(n_cores / _CORES_PER_LATE_FILE)
    )
    news = headlines.repartition(
        "news_date", pmod(xxhash64(*NEWS_KEY), n_files)
    ).select(*NEWS_KEY)
    path = f"{job.folder.path}/news"
    job.run(
        news.writeStream.format("parquet").partitionBy("news_date").option("path", path)
    )
    return spark.read.schema(NEWS_KEY_SCHEMA).parquet(path).select(*NEWS_KEY)


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert overlapping news API responses into a single ``news`` table as they arrive.

    Tracks each headline's first and last fetch time. Malformed responses go to ``failed_replies``.
    """
    job = StreamJob(
        spark, "stream_response_ingest", data_dir, out_dir, files_per_batch, interval
    )
    failed = job.table(
        "failed_replies",
        "response_id bigint, ticker string, fetched_at timestamp_ntz",
        ["response_id"],
    )
    news = job.aggregate(
        "news",
        f"{NEWS_KEY_SCHEMA}, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz",
        NEWS_KEY,
        first_fetched_at=F.min("first_fetched_at"),
        last_fetched_at=F.max("last_fetched_at"),
    )

    def process_batch(responses: DataFrame) -> None:
        failed.merge(failed_replies(responses))
        items = clean_articles(explode_response_items(responses), "fetched_at")
        news.add(
            items.selectExpr(
                *NEWS_KEY,
                "fetched_at AS first_fetched_at",
                "fetched_at AS last_fetched_at",
            )
        )

    job.for_each_batch(
        parse_responses(job.source("news_responses")), process_batch, cache=True
    )
    return news.read()


def stream_ready_ticker_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    """Publish a ticker-day to ``ready`` once it has enough distinct headlines to score, with the time it qualified."""
    job = StreamJob(
        spark, "stream_ready_ticker_days", data_dir, out_dir, files_per_batch, interval
    )
    schema = f"{NEWS_KEY_SCHEMA}, received_at timestamp_ntz"
    arrivals = job.aggregate(
        "arrivals", schema, NEWS_KEY, received_at=F.min("received_at")
    )
    ready = job.table(
        "ready",
        "news_date date, ticker string, n_articles bigint, ready_at timestamp_ntz",
        TICKER_DAY_KEY,
    )

    def process_batch(headlines: DataFrame) -> None:
        ready.merge(
            compute_ready_times(
                arrivals.add_to_groups(headlines, TICKER_DAY_KEY), min_articles
            )
        )

    job.for_each_batch(
        clean_articles(job.source("articles")).select(*arrivals.columns), process_batch
    )
    return ready.read()


def stream_news_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    min_titles: int = MIN_ARTICLES,
) -> DataFrame:
    """Detect bursts of closely spaced headlines per ticker, a finer-grained event signal than the daily count.

    ``bursts`` also stores bursts below ``min_titles``, since a late article may extend or merge them.
    Spark's session windows are unsuitable: they either require a watermark or emit every session in every batch.
    """
    job = StreamJob(
        spark, "stream_news_bursts", data_dir, out_dir, files_per_batch, interval
    )
    titles = job.aggregate(
        "titles",
        f"slot bigint, ticker string, title string, {_SESSION_STATE_SCHEMA}",
        [*bursts.SLOT_KEY, "title"],
        first_time=F.min("first_time"),
        last_time=F.max("last_time"),
    )
    bursts_table = job.table(
        "bursts",
        f"ticker string, {_SESSION_STATE_SCHEMA}, n_titles bigint",
        bursts.BURST_KEY,
    )

    def process_batch(articles: DataFrame) -> None:
        new_titles = titles.add(articles)
        existing_bursts = bursts.filter_recent_bursts(
            bursts_table.read(new_titles.select("ticker")), new_titles
        )
        with cached(
            bursts.extend_bursts(existing_bursts, new_titles)
        ) as updated_bursts:
            burst_counts = bursts.count_titles(
                updated_bursts, titles.read(bursts.get_burst_slots(updated_bursts))
            )
            bursts_table.merge(
                burst_counts,
                bursts.find_merged_burst_keys(existing_bursts, updated_bursts),
            )

    job.for_each_batch(
        bursts.assign_time_slots(clean_articles(job.source("articles"))), process_batch
    )
    return bursts_table.read().filter(col("n_titles") >= min_titles)
