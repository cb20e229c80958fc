"""Stage one: extract deduplicated headlines from stored index pages and news responses."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from headline_signals.defaults import DAYS_PER_MONTH, LOOKBACK_MONTHS
from headline_signals.operators import universe
from headline_signals.operators.news import (
    TICKER_DAY_KEY,
    clean_articles,
    deduplicate_response_news,
    number_by_response_order,
)
from headline_signals.operators.prices import compute_labelled_returns
from headline_signals.sources.csv_files import NEWS_CSV, export_csv
from headline_signals.sources.lookups import semi_join
from headline_signals.sources.outputs import JobFolder
from headline_signals.sources.pages import parse_pages
from headline_signals.sources.responses import (
    failed_replies,
    parse_responses,
    explode_response_items,
)
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import read_table, read_table_balanced


def load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored index pages and parse their member lists."""
    return parse_pages(read_table_balanced(spark, data_dir, "universe_pages"))


def _load_validated_universe(folder: JobFolder, data_dir: str) -> DataFrame:
    pages = materialize(load_parsed_pages(folder.spark, data_dir))
    tickers, empty_pages = folder.save_all(
        universe=universe.list_tickers(pages),
        pages_without_tickers=universe.find_pages_without_tickers(pages),
    )
    folder.report(
        "universe", tickers=tickers.count(), pages_without_tickers=empty_pages.count()
    )
    return tickers


def _validate_responses(folder: JobFolder, responses: DataFrame) -> DataFrame:
    parsed_responses = materialize(parse_responses(responses))
    failed = folder.save("failed_replies", failed_replies(parsed_responses))
    n_failed, n_tickers = failed.agg(count("*"), count_distinct("ticker")).first()
    folder.report("replies", failed_replies=n_failed, tickers_with_failures=n_tickers)
    return parsed_responses


def ingest_news(folder: JobFolder, data_dir: str, months_back: int) -> DataFrame:
    """Return the universe's deduplicated headlines, numbered in response order.

    Invalid pages and responses are quarantined in ``folder``.
    """
    tickers = _load_validated_universe(folder, data_dir).select("ticker")
    responses = semi_join(
        read_table_balanced(folder.spark, data_dir, "news_responses"),
        tickers,
        ["response_id"],
    )
    items = explode_response_items(_validate_responses(folder, responses))
    return number_by_response_order(
        deduplicate_response_news(
            clean_articles(items, "fetched_at", months_back * DAYS_PER_MONTH)
        )
    )


def collect_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_back: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Extract clean, deduplicated headlines from stored index pages and news responses.

    Writes ``news`` and ``news_csv``. A failed request does not affect the others; its response is recorded with its
    ticker in ``failed_replies``.
    """
    folder = JobFolder(spark, out_dir, "collect_news")
    news = folder.save("news", ingest_news(folder, data_dir, months_back))
    export = export_csv(
        news, folder.output("news_csv"), NEWS_CSV, [*TICKER_DAY_KEY, "item_order"]
    )
    folder.report("news", rows=news.count(), csv=export.path)
    return news


def ticker_universe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the tickers and their sectors from the stored index pages.

    Writes ``universe``, plus ``pages_without_tickers`` to flag site changes and rejected requests.
    """
    return _load_validated_universe(
        JobFolder(spark, out_dir, "ticker_universe"), data_dir
    )


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers added to or removed from each index between snapshots, so news collection can track them."""
    return universe.detect_membership_changes(
        materialize(load_parsed_pages(spark, data_dir))
    )


def response_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten stored JSON responses into ordered raw items, quarantining unparseable ones in ``failed_replies``."""
    folder = JobFolder(spark, out_dir, "response_items")
    parsed_responses = _validate_responses(
        folder, read_table_balanced(spark, data_dir, "news_responses")
    )
    return explode_response_items(parsed_responses).drop("fetched_at")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest news request status and the number of days with a return for each ticker in the universe."""
    latest_ids = materialize(
        universe.get_latest_response_ids(read_table(spark, data_dir, "news_responses"))
    )
    responses = semi_join(
        read_table_balanced(spark, data_dir, "news_responses"),
        latest_ids,
        ["response_id"],
    )
    parsed_responses = materialize(parse_responses(responses))
    return universe.compute_source_coverage(
        universe.list_tickers(load_parsed_pages(spark, data_dir)),
        parsed_responses,
        clean_articles(explode_response_items(parsed_responses), "fetched_at"),
        compute_labelled_returns(read_table(spark, data_dir, "daily_bars")),
    )


def news_request_windows(
    spark: SparkSession,
    data_dir: str,
    as_of: str | None = None,
    months_back: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """List the date range that the news fetcher should request for each ticker in the universe.

    ``as_of`` is the inclusive end date and defaults to today in UTC. Requests resume incrementally from the last
    successful one; a ticker with no successful request gets the full lookback window.
    """
    end_date = lit(
        date.fromisoformat(as_of) if as_of else datetime.now(timezone.utc).date()
    )
    parsed_responses = parse_responses(
        read_table_balanced(spark, data_dir, "news_responses")
    )
    tickers = universe.list_tickers(load_parsed_pages(spark, data_dir))
    return universe.compute_news_request_windows(
        tickers, parsed_responses, end_date, months_back * DAYS_PER_MONTH
    )
