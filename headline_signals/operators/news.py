"""Clean and deduplicate raw articles into news: one row per distinct headline, UTC day and ticker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, when

from headline_signals.defaults import LOOKBACK_DAYS
from headline_signals.functions.dates import (
    is_in_lookback,
    lookback_bounds,
    to_utc_date,
)
from headline_signals.functions.text import has_text, trim_headline
from headline_signals.operators.large_groups import salt, with_row_number

TICKER_DAY_KEY = ["news_date", "ticker"]
NEWS_KEY = [*TICKER_DAY_KEY, "title"]
NEWS_KEY_SCHEMA = "news_date date, ticker string, title string"

# To handle skewed ticker-days, row numbers are assigned in blocks of 64 responses or 65,536 rows.
_REPLY_BLOCK_BITS = 6
_SEQ_BLOCK_BITS = 16


def clean_articles(
    articles: DataFrame,
    fetched_at_col: str = "received_at",
    look_back_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Keep articles with a headline and a timestamp in the lookback window, adding ``news_date`` and ``title``.

    The window is relative to each article's fetch time, so the result does not depend on when the job runs.
    Supports streaming.
    """
    published_at = col("datetime")
    in_lookback = articles.filter(
        (published_at != 0)
        & is_in_lookback(published_at, col(fetched_at_col), look_back_days)
    )
    return in_lookback.filter(has_text(col("headline"))).withColumns(
        {
            "news_date": to_utc_date(published_at),
            "title": trim_headline(col("headline")),
        }
    )


def deduplicate_news(
    cleaned_articles: DataFrame, min_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate by day, ticker and title, keeping the minimum ``seq`` as the headline's sort key.

    ``min_cols`` overrides which columns to take the minimum of. Duplicates are aggregated map-side, so even a
    heavily repeated headline shuffles only one row per task.
    """
    return cleaned_articles.groupBy(*NEWS_KEY).agg(
        *(F.min(column).alias(column) for column in min_cols)
    )


def deduplicate_response_news(cleaned_items: DataFrame) -> DataFrame:
    """Deduplicate response items by day, ticker and title, keeping the first occurrence's response id and position."""
    first_occurrence = F.min(struct("response_id", "item_pos")).alias("first")
    return (
        cleaned_items.groupBy(*NEWS_KEY)
        .agg(first_occurrence)
        .select(*NEWS_KEY, "first.*")
    )


def number_by_response_order(response_news: DataFrame) -> DataFrame:
    """Number each ticker-day's headlines from 1 by their first occurrence in the responses."""
    block_expr = shiftright("response_id", _REPLY_BLOCK_BITS)
    numbered = with_row_number(
        response_news,
        "item_order",
        TICKER_DAY_KEY,
        ["response_id", "item_pos"],
        block_expr,
    )
    return numbered.select(*TICKER_DAY_KEY, "item_order", "title")


def number_by_seq(news: DataFrame) -> DataFrame:
    """Replace ``seq`` with ``item_order``, a 1-based row number per ticker-day ordered by ``seq``."""
    return with_row_number(
        news, "item_order", TICKER_DAY_KEY, ["seq"], shiftright("seq", _SEQ_BLOCK_BITS)
    ).drop("seq")


def _rejection_reason(look_back_days: int) -> Column:
    published_at = col("datetime")
    start, end = lookback_bounds(col("received_at"), look_back_days)
    return (
        when(coalesce(published_at, lit(0)) == 0, "no_time")
        .when(published_at >= end, "future")
        .when(published_at < start, "too_old")
        .when(~has_text(coalesce("headline", lit(""))), "no_title")
    )


def find_rejected_articles(
    articles: DataFrame, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return invalid and duplicate articles with their original columns and the first matching ``reason``.

    Duplicates also get ``kept_seq``, the ``seq`` of the retained article. They are matched to it with a salted
    join that includes only groups containing a duplicate.
    """
    invalid_articles = articles.withColumn(
        "reason", _rejection_reason(look_back_days)
    ).filter("reason IS NOT NULL")
    salted = clean_articles(articles, look_back_days=look_back_days).withColumn(
        "salt", salt("seq")
    )
    duplicate_groups = (
        salted.groupBy(*NEWS_KEY, "salt")
        .agg(F.min("seq").alias("lowest"), F.max("seq").alias("highest"))
        .withColumn("kept_seq", F.min("lowest").over(Window.partitionBy(*NEWS_KEY)))
        .filter(col("highest") > col("kept_seq"))
    )
    duplicates = salted.join(duplicate_groups, [*NEWS_KEY, "salt"]).filter(
        col("seq") > col("kept_seq")
    )
    rejected = invalid_articles.unionByName(
        duplicates.withColumn("reason", lit("duplicate")), allowMissingColumns=True
    )
    return rejected.select(*articles.columns, "reason", "kept_seq").distinct()


def first_news_date(news: DataFrame) -> Column:
    """Return the earliest ``news_date`` across all tickers as a scalar subquery."""
    return news.agg(F.min("news_date")).scalar()


def last_news_date(news: DataFrame) -> Column:
    """Return the latest ``news_date`` across all tickers as a scalar subquery."""
    return news.agg(F.max("news_date")).scalar()
