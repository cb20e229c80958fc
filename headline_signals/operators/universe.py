"""The ticker universe, its membership changes and its source coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_sub,
    greatest,
    inline,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from headline_signals.operators.large_groups import with_previous_row


def list_tickers(pages: DataFrame) -> DataFrame:
    """Return each ticker on the parsed pages with its latest non-null sector, page count and last-seen time."""
    rows = pages.select(
        "page_id", "fetched_at", posexplode_outer("members").alias("row_no", "member")
    )
    listings = rows.filter(col("row_no").isNotNull()).select(
        "page_id", "fetched_at", "row_no", "member.*"
    )
    sector_priority = struct("fetched_at", "page_id", -col("row_no"))
    return listings.groupBy("ticker").agg(
        max_by("sector", when(col("sector").isNotNull(), sector_priority)).alias(
            "sector"
        ),
        count_distinct("page_id").alias("n_pages"),
        F.max("fetched_at").alias("last_seen"),
    )


def find_pages_without_tickers(pages: DataFrame) -> DataFrame:
    """Return parsed pages with no tickers: failed fetches, error pages and pages whose layout has changed."""
    return pages.filter(size("members") == 0).select("page_id", "url", "fetched_at")


def _tag_membership_changes(tickers: Column, change_type: str) -> Column:
    return transform(
        tickers,
        lambda ticker: struct(
            ticker.alias("ticker"), lit(change_type).alias("movement")
        ),
    )


def detect_membership_changes(pages: DataFrame) -> DataFrame:
    """Return the tickers added or removed between consecutive non-empty snapshots of each URL.

    Snapshots are first ordered without their member lists, bucketed by day. Each member list is then joined to
    its predecessor on a unique key, so a frequently polled URL does not cause skew.
    """
    snapshots = pages.filter(size("members") > 0).select(
        "page_id", "url", "fetched_at", col("members.ticker").alias("now")
    )
    previous_ids = with_previous_row(
        snapshots.drop("now"),
        "previous",
        ["url"],
        ["fetched_at", "page_id"],
        col("fetched_at").cast("date"),
    ).select("page_id", coalesce("previous.page_id", "page_id").alias("previous_id"))
    previous_snapshots = snapshots.select(
        col("page_id").alias("previous_id"), col("now").alias("before")
    )
    previous_tickers = when(
        col("previous_id") != col("page_id"), col("before")
    ).otherwise(array())
    changes = concat(
        _tag_membership_changes(array_except("now", previous_tickers), "added"),
        _tag_membership_changes(array_except(previous_tickers, "now"), "removed"),
    )
    snapshot_pairs = snapshots.join(previous_ids, "page_id").join(
        previous_snapshots, "previous_id"
    )
    return snapshot_pairs.select(
        "page_id", "url", "fetched_at", inline(changes)
    ).select("page_id", "ticker", "url", "fetched_at", "movement")


def get_latest_response_ids(responses: DataFrame) -> DataFrame:
    """Return the ID of each ticker's latest response without reading the payloads."""
    latest = max_by("response_id", struct("fetched_at", "response_id")).alias(
        "response_id"
    )
    return responses.groupBy("ticker").agg(latest).select("response_id")


def compute_news_request_windows(
    universe: DataFrame, responses: DataFrame, as_of: Column, lookback_days: int
) -> DataFrame:
    """Return the date range to request per ticker to cover the lookback window ending at ``as_of``.

    The range starts on the date of the ticker's last successful request (inclusive), or spans the full lookback
    window if there was none within it.
    """
    fetch_date = col("fetched_at").cast("date")
    successful = responses.filter(col("items").isNotNull() & (fetch_date <= as_of))
    latest = successful.groupBy("ticker").agg(F.max(fetch_date).alias("last_answered"))
    start = greatest(date_sub(as_of, lookback_days), "last_answered")
    windows = {"request_from": start, "request_to": as_of}
    return universe.select("ticker").join(latest, "ticker", "left").withColumns(windows)


def compute_source_coverage(
    universe: DataFrame,
    responses: DataFrame,
    clean_items: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Return the response status, clean item count and number of days with a return for each ticker in the universe.

    ``responses`` must have at most one row per ticker.
    """
    article_counts = clean_items.groupBy("ticker").agg(count("*").alias("n_articles"))
    return_day_counts = returns.groupBy("ticker").agg(count("*").alias("n_return_days"))
    return (
        universe.select("ticker")
        .join(
            responses.select("ticker", col("status").alias("news_status")),
            "ticker",
            "left",
        )
        .join(article_counts, "ticker", "left")
        .join(return_day_counts, "ticker", "left")
        .fillna({"news_status": "not_requested", "n_articles": 0, "n_return_days": 0})
    )
