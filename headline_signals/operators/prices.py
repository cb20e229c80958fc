"""Compute and classify daily returns from price bars, and use them to label news."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    weekday,
    when,
)

from headline_signals.defaults import (
    CLASS_THRESHOLD,
    PRICE_DAYS_AFTER,
    PRICE_DAYS_BEFORE,
)
from headline_signals.functions.dates import to_midnight_epoch, next_market_close_date
from headline_signals.functions.labels import classify_price_change
from headline_signals.functions.numbers import is_finite
from headline_signals.operators.news import (
    NEWS_KEY,
    TICKER_DAY_KEY,
    deduplicate_news,
    first_news_date,
    last_news_date,
)
from headline_signals.sources.lookups import broadcast_if_small

BAR_KEY = ["ticker", "trade_date"]
CLOSES_SCHEMA = "ticker string, trade_date date, close_px double"
PRICE_MOVE_COLUMNS = ["price_var", "prc_var", "var_class"]
MISSING_PRICE_REASONS = ("weekend", "holiday", "no_ticker", "no_bar", "no_return")

_SATURDAY = 5


def ticker_history_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. Inputs have one row per day, which bounds the partition size."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the most recently loaded close per ticker and day, even if it is null. Supports streaming."""
    return bars.groupBy(*BAR_KEY).agg(max_by("close_px", "bar_id").alias("close_px"))


def close_to_close_change(close_col: str) -> tuple[Column, Column]:
    """Return the absolute and relative change in ``close_col`` since the ticker's previous bar.

    Subtract before dividing: 101 / 100 - 1 is just above 0.01 in floating point and would classify a FLAT day as UP.
    """
    previous_close = lag(close_col).over(ticker_history_window())
    change = col(close_col) - previous_close
    return change, try_divide(change, previous_close)


def with_price_moves(
    closes: DataFrame, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Add each bar's price move and class; all null where the return is undefined.

    The return is undefined for a ticker's first bar, after a zero close, and for a bar with a missing close and
    the bar after it.
    """
    price_var, prc_var = close_to_close_change("close_px")
    has_return = is_finite(col("prc_var"))
    return closes.withColumns({"price_var": price_var, "prc_var": prc_var}).withColumns(
        {
            "price_var": when(has_return, col("price_var")),
            "prc_var": when(has_return, col("prc_var")),
            "var_class": classify_price_change(col("prc_var"), threshold),
        }
    )


def compute_labelled_returns(
    bars: DataFrame, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Compute the return and its class per ticker and day, dropping undefined returns."""
    moves = with_price_moves(get_latest_closes(bars), threshold)
    return moves.filter(col("prc_var").isNotNull()).select(
        *BAR_KEY, *PRICE_MOVE_COLUMNS
    )


def price_range_start(first_date: Column) -> Column:
    """Return the inclusive start of the required price range, padded so the first news day has a previous close."""
    return date_sub(first_date, PRICE_DAYS_BEFORE)


def price_range_end(last_date: Column) -> Column:
    """Return the exclusive end of the required price range."""
    return date_add(last_date, PRICE_DAYS_AFTER)


def filter_bars_for_period(
    bars: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Keep the bars required to label news from ``first_date`` through ``last_date``."""
    return bars.filter(
        (col("trade_date") >= price_range_start(first_date))
        & (col("trade_date") < price_range_end(last_date))
    )


def filter_bars_for_news(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Filter bars to the dates and tickers required by stored news. The date filter is pushed down to the scan."""
    date_bounds = (
        lit(day).cast("date")
        for day in news.agg(F.min("news_date"), F.max("news_date")).first()
    )
    tickers = broadcast_if_small(news.select("ticker").distinct())
    return filter_bars_for_period(bars, *date_bounds).join(
        tickers, "ticker", "left_semi"
    )


def compute_returns_for_news(
    bars: DataFrame, news: DataFrame, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Compute returns from the start of the price range required by ``news``. Older bars are skipped in the scan."""
    start = news.agg(price_range_start(F.min("news_date"))).scalar()
    return compute_labelled_returns(bars.filter(col("trade_date") >= start), threshold)


def rekey_by_news_date(prices: DataFrame) -> DataFrame:
    """Rename ``trade_date`` to ``news_date`` for a same-day join with news."""
    return prices.withColumnRenamed("trade_date", "news_date")


def attach_returns(news: DataFrame, returns: DataFrame) -> DataFrame:
    """Left-join price moves onto news by ticker and day. Weekend and holiday news is not rolled forward.

    Both sides are shuffled for this join alone, which lets adaptive query execution split a skewed ticker-day.
    """
    return news.join(rekey_by_news_date(returns), TICKER_DAY_KEY, "left").select(
        *news.columns, *PRICE_MOVE_COLUMNS
    )


def filter_labelled_rows(enriched_news: DataFrame) -> DataFrame:
    """Drop rows with a null in any price move column, and cast the class to an integer."""
    return enriched_news.dropna(subset=PRICE_MOVE_COLUMNS).withColumn(
        "var_class", col("var_class").cast("int")
    )


def compute_price_coverage(enriched_news: DataFrame) -> DataFrame:
    """Compute each ticker's row count, count of rows without a price, and first and last news date."""
    return enriched_news.groupBy("ticker").agg(
        count("*").alias("rows"),
        count_if(col("var_class").isNull()).alias("rows_without_price"),
        F.min("news_date").alias("first_date"),
        F.max("news_date").alias("last_date"),
    )


def summarize_price_coverage(ticker_coverage: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_price_coverage`` into a single row."""
    return ticker_coverage.agg(
        count("*").alias("tickers"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("rows", "rows_without_price")
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def compute_price_request_ranges(
    cleaned_articles: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the date range to request from the price source and its stored day count, per ticker with news."""
    first_date = first_news_date(cleaned_articles)
    last_date = last_news_date(cleaned_articles)
    start = price_range_start(first_date)
    end = price_range_end(last_date)
    bars_in_range = filter_bars_for_period(bars, first_date, last_date)
    bar_day_counts = bars_in_range.groupBy("ticker").agg(
        count_distinct("trade_date").alias("n_bar_days")
    )
    news_counts = (
        deduplicate_news(cleaned_articles)
        .groupBy("ticker")
        .agg(count("*").alias("n_news"))
    )
    return news_counts.join(bar_day_counts, "ticker", "left").select(
        "ticker",
        "n_news",
        start.cast("string").alias("range_start"),
        end.cast("string").alias("range_end"),
        to_midnight_epoch(start).alias("start_epoch"),
        to_midnight_epoch(end).alias("end_epoch"),
        coalesce("n_bar_days", lit(0)).alias("n_bar_days"),
    )


def explain_missing_prices(
    day_counts: DataFrame, returns: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count the headlines and ticker-days without a return, grouped by the first matching reason."""
    bar_days = rekey_by_news_date(bars)

    def build_key_lookup(*key_cols: str, flag: str) -> DataFrame:
        return bar_days.select(*key_cols).distinct().withColumn(flag, lit(True))

    unmatched_days = (
        day_counts.join(rekey_by_news_date(returns), TICKER_DAY_KEY, "left_anti")
        .join(build_key_lookup(*TICKER_DAY_KEY, flag="has_bar"), TICKER_DAY_KEY, "left")
        .join(build_key_lookup("ticker", flag="has_ticker"), "ticker", "left")
        # Safe to broadcast: this side has only one row per trading day.
        .join(
            broadcast(build_key_lookup("news_date", flag="is_session")),
            "news_date",
            "left",
        )
    )
    reason = (
        when(weekday("news_date") >= _SATURDAY, "weekend")
        .when(col("is_session").isNull(), "holiday")
        .when(col("has_ticker").isNull(), "no_ticker")
        .when(col("has_bar").isNull(), "no_bar")
        .otherwise("no_return")
    )
    reason_aggs = [
        struct(
            lit(name).alias("reason"),
            coalesce(
                F.sum(when(col("reason") == name, col("n_articles"))), lit(0)
            ).alias("n_news"),
            count_if(col("reason") == name).alias("n_ticker_days"),
        )
        for name in MISSING_PRICE_REASONS
    ]
    return (
        unmatched_days.withColumn("reason", reason)
        .agg(array(*reason_aggs).alias("rows"))
        .select(inline("rows"))
    )


def label_with_next_session(
    cleaned_articles: DataFrame, bars: DataFrame, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Label each distinct headline with the ticker's first close after publication, with no limit on the gap.

    This forward as-of join avoids a range join between headlines and bars. The distinct lookup dates are unioned
    with each ticker's sessions, backfilled with the next session, and equi-joined back to the headlines.
    """
    news = cleaned_articles.groupBy(*NEWS_KEY).agg(
        F.min("seq").alias("seq"), min_by("datetime", "seq").alias("datetime")
    )
    lookup_date = next_market_close_date(col("datetime")).alias("trade_date")
    session = struct(
        col("trade_date").alias("session_date"), "prc_var", "var_class"
    ).alias("session")
    sessions = with_price_moves(get_latest_closes(bars), threshold).select(
        *BAR_KEY, session
    )
    timeline = (
        cleaned_articles.select("ticker", lookup_date)
        .distinct()
        .unionByName(sessions, allowMissingColumns=True)
    )
    backfill_window = Window.partitionBy("ticker").orderBy(
        desc("trade_date"), col("session").isNull()
    )
    next_session = last("session", ignorenulls=True).over(
        backfill_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    session_lookup = timeline.withColumn("upcoming", next_session).filter(
        col("session").isNull()
    )
    keyed_news = news.select("seq", *TICKER_DAY_KEY, lookup_date)
    return keyed_news.join(session_lookup, BAR_KEY, "left").select(
        "seq", *TICKER_DAY_KEY, "upcoming.*"
    )
