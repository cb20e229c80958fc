"""Analyses of the relationship between news volume and price moves.

All inputs have one row per ticker and day, so a ticker's window partition is bounded by the number of days,
regardless of its article count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log2,
    posexplode,
    row_number,
    unix_date,
    when,
)

from headline_signals.defaults import ARTICLE_THRESHOLDS, MIN_ARTICLES
from headline_signals.functions import confusion
from headline_signals.functions.labels import label_to_class, class_to_label
from headline_signals.functions.numbers import ratio_or_zero
from headline_signals.operators.large_groups import compute_exact_median
from headline_signals.operators.news import (
    TICKER_DAY_KEY,
    first_news_date,
    last_news_date,
)
from headline_signals.operators.prices import (
    attach_returns,
    rekey_by_news_date,
    ticker_history_window,
)

SPIKE_WINDOW_DAYS = 28
SPIKE_FACTOR = 3
EVENT_WINDOW_RADIUS = 3
TOP_MOVERS = 5

_MEDIAN_BLOCKS_PER_DOUBLING = 4096


def bucket_by_volume(
    day_counts: DataFrame,
    returns: DataFrame,
    thresholds: Sequence[int] = ARTICLE_THRESHOLDS,
) -> DataFrame:
    """Bucket returns by headline count for tickers with news, including zero-headline days in the news period."""
    in_period = col("news_date").between(
        first_news_date(day_counts), last_news_date(day_counts)
    )
    period_returns = (
        rekey_by_news_date(returns)
        .filter(in_period)
        .join(day_counts.select("ticker").distinct(), "ticker", "left_semi")
    )
    bucket_exprs = [
        when(col("n_articles") >= threshold, threshold)
        for threshold in sorted(thresholds, reverse=True)
    ]
    return period_returns.join(day_counts, TICKER_DAY_KEY, "left").select(
        coalesce(*bucket_exprs, lit(0)).alias("bucket_from"),
        F.abs("prc_var").alias("abs_return"),
        "var_class",
    )


def summarize_absolute_returns(bucketed_returns: DataFrame) -> DataFrame:
    """Compute the mean and exact median absolute return and the share of non-FLAT days per bucket."""
    abs_return = col("abs_return")
    block_expr = floor(
        log2(greatest(abs_return, lit(5e-324))) * _MEDIAN_BLOCKS_PER_DOUBLING
    )
    medians = compute_exact_median(
        bucketed_returns, "median_abs_return", "abs_return", ["bucket_from"], block_expr
    )
    means = bucketed_returns.groupBy("bucket_from").agg(
        count("*").alias("n_days"),
        avg(abs_return).alias("mean_abs_return"),
        avg((col("var_class") != 0).cast("int")).alias("share_moved"),
    )
    return means.join(medians, "bucket_from").select(
        "bucket_from", "n_days", "mean_abs_return", "median_abs_return", "share_moved"
    )


def detect_volume_spikes(
    day_counts: DataFrame,
    returns: DataFrame,
    min_articles: int = MIN_ARTICLES,
    window_days: int = SPIKE_WINDOW_DAYS,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Find ticker-days whose headline count exceeds ``factor`` times the daily mean of the prior ``window_days``."""
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("news_date"))
        .rangeBetween(-window_days, -1)
    )
    spikes = day_counts.withColumn(
        "n_prior", coalesce(F.sum("n_articles").over(trailing_window), lit(0))
    ).filter(
        (datediff("news_date", first_news_date(day_counts)) >= window_days)
        & (col("n_articles") >= min_articles)
        & (window_days * col("n_articles") > factor * col("n_prior"))
    )
    return attach_returns(spikes, returns).select(
        *TICKER_DAY_KEY, "n_articles", "n_prior", "var_class"
    )


def _filter_high_volume_days(
    returns: DataFrame, day_counts: DataFrame, min_articles: int
) -> DataFrame:
    return rekey_by_news_date(returns).join(
        day_counts.filter(col("n_articles") >= min_articles),
        TICKER_DAY_KEY,
        "left_semi",
    )


def run_event_study(
    day_counts: DataFrame,
    returns: DataFrame,
    min_articles: int = MIN_ARTICLES,
    radius: int = EVENT_WINDOW_RADIUS,
) -> DataFrame:
    """Average the returns within ``radius`` observations of high-volume news days, by event class and offset."""
    window_returns = array(
        *(
            lead("prc_var", offset).over(ticker_history_window())
            for offset in range(-radius, radius + 1)
        )
    )
    events = _filter_high_volume_days(
        returns.withColumn("nearby", window_returns), day_counts, min_articles
    )
    event_returns = events.select(
        col("var_class").alias("event_class"),
        posexplode("nearby").alias("place", "paired"),
    )
    return (
        event_returns.filter(col("paired").isNotNull())
        .groupBy("event_class", (col("place") - radius).alias("day_offset"))
        .agg(
            count("*").alias("n"),
            avg("paired").alias("mean_return"),
            avg(F.abs("paired")).alias("mean_abs_return"),
        )
    )


def count_class_transitions(
    day_counts: DataFrame, returns: DataFrame, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Count transitions from a ticker's previous class to its class on a high-volume news day, for all class pairs."""
    lagged_returns = returns.withColumn(
        "previous_class", lag("var_class").over(ticker_history_window())
    )
    labels = {
        "before": class_to_label(col("previous_class")),
        "after": class_to_label(col("var_class")),
    }
    high_volume_days = _filter_high_volume_days(
        lagged_returns, day_counts, min_articles
    ).withColumns(labels)
    cells = high_volume_days.agg(
        confusion.confusion_matrix_agg("before", "after").alias("matrix")
    ).select(confusion.explode_cells("matrix"))
    return cells.select(
        label_to_class(col("actual")).alias("previous_class"),
        label_to_class(col("predicted")).alias("var_class"),
        "n",
        ratio_or_zero(col("n"), col("row_total")).alias("share"),
    )


def rank_top_movers(ticker_days: DataFrame, top_n: int = TOP_MOVERS) -> DataFrame:
    """Rank each day's top gainers and losers. Each task applies the rank limit before the shuffle."""
    rank_window = Window.partitionBy("news_date", "var_class").orderBy(
        desc(F.abs("prc_var")), "ticker"
    )
    ranked = ticker_days.filter(col("var_class") != 0).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= top_n).select(
        "news_date", "var_class", "place", "ticker", "prc_var"
    )
