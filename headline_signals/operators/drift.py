"""Vocabulary drift between new headlines and the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lit,
    log2,
    struct,
    weekday,
    when,
)

from headline_signals.functions.text import tokenize
from headline_signals.operators.news import TICKER_DAY_KEY
from headline_signals.operators.ticker_days import count_articles
from headline_signals.sources.lookups import semi_join
from headline_signals.sources.scratch import materialize

_COMPARISON_DECIMALS = 12


def compute_weekly_drift(
    news: DataFrame, samples: DataFrame, min_articles: int
) -> DataFrame:
    """Compute the weekly Jensen-Shannon divergence from the samples' word distribution, and the top rising word.

    Only ticker-days with at least ``min_articles`` articles are included. A word found only in the samples adds half
    its probability to the divergence. That mass is computed as the complement of the words seen in the week, which
    avoids cross-joining weeks with the full vocabulary.
    """
    week = date_sub("news_date", weekday("news_date")).alias("week_start")
    eligible_days = materialize(
        count_articles(news)
        .filter(col("n_articles") >= min_articles)
        .select(*TICKER_DAY_KEY)
    )
    weekly_words = semi_join(news, eligible_days, ["seq"]).select(
        week, explode(tokenize(col("title"))).alias("word")
    )
    weekly_words = materialize(
        weekly_words.groupBy("week_start", "word").agg(count("*").alias("n"))
    )
    baseline_words = samples.select(explode(tokenize(col("titles"))).alias("word"))
    baseline_words = materialize(
        baseline_words.groupBy("word").agg(count("*").alias("n_known"))
    )
    n_baseline = lit(baseline_words.agg(F.sum("n_known")).first()[0]).cast("bigint")

    # Safe to broadcast because there is only one row per week.
    weekly_totals = broadcast(
        weekly_words.groupBy("week_start").agg(F.sum("n").alias("n_words"))
    )
    p_week = col("n") / col("n_words")
    p_baseline = col("n_known") / n_baseline
    kl_terms = [
        coalesce(p * log2(2 * p / (p_week + p_baseline)), lit(0.0))
        for p in (p_week, p_baseline)
    ]
    sort_key = struct(F.round(p_baseline - p_week, _COMPARISON_DECIMALS), "word")
    weekly_drift = (
        weekly_words.join(baseline_words, "word", "left")
        .fillna({"n_known": 0})
        .join(weekly_totals, "week_start")
        .groupBy("week_start", "n_words")
        .agg(
            F.sum(when(col("n_known") == 0, col("n"))).alias("n_unseen"),
            (
                (
                    F.sum(kl_terms[0] + kl_terms[1])
                    + (n_baseline - F.sum("n_known")) / n_baseline
                )
                / 2
            ).alias("divergence"),
            when(n_baseline.isNotNull(), F.min(sort_key)["word"]).alias("top_word"),
        )
    )
    ticker_day_counts = eligible_days.groupBy(week).agg(
        count("*").alias("n_ticker_days")
    )
    return ticker_day_counts.join(weekly_drift, "week_start", "left").fillna(
        {"n_words": 0, "n_unseen": 0}
    )
