"""Approximate aggregations using mergeable sketches. Each task shuffles one small sketch per group of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from headline_signals.defaults import ARTICLE_THRESHOLDS, LOOKBACK_DAYS
from headline_signals.functions.dates import to_epoch_seconds, is_in_lookback
from headline_signals.functions.text import bigrams, tokenize
from headline_signals.operators.ticker_days import explode_thresholds

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Quantiles have a relative rank error of at most 1 / 10,000.
QUANTILE_ACCURACY = 10_000
# Phrases above this share of a class's phrases are always reported; those below half of it never are.
MIN_PHRASE_SHARE = 0.002


def estimate_distinct_headlines(
    cleaned_articles: DataFrame, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct titles and tickers for each day and for the lookback window ending on that day.

    The feed is scanned once to build two sketches per day. Window estimates use the union of the daily sketches.
    """
    daily_sketches = cleaned_articles.groupBy(col("news_date").alias("day")).agg(
        hll_sketch_agg(xxhash64("title"), DISTINCT_PRECISION).alias("titles"),
        hll_sketch_agg(xxhash64("ticker"), DISTINCT_PRECISION).alias("tickers"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(look_back_days)))
    )
    sketch_cols = ("titles", "tickers")
    estimates = exploded.groupBy(date_add("day", col("age")).alias("news_date")).agg(
        *(
            F.max(when(col("age") == 0, hll_sketch_estimate(name))).alias(f"day_{name}")
            for name in sketch_cols
        ),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"window_{name}")
            for name in sketch_cols
        ),
    )
    return estimates.filter(col("day_titles").isNotNull())


def estimate_feed_delays(
    articles: DataFrame, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum arrival delay per publisher, in seconds."""
    in_lookback = articles.filter(
        is_in_lookback(col("datetime"), col("received_at"), look_back_days)
    )
    delays = in_lookback.select(
        "seq",
        coalesce("publisher", lit("unknown")).alias("publisher"),
        (to_epoch_seconds(col("received_at")) - col("datetime")).alias("delay"),
    ).distinct()
    percentiles = (50, 90, 99)
    summary = delays.groupBy("publisher").agg(
        count("*").alias("n"),
        percentile_approx(
            "delay", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("delay").alias("max_delay"),
    )
    quantiles = [col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)]
    return summary.select("publisher", "n", *quantiles, "max_delay")


def estimate_return_tertiles(
    ticker_days: DataFrame, thresholds: Sequence[int] = ARTICLE_THRESHOLDS
) -> DataFrame:
    """Estimate the two return cutoffs that split ticker-days into three equal-sized classes, per article threshold."""
    tertiles = percentile_approx("prc_var", [1 / 3, 2 / 3], QUANTILE_ACCURACY).alias(
        "cuts"
    )
    summary = (
        explode_thresholds(ticker_days, thresholds)
        .groupBy("min_articles")
        .agg(count("*").alias("n"), tertiles)
    )
    return summary.select(
        "min_articles",
        "n",
        col("cuts")[0].alias("lower_cut"),
        col("cuts")[1].alias("upper_cut"),
    )


def estimate_frequent_phrases(
    samples: DataFrame, min_share: float = MIN_PHRASE_SHARE
) -> DataFrame:
    """Return the bigrams that make up at least ``min_share`` of each class's bigrams, with estimated counts.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. With m = 20 / min_share
    that is under a quarter of ``min_share``, so a cutoff of 0.75 * min_share keeps every frequent bigram and
    excludes rare ones.
    """
    tokens = samples.select("var_class", tokenize(col("titles")).alias("words"))
    phrases = tokens.select("var_class", explode(bigrams(col("words"))).alias("phrase"))
    top_k = call_function(
        "approx_top_k", col("phrase"), lit(int(2 / min_share)), lit(int(20 / min_share))
    )
    summary = phrases.groupBy("var_class").agg(
        count("*").alias("total"), top_k.alias("top")
    )
    candidates = summary.select(
        "var_class", inline("top").alias("phrase", "n_estimate"), "total"
    )
    return candidates.filter(col("n_estimate") >= 0.75 * min_share * col("total"))
