"""Aggregate news into one text per ticker-day and build the training set from it."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from headline_signals.defaults import CLASS_THRESHOLD, MIN_ARTICLES
from headline_signals.functions.text import WORD_PATTERN
from headline_signals.operators.news import (
    NEWS_KEY,
    TICKER_DAY_KEY,
    clean_articles,
    deduplicate_news,
)
from headline_signals.operators.prices import (
    PRICE_MOVE_COLUMNS,
    attach_returns,
    filter_labelled_rows,
    rekey_by_news_date,
    compute_returns_for_news,
)
from headline_signals.sources.lookups import MAX_BROADCAST_ROWS, broadcast_if_small
from headline_signals.sources.scratch import materialize, materialize_parts

DATASET_COLUMNS = [*TICKER_DAY_KEY, "titles", *PRICE_MOVE_COLUMNS]
DATASET_SCHEMA = "news_date date, ticker string, titles string, price_var double, prc_var double, var_class int"

_PASSAGE_BITS = 16


class CountedNews(NamedTuple):
    """Materialized headlines, counts for the selected ticker-days, and any table starting on the first news date."""

    headlines: DataFrame
    days: DataFrame
    period: DataFrame


def count_articles(news: DataFrame, **conditions: Column) -> DataFrame:
    """Count headlines per ticker-day, with an additional count for each named condition."""
    conditional_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return news.groupBy(*TICKER_DAY_KEY).agg(
        F.count("*").alias("n_articles"), *conditional_counts
    )


def _build_counted_news(news: DataFrame) -> CountedNews:
    return CountedNews(news, count_articles(news), period=news)


def explode_thresholds(days: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Explode each ticker-day into one row per ``min_articles`` threshold that its headline count meets."""
    exploded = days.withColumn("min_articles", explode(lit(sorted(set(thresholds)))))
    return exploded.filter(col("n_articles") >= col("min_articles"))


def _concat_in_order(text: str, order: str) -> Column:
    return concat_ws(" ", sort_array(collect_list(struct(order, text)))[text])


def concat_titles(news: DataFrame, order: str = "seq") -> DataFrame:
    """Count each ticker-day's headlines and concatenate its titles with spaces, sorted by ``order``.

    ``order`` must be an integer column that is unique within a ticker-day. To handle skew, titles are first
    aggregated into chunks of at most 65,536 consecutive titles, which spreads a hot key's sort across many tasks.
    The final aggregation only concatenates the finished chunks.
    """
    chunks = news.groupBy(
        *TICKER_DAY_KEY, shiftright(order, _PASSAGE_BITS).alias("passage_no")
    ).agg(
        F.count("title").alias("n_articles"),
        _concat_in_order("title", order).alias("passage"),
    )
    return chunks.groupBy(*TICKER_DAY_KEY).agg(
        F.sum("n_articles").alias("n_articles"),
        _concat_in_order("passage", "passage_no").alias("titles"),
    )


def with_day_titles(
    days: DataFrame,
    news: DataFrame,
    order: str = "seq",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``titles`` from ``news``, building text only for the ticker-days in ``days``.

    Both inputs should be materialized, and ``days`` must have ``n_articles``. Only hot keys (days larger than one
    chunk) use the two-stage ``concat_titles``; all other titles are shuffled once.
    """
    is_hot = col("n_articles") > 2**_PASSAGE_BITS
    n_hot, n_regular = days.agg(count_if(is_hot), count_if(~is_hot)).first()
    hot_days, regular_days = (
        (
            broadcast(days.filter(condition))
            if n_rows <= max_rows
            else days.filter(condition)
        )
        for condition, n_rows in ((is_hot, n_hot), (~is_hot, n_regular))
    )
    titles = news.select(*NEWS_KEY, order).filter(col("title").isNotNull())
    regular_titles = (
        titles.join(hot_days, TICKER_DAY_KEY, "left_anti") if n_hot else titles
    )
    texts = (
        regular_titles.join(regular_days, TICKER_DAY_KEY)
        .groupBy(*days.columns)
        .agg(_concat_in_order("title", order).alias("titles"))
    )
    if not n_hot:
        return texts
    hot_texts = concat_titles(
        titles.join(hot_days, TICKER_DAY_KEY, "left_semi"), order
    ).drop("n_articles")
    return texts.unionByName(hot_texts.join(hot_days, TICKER_DAY_KEY))


def select_leading_news(news: DataFrame, n_titles: int) -> DataFrame:
    """Keep each ticker-day's first ``n_titles`` headlines that contain a word and first ``n_titles`` that do not."""
    row_number = F.row_number().over(
        Window.partitionBy(*TICKER_DAY_KEY, col("title").rlike(WORD_PATTERN)).orderBy(
            "seq"
        )
    )
    return (
        news.withColumn("place", row_number)
        .filter(col("place") <= n_titles)
        .drop("place")
    )


def build_model_texts(news: DataFrame, max_len: int, min_articles: int) -> DataFrame:
    """Build model input text for ticker-days with at least ``min_articles`` headlines, using only the leading titles.

    Every title has at least one token, and the first ``max_len`` words fall within the first ``max_len`` titles that
    contain a word. A model that truncates at ``max_len`` therefore predicts exactly as it would on the full text,
    and row size does not grow with the day's headline count.
    """
    eligible_days = count_articles(news).filter(col("n_articles") >= min_articles)
    texts = (
        select_leading_news(news, max_len)
        .groupBy(*TICKER_DAY_KEY)
        .agg(_concat_in_order("title", "seq").alias("titles"))
    )
    return eligible_days.join(texts, TICKER_DAY_KEY, "left").fillna({"titles": ""})


def compute_ready_times(
    arrivals: DataFrame, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Return ticker-days that reached ``min_articles`` headlines, with the ``received_at`` at which they did."""
    row_number = F.row_number().over(
        Window.partitionBy(*TICKER_DAY_KEY).orderBy("received_at")
    )
    # Spark pushes the rank limit down to each task, so a hot key sends only its earliest rows to the window.
    threshold_rows = arrivals.withColumn("place", row_number).filter(
        col("place") == min_articles
    )
    ready_times = threshold_rows.select(
        *TICKER_DAY_KEY, col("received_at").alias("ready_at")
    )
    return count_articles(arrivals).join(ready_times, TICKER_DAY_KEY)


def join_returns(days: DataFrame, returns: DataFrame) -> DataFrame:
    """Inner-join ticker-days with their returns. Joining after aggregation avoids skew on the join key."""
    return days.join(rekey_by_news_date(returns), TICKER_DAY_KEY)


def select_training_rows(
    days: DataFrame, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Filter labelled ticker-days by ``min_articles`` and select the training set columns."""
    return days.filter(col("n_articles") >= min_articles).select(*DATASET_COLUMNS)


def materialize_news(
    articles: DataFrame, min_columns: Sequence[str] = ("seq",)
) -> DataFrame:
    """Clean and deduplicate the feed's headlines, and materialize them for reuse.

    Each task holds the minimum of every ``min_columns`` column for all its headlines. With multiple columns, the
    ticker-days are processed in two halves, so the wider rows cost a second scan instead of more memory.
    """
    clean = clean_articles(articles)
    if len(min_columns) == 1:
        return materialize(deduplicate_news(clean, min_columns))
    in_first_half = xxhash64(*TICKER_DAY_KEY) < 0
    return materialize_parts(
        [
            deduplicate_news(clean.filter(condition), min_columns)
            for condition in (in_first_half, ~in_first_half)
        ]
    )


def materialize_priced_day_counts(
    news: DataFrame | CountedNews, bars: DataFrame
) -> DataFrame:
    """Materialize each ticker-day's headline count and nullable price move. Expects materialized news."""
    counted = news if isinstance(news, CountedNews) else _build_counted_news(news)
    return materialize(
        attach_returns(counted.days, compute_returns_for_news(bars, counted.period))
    )


def aggregate_feed_days(
    articles: DataFrame, bars: DataFrame, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Compute each ticker-day's headline count and nullable price move in a single scan of the feed."""
    days = materialize(count_articles(deduplicate_news(clean_articles(articles))))
    return attach_returns(days, compute_returns_for_news(bars, days, threshold))


def filter_qualifying_days(
    days: DataFrame, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Keep ticker-days that have a label and at least ``min_articles`` headlines."""
    return filter_labelled_rows(days).filter(col("n_articles") >= min_articles)


def select_sample_days(
    articles: DataFrame, bars: DataFrame, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Return the training set's ticker-days without their text."""
    return filter_qualifying_days(aggregate_feed_days(articles, bars), min_articles)


def build_feed_day_texts(
    articles: DataFrame | CountedNews, bars: DataFrame, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Return qualifying ticker-days with headline count, text and price move from a raw or pre-counted feed."""
    news = (
        articles
        if isinstance(articles, CountedNews)
        else _build_counted_news(materialize_news(articles))
    )
    days = with_day_titles(
        filter_qualifying_days(materialize_priced_day_counts(news, bars), min_articles),
        news.headlines,
    )
    return days.select(*TICKER_DAY_KEY, "n_articles", "titles", *PRICE_MOVE_COLUMNS)


def aggregate_enriched_days(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched news by ticker-day, returning the headline count and the price move its rows share."""
    days = enriched.groupBy(*TICKER_DAY_KEY).agg(
        F.count("title").alias("n_articles"),
        *(F.min(column).alias(column) for column in PRICE_MOVE_COLUMNS)
    )
    return days.withColumn("var_class", col("var_class").cast("int"))


def assemble_dataset(
    days: DataFrame, news: DataFrame, min_articles: int, order: str = "seq"
) -> DataFrame:
    """Build the training set from materialized news and its materialized ticker-day counts and price moves."""
    return with_day_titles(
        filter_qualifying_days(days, min_articles), news, order
    ).select(*DATASET_COLUMNS)


def compute_day_funnel(days: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """Count, in one row, headlines before and after the label filter and ticker-days before and after the threshold."""
    has_label = col("var_class").isNotNull()
    return days.agg(
        coalesce(F.sum("n_articles"), lit(0)).alias("news"),
        coalesce(F.sum(when(has_label, col("n_articles"))), lit(0)).alias(
            "labelled_news"
        ),
        count_if(has_label).alias("ticker_days"),
        count_if(has_label & (col("n_articles") >= min_articles)).alias("samples"),
    )


def compute_feed_funnel(
    articles: DataFrame, bars: DataFrame, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Count the rows remaining after each stage from the raw feed to the training set."""
    stages = {
        "raw": articles.agg(F.count("*")).scalar(),
        "clean": clean_articles(articles).agg(F.count("*")).scalar(),
        "distinct": col("news"),
        "labelled": col("labelled_news"),
        "ticker_days": col("ticker_days"),
        "dataset": col("samples"),
    }
    rows = [
        struct(
            lit(stage_no).alias("stage_no"), lit(stage).alias("stage"), count.alias("n")
        )
        for stage_no, (stage, count) in enumerate(stages.items(), start=1)
    ]
    funnel = compute_day_funnel(aggregate_feed_days(articles, bars), min_articles)
    return funnel.select(array(*rows).alias("rows")).select(inline("rows"))


def build_preview_rows(days: DataFrame, clean: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` ticker-days in export order, numbered from 1. Text is built only for those days."""
    head = days.orderBy(*TICKER_DAY_KEY).limit(n_rows)
    collected = head.agg(
        sort_array(collect_list(struct(*TICKER_DAY_KEY, *PRICE_MOVE_COLUMNS))).alias(
            "days"
        )
    )
    numbered = collected.select(posexplode("days")).select(
        (col("pos") + 1).alias("row_no"), "col.*"
    )
    return (
        with_titles(numbered, clean)
        .select("row_no", *DATASET_COLUMNS)
        .orderBy("row_no")
    )


def with_titles(days: DataFrame, clean: DataFrame) -> DataFrame:
    """Add ``titles`` to the given ticker-days, deduplicating and concatenating only their articles."""
    days = broadcast_if_small(days)
    matching_articles = clean.select(*NEWS_KEY, "seq").join(
        days, TICKER_DAY_KEY, "left_semi"
    )
    return (
        concat_titles(deduplicate_news(matching_articles))
        .join(days, TICKER_DAY_KEY)
        .select(*days.columns, "titles")
    )
