"""Streaming jobs that process price bars, including late, out-of-order and restated ones."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from headline_signals.operators.changes import with_revised_moves
from headline_signals.operators.news import (
    NEWS_KEY,
    NEWS_KEY_SCHEMA,
    TICKER_DAY_KEY,
    clean_articles,
)
from headline_signals.operators.prices import (
    BAR_KEY,
    CLOSES_SCHEMA,
    PRICE_MOVE_COLUMNS,
    attach_returns,
    rekey_by_news_date,
)
from headline_signals.sources.keyed_table import AggregatingTable, KeyedTable
from headline_signals.sources.scratch import cached
from headline_signals.streaming.runner import StreamJob

RETURNS_SCHEMA = (
    "ticker string, trade_date date, price_var double, prc_var double, var_class int"
)

_LOOKBACK_DAYS = 7


def _closes_table(job: StreamJob) -> AggregatingTable:
    """Return the date-sorted closes table, keeping the highest ``bar_id`` per ticker-day in any arrival order."""
    schema = f"{CLOSES_SCHEMA}, bar_id bigint"
    key = ["trade_date", "ticker"]
    return job.aggregate(
        "closes",
        schema,
        key,
        close_px=max_by("close_px", "bar_id"),
        bar_id=F.max("bar_id"),
    )


def _latest_close_per_ticker(closes: DataFrame) -> DataFrame:
    latest_close = max_by(struct(*closes.columns), "trade_date").alias("close")
    return closes.groupBy("ticker").agg(latest_close).select("close.*")


def read_closes_with_lookback(
    closes: KeyedTable, start_dates: DataFrame, stack: ExitStack | None = None
) -> DataFrame:
    """Read each ticker's closes from its ``first_day`` onwards, plus the preceding close regardless of its age.

    The preceding close is almost always in the lookback window; older history is scanned only for tickers where it
    is not. Preceding closes found in the window are reused, so they stay cached until ``stack``, if given, is closed.
    """
    if closes.is_new():
        return closes.read().join(start_dates, "ticker")
    cutoff = date_sub(
        lit(start_dates.agg(F.min("first_day")).first()[0]).cast("date"), _LOOKBACK_DAYS
    )
    day = col("trade_date")
    is_before_start = col("trade_date") < col("first_day")
    recent_closes = (
        closes.read(start_dates.select("ticker"))
        .filter(day >= cutoff)
        .join(start_dates, "ticker")
    )
    previous_closes = _latest_close_per_ticker(recent_closes.filter(is_before_start))
    if stack is not None:
        stack.enter_context(cached(previous_closes))
    unmatched_tickers = start_dates.join(previous_closes, "ticker", "left_anti")
    if not unmatched_tickers.isEmpty():
        history = (
            closes.read(unmatched_tickers.select("ticker"))
            .filter(day < cutoff)
            .join(start_dates, "ticker")
        )
        previous_closes = previous_closes.union(_latest_close_per_ticker(history))
    return recent_closes.filter(~is_before_start).union(previous_closes)


def _merge_new_closes(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge new closes into existing ones. On a key conflict, keep the higher ``bar_id`` and mark it ``is_fresh``."""
    incoming = fresh.dropna(subset=BAR_KEY).withColumn("is_fresh", lit(True))
    combined = existing.withColumn("is_fresh", lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    # Each ticker-day has at most two rows. The downstream per-ticker window reuses this window's shuffle and sort.
    day = col("trade_date")
    window = Window.partitionBy("ticker").orderBy("trade_date", "bar_id")
    is_replacement, is_replaced = (
        day.eqNullSafe(offset_func(day).over(window)) for offset_func in (lag, lead)
    )
    flagged = combined.withColumns(
        {"is_fresh": col("is_fresh") | is_replacement, "is_replaced": is_replaced}
    )
    return flagged.filter("NOT is_replaced").drop("is_replaced")


@contextmanager
def _compute_price_moves(
    closes: AggregatingTable, fresh: DataFrame, touched: DataFrame
) -> Iterator[DataFrame]:
    """Yield price moves from each ticker's earliest affected date onwards, flagging those revised by a new close.

    ``fresh`` is the batch most recently added to ``closes``, so only the snapshot before that merge has to be read.
    """
    with ExitStack() as stack:
        start_dates = stack.enter_context(
            cached(
                touched.groupBy("ticker").agg(F.min("trade_date").alias("first_day"))
            )
        )
        existing = read_closes_with_lookback(
            closes.before_last_merge(), start_dates, stack
        )
        moves = with_revised_moves(_merge_new_closes(existing, fresh)).filter(
            "is_fresh OR trade_date >= first_day"
        )
        yield stack.enter_context(
            cached(moves.select(*BAR_KEY, *PRICE_MOVE_COLUMNS, "is_revised"))
        )


def stream_daily_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the ``returns`` table. Each bar can insert, update or delete its own return and the next bar's."""
    job = StreamJob(
        spark, "stream_daily_returns", data_dir, out_dir, files_per_batch, interval
    )
    closes = _closes_table(job)
    returns = job.table("returns", RETURNS_SCHEMA, BAR_KEY)

    def process_batch(bars: DataFrame) -> None:
        new_closes = closes.add(bars)
        with _compute_price_moves(closes, new_closes, new_closes) as moves:
            revised = moves.filter("is_revised")
            returns.merge(
                revised.filter("prc_var IS NOT NULL"), revised.filter("prc_var IS NULL")
            )

    job.for_each_batch(job.source("daily_bars"), process_batch)
    return returns.read()


def stream_news_price_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish headlines to ``enriched`` immediately, then backfill, update or clear their labels as closes arrive.

    Spark's stream-stream join cannot retract emitted rows. Instead, a single query reads both streams so that they
    share a checkpoint, and the join runs against the stored tables.
    """
    job = StreamJob(
        spark, "stream_news_price_join", data_dir, out_dir, files_per_batch, interval
    )
    closes = _closes_table(job)
    enriched = job.table(
        "enriched", f"{NEWS_KEY_SCHEMA}, prc_var double, var_class int", NEWS_KEY
    )

    def process_batch(events: DataFrame) -> None:
        new_closes = closes.add(events.filter("bar_id IS NOT NULL"))
        new_headlines = events.filter("bar_id IS NULL").select(*NEWS_KEY)
        affected_keys = events.select(
            "ticker", coalesce("trade_date", "news_date").alias("trade_date")
        )
        with _compute_price_moves(closes, new_closes, affected_keys) as moves:
            to_relabel = enriched.read(
                rekey_by_news_date(moves.filter("is_revised")).select(*TICKER_DAY_KEY)
            )
            enriched.merge(
                attach_returns(
                    to_relabel.select(*NEWS_KEY).union(new_headlines).distinct(), moves
                )
            )

    headlines = clean_articles(job.source("articles")).select(*NEWS_KEY)
    bars = job.source("daily_bars").select(*closes.columns)
    job.for_each_batch(
        headlines.unionByName(bars, allowMissingColumns=True), process_batch, cache=True
    )
    return enriched.read()
