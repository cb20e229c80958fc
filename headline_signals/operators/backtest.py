"""Backtest of predicted price moves, entering at the market close and exiting at the next close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lead,
    lit,
    try_divide,
)

from headline_signals.functions.dates import to_epoch_seconds, next_market_close_date
from headline_signals.operators.news import TICKER_DAY_KEY
from headline_signals.operators.prices import (
    BAR_KEY,
    get_latest_closes,
    rekey_by_news_date,
    ticker_history_window,
    with_price_moves,
)


def filter_received_before_close(articles: DataFrame) -> DataFrame:
    """Keep articles received before the market close on their news date."""
    return articles.filter(
        next_market_close_date(to_epoch_seconds(col("received_at"))) <= col("news_date")
    )


def with_next_day_returns(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Keep signals on days with a bar and add the ticker's next trading day and return, each null if unavailable."""
    exits = with_price_moves(get_latest_closes(bars)).select(
        *BAR_KEY,
        lead("trade_date").over(ticker_history_window()).alias("exit_date"),
        lead("prc_var").over(ticker_history_window()).alias("next_return"),
    )
    return signals.join(rekey_by_news_date(exits), TICKER_DAY_KEY)


def daily_results(positions: DataFrame) -> DataFrame:
    """Compute daily counts of UP and DOWN signals and their missing returns, plus mean and cumulative P&L."""
    side = col("predicted_class")
    daily_pnl = positions.groupBy("news_date").agg(
        count_if(side > 0).alias("n_up"),
        count_if(side < 0).alias("n_down"),
        count_if((side != 0) & col("next_return").isNull()).alias("n_without_return"),
        coalesce(
            try_divide(F.sum(side * col("next_return")), count_if(side != 0)), lit(0.0)
        ).alias("gain"),
    )
    # A single-partition window is safe because there is only one row per trading day.
    return daily_pnl.withColumn(
        "total_gain",
        F.sum("gain").over(Window.partitionBy(lit(0)).orderBy("news_date")),
    )


def with_position_pnl(positions: DataFrame, daily_pnl: DataFrame) -> DataFrame:
    """Add position P&L, weighting each day's UP and DOWN signals equally and ignoring costs and compounding."""
    weight = coalesce(
        try_divide("predicted_class", col("n_up") + col("n_down")), lit(0.0)
    )
    pnl = coalesce(weight * col("next_return"), lit(0.0))
    joined = positions.join(broadcast(daily_pnl), "news_date")
    return joined.select(
        *positions.columns, weight.alias("weight"), pnl.alias("gain"), "total_gain"
    )
