"""Data quality checks on stored price bars, run before labels are derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    when,
)

from headline_signals.defaults import CLASS_THRESHOLD
from headline_signals.functions.labels import classify_price_change
from headline_signals.functions.numbers import finite_or_null
from headline_signals.operators.large_groups import salt
from headline_signals.operators.prices import (
    BAR_KEY,
    close_to_close_change,
    ticker_history_window,
)


def _find_superseded_bars(bars: DataFrame) -> DataFrame:
    """Return bars superseded by a later load. Salting avoids skew, as a day may be reloaded any number of times."""
    salted = bars.withColumn("salt", salt("bar_id"))
    reloaded = (
        salted.groupBy(*BAR_KEY, "salt")
        .agg(F.min("bar_id").alias("lowest"), F.max("bar_id").alias("highest"))
        .withColumn("current_id", F.max("highest").over(Window.partitionBy(*BAR_KEY)))
        .filter(col("lowest") < col("current_id"))
    )
    return (
        salted.join(reloaded, [*BAR_KEY, "salt"])
        .filter(col("bar_id") < col("current_id"))
        .select(*bars.columns)
    )


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule, with all bar columns and the rule name in ``problem``."""
    close, high, low = (
        finite_or_null(col(name)) for name in ("close_px", "high_px", "low_px")
    )
    rules = {
        "missing_close": close.isNull(),
        "nonpositive_close": close <= 0,
        "inverted_range": high < low,
        "close_outside_range": (low <= high) & ~close.between(low, high),
        "negative_volume": col("volume") < 0,
    }
    rule_results = array(
        *(when(is_violated, rule_name) for rule_name, is_violated in rules.items())
    )
    violations = bars.withColumn("problem", explode(rule_results)).filter(
        col("problem").isNotNull()
    )
    return violations.unionByName(
        _find_superseded_bars(bars).withColumn("problem", lit("superseded"))
    )


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps of one or more trading days between a ticker's consecutive bars."""
    # With one row per trading day, both the collected set and the broadcast stay small.
    calendar = bars.agg(sort_array(collect_set("trade_date")).alias("days"))
    sessions = calendar.select(posexplode("days").alias("session_no", "trade_date"))
    ticker_days = (
        bars.select(*BAR_KEY).distinct().join(broadcast(sessions), "trade_date")
    )
    return ticker_days.select(
        "ticker",
        col("trade_date").alias("resume_date"),
        lag("trade_date").over(ticker_history_window()).alias("last_date"),
        (col("session_no") - lag("session_no").over(ticker_history_window()) - 1).alias(
            "n_missing"
        ),
    ).filter(col("n_missing") > 0)


def find_restated_labels(
    bars: DataFrame, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Find ticker-days whose class differs between the first and latest loads."""
    versions = bars.groupBy(*BAR_KEY).agg(
        min_by("close_px", "bar_id").alias("first_close"),
        max_by("close_px", "bar_id").alias("current_close"),
    )
    (_, first_return), (_, current_return) = close_to_close_change(
        "first_close"
    ), close_to_close_change("current_close")
    classes = versions.withColumns(
        {"first": first_return, "current": current_return}
    ).select(
        *BAR_KEY,
        classify_price_change(col("first"), threshold).alias("first_class"),
        classify_price_change(col("current"), threshold).alias("current_class"),
    )
    return classes.filter(~col("first_class").eqNullSafe(col("current_class")))
