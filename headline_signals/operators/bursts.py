"""Sessionize each ticker's articles into bursts, in which consecutive articles are at most a fixed gap apart.

Timestamps are bucketed into slots as long as the gap. Articles in the same slot always belong to the same burst, so
they are pre-aggregated and only the aggregates are sorted. This avoids skew from high-volume tickers, since
each ticker has at most 48 half-hour slots a day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
)

BURST_GAP_SECONDS = 1800

SLOT_KEY = ["slot", "ticker"]
BURST_KEY = ["first_time", "ticker"]


def _slot_index(time_col: str, gap: int) -> Column:
    return floor(col(time_col) / gap)


def _time_span_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def assign_time_slots(articles: DataFrame, gap: int = BURST_GAP_SECONDS) -> DataFrame:
    """Return each article's slot, ticker and title, with a zero-length time span at its publication time."""
    span_cols = [col("datetime").alias(name) for name in ("first_time", "last_time")]
    return articles.select(
        _slot_index("datetime", gap).alias("slot"), "ticker", "title", *span_cols
    )


def filter_recent_bursts(
    existing_bursts: DataFrame, new_titles: DataFrame, gap: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Drop bursts that ended too early to be affected by any new title. This prunes most of the history."""
    return existing_bursts.filter(
        col("last_time") >= new_titles.agg(F.min("first_time") - gap).scalar()
    )


def extend_bursts(
    existing_bursts: DataFrame, new_titles: DataFrame, gap: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Return the time spans of the bursts that new titles start, extend, merge or fall within."""
    new_spans = (
        new_titles.groupBy(*SLOT_KEY)
        .agg(*_time_span_aggregates())
        .drop("slot")
        .withColumn("is_fresh", lit(True))
    )
    spans = new_spans.unionByName(
        existing_bursts.select(*BURST_KEY, "last_time", lit(False).alias("is_fresh"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy(
        "first_time", "last_time", "is_fresh"
    )
    max_prior_end = F.max("last_time").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", coalesce(col("first_time") - max_prior_end > gap, lit(True))
    )
    burst_no = count_if("opens").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bursts = flagged_spans.withColumn("burst_no", burst_no).groupBy(
        "ticker", "burst_no"
    )
    return (
        bursts.agg(*_time_span_aggregates(), bool_or("is_fresh").alias("is_fresh"))
        .filter("is_fresh")
        .drop("burst_no", "is_fresh")
    )


def _explode_slots(bursts: DataFrame, gap: int) -> DataFrame:
    """Explode each burst into one row per slot. A burst's slots are contiguous and never shared with another burst."""
    return bursts.withColumn(
        "slot",
        explode(
            sequence(_slot_index("first_time", gap), _slot_index("last_time", gap))
        ),
    )


def get_burst_slots(bursts: DataFrame, gap: int = BURST_GAP_SECONDS) -> DataFrame:
    """Return the (slot, ticker) keys covered by the bursts."""
    return _explode_slots(bursts, gap).select(*SLOT_KEY)


def count_titles(
    bursts: DataFrame, titles: DataFrame, gap: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Add the distinct title count to each burst."""
    burst_titles = titles.select(*SLOT_KEY, "title").join(
        _explode_slots(bursts, gap), SLOT_KEY
    )
    return burst_titles.groupBy(*BURST_KEY, "last_time").agg(
        count_distinct("title").alias("n_titles")
    )


def find_merged_burst_keys(
    existing_bursts: DataFrame, updated_bursts: DataFrame, gap: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Return the keys of existing bursts that were merged into a burst with an earlier start."""
    updated_slots = _explode_slots(updated_bursts, gap).select(
        *SLOT_KEY, col("first_time").alias("new_start")
    )
    matched = existing_bursts.withColumn("slot", _slot_index("first_time", gap)).join(
        updated_slots, SLOT_KEY
    )
    return matched.filter(col("first_time") > col("new_start")).select(*BURST_KEY)
