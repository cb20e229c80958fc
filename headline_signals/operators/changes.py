"""Change detection between an incoming batch and a stored table. Applying a batch is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from headline_signals.defaults import CLASS_THRESHOLD
from headline_signals.operators.news import NEWS_KEY, TICKER_DAY_KEY
from headline_signals.operators.prices import (
    BAR_KEY,
    ticker_history_window,
    with_price_moves,
)


def detect_news_changes(stored: DataFrame, batch: DataFrame, source: str) -> DataFrame:
    """Return each distinct headline in a batch with its merged ``sources`` and the merge ``outcome``.

    The outcome is 'inserted' for a new headline, 'confirmed' for one stored only from other sources, else 'unchanged'.
    """
    joined = batch.select(*NEWS_KEY).distinct().join(stored, NEWS_KEY, "left")
    outcome = (
        when(col("sources").isNull(), "inserted")
        .when(array_contains("sources", source), "unchanged")
        .otherwise("confirmed")
    )
    sources = array_union(coalesce("sources", array()), array(lit(source)))
    return joined.select(*NEWS_KEY, sources.alias("sources"), outcome.alias("outcome"))


def detect_close_changes(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Return the 'inserted' and 'updated' closes, using the latest non-null download for each ticker-day."""
    latest_close = max_by("close_px", struct("fetched_at", "download_id")).alias(
        "close_px"
    )
    incoming = (
        downloaded.filter(col("close_px").isNotNull())
        .groupBy(*BAR_KEY)
        .agg(latest_close)
    )
    joined = incoming.join(
        stored.select(*BAR_KEY, struct("close_px").alias("old")), BAR_KEY, "left"
    )
    outcome = when(col("old").isNull(), "inserted").otherwise("updated")
    changed = joined.filter(~col("close_px").eqNullSafe(col("old.close_px")))
    return changed.select(*BAR_KEY, "close_px", outcome.alias("outcome"))


def with_revised_moves(
    closes: DataFrame, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Add price moves to closes, setting ``is_revised`` where a move depends on a close flagged ``is_fresh``.

    A close affects the return of both its own day and the ticker's next bar.
    """
    prev_is_fresh = lag("is_fresh", default=False).over(ticker_history_window())
    return with_price_moves(
        closes.withColumn("is_revised", col("is_fresh") | prev_is_fresh), threshold
    )


def diff_datasets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ticker-days 'inserted', 'updated' or 'deleted' between ``old`` and ``new``, with their new values."""
    values = struct(*(column for column in new.columns if column not in TICKER_DAY_KEY))
    joined = old.select(*TICKER_DAY_KEY, values.alias("old")).join(
        new.select(*TICKER_DAY_KEY, values.alias("new")), TICKER_DAY_KEY, "full"
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    changed = joined.filter(~col("old").eqNullSafe(col("new")))
    return changed.select(*TICKER_DAY_KEY, "new.*", outcome.alias("outcome"))


def union_unchanged_rows(
    changes: DataFrame, table: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Union the changes with the table's remaining rows, which get the outcome 'unchanged'."""
    return changes.unionByName(
        table.join(changes, key_cols, "left_anti").withColumn(
            "outcome", lit("unchanged")
        )
    )
