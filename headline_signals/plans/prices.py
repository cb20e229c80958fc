"""Jobs that load and validate prices and compute labelled returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headline_signals.defaults import CLASS_THRESHOLD
from headline_signals.functions.numbers import finite_or_null
from headline_signals.operators import bar_quality
from headline_signals.operators.changes import (
    detect_close_changes,
    union_unchanged_rows,
)
from headline_signals.operators.prices import (
    BAR_KEY,
    CLOSES_SCHEMA,
    compute_labelled_returns,
    get_latest_closes,
)
from headline_signals.sources.downloads import (
    explode_download_bars,
    find_empty_downloads,
    parse_downloads,
)
from headline_signals.sources.keyed_table import KeyedTable
from headline_signals.sources.outputs import JobFolder, count_by
from headline_signals.sources.scratch import materialize
from headline_signals.sources.tables import read_table, read_table_balanced


def daily_returns(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Compute each ticker's close-to-close change and return, and label it DOWN, FLAT or UP."""
    return compute_labelled_returns(
        read_table(spark, data_dir, "daily_bars"), threshold
    )


def price_download_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise raw price downloads into typed bars, recording downloads with no bars in ``empty_downloads``."""
    folder = JobFolder(spark, out_dir, "price_download_bars")
    parsed = materialize(
        parse_downloads(read_table_balanced(spark, data_dir, "price_downloads"))
    )
    folder.report(
        "downloads",
        without_bars=folder.save(
            "empty_downloads", find_empty_downloads(parsed)
        ).count(),
    )
    return explode_download_bars(parsed).select(
        "download_id",
        "trade_date",
        "ticker",
        "open_px",
        "high_px",
        "low_px",
        "close_px",
        "volume",
    )


def bars_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads into the table of current ``closes``, and return every row with its merge outcome.

    The first run bootstraps the table from the stored bars. An upsert writes only new or changed closes.
    """
    folder = JobFolder(spark, out_dir, "bars_upsert")
    closes_table = KeyedTable(folder.output("closes"), CLOSES_SCHEMA, BAR_KEY)
    if closes_table.progress() is None:
        initial_closes = get_latest_closes(read_table(spark, data_dir, "daily_bars"))
        closes_table.merge(
            initial_closes.withColumn("close_px", finite_or_null(col("close_px")))
        )
    existing_closes = closes_table.read()
    incoming_bars = explode_download_bars(
        parse_downloads(read_table_balanced(spark, data_dir, "price_downloads"))
    )
    changes = folder.save(
        "changes", detect_close_changes(existing_closes, incoming_bars)
    )
    closes_table.merge(changes)
    outcome_counts = count_by(changes, "outcome")
    folder.report(
        "outcomes",
        **outcome_counts,
        unchanged=existing_closes.count() - outcome_counts.get("updated", 0)
    )
    return union_unchanged_rows(changes, existing_closes, BAR_KEY)


def bar_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every data quality violation in the stored bars, and write each with its bar to ``quarantine``."""
    folder = JobFolder(spark, out_dir, "bar_validation")
    violations = folder.save(
        "quarantine",
        bar_quality.find_bar_violations(read_table(spark, data_dir, "daily_bars")),
    )
    folder.report("problems", **count_by(violations, "problem"))
    return violations.select("bar_id", "problem", *BAR_KEY)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's price history, where a daily return actually spans several trading sessions."""
    return bar_quality.find_history_gaps(read_table(spark, data_dir, "daily_bars"))


def restated_labels(
    spark: SparkSession, data_dir: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Find the ticker-days whose class changed because the price source corrected a close."""
    return bar_quality.find_restated_labels(
        read_table(spark, data_dir, "daily_bars"), threshold
    )
