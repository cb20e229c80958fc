"""Distribution of samples across the three classes. Each sweep computes all its thresholds in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    min_by,
    posexplode,
    struct,
)

from headline_signals.defaults import ARTICLE_THRESHOLDS
from headline_signals.functions.labels import (
    CLASSES,
    label_to_class,
    label_to_name,
    class_column_names,
    classify_price_change,
)
from headline_signals.functions.logits import total
from headline_signals.functions.numbers import ratio_or_zero
from headline_signals.operators.ticker_days import explode_thresholds

BANDS_BP = (50, 100, 200, 300)
BASIS_POINTS = 10_000


def _class_counts(var_class: Column) -> list[Column]:
    return [
        count_if(var_class == value).alias(name)
        for value, name in zip(CLASSES, class_column_names("n"), strict=True)
    ]


def _explode_thresholds_with_placeholder(
    ticker_days: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Apply ``explode_thresholds`` with a null-return placeholder row, so thresholds that no day meets still appear."""
    placeholder = ticker_days.sparkSession.range(1, numPartitions=1).select(
        lit(max(thresholds)).alias("n_articles")
    )
    return explode_thresholds(
        ticker_days.unionByName(placeholder, allowMissingColumns=True), thresholds
    )


def _unpivot_class_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Unpivot the per-class count columns into one row per class, with its percentage."""
    count_cols = [col(name) for name in class_column_names("n")]
    unpivoted = counts.select(
        *group_cols,
        total(count_cols).alias("total"),
        posexplode(array(*count_cols)).alias("label", "n"),
    )
    return unpivoted.withColumns(
        {
            "var_class": label_to_class(col("label")),
            "class_name": label_to_name(col("label")),
            "pct": ratio_or_zero(100 * col("n"), col("total")),
        }
    )


def compute_class_distribution(samples: DataFrame) -> DataFrame:
    """Return the count, percentage and a display string for each class present in the samples."""
    distribution = _unpivot_class_counts(
        samples.agg(*_class_counts(col("var_class")))
    ).filter(col("n") > 0)
    display = format_string(
        "%s (%+d) : %,d (%.1f%%)", "class_name", "var_class", "n", "pct"
    )
    return distribution.select(
        "var_class", "label", "class_name", "n", "pct", display.alias("display")
    )


def compute_balance_by_threshold(
    ticker_days: DataFrame, thresholds: Sequence[int] = ARTICLE_THRESHOLDS
) -> DataFrame:
    """Compute the count and percentage of each class among the ticker-days that meet each article threshold."""
    counts = (
        _explode_thresholds_with_placeholder(ticker_days, thresholds)
        .groupBy("min_articles")
        .agg(*_class_counts(col("var_class")))
    )
    return _unpivot_class_counts(counts, "min_articles").select(
        "min_articles", "var_class", "class_name", "n", "total", "pct"
    )


def compute_balance_by_band(
    ticker_days: DataFrame,
    bands_bp: Sequence[int] = BANDS_BP,
    thresholds: Sequence[int] = ARTICLE_THRESHOLDS,
) -> DataFrame:
    """Compute class counts for each FLAT band half-width (in basis points) and article threshold."""
    banded = _explode_thresholds_with_placeholder(ticker_days, thresholds).withColumn(
        "band_bp", explode(lit(sorted(set(bands_bp))))
    )
    classified = banded.withColumn(
        "var_class",
        classify_price_change(col("prc_var"), col("band_bp") / BASIS_POINTS),
    )
    return classified.groupBy("band_bp", "min_articles").agg(
        *_class_counts(col("var_class"))
    )


def compute_balance_by_sector(samples: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute each sector's ticker count, class counts, and the ticker with the largest share of its samples."""
    ticker_counts = samples.groupBy("ticker").agg(
        count("*").alias("n"), *_class_counts(col("var_class"))
    )
    with_sector = ticker_counts.join(
        universe.select("ticker", "sector"), "ticker", "left"
    ).fillna({"sector": "unknown"})
    return with_sector.groupBy("sector").agg(
        count("*").alias("n_tickers"),
        *(F.sum(name).alias(name) for name in class_column_names("n")),
        min_by("ticker", struct(-col("n"), "ticker")).alias("top_ticker"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )
