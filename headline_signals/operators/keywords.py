"""Rank the most discriminative keywords for each class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    log,
    posexplode,
    row_number,
    struct,
)

from headline_signals.functions.labels import LABELS, label_to_class
from headline_signals.functions.text import tokenize

MIN_WORD_SAMPLES = 5
TOP_KEYWORDS = 25


def _label_count_aggregates() -> list[Column]:
    counts = array(*(count_if(col("label") == label) for label in LABELS))
    return [counts.alias("counts"), F.count("*").alias("n")]


def _smoothed_log_odds(count: Column, total: Column) -> Column:
    return log((count + 1) / (total - count + 1))


def rank_class_keywords(
    samples: DataFrame, top_n: int = TOP_KEYWORDS, min_samples: int = MIN_WORD_SAMPLES
) -> DataFrame:
    """Return each class's top words by the smoothed one-vs-rest log odds ratio of occurring in a sample."""
    sample_words = samples.select(
        "label", explode(array_distinct(tokenize(col("titles")))).alias("word")
    )
    doc_frequencies = (
        sample_words.groupBy("word")
        .agg(*_label_count_aggregates())
        .filter(col("n") >= min_samples)
    )
    class_sizes = samples.agg(struct(*_label_count_aggregates())).scalar()
    class_word_counts = doc_frequencies.select(
        "word",
        "n",
        class_sizes.alias("sizes"),
        posexplode("counts").alias("label", "n_in"),
    )

    n_out = col("n") - col("n_in")
    class_size = col("sizes.counts")[col("label")]
    log_odds = _smoothed_log_odds(col("n_in"), class_size) - _smoothed_log_odds(
        n_out, col("sizes.n") - class_size
    )
    scored = class_word_counts.filter(class_size > 0).select(
        label_to_class(col("label")).alias("var_class"),
        "word",
        "n_in",
        n_out.alias("n_out"),
        log_odds.alias("log_odds"),
    )
    # Spark pushes the rank limit below the shuffle, so each task sends only its top rows to a class's window.
    rank = row_number().over(
        Window.partitionBy("var_class").orderBy(desc(F.round("log_odds", 10)), "word")
    )
    top_keywords = scored.withColumn("place", rank).filter(col("place") <= top_n)
    return top_keywords.select(
        "var_class", "place", "word", "n_in", "n_out", "log_odds"
    )
