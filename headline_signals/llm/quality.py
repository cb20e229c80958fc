"""Document quality filters based on length, repetition and per-language perplexity."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    greatest,
    lit,
    percentile,
    pmod,
    regexp_replace,
    sqrt,
    struct,
    xxhash64,
)

from headline_signals.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    segment_sums,
    slice_texts,
)
from headline_signals.llm.corpus import filter_by_ids, deduplicate_by_id
from headline_signals.llm.hashing import GOLDEN_RATIO_64, SortedHashIndex, hash_windows
from headline_signals.llm.kneser_ney import (
    ORDER,
    SHARD_ENTRIES,
    fit_language_model,
    compute_log_perplexities,
)
from headline_signals.llm.texts import Spans, TextBuffer, is_code_point_start
from headline_signals.sources.lookups import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Distance from a language's median to each bound, in robust standard deviations. Scores of valid texts are
# heavy-tailed, because they quote other languages, addresses and common passages.
BAND_DEVIATIONS = 8.0
# Length at which sampling noise in log perplexity equals the variation between texts. Shorter texts get wider bounds.
NOISE_BYTES = 4000
# Minimum deviation, in nats per byte. Keeps the bounds from collapsing for languages with few texts or many duplicates.
MIN_DEVIATION = 0.02

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MAD_TO_STDDEV = 1.4826


def _salt_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with the text index so that they match only within the same text."""
    return hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = parent_indices(lines.counts)[has_word]
    _, first_indices = np.unique(
        _salt_by_text(texts.hashes(lines)[has_word], text_indices), return_index=True
    )
    return np.bincount(
        np.delete(text_indices, first_indices), minlength=len(lines.counts)
    )


def _count_repeated_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    window_hashes, n_windows = hash_windows(
        texts.hashes(words), words.counts, REPEAT_WINDOW
    )
    text_indices = parent_indices(n_windows)
    window_hashes = _salt_by_text(window_hashes, text_indices)
    sorted_hashes = np.sort(window_hashes)
    repeated = np.flatnonzero(
        SortedHashIndex(
            np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        ).find(window_hashes)
        >= 0
    )
    window_starts = (
        repeated
        + (lengths_to_offsets(words.counts) - lengths_to_offsets(n_windows))[
            text_indices[repeated]
        ]
    )
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[window_starts + offset] = True
    return segment_sums(is_covered, words.counts)


def _compute_metrics(column: pa.Array) -> pa.StructArray:
    texts = TextBuffer(column)
    is_non_whitespace = texts.is_solid()
    words = texts.runs(is_non_whitespace)
    metrics = [
        words.counts,
        texts.count(is_non_whitespace & is_code_point_start(texts.data)),
        texts.count(np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    ]
    return pa.StructArray.from_arrays(metrics, METRIC_NAMES)


def text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace. All are 0 for null text.

    ``word_chars`` counts code points in words, ``n_symbols`` occurrences of ``SYMBOLS``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words in any repeated five-word window.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in METRIC_NAMES))
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(texts[rows]) for rows in slice_texts(texts)]
        )

    return compute_batch_metrics(text)


def _with_fold(docs: DataFrame, flip_bit: int) -> DataFrame:
    """Split each language into two folds by text hash, so that duplicates stay in the same fold."""
    fold = pmod(xxhash64("text"), lit(2)).bitwiseXOR(flip_bit).alias("half")
    return docs.select("doc_id", "text", struct("lang", fold).alias("lang"))


def _median_by_language(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Compute each language's median of distinct values to three decimals.

    Uses a histogram to avoid collecting all rows in one task.
    """
    values = df.select("lang", value.alias("value")).distinct()
    histogram = values.groupBy("lang", F.round("value", 3).alias("value")).count()
    return broadcast_if_small(
        histogram.groupBy("lang").agg(
            percentile("value", 0.5, col("count")).alias(output_col)
        )
    )


def _with_perplexity_bounds(scored: DataFrame, deviations: float) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound``, using medians so that outliers do not widen the bounds."""
    passes_base_rules = ~col("base_failed")
    median = col("centre")
    noise_scale = sqrt(1 + NOISE_BYTES / (col("n_bytes") + 1))
    df = scored.join(
        _median_by_language(
            scored.filter(passes_base_rules), col("log_perplexity"), "centre"
        ),
        "lang",
        "left",
    )
    abs_deviation = F.abs(col("log_perplexity") - median) / noise_scale
    df = df.join(
        _median_by_language(df.filter(passes_base_rules), abs_deviation, "distance"),
        "lang",
        "left",
    )
    margin = (
        deviations
        * noise_scale
        * greatest(col("distance") * _MAD_TO_STDDEV, lit(MIN_DEVIATION))
    )
    return df.withColumns(
        {"lower_bound": exp(median - margin), "upper_bound": exp(median + margin)}
    )


def evaluate_quality(
    docs: DataFrame,
    order: int = ORDER,
    deviations: float = BAND_DEVIATIONS,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Evaluate each row of ``doc_id``, ``text`` and ``lang`` against the base rules and perplexity bounds.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or more than 20% of their
    words in repeated windows. Any other text is ``kept`` if its ``perplexity`` under its language's Kneser-Ney model
    is within that model's bounds. Values above ``upper_bound`` indicate noise, and below ``lower_bound`` boilerplate.

    The training data includes low-quality texts, so two safeguards keep the model from scoring them as normal.
    ``SYMBOLS`` are stripped before training, and each text is scored by the model of its language's other fold, because
    a model memorizes the noise in its own training data.

    A null language gets its own model and bounds. The bounds are null if all of a language's texts fail the base rules.
    Texts are never truncated. Duplicate rows each get a result, and empty input produces empty output.
    """
    without_symbols = regexp_replace("text", f"[{re.escape(SYMBOLS.decode())}]+", "")
    model = fit_language_model(
        _with_fold(docs, 0).withColumn("text", without_symbols), order
    )
    metrics = text_metrics(col("text")).alias("measures")
    scored = compute_log_perplexities(
        _with_fold(docs, 1), model, metrics, order=order, shard_entries=shard_entries
    )
    n_words = col("n_words")
    perplexity = exp("log_perplexity")
    fails_base_rules = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    passes_filters = ~col("base_failed") & perplexity.between(
        col("lower_bound"), col("upper_bound")
    )
    return _with_perplexity_bounds(
        scored.select("*", "measures.*").withColumn("base_failed", fails_base_rules),
        deviations,
    ).select(
        "doc_id",
        *METRIC_NAMES,
        "base_failed",
        passes_filters.alias("kept"),
        perplexity.alias("perplexity"),
        "lower_bound",
        "upper_bound",
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Apply ``deduplicate_by_id`` and return the documents that pass ``evaluate_quality``, with all their columns."""
    docs = deduplicate_by_id(docs)
    return filter_by_ids(
        docs, evaluate_quality(docs, **options).filter("NOT kept"), "left_anti"
    )
