"""Per-language, byte-level interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Bytes need no vocabulary or word boundaries, so all scripts are treated alike, with no unknown tokens and no pruning.
Spark counts all n-grams in all texts and estimates the model. An n-gram is packed into a little-endian integer, so its
context is its low bytes and its suffix is a right shift.

For scoring, entries are stored as sorted arrays of hashes and their values, and the texts are read once and never
shuffled. A model within the size limit is broadcast in full. For a larger model, only the most frequent n-grams are
broadcast. They resolve most positions, and the remaining n-grams are shuffled to the model's shards. To support this, a
byte's log probability is split into two gains (log probability ratios): orders 1 and 2 over the uniform distribution,
and the higher orders over order 2. All entries needed for the first share a language, and those needed for the second
also share the two preceding bytes. Each such family is co-located in one shard. Values are fixed-point integers, so
their sum does not depend on the sharding.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rint,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from headline_signals.llm.batches import (
    coalesce_batches,
    segment_sums,
    slice_texts,
    to_list_array,
)
from headline_signals.llm.corpus import is_most_frequent
from headline_signals.llm.hashing import (
    LOW_BYTE_MASKS,
    SortedHashIndex,
    mix64,
    uint64_windows,
)
from headline_signals.llm.texts import TextBuffer
from headline_signals.sources.lookups import broadcast_if_small
from headline_signals.sources.scratch import materialize

ORDER = 5
MAX_ORDER = 7
# Maximum number of entries to broadcast, at 12 bytes each.
SHARD_ENTRIES = 2**23

# Start-of-text and end-of-text markers. These bytes never occur in UTF-8.
START, END = b"\xff", b"\xfe"
UNITS_PER_NAT = 2**20
# Discounts for counts of 1, 2 and 3+, used when sparse data leaves the estimates undefined or out of range.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNIFORM_LOG_PROB = round(-math.log(256) * UNITS_PER_NAT)
_CONTEXT_TAG = 8
_LOW_ORDERS = 2
_COUNT_BATCH_BYTES = 2**25
_COUNT_BATCH_POSITIONS = 2**20
_SCORE_BATCH_POSITIONS = 2**16
# A shuffled shard is smaller than a broadcast one by this factor, because its task also holds the n-grams to score.
_SHUFFLED_SHARE = 8


def _iter_ngrams(
    texts: pa.Array, order: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each byte and end marker, up to ``batch_size`` at a time, with per-text counts."""
    padded = TextBuffer(texts, START * (order - 1), END)
    packed = uint64_windows(padded.data)
    starts = padded.offsets[:-1]
    ends = padded.offsets[1:] - (order - 1)
    is_valid_start = np.ones(len(padded.data), bool)
    for offset in range(order - 1):
        is_valid_start[ends + offset] = False
    for low in range(0, len(is_valid_start), batch_size):
        high = min(low + batch_size, len(is_valid_start))
        ngrams = (packed[low:high] & LOW_BYTE_MASKS[order])[is_valid_start[low:high]]
        yield ngrams, ends.clip(low, high) - starts.clip(low, high)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_batches(batches, _COUNT_BATCH_BYTES):
        languages = chunk["language"].to_numpy()
        for language in np.unique(languages):
            texts = chunk["text"].filter(languages == language).combine_chunks()
            partial_counts = [
                np.unique(ngrams, return_counts=True)
                for ngrams, _ in _iter_ngrams(texts, order, _COUNT_BATCH_POSITIONS)
            ]
            all_ngrams, counts = map(np.concatenate, zip(*partial_counts))
            ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
            columns = (
                np.full(len(ngrams), language),
                ngrams.view(np.int64),
                np.bincount(inverse, counts).astype(np.int64),
            )
            yield pa.record_batch(list(columns), ["language", "gram", "count"])


def _suffix(ngram: Column, dropped_bytes: int = 1) -> Column:
    return shiftright(ngram, 8 * dropped_bytes)


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    highest_order = counts.select("language", lit(order).alias("n"), "gram", "count")
    suffixes = [
        struct(lit(n).alias("n"), _suffix(col("gram"), order - n).alias("gram"))
        for n in range(2, order + 1)
    ]
    distinct_ngrams = counts.select("language", inline(array(*suffixes))).distinct()
    lower_orders = distinct_ngrams.groupBy(
        "language", (col("n") - 1).alias("n"), _suffix(col("gram")).alias("gram")
    ).count()
    return highest_order.unionByName(lower_orders)


def _estimate_discounts(adjusted: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the numbers of n-grams with counts 1 to 4."""
    count_of_counts = {count: count_if(col("count") == count) for count in range(1, 5)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = [
        count
        - (count + 1)
        * ratio
        * try_divide(count_of_counts[count + 1], count_of_counts[count])
        for count in (1, 2, 3)
    ]
    is_valid = (estimates[0] > 0) & (estimates[1] > 0) & (estimates[2] > 0)
    discounts = when(is_valid, array(*estimates)).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    return adjusted.groupBy("language", "n").agg(discounts.alias("discounts"))


def _apply_discounts(adjusted: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``own``) and its context's ``backoff`` weight."""
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    # Each window partition has at most 256 rows, one per possible next byte.
    context_window = Window.partitionBy("language", "n", "context")
    total = F.sum("count").over(context_window)
    return (
        adjusted.join(
            broadcast_if_small(_estimate_discounts(adjusted)), ["language", "n"]
        )
        .withColumn("context", expr("gram % shiftleft(1L, 8 * (n - 1))"))
        .withColumns(
            {
                "own": (col("count") - discount) / total,
                "backoff": F.sum(discount).over(context_window) / total,
            }
        )
        .withColumn("leads_context", col("gram") == F.min("gram").over(context_window))
        .drop("discounts")
    )


def _interpolate(discounted: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's interpolated ``probability`` and the ``base`` probability that its gain is relative to."""
    probability = col("own") + col("backoff") * col("lower")
    levels = [
        discounted.filter("n = 1").withColumns(
            {"lower": lit(1 / 256), "base": lit(1 / 256)}
        )
    ]
    for n in range(2, order + 1):
        base = (probability if n == _LOW_ORDERS + 1 else col("base")).alias("base")
        lower_level = levels[-1].select(
            "language", col("gram").alias("suffix"), probability.alias("lower"), base
        )
        level = discounted.filter(col("n") == n).withColumn(
            "suffix", _suffix(col("gram"))
        )
        levels.append(level.join(lower_level, ["language", "suffix"]).drop("suffix"))
    return reduce(DataFrame.unionByName, levels).withColumn("probability", probability)


def _entry_hashes(
    languages: np.ndarray, tag: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    return mix64(
        (ngrams | np.asarray(tag).astype(np.uint64) << np.uint64(56)) ^ languages
    )


def _family_key(preceding_bytes: Column) -> Column:
    return xxhash64("language", preceding_bytes.cast("bigint")).alias("family")


def _to_log_units(factor: Column) -> Column:
    return rint(log(factor) * UNITS_PER_NAT).cast("int")


def _build_entries(interpolated: DataFrame, order: int) -> DataFrame:
    """Build one entry per n-gram and per context, with its ``hash``, ``family`` and ``value`` (gain or backoff).

    Highest-order n-grams also have a ``count`` and a ``base`` gain, which is added to ``value`` to get the total gain.
    """

    @arrow_udf("bigint")
    def hash_entries(languages: pa.Array, tags: pa.Array, ngrams: pa.Array) -> pa.Array:
        languages, ngrams = (
            column.to_numpy().view(np.uint64) for column in (languages, ngrams)
        )
        return pa.array(
            _entry_hashes(languages, tags.to_numpy(), ngrams).view(np.int64)
        )

    def make_entry(tag: Column, ngram_col: str, factor: Column) -> Column:
        return struct(
            tag.alias("tag"),
            col(ngram_col).alias("gram"),
            _to_log_units(factor).alias("value"),
        )

    ngram_entry = make_entry(col("n"), "gram", col("probability") / col("base"))
    context_entry = make_entry(col("n") + _CONTEXT_TAG, "context", col("backoff"))
    entries = when(col("leads_context"), array(ngram_entry, context_entry)).otherwise(
        array(ngram_entry)
    )
    preceding_bytes = expr(
        f"if(n > {_LOW_ORDERS}, shiftright(context, 8 * (n - 1 - {_LOW_ORDERS})), 0L)"
    )
    is_highest_order = col("tag") == order
    return interpolated.select(
        "language", _family_key(preceding_bytes), "count", "base", inline(entries)
    ).select(
        hash_entries("language", "tag", "gram").alias("hash"),
        "family",
        "value",
        when(is_highest_order, col("count")).alias("count"),
        when(is_highest_order, _to_log_units(col("base") * 256)).alias("base"),
    )


def fit_language_model(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Fit a model per ``lang`` on the ``text`` of all documents, treating null as a separate language.

    The result is a table that can be saved and applied to other documents with the same ``order``.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 2 and {MAX_ORDER}")
    schema = "language bigint, gram bigint, count bigint"
    texts = docs.select("text", xxhash64("lang").alias("language"))
    partial_counts = texts.mapInArrow(partial(_count_ngrams, order), schema)
    counts = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    adjusted = materialize(_adjusted_counts(materialize(counts), order))
    return materialize(
        _build_entries(
            _interpolate(materialize(_apply_discounts(adjusted)), order), order
        )
    )


def _sorted_arrays(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = entries["hash"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], entries["value"].to_numpy()[sort_indices]


class _Shard:
    """Lookup table from sorted hashes to values. Missing keys have the value 0."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, order: int):
        self._index = SortedHashIndex(hashes)
        self._values = np.append(values, np.int32(0))
        self._order = order

    def _find(
        self, languages: np.ndarray, ngrams: np.ndarray, n: int, context: bool = False
    ) -> np.ndarray:
        suffixes = ngrams >> np.uint64(8 * (self._order - n))
        if context:
            return self._index.find(
                _entry_hashes(
                    languages, n + _CONTEXT_TAG, suffixes & LOW_BYTE_MASKS[n - 1]
                )
            )
        return self._index.find(_entry_hashes(languages, n, suffixes))

    def _longest_matches(
        self, languages: np.ndarray, ngrams: np.ndarray, orders: range
    ) -> np.ndarray:
        """Return the gain of the longest matching suffix in ``orders`` plus the accumulated backoff weights."""
        if not orders or not len(ngrams):
            return np.zeros(len(ngrams), np.int32)
        indices = self._find(languages, ngrams, orders[-1])
        gains = self._values[indices]
        unseen = np.flatnonzero(indices < 0)
        languages = languages[unseen]
        ngrams = ngrams[unseen]
        backoffs = self._values[self._find(languages, ngrams, orders[-1], context=True)]
        gains[unseen] = backoffs + self._longest_matches(languages, ngrams, orders[:-1])
        return gains

    def low_gains(self, languages: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        return self._longest_matches(languages, ngrams, range(1, _LOW_ORDERS + 1))

    def high_gains(self, languages: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        return self._longest_matches(
            languages, ngrams, range(_LOW_ORDERS + 1, self._order + 1)
        )

    def settle(
        self, languages: np.ndarray, ngrams: np.ndarray, is_full_model: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's total gain and whether it is unresolved. Backoff requires the full model."""
        if is_full_model:
            return self.low_gains(languages, ngrams) + self.high_gains(
                languages, ngrams
            ), np.zeros(len(ngrams), bool)
        indices = self._find(languages, ngrams, self._order)
        return self._values[indices], indices < 0


def _broadcast_scores(entries: DataFrame, order: int, is_full_model: bool) -> Column:
    """Score ``text`` against broadcast entries, returning a struct of total ``gain`` and unresolved (``open``) n-grams."""
    broadcast_arrays = entries.sparkSession.sparkContext.broadcast(
        _sorted_arrays(entries.select("hash", "value").toArrow())
    )
    shard_cache = []

    # Avoid an iterator UDF: it would need its own Python worker, in addition to the one for the caller's other columns.
    @arrow_udf("gain bigint, open array<bigint>")
    def score_texts(texts: pa.Array, language_column: pa.Array) -> pa.Array:
        if not shard_cache:
            shard_cache.append(_Shard(*broadcast_arrays.value, order))
        languages = language_column.to_numpy().view(np.uint64)
        unresolved = []
        totals, n_unresolved = np.zeros((2, len(texts)), np.int64)
        for rows in slice_texts(texts):
            for ngrams, counts in _iter_ngrams(
                texts[rows], order, _SCORE_BATCH_POSITIONS
            ):
                gains, is_unresolved = shard_cache[0].settle(
                    languages[rows].repeat(counts), ngrams, is_full_model
                )
                totals[rows] += segment_sums(gains, counts)
                n_unresolved[rows] += segment_sums(is_unresolved, counts)
                unresolved.append(ngrams[is_unresolved].view(np.int64))
        return pa.StructArray.from_arrays(
            [totals, to_list_array(np.concatenate(unresolved), n_unresolved)],
            ["gain", "open"],
        )

    return score_texts("text", xxhash64("lang")).alias("scores")


def _score_unresolved_ngrams(
    unresolved_ngrams: DataFrame, model: DataFrame, order: int, rows_per_task: int
) -> DataFrame:
    """Sum the gains of each ``row``'s unresolved n-grams into ``rest``.

    Each task gets a shard of about ``rows_per_task`` entries and up to roughly as many n-grams. A hot shard with more
    lookups, such as the one holding a large language's low orders, is replicated across as many tasks as needed.
    """
    shard = pmod("family", lit(math.ceil(model.count() / rows_per_task))).alias("shard")
    preceding_bytes = (
        _suffix(col("gram"), max(order - 1 - _LOW_ORDERS, 0)) % 256**_LOW_ORDERS
    )
    lookups = unresolved_ngrams.withColumn("is_low", explode(lit([True, False])))
    lookups = lookups.select(
        "*", _family_key(when(col("is_low"), 0).otherwise(preceding_bytes))
    ).select(*lookups.columns, shard)
    replica_counts = broadcast_if_small(
        lookups.groupBy("shard").agg(
            ceil(F.count("*") / rows_per_task).alias("n_copies")
        )
    )
    lookups = lookups.join(replica_counts, "shard").withColumn(
        "copy", pmod(xxhash64("row", "gram"), "n_copies")
    )
    replica_id = explode(sequence(lit(0), col("n_copies") - 1)).alias("copy")
    entries = (
        model.select("hash", "value", shard)
        .join(replica_counts, "shard")
        .select("shard", replica_id, "hash", "value")
    )

    def score_shard(lookup_rows: pa.Table, entry_rows: pa.Table) -> pa.Table:
        languages, ngrams = (
            lookup_rows[name].to_numpy().view(np.uint64)
            for name in ("language", "gram")
        )
        model_shard = _Shard(*_sorted_arrays(entry_rows), order)
        gains = np.zeros(len(lookup_rows), np.int64)
        is_low = lookup_rows["is_low"].to_numpy()
        gains[is_low] = model_shard.low_gains(languages[is_low], ngrams[is_low])
        gains[~is_low] = model_shard.high_gains(languages[~is_low], ngrams[~is_low])
        by_row = pa.table({"row": lookup_rows["row"], "gain": gains}).group_by(
            "row", use_threads=False
        )
        return by_row.aggregate([("gain", "sum")])

    cogrouped = (
        lookups.drop("n_copies")
        .groupBy("shard", "copy")
        .cogroup(entries.groupBy("shard", "copy"))
    )
    return (
        cogrouped.applyInArrow(score_shard, "row bigint, gain_sum bigint")
        .groupBy("row")
        .agg(F.sum("gain_sum").alias("rest"))
    )


def compute_log_perplexities(
    docs: DataFrame,
    model: DataFrame,
    *extra_columns: Column,
    order: int = ORDER,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return materialized ``doc_id``, ``lang``, ``n_bytes``, ``log_perplexity`` and ``extra_columns`` for each row.

    Log perplexity is in nats per byte and includes the end marker, so it is also defined for empty and null texts.
    Languages missing from the model use the uniform distribution. At most ``shard_entries`` model entries are
    broadcast, and this limit does not affect the result.
    """
    entries = model
    is_full_model = model.count() <= shard_entries
    if not is_full_model:
        highest_order = model.filter(col("count").isNotNull()).withColumn(
            "value", col("value") + col("base")
        )
        entries = highest_order.filter(
            is_most_frequent(highest_order, lit(1), shard_entries)
        )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    scored = docs.select(
        "doc_id",
        "lang",
        n_bytes,
        _broadcast_scores(entries, order, is_full_model),
        *extra_columns,
    )
    # Materialize the row ids before using them so that task retries cannot change them.
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    unresolved_ngrams = scored.select(
        "row", xxhash64("lang").alias("language"), explode("scores.open").alias("gram")
    )
    scored = scored.withColumn("gain", col("scores.gain")).drop("scores")
    if not is_full_model:
        remaining_gains = _score_unresolved_ngrams(
            unresolved_ngrams, model, order, math.ceil(shard_entries / _SHUFFLED_SHARE)
        )
        gain = col("gain") + coalesce("rest", lit(0))
        scored = materialize(
            scored.join(remaining_gains, "row", "left")
            .withColumn("gain", gain)
            .drop("rest")
        )
    log_perplexity = (
        -(_UNIFORM_LOG_PROB + col("gain") / (col("n_bytes") + 1)) / UNITS_PER_NAT
    )
    return scored.withColumn("log_perplexity", log_perplexity).drop("row", "gain")
