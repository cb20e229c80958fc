"""A Bloom filter cascade for exact membership tests over a known key universe (Larisch et al., "CRLite", 2017).

The first level stores the member keys. The second stores the first level's false positives among the non-members, the
third stores the second level's false positives among the members, and so on until a level has none. A key in the
universe is a member if and only if it matches an odd number of consecutive levels, starting from the first.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from headline_signals.llm.batches import from_binary_array, lengths_to_offsets
from headline_signals.llm.hashing import GOLDEN_RATIO_64, hash_spans, mix64
from headline_signals.sources.scratch import materialize

# Size grows linearly with the member count but only logarithmically with the universe. This fits about 50 million keys.
MAX_CASCADE_BYTES = 2**28

# (seed, number of hash functions, bit array as 64-bit words)
BloomLevel = tuple[int, int, np.ndarray]

# False positive probability after the first level. Using 0.5 would save a few bits but require many more levels.
_LATER_LEVEL_FPP = 1 / 64


def _probes(
    keys: pa.Array, seed: int, n_hashes: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys' word indices and bit masks for each hash function."""
    data, lengths = from_binary_array(keys)
    offsets = lengths_to_offsets(lengths)
    hashes = hash_spans(data, offsets[:-1], offsets[1:], seed)
    for _ in range(n_hashes):
        hashes = mix64(hashes + GOLDEN_RATIO_64)
        yield ((hashes >> np.uint64(6)) % np.uint64(n_words)).view(np.int64), np.uint64(
            1
        ) << (hashes & np.uint64(63))


def _might_contain(level: BloomLevel, keys: pa.Array) -> np.ndarray:
    seed, n_hashes, words = level
    matches = np.ones(len(keys), bool)
    for indices, masks in _probes(keys, seed, n_hashes, len(words)):
        matches &= (words[indices] & masks) != 0
    return matches


def cascade_contains(levels: Sequence[BloomLevel], keys: pa.Array) -> np.ndarray:
    """Test each key for membership. Results are exact only for keys in the cascade's universe."""
    is_member = np.zeros(len(keys), bool)
    candidates = np.arange(len(keys))
    for level in levels:
        candidates = candidates[_might_contain(level, keys.take(candidates))]
        is_member[candidates] ^= True
    return is_member


def _set_bits(
    seed: int, n_hashes: int, n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words = np.zeros(n_words, np.uint64)
    for batch in batches:
        for indices, masks in _probes(batch["key"], seed, n_hashes, n_words):
            np.bitwise_or.at(words, indices, masks)
    nonzero_indices = np.flatnonzero(words)
    yield pa.record_batch(
        [nonzero_indices, words[nonzero_indices].view(np.int64)], ["at", "bits"]
    )


def _build_level(
    keys_df: DataFrame, seed: int, n_hashes: int, n_words: int
) -> BloomLevel:
    partial_words_df = keys_df.mapInArrow(
        partial(_set_bits, seed, n_hashes, n_words), "at bigint, bits bigint"
    )
    merged_words = (
        partial_words_df.groupBy("at").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.uint64)
    words[merged_words["at"].to_numpy()] = (
        merged_words["bits"].to_numpy().view(np.uint64)
    )
    return seed, n_hashes, words


def _filter_by_level(
    level: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_keys = batch["key"].unique()
        yield pa.record_batch(
            [distinct_keys.filter(_might_contain(level.value, distinct_keys))], ["key"]
        )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> list[BloomLevel]:
    """Build a cascade that separates ``members_df`` from the rest of ``universe_df``. Both need a ``key`` column.

    The universe may contain duplicates and is never shuffled: only first-level matches are joined to the members.
    Null keys are ignored. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    sc = members_df.sparkSession.sparkContext
    members_df = materialize(members_df.select("key").dropna().distinct())
    probe_df = universe_df.select("key").dropna()
    build_df, levels, n_bytes = members_df, [], 0
    while n_keys := build_df.count():
        # Size the first level to produce about as many false positives as it has members.
        fpp = (
            _LATER_LEVEL_FPP if levels else min(0.5, n_keys / max(probe_df.count(), 1))
        )
        n_hashes = math.ceil(-math.log2(fpp))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if (n_bytes := n_bytes + 8 * n_words) > max_bytes:
            raise ValueError(f"the cascade needs more than {max_bytes:,} bytes")
        levels.append(_build_level(build_df, len(levels), n_hashes, n_words))
        false_positives_df = probe_df.mapInArrow(
            partial(_filter_by_level, sc.broadcast(levels[-1])), "key string"
        )
        if len(levels) == 1:
            false_positives_df = false_positives_df.distinct().join(
                members_df, "key", "left_anti"
            )
        build_df, probe_df = materialize(false_positives_df), build_df
    return levels
