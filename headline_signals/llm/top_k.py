"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are grouped into blocks, and each tile (a pair of blocks) is scored by matrix multiplication.
The full score matrix is never stored, shuffled or sorted. Instead, each query tracks a range containing its kth highest
score. Each iteration builds per-tile histograms over that range, sums them, and narrows the range to the bin containing
the kth score. Once every range is a single value, a final pass keeps the higher scores and breaks ties by smallest id.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from headline_signals.llm.batches import from_list_array, parent_indices, concat_ranges
from headline_signals.sources.scratch import materialize

BLOCK_ROWS = 4096
BIN_BITS = 10
# Scores are exact up to this magnitude and clipped beyond it, so the width of any range fits in 64 bits.
MAX_SCORE = 2**62 - 1

_SCORES_PER_BATCH = 2**19


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_valid = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _norm(vector: str) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _score_tiles(
    tiles: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield (query chunk, sorted candidate ids, scores). Self-matches get a sentinel score below any range."""
    for batch in tiles:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            queries = query_block.values
            candidates = candidate_block.values.sort(by="id")
            ids = candidates.field("id").to_numpy()
            left = _to_matrix(queries.field("vector"))
            right = _to_matrix(candidates.field("vector"))
            n_dims = min(left.shape[1], right.shape[1])
            score_bound = np.abs(left.astype(float)).sum(axis=1).max() * np.abs(
                right.astype(float)
            ).max(initial=0)
            exact_dtype = (
                np.float64
                if score_bound < 2**52
                else np.int64 if score_bound < 2**61 else object
            )
            left = left[:, :n_dims].astype(exact_dtype)
            right = right[:, :n_dims].astype(exact_dtype).T
            chunk_size = max(1, _SCORES_PER_BATCH // len(ids))
            for start in range(0, len(queries), chunk_size):
                query_chunk = queries[start : start + chunk_size]
                scores = left[start : start + chunk_size] @ right
                scores = (
                    scores.clip(-MAX_SCORE, MAX_SCORE)
                    if exact_dtype is object
                    else scores
                ).astype(np.int64)
                scores[query_chunk.field("id").to_numpy()[:, None] == ids] = (
                    -MAX_SCORE - 1
                )
                yield query_chunk, ids, scores


def _score_histograms(
    k: int, n_bins: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bin counts per query. Bins below a tile's kth score cannot contain the global kth and are pruned."""
    for queries, _, scores in _score_tiles(tiles):
        low, shift = (
            queries.field(name).to_numpy()[:, None] for name in ("low", "shift")
        )
        # Add underflow and overflow bins for out-of-range scores.
        flat_bins = ((scores - low) >> shift).clip(-1, n_bins) + (
            np.arange(len(low))[:, None] * (n_bins + 2) + 1
        )
        counts = np.bincount(
            flat_bins.ravel(), minlength=len(low) * (n_bins + 2)
        ).reshape(len(low), -1)[:, 1:]
        n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero((counts > 0) & (n_higher < k))
        yield pa.record_batch(
            [queries.field("id").take(rows), bins, counts[rows, bins]],
            ["id", "bin", "count"],
        )


def _select_top_candidates(
    k: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, ids, scores in _score_tiles(tiles):
        kth_score = queries.field("low").to_numpy()[:, None]
        is_tied = scores == kth_score
        rows, columns = np.nonzero(
            (scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= k)
        )
        matches = queries.field("id").take(rows), ids[columns], scores[rows, columns]
        yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])


def _group_into_blocks(df: DataFrame, n_blocks: int, name: str) -> DataFrame:
    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int").alias(f"block_of_{name}")
    return df.groupBy(block_id).agg(collect_list(struct("*")).alias(name))


def _narrow_score_ranges(
    queries: DataFrame, histograms: DataFrame, k: int, bin_bits: int
) -> DataFrame:
    """Narrow each range to the bin containing the kth highest score, or the lowest if there are fewer than k."""
    counts = histograms.groupBy("id", "bin").agg(F.sum("count").alias("count"))
    n_higher = F.sum("count").over(Window.partitionBy("id").orderBy(desc("bin"))) - col(
        "count"
    )
    bins = (
        counts.withColumn("higher", n_higher)
        .filter(col("higher") < k)
        .groupBy("id")
        .agg(F.min("bin").alias("bin"))
    )
    return queries.join(bins, "id").select(
        "id",
        "vector",
        expr("low + shiftleft(bin, shift)").alias("low"),
        greatest(col("shift") - bin_bits, lit(0)).alias("shift"),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("vector").cast("array<bigint>")
    ).dropna()
    valid_vectors = df.filter(forall("vector", lambda x: x.isNotNull()))
    return materialize(valid_vectors.groupBy("id").agg(F.max("vector").alias("vector")))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Self-matches are excluded, and ties are broken by smallest
    id. A query with fewer than ``k`` candidates returns all of them, or no rows if it has none. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded, and duplicate ids keep their maximum vector.
    """
    if min(k, block_rows, bin_bits) < 1:
        raise ValueError("k, block_rows and bin_bits must be positive")
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    stats = ceil(count("*") / block_rows), coalesce(F.max(_norm("vector")), lit(0.0))
    (n_query_blocks, query_norm), (n_blocks, norm) = (
        queries.agg(*stats).first(),
        candidates.agg(*stats).first(),
    )
    n_query_blocks, n_blocks = max(n_query_blocks, 1), max(n_blocks, 1)
    candidate_blocks = materialize(
        _group_into_blocks(candidates, n_blocks, "candidates")
    )
    n_tasks = min(
        n_query_blocks * n_blocks,
        16 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    keys = ["block_of_queries", "block_of_candidates"]

    def replicate(blocks: DataFrame, key: str, n_copies: int) -> DataFrame:
        return blocks.withColumn(
            key, explode(sequence(lit(0), lit(n_copies - 1)))
        ).repartition(n_tasks, *keys)

    def build_tiles(active_queries: DataFrame) -> DataFrame:
        blocks = _group_into_blocks(active_queries, n_query_blocks, "queries")
        return replicate(blocks, keys[1], n_blocks).join(
            replicate(candidate_blocks, keys[0], n_query_blocks).hint("merge"), keys
        )

    # Scores are bounded by the product of the norms (Cauchy-Schwarz). The margin covers rounding error.
    bound = min(math.ceil(query_norm * norm * (1 + 1e-9)), MAX_SCORE)
    bits = max((2 * bound).bit_length(), 1)
    queries = queries.withColumns(
        {"low": lit(-bound).cast("bigint"), "shift": lit(max(bits - bin_bits, 0))}
    )
    for _ in range(math.ceil(bits / bin_bits)):
        counts = build_tiles(queries).mapInArrow(
            partial(_score_histograms, k, 2**bin_bits),
            "id bigint, bin bigint, count bigint",
        )
        queries = materialize(_narrow_score_ranges(queries, counts, k, bin_bits))

    matches = build_tiles(queries).mapInArrow(
        partial(_select_top_candidates, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
