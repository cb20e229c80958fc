"""Pack tokenized documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each piece is placed to
minimize the sum of N(g) squared. This keeps gaps of every size available, so most later pieces find an exact fit.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from headline_signals.llm.batches import (
    coalesce_batches,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary_array,
)
from headline_signals.llm.corpus import deduplicate_by_id
from headline_signals.llm.tokenizing import WordEncoder, broadcast_vocabulary
from headline_signals.sources.lookups import MAX_BROADCAST_ROWS
from headline_signals.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
EOS_ID = 1
PIECES_PER_POOL = 2**15

_NO_FIT = 2**30
# Each distinct word is encoded once per batch of this size.
_ENCODE_BATCH_BYTES = 24 * 2**20


def _encode_and_split(
    definition: Broadcast, limit: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(definition.value)
    for batch in coalesce_batches(batches, _ENCODE_BATCH_BYTES):
        for rows, token_ids, n_tokens in encoder.encode_texts(batch["text"]):
            token_ids = np.insert(token_ids, lengths_to_offsets(n_tokens)[1:], end_id)
            n_pieces = n_tokens // limit + 1
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                n_tokens[doc_indices] + 1 - piece_indices * limit, limit
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices).combine_chunks(),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * limit,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, lengths),
                }
            )
        pa.default_memory_pool().release_unused()


def split_into_pieces(
    docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_LENGTH, end_id: int = EOS_ID
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id``, and split the result only if it exceeds ``limit`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian unsigned 32-bit
    integers. Null or empty text yields only ``end_id``. Input rows are not deduplicated.
    """
    split_batches = partial(
        _encode_and_split,
        broadcast_vocabulary(docs.sparkSession, vocabulary),
        limit,
        end_id,
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_sum_of_squares(
    lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties are broken by the smallest gap."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= limit:
        raise ValueError(f"lengths must be between 1 and {limit}")
    # Change in the sum of squares from removing or adding one sequence at each gap size. Full sequences (gap 0) and
    # unopened sequences (gap ``limit``) are excluded from the sum.
    remove_cost = np.full(limit + 1, _NO_FIT, np.int32)
    add_cost = np.ones(limit + 1, np.int32)
    remove_cost[limit] = add_cost[0] = 0
    sequences_by_gap = defaultdict(list)
    n_sequences = 0
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        new_gap = int((remove_cost[length:] + add_cost[: limit + 1 - length]).argmin())
        old_gap = new_gap + length
        sequence_id = (
            n_sequences if old_gap == limit else sequences_by_gap[old_gap].pop()
        )
        n_sequences += old_gap == limit
        sequence_ids[i], offsets[i] = sequence_id, limit - old_gap
        sequences_by_gap[new_gap].append(sequence_id)
        for gap in {old_gap, new_gap} - {0, limit}:
            count = len(sequences_by_gap[gap])
            remove_cost[gap], add_cost[gap] = (
                1 - 2 * count if count else _NO_FIT
            ), 1 + 2 * count
    return sequence_ids, offsets


def assign_sequences(
    pieces: DataFrame,
    limit: int = SEQUENCE_LENGTH,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into pools of about ``pieces_per_pool``, so each pool reflects the corpus's length
    distribution. Pools are packed independently, longest piece first. Ties are broken by id, so the result does not
    depend on input partitioning. Other columns are carried through the shuffle and should be narrow. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    n_pools = max(1, math.ceil(materialized.count() / pieces_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pool["row"].combine_chunks()
        sort_keys = [
            rows.field(name).fill_null(-1).to_numpy()
            for name in ("piece", "doc_id", "length")
        ]
        rows = rows.take(np.lexsort((sort_keys[0], sort_keys[1], -sort_keys[2])))
        sequence_ids, offsets = pack_sum_of_squares(
            rows.field("length").to_numpy(), limit
        )
        return pa.table(
            {
                "row": rows,
                "sequence_id": sequence_ids * n_pools + pool["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    pooled = materialized.withColumn(
        "pool", pmod(xxhash64("row.doc_id", "row.piece"), lit(n_pools))
    )
    schema = materialized.withColumns(
        {name: lit(None).cast("bigint") for name in ("sequence_id", "offset")}
    ).schema
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", "sequence_id", "offset")
    )


def pack_pieces(
    docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_LENGTH, end_id: int = EOS_ID
) -> DataFrame:
    """Return each piece with its token ids, ``sequence_id`` and ``offset``.

    Documents are deduplicated by ``doc_id``. Token ids are excluded from the packing step and joined back afterwards.
    """
    pieces = materialize(
        split_into_pieces(
            deduplicate_by_id(docs.select("doc_id", "text")), vocabulary, limit, end_id
        )
    )
    join_key = struct("doc_id", "piece").alias("key")
    assignments = assign_sequences(pieces.drop("ids"), limit).select(
        join_key, "sequence_id", "offset"
    )
    if pieces.count() <= MAX_BROADCAST_ROWS:
        assignments = broadcast(assignments)
    return pieces.select("*", join_key).join(assignments, "key").drop("key")


def pack_sequences(
    docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_LENGTH, end_id: int = EOS_ID
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, packed ``ids`` and the ``pieces`` marking attention boundaries."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = (
        pack_pieces(docs, vocabulary, limit, end_id)
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
