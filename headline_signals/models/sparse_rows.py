"""Labelled vectors cached as sparse blocks on the executors, for iterative loss and gradient aggregation."""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, sequence, size, unwrap_udt

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2048

_PACKED_SCHEMA = "labels binary, sizes binary, indices binary, values binary"
_SUMS_PER_MERGE = 32


class SparseBlock:
    """A sparse matrix of ``BLOCK_ROWS`` consecutive rows. The last block of a partition may be smaller."""

    def __init__(
        self, labels: bytes, sizes: bytes, indices: bytes, values: bytes | None
    ):
        self.labels = np.frombuffer(labels, np.int32)
        self._sizes = np.frombuffer(sizes, np.int32).astype(np.intp)
        self._indices = np.frombuffer(indices, np.int32).astype(np.intp)
        self._values = None if values is None else np.frombuffer(values)

    def _scaled(self, entries: np.ndarray) -> np.ndarray:
        return entries if self._values is None else entries * self._values

    def project(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ X.T`` for this block ``X``, mapping shape (units, features) to (units, rows)."""
        nonempty_rows = np.flatnonzero(self._sizes)
        offsets = (np.cumsum(self._sizes) - self._sizes)[nonempty_rows]
        sums = np.zeros((len(weights), len(self.labels)))
        for unit, unit_weights in enumerate(weights):
            sums[unit, nonempty_rows] = np.add.reduceat(
                self._scaled(unit_weights.take(self._indices)), offsets
            )
        return sums

    def gradient(self, d_output: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate through ``project``: return the gradient of its weights given the gradient of its output."""
        entry_gradients = (
            self._scaled(np.repeat(d_unit, self._sizes)) for d_unit in d_output
        )
        return np.array(
            [
                np.bincount(self._indices, entries, n_features)
                for entries in entry_gradients
            ]
        )

    def cross_entropy(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-row softmax cross-entropy and its gradient with respect to ``logits``, shaped (classes, rows)."""
        target_index = self.labels, np.arange(len(self.labels))
        shifted = logits - logits.max(axis=0)
        log_probabilities = shifted - np.log(np.exp(shifted).sum(axis=0))
        d_logits = np.exp(log_probabilities)
        d_logits[target_index] -= 1
        return -log_probabilities[target_index], d_logits


def _pack_block(rows: pa.Table) -> pa.RecordBatch:
    labels, indices, values = (column.combine_chunks() for column in rows.columns)
    buffers = [
        arr.to_numpy().astype(np.int32).tobytes()
        for arr in (labels, values.value_lengths(), indices.flatten())
    ]
    flat_values = values.flatten().to_numpy()
    # Binary vectors are fully described by their indices, so omit the values.
    buffers.append(None if (flat_values == 1).all() else flat_values.tobytes())
    return pa.record_batch(
        [pa.array([buf], pa.binary()) for buf in buffers],
        ["labels", "sizes", "indices", "values"],
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        while rows.num_rows >= BLOCK_ROWS:
            yield _pack_block(rows.slice(0, BLOCK_ROWS))
            rows = rows.slice(BLOCK_ROWS)
        pending_batches = rows.to_batches() if rows.num_rows else []
    if pending_batches:
        yield _pack_block(pa.Table.from_batches(pending_batches))


@contextmanager
def cached_blocks(rows: DataFrame, features: str) -> Iterator[RDD]:
    """Cache ``label`` and a vector column as sparse blocks. Size scales with stored entries, not vector dimension."""
    vector = unwrap_udt(features)
    # Dense vectors have null indices, so generate them.
    indices = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    entries_df = rows.select(
        "label", indices.alias("indices"), vector["values"].alias("values")
    )
    blocks = entries_df.mapInArrow(_pack_batches, _PACKED_SCHEMA).rdd.persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def tree_sum(blocks: RDD, block_fn: Callable[[SparseBlock], np.ndarray]) -> np.ndarray:
    """Sum ``block_fn`` over all blocks using tree aggregation. Each task deserializes one block at a time."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE)))
    return blocks.treeAggregate(
        0.0, lambda acc, packed: acc + block_fn(SparseBlock(*packed)), np.add, depth
    )
