"""Sharding by consistent hashing with virtual nodes and bounded loads (Mirrokni et al., 2018).

Each row maps to the first virtual node clockwise from its key's hash. If that node's shard is full, the row overflows
to the next node with spare capacity. All rows between two nodes share a probe sequence, so overflow is computed from
row counts alone, and each row's assignment follows from its rank within its ring segment.
"""

import hashlib
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    floor,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from headline_signals.sources.tables import create_dataframe

N_SHARDS = 16
VIRTUAL_NODES = 256
MAX_RING_NODES = 2**18

# The ring is split at its nodes and also into 2**_CELL_BITS equal cells, so no segment is larger than a cell.
_CELL_BITS = 12
_RING_BITS = 63


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each node's (position, shard) in ring order. A shard's positions are independent of other shards."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - _RING_BITS)

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def _with_ring_position(df: DataFrame, key: str, positions: list[int]) -> DataFrame:
    """Wrap each row in a ``row`` struct and add its ring ``position``, ``cell`` and successor ``node`` index."""
    shift = _RING_BITS - _CELL_BITS
    offsets = [
        bisect_left(positions, cell << shift) for cell in range(2**_CELL_BITS + 1)
    ]
    cells = [
        (cell, start, positions[start:stop])
        for cell, (start, stop) in enumerate(zip(offsets, offsets[1:]))
    ]
    cell_lookup = create_dataframe(
        df.sparkSession, cells, "cell bigint, first int, nodes array<bigint>"
    )
    n_preceding_nodes = size(F.filter("nodes", lambda node: node < col("position")))
    return (
        df.select(
            struct("*").alias("row"),
            shiftrightunsigned(xxhash64(key), 1).alias("position"),
        )
        .withColumn("cell", shiftright("position", shift))
        .join(broadcast(cell_lookup), "cell")
        .select(
            "row", "position", "cell", (col("first") + n_preceding_nodes).alias("node")
        )
    )


def _route(
    segments: list[tuple[int, int, int]], shards: list[int], n_shards: int, slack: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign (cell, node, count) segments to shards, yielding runs as (cell, node, start rank, shard, start slot).

    All rows try their primary node before any tries the next, so overflow never displaces a row from its primary shard.
    """
    n_rows = sum(count for _, _, count in segments)
    capacity, remainder = (
        (math.ceil((1 + slack) * n_rows / n_shards), 0)
        if slack
        else divmod(n_rows, n_shards)
    )
    loads = [0] * n_shards
    pending = [(cell, node, 0, count) for cell, node, count in segments]
    hops = 0
    while pending:
        overflow = []
        for cell, node, rank, count in pending:
            shard = shards[(node + hops) % len(shards)]
            n_assigned = max(0, min(count, capacity + (remainder > 0) - loads[shard]))
            if n_assigned:
                yield cell, node, rank, shard, loads[shard]
                loads[shard] += n_assigned
                remainder -= loads[shard] > capacity
            if n_assigned < count:
                overflow.append((cell, node, rank + n_assigned, count - n_assigned))
        pending, hops = overflow, hops + 1


def assign_shards(
    df: DataFrame,
    n_shards: int = N_SHARDS,
    key: str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by that fraction,
    and fewer rows overflow. Adding a shard reassigns only that shard's share of the rows, plus some overflow rows.

    Assignment depends only on ``key``, which should be unique, so duplicate texts or a hot source cause no skew.
    Null is treated as a regular key. Rows with duplicate keys get different slots. Empty input gives empty output.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"the ring needs 1 to {MAX_RING_NODES:,} nodes, and a slack of 0 or more"
        )
    positions, shards = map(list, zip(*build_hash_ring(n_shards, virtual_nodes)))
    # The collect is bounded: at most one row per (cell, node).
    segments = sorted(
        _with_ring_position(df.select(key), key, positions)
        .groupBy("cell", "node")
        .count()
        .collect()
    )
    segment_runs = defaultdict(list)
    for cell, node, *run in _route(segments, shards, n_shards, slack):
        segment_runs[cell, node].append(tuple(run))
    schema = "cell bigint, node int, runs array<struct<rank: bigint, shard: int, slot: bigint>>"
    routes = create_dataframe(
        df.sparkSession,
        [(*segment, runs) for segment, runs in segment_runs.items()],
        schema,
    )

    rank = (
        row_number().over(
            Window.partitionBy("cell", "node").orderBy("position", col("row")[key])
        )
        - 1
    )
    ranked = _with_ring_position(df.drop("shard", "slot"), key, positions).withColumn(
        "rank", rank
    )
    run = element_at(F.filter("runs", lambda run: run["rank"] <= col("rank")), -1)
    shard_columns = {
        "shard": run["shard"],
        "slot": run["slot"] + col("rank") - run["rank"],
    }
    return (
        ranked.join(broadcast(routes), ["cell", "node"])
        .withColumns(shard_columns)
        .select("row.*", *shard_columns)
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned as ``shard=<n>/part=<m>``, one file per slot range, sorted by slot."""
    parts = df.withColumn("part", floor(col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
