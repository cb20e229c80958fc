"""Test consistent-hash sharding: load balance, ring assignment and data movement when a shard is added."""

import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headline_signals.llm.queries import shard_manifest
from headline_signals.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.helpers import assert_rows_equal, append_input_file
from tests.llm.helpers import make_edge_case_rows, make_documents


def assert_balanced_and_contiguous(rows, n_shards):
    loads = Counter(row.shard for row in rows)
    sizes = [loads[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(n_shards) for n in range(sizes[s])
    ]


def test_assignment_matches_sequential_hash_ring_probing(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "shiftrightunsigned(xxhash64(id), 1) AS position"
    )
    positions, shards = zip(*build_hash_ring(6, 3))
    pending = sorted(df.collect(), key=lambda row: row.position)
    loads = Counter()
    expected = []
    for hops in range(len(shards)):
        batch, pending = pending, []
        for row in batch:
            shard = shards[(bisect_left(positions, row.position) + hops) % len(shards)]
            if loads[shard] < 532:
                expected.append((*row, shard, loads[shard]))
                loads[shard] += 1
            else:
                pending.append(row)
    assert max(loads.values()) == 532
    assert_rows_equal(
        assign_shards(df.repartition(3), 6, virtual_nodes=3, slack=1 / 16), expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_011).selectExpr("id AS doc_id", "'the same text' AS text")
    before, after = (
        sorted(assign_shards(df, n_shards).collect()) for n_shards in (16, 17)
    )
    assert_balanced_and_contiguous(before, 16)
    assert_balanced_and_contiguous(after, 17)
    assert sum(
        old.shard != new.shard for old, new in zip(before, after)
    ) < 2 / 17 * len(before)


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(spark, out_dir):
    docs = make_documents(spark, make_edge_case_rows() + [(7, "one key")] * 20)
    assigned = assign_shards(docs.selectExpr("*", "'other' AS slot"), 3)
    assert assigned.columns == [*docs.columns, "shard", "slot"]
    assert_balanced_and_contiguous(assigned.collect(), 3)
    write_shards(assigned, out_dir, rows_per_file=5)
    assert_rows_equal(spark.read.parquet(out_dir).select(*docs.columns), docs.collect())
    assert pq.read_table(f"{out_dir}/shard=2/part=1")["slot"].to_pylist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="the ring needs"):
        assign_shards(make_documents(spark, []), 0)


def test_manifest_has_sizes_and_checksums_with_fewer_rows_than_shards(spark, data_dir):
    append_input_file(
        data_dir, "documents", pa.table({"doc_id": [1, 2], "text": [None, "é"]})
    )
    manifest = shard_manifest(spark, data_dir)
    assert_rows_equal(
        manifest.drop("shard"),
        [(1, 1, 0, "rows", 0, None), (2, 3, zlib.crc32("é".encode()), "rows", 0, None)],
    )
    assert_balanced_and_contiguous(manifest.collect(), 16)
