"""Tests for atomic output replacement and keyed table merges."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headline_signals.sources.keyed_table import AggregatingTable, KeyedTable
from headline_signals.sources.outputs import VersionedOutput
from headline_signals.sources.schemas import SchemaMismatchError, conform_to_schema
from headline_signals.sources.scratch import materialize, get_scratch_dir
from headline_signals.sources.tables import (
    compute_fingerprint,
    read_table,
    create_dataframe,
    table_path,
)
from tests.helpers import assert_rows_equal, append_input_file

KEY_VALUE_SCHEMA = "key int, value int"


def test_new_version_replaces_output_and_uncommitted_version_is_ignored(spark, out_dir):
    output = VersionedOutput(spark, out_dir)
    output.save(spark.range(3))
    output.save(spark.range(1), inputs={"days": (1, 2)})
    spark.range(9).write.parquet(output.folder(output.next_number()))
    assert_rows_equal(output.read(), [(0,)])
    assert output.made_from({"days": (1, 2)}).number == 2
    assert output.made_from({"days": (1, 3)}) is None
    assert output.save(spark.range(2)).number == 4


def test_reading_output_without_committed_version_raises(spark, out_dir):
    output = VersionedOutput(spark, out_dir)
    spark.range(1).write.parquet(output.folder(1))
    for read in (output.read, output.current_path):
        with pytest.raises(FileNotFoundError):
            read()


def test_keyed_table_matches_reference_dict_across_merges_and_compactions(
    spark, out_dir
):
    rng = random.Random(2)
    expected = {key: rng.getrandbits(30) for key in range(2000)}
    KeyedTable(VersionedOutput(spark, out_dir), KEY_VALUE_SCHEMA, ["key"]).merge(
        create_dataframe(spark, expected.items(), KEY_VALUE_SCHEMA)
    )
    table = KeyedTable(
        VersionedOutput(spark, out_dir), KEY_VALUE_SCHEMA, ["key"], max_parts=3
    )
    for step, n_keys in enumerate([6, 6, 6, 2500, 6, 6]):
        keys = rng.sample(range(max(n_keys, 10)), n_keys)
        upserts = {key: rng.choice([None, rng.getrandbits(30)]) for key in keys[2:]}
        deletes_df = create_dataframe(
            spark, [(key,) for key in keys[:2]], "key int"
        ).coalesce(1)
        table.merge(
            create_dataframe(spark, upserts.items(), KEY_VALUE_SCHEMA).coalesce(1),
            deletes_df,
            step=step,
        )
        expected = {
            key: value
            for key, value in {**expected, **upserts}.items()
            if key not in keys[:2]
        }
        assert_rows_equal(table.read(), expected.items())
        assert table.progress() == {"step": step}
    lookup_keys_df = create_dataframe(
        spark, [(key,) for key in (3, 3, 4, 5)], "key int"
    )
    assert_rows_equal(
        table.read(lookup_keys_df),
        [item for item in expected.items() if item[0] in (3, 4, 5)],
    )
    # The table deletes obsolete parts that it wrote itself, but retains the part written by an earlier run.
    assert (
        Path(table.output.folder(1)).exists()
        and not Path(table.output.folder(2)).exists()
    )


def test_interrupted_merge_preserves_last_committed_state(spark, out_dir, monkeypatch):
    table = KeyedTable(VersionedOutput(spark, out_dir), KEY_VALUE_SCHEMA, ["key"])
    assert table.progress() is None and table.read().isEmpty()
    table.merge(create_dataframe(spark, [(1, 1)], KEY_VALUE_SCHEMA), step=1)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedOutput, "finish")
        table.merge(create_dataframe(spark, [(1, 2), (2, 2)], KEY_VALUE_SCHEMA), step=2)
    assert (table.read().collect(), table.progress()) == ([(1, 1)], {"step": 1})
    table.merge(create_dataframe(spark, [(3, 3)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(1, 1), (3, 3)])


def test_aggregating_table_is_order_independent_and_idempotent(spark, out_dir):
    table = AggregatingTable(
        VersionedOutput(spark, out_dir),
        KEY_VALUE_SCHEMA,
        ["key"],
        {"value": F.min("value")},
        max_parts=2,
    )
    for rows in (
        [(1, 5), (1, 3), (2, 7)],
        [(1, 4), (2, 6)],
        [(1, 4), (2, 6)],
        [(3, 0), (2, 9)],
    ):
        table.add(create_dataframe(spark, rows, KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(1, 3), (2, 6), (3, 0)])


def test_tables_are_validated_against_declared_schema(spark, data_dir):
    append_input_file(
        data_dir,
        "candidates",
        pa.table({"candidate_id": [1], "run_id": [1], "name": ["renamed"]}),
    )
    with pytest.raises(SchemaMismatchError, match="model_name, model_order"):
        read_table(spark, data_dir, "candidates")
    with pytest.raises(SchemaMismatchError, match="id should be int but is bigint"):
        conform_to_schema(spark.range(1), "id int", "numbers")


def test_fingerprint_changes_only_when_table_changes(spark, data_dir):
    path = table_path(
        append_input_file(data_dir, "candidates", [(1, 1, "first", 1)]), "candidates"
    )
    initial_fingerprint = compute_fingerprint(spark, path)
    Path(path).touch()
    assert compute_fingerprint(spark, path) == initial_fingerprint
    append_input_file(data_dir, "candidates", [(2, 1, "second", 2)])
    assert compute_fingerprint(spark, path) != initial_fingerprint


def test_materialize_writes_to_shared_scratch_dir(spark):
    assert all(
        get_scratch_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
