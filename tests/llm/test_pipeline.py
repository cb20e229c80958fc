"""Test that each corpus pipeline stage filters the expected documents and that the remaining ones are packed."""

import pyarrow as pa
import pytest

import corpus_pipeline
from headline_signals.cli import main
from headline_signals.llm.__main__ import JOBS
from tests.helpers import assert_rows_equal, run_duckdb, append_input_file
from tests.llm.helpers import make_documents, generate_text

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, data_dir, out_dir
):
    clean = [
        *((n, generate_text(n, 120)) for n in range(120)),
        (120, generate_text(120, 8000), None),
        (None, generate_text(121, 120)),
    ]
    low_quality = [
        (200, None),
        (201, ""),
        (202, "too short"),
        (203, "buy it now " * 50),
    ]
    # "zorblat" is a synthetic toxic term. The last ten of these documents are unlabeled.
    toxic = [(300 + n, f"{generate_text(300 + n, 120)} zorblat") for n in range(40)]
    duplicates = [(400, clean[1][1]), (401, clean[2][1] + " on"), clean[3]]
    docs = make_documents(spark, clean + low_quality + toxic + duplicates)
    append_input_file(data_dir, "documents", docs.toArrow())
    append_input_file(
        data_dir,
        "labels",
        pa.table(
            [[*range(100), *range(300, 330)], [0] * 100 + [1] * 30],
            schema=LABELS_SCHEMA,
        ),
    )

    packed = corpus_pipeline.run(spark, data_dir, out_dir)
    expected_by_stage = [clean + toxic + duplicates, clean + duplicates, clean]
    for (stage_name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_output = spark.read.parquet(f"{out_dir}/{stage_name}")
        assert stage_output.columns == docs.columns
        assert sorted(
            (row.doc_id for row in stage_output.collect()), key=str
        ) == sorted({row[0] for row in expected}, key=str)
    assert {row.doc_id for row in packed.collect()} == {row[0] for row in clean}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, data_dir, rows):
    append_input_file(data_dir, "documents", make_documents(spark, rows).toArrow())
    append_input_file(data_dir, "labels", LABELS_SCHEMA.empty_table())
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_single_job_runs_from_the_command_line(spark, small_dir, out_dir):
    main(["chat_texts", "--data-dir", small_dir, "--result", out_dir], JOBS)
    expected_ids = run_duckdb(
        small_dir, "SELECT DISTINCT conv_id FROM conversations"
    ).fetchall()
    assert_rows_equal(spark.read.parquet(out_dir).select("conv_id"), expected_ids)
